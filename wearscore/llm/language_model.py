"""Language of a text by a small convolutional network over its bytes.

The network reads windows of a fixed number of bytes. Filters of several widths
slide over a window, each keeps its strongest answer, and a softmax layer turns
the answers into languages. All windows of a text count, so it is read as a whole.

A filter's answer is a sum of one table entry per byte. For reading, the tables of
neighbouring bytes are combined into one table of byte pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wearscore.llm.text_bytes import LOWER, small_batches, text_buffer

WINDOW = 256
WIDTHS = (2, 3, 4)
NO_LANGUAGE = "und"


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of ``WINDOW`` bytes (the last one filled up with zeros), and each row's text."""
    sizes = np.diff(bounds)
    rows = -(-sizes // WINDOW)
    first = np.cumsum(rows) - rows
    out = np.zeros(int(rows.sum()) * WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(first * WINDOW - bounds[:-1], sizes)] = LOWER[data]
    return out.reshape(-1, WINDOW), np.repeat(np.arange(len(sizes)), rows)


class ByteNetwork:
    """Convolution, max pooling and softmax, trained with Adam on labelled windows."""

    def __init__(self, x: np.ndarray, y: np.ndarray, languages: list[str], filters: int = 8, epochs: int = 8, rate: float = 0.02) -> None:
        self.languages = languages
        rng = np.random.default_rng(1)
        self.filters = [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * filters + 1, len(languages))).astype(np.float32)
        weights = [*self.filters, self.out]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step, size = 0, 64
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), size):
                rows = order[at: at + size]
                step += 1
                grads = self._gradients(x[rows], y[rows])
                for w, g, m, s in zip(weights, grads, means, squares):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
        pair = lambda a, b: (a[:, None] + b[None]).reshape(1 << 16, -1)
        #: For each width, (offset, table): byte pairs first, then a single byte if the width is odd.
        self.tables = [[(k, pair(f[k], f[k + 1]) if k + 1 < len(f) else f[k]) for k in range(0, len(f), 2)] for f in self.filters]

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        row = np.arange(len(x))
        pooled, places = [], []
        for f in self.filters:
            n = WINDOW - len(f) + 1
            answers = sum(f[k][x[:, k: k + n]] for k in range(len(f)))
            place = answers.argmax(1)
            places.append(place)
            pooled.append(np.take_along_axis(answers, place[:, None], 1)[:, 0])
        hidden = np.column_stack([*map(np.tanh, pooled), np.ones(len(x), np.float32)])
        error = self._softmax(hidden @ self.out)
        error[row, y] -= 1
        error /= len(x)
        back = (error @ self.out.T) * (1 - hidden**2)
        grads, column = [], 0
        for f, place in zip(self.filters, places):
            own = back[:, column: column + f.shape[2]]
            column += f.shape[2]
            g = np.zeros_like(f)
            for k in range(len(f)):
                np.add.at(g[k], (x[row[:, None], place + k], np.arange(f.shape[2])[None]), own)
            grads.append(g)
        return [*grads, hidden.T @ error]

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def predict(self, column: pa.Array, rows: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language and its probability, from the mean answer over its windows."""
        data, bounds = text_buffer(column)
        x, owner = windows(data, bounds)
        logits = np.zeros((len(bounds) - 1, len(self.languages)))
        for at in range(0, len(x), rows):
            part = x[at: at + rows]
            pairs = part[:, :-1].astype(np.int32) << 8 | part[:, 1:]
            pooled = []
            for f, tables in zip(self.filters, self.tables):
                n = WINDOW - len(f) + 1
                answers = sum(np.take(t, (pairs if len(t) > 256 else part)[:, k: k + n], axis=0) for k, t in tables)
                pooled.append(answers.max(1))
            hidden = np.column_stack([*map(np.tanh, pooled), np.ones(len(part), np.float32)])
            np.add.at(logits, owner[at: at + rows], np.log(self._softmax(hidden @ self.out) + 1e-9))
        p = self._softmax(logits / np.maximum(np.bincount(owner, minlength=len(logits)), 1)[:, None])
        return p.argmax(1), p.max(1)


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    most_texts: int = 4_000, windows_each: int = 4,
) -> ByteNetwork:
    """Learn from at most ``most_texts`` texts with a known language, chosen by a hash of their id.

    Each gives ``windows_each`` windows, spread over the whole text. Half as many
    are cut short, so that the network also knows texts of a few words. Without any
    text to learn from, every text is ``und``.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & F.regexp_like("text", F.lit(r"\p{L}")))
    chosen = known.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(most_texts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            x, owner = windows(*text_buffer(batch.column("text")))
            first = np.searchsorted(owner, np.arange(len(batch) + 1))
            rows = [r for a, b in zip(first, first[1:]) for r in sorted({int(a + (b - a) * k // windows_each) for k in range(windows_each)})]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(owner[rows])), pa.array([x[r].tobytes() for r in rows], pa.binary())], ["lang", "x"])

    found = known.join(F.broadcast(chosen), "id").select("lang", "text").mapInArrow(cut, "lang string, x binary").toArrow()
    rows = sorted(zip(found.column("lang").to_pylist(), found.column("x").to_pylist())) or [(NO_LANGUAGE, bytes(WINDOW))]
    languages = sorted({lang for lang, _ in rows})
    y = np.array([languages.index(lang) for lang, _ in rows])
    x = np.frombuffer(b"".join(window for _, window in rows), np.uint8).reshape(-1, WINDOW)
    rng = np.random.default_rng(2)
    order = rng.permutation(len(x))[: -(-len(x) // 2)]
    short = x[order].copy()
    short[np.arange(WINDOW)[None] >= rng.integers(6, 80, len(short))[:, None]] = 0
    return ByteNetwork(np.concatenate([x, short]), np.concatenate([y, y[order]]), languages)


def identify_languages(docs: DataFrame, model: ByteNetwork, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (its probability) instead of columns of these names.

    A text that is null or has no letter gets ``und`` and the score 0. Every text is
    read to its end. An empty table stays empty.
    """
    docs = docs.drop("lang_pred", "lang_score", "_letters").withColumn(
        "_letters", F.coalesce(F.regexp_like(text_col, F.lit(r"\p{L}")), F.lit(False)))
    names = np.array(model.languages, object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, 4 << 20):
            which, score = model.predict(batch.column(text_col))
            letters = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1], pa.array(np.where(letters, names[which], NO_LANGUAGE), pa.string()),
                pa.array(np.where(letters, score, 0.0), pa.float64()),
            ], [*batch.schema.names[:-1], "lang_pred", "lang_score"])

    found = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]
    return docs.mapInArrow(identify, StructType([*docs.drop("_letters").schema, *found]))
