"""Text quality by gradient-boosted trees over statistics of the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wearscore.llm.text_bytes import IS_SPACE, mix, small_batches, span_hashes, text_buffer, word_spans

#: Kinds of bytes whose shares describe a text.
BYTE_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".,", b"!", b"|", b"'\"-;:?()"]
KIND_OF = np.full(256, len(BYTE_KINDS))
for _kind, _bytes in enumerate(BYTE_KINDS):
    KIND_OF[list(_bytes)] = _kind
KIND_OF[128:] = len(BYTE_KINDS) + 1
KINDS = len(BYTE_KINDS) + 2


def _distinct(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many different hashes each text has."""
    _, first = np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True)
    return np.bincount(owner[first], minlength=texts)


def statistics(column: pa.Array) -> np.ndarray:
    """One row per text: shares of byte kinds, word and line figures. An empty text has only zeros."""
    data, bounds = text_buffer(column)
    texts = len(bounds) - 1
    sizes = np.diff(bounds)
    of_byte = np.repeat(np.arange(texts) * KINDS, sizes)
    kinds = np.bincount(of_byte + KIND_OF[data], minlength=texts * KINDS).reshape(texts, KINDS)
    starts, ends = word_spans(data, bounds)
    word_of = np.searchsorted(bounds, starts, "right") - 1
    words = np.bincount(word_of, minlength=texts)
    hashes = span_hashes(data, starts, ends)
    paired = np.flatnonzero(word_of[:-1] == word_of[1:])  # a text's last word isn't followed by the next text's first
    pairs = mix(hashes[paired]) + hashes[paired + 1]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[1:] = data == 0x0A
    breaks[bounds] = True
    at = np.flatnonzero(breaks)
    line_of = np.searchsorted(bounds, at[:-1], "right") - 1
    lines = np.bincount(line_of, minlength=texts)
    ended_by_mark = np.bincount(word_of, ~IS_SPACE[data[ends - 1]] & (KIND_OF[data[ends - 1]] >= 4) & (KIND_OF[data[ends - 1]] < KINDS - 1), texts)
    per = lambda a, b: a / np.maximum(b, 1)
    return np.column_stack([
        per(kinds, sizes[:, None]), np.log1p(sizes), per(sizes, words), per(words, lines), per(ended_by_mark, words),
        per(_distinct(hashes, word_of, texts), words),
        per(_distinct(pairs, word_of[paired], texts) if len(pairs) else np.zeros(texts), words),
        per(_distinct(span_hashes(data, at[:-1], at[1:]), line_of, texts), lines),
    ])


class BoostedTrees:
    """Binary classifier: complete trees of one depth, kept as flat arrays."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64) -> None:
        self.depth = depth
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
        binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
        inner = (1 << depth) - 1
        self.feature = np.zeros((trees, inner), np.int64)
        self.threshold = np.full((trees, inner), np.inf)
        self.leaf = np.zeros((trees, 1 << depth))
        rate_of_1 = np.clip(y.mean(), 0.01, 0.99)
        self.start = float(np.log(rate_of_1 / (1 - rate_of_1)))
        margin = np.full(len(y), self.start)
        for tree in range(trees):
            p = 1 / (1 + np.exp(-margin))
            slope, bend = y - p, np.maximum(p * (1 - p), 1e-6)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                width, first = 1 << level, (1 << level) - 1
                best = np.full(width, 1e-9)
                for f, e in enumerate(edges):
                    if not len(e):
                        continue
                    cell = (node - first) * bins + binned[:, f]
                    g, h = (np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(1) for v in (slope, bend))
                    gain = g**2 / (h + 1) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + 1) - g[:, -1:]**2 / (h[:, -1:] + 1)
                    gain = gain[:, : len(e)]
                    cut = gain.argmax(1)
                    better = np.flatnonzero(gain[np.arange(width), cut] > best)
                    best[better] = gain[better, cut[better]]
                    self.feature[tree, first + better] = f
                    self.threshold[tree, first + better] = e[cut[better]]
                node = self._step(x, tree, node)
            leaf = node - inner
            g, h = (np.bincount(leaf, v, 1 << depth) for v in (slope, bend))
            self.leaf[tree] = rate * g / (h + 1)
            margin += self.leaf[tree, leaf]

    def _step(self, x: np.ndarray, tree: int, node: np.ndarray) -> np.ndarray:
        return 2 * node + 1 + (x[np.arange(len(x)), self.feature[tree, node]] > self.threshold[tree, node])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        margin = np.full(len(x), self.start)
        for tree in range(len(self.leaf)):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = self._step(x, tree, node)
            margin += self.leaf[tree, node - (1 << self.depth) + 1]
        return 1 / (1 + np.exp(-margin))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", most_rows: int = 20_000) -> BoostedTrees:
    """Learn from at most ``most_rows`` labelled documents, chosen by a hash of their id.

    Only their ids are broadcast, and only their statistics reach the caller. Rows
    with a null label are left out; of a repeated id the largest label counts.
    Without any labelled document, every text gets the same high score.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
        .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most_rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(list(statistics(batch.column("text"))), pa.list_(pa.float64()))], ["label", "x"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    found = rows.select(F.col("label").cast("int"), "text").mapInArrow(measure, "label int, x array<double>").toArrow()
    if not len(found):  # nothing speaks against any text
        return BoostedTrees(statistics(pa.array([""])), np.ones(1))
    x = np.array(found.column("x").to_pylist())
    y = found.column("label").to_numpy()
    order = np.lexsort((*x.T, y))  # the same trees whatever order the rows arrive in
    return BoostedTrees(x[order], y[order])


def score_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is of good quality, from its statistics alone.

    Every row gets a score, null and empty texts that of a text without characters.
    A column already called ``score_col`` is replaced. An empty table stays empty.
    """
    docs = docs.drop(score_col)
    columns = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.predict(statistics(batch.column(text_col))))], [*columns, score_col])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField(score_col, DoubleType())]))


def fold(id_col: str, folds: int) -> Column:
    """A stable fold from 0 of each id."""
    return F.crc32(F.col(id_col).cast("string")) % folds
