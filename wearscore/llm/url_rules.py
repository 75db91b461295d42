"""Allow and block rules for URLs, looked up in a sorted array of 64-bit digests.

A rule is a host and the start of a path, such as ``example.org/news/``. It covers
the host with all its subdomains. The rule file holds the rules' xxhash64 keys in
order, then the full strings. Spark hands the file to every executor, where the
workers map it into memory and share its pages.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearscore.llm.text_columns import lower_ascii

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class DigestArray:
    """Rules in a mapped file: counts, sorted keys, ends of the strings, the strings themselves."""

    def __init__(self, path: str) -> None:
        self.data = np.memmap(path, np.uint8, "r")
        n, depths = self.data[:16].view(np.uint64).tolist()
        cuts = np.cumsum([16, 8 * depths, 8 * n, 8 * (n + 1)]).tolist()
        self.path_lengths, self.keys, self.ends = (self.data[a:b].view(np.uint64) for a, b in zip(cuts, cuts[1:]))
        self.strings = self.data[cuts[-1]:]

    @staticmethod
    def write(path: str, rules: Iterable[tuple[str, str]]) -> None:
        """``rules``: (rule, verdict). A rule given twice keeps its last verdict."""
        found = sorted((xxhash.xxh64_intdigest(rule), rule, verdict) for rule, verdict in dict(rules).items())
        strings = [f"{verdict[0]}{rule}".encode() for _, rule, verdict in found]
        lengths = sorted({len(rule) - rule.index("/") for _, rule, _ in found}, reverse=True)
        ends = np.cumsum([0, *map(len, strings)])
        with open(path, "wb") as out:
            for part in ([len(found), len(lengths)], lengths, [key for key, _, _ in found], ends):
                out.write(np.array(part, np.uint64).tobytes())
            out.write(b"".join(strings))

    def find(self, texts: list[str]) -> list[str | None]:
        """The verdict letter of each text that is a rule, else None; equal keys are told apart by their strings."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        at, past = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        out: list[str | None] = [None] * len(texts)
        for i in np.flatnonzero(past > at).tolist():
            for k in range(at[i], past[i]):
                stored = self.strings[int(self.ends[k]): int(self.ends[k + 1])].tobytes().decode()
                if stored[1:] == texts[i]:
                    out[i] = stored[0]
        return out


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", default: str = "allow",
) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` are (rule, "allow" or "block"), each rule a host, a slash and any
    start of a path. Returns ``id_col``, ``host`` (A-Z in lower case), ``path``,
    ``rule`` (null if none fits) and ``verdict`` (``default`` if none fits).

    The host stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, the
    path from there up to ``?``, ``#`` or the end. A null URL or one without ``://``
    has an empty host and path, which no rule fits. An empty path doesn't start
    with a slash, so no rule fits it either. Repeated rows are judged alike; an
    empty table gives an empty result.
    """
    folder = tempfile.mkdtemp(prefix="url-rules-")
    name = f"{uuid.uuid4().hex}.rules"
    DigestArray.write(os.path.join(folder, name), rules)
    pages.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    words = {"a": "allow", "b": "block"}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = DigestArray(SparkFiles.get(name))
        lengths = known.path_lengths.tolist()
        for batch in batches:
            tried, owner = [], []
            for row, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())):
                labels = host.split(".") if host else []
                for i in range(len(labels)):
                    parent = ".".join(labels[i:])
                    for n in lengths:
                        if n <= len(path):
                            tried.append(parent + path[:n])
                            owner.append(row)
            best: list[str | None] = [None] * len(batch)
            verdicts = [default] * len(batch)
            for row, text, letter in zip(owner, tried, known.find(tried)):
                if letter and (best[row] is None or len(text) > len(best[row])):
                    best[row], verdicts[row] = text, words[letter]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(verdicts, pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    parts = pages.select(
        F.col(id_col),
        lower_ascii(F.coalesce(F.regexp_extract(url_col, URL_PARTS, 1), F.lit(""))).alias("host"),
        F.coalesce(F.regexp_extract(url_col, URL_PARTS, 2), F.lit("")).alias("path"))
    kind = parts.schema[id_col].dataType.simpleString()
    return parts.mapInArrow(judge, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
