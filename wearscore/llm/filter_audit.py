"""What each of several filters removes, in every order in which they can be applied.

For a stretch of ids, each filter's failing documents are a sorted posting list,
part by part. Merges of these lists tell how many documents a filter removes after
any set of others. These sizes add up over the stretches, and each order of the
filters only looks them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearscore.llm.tables import saved

SPACES = r"[\x20\x09-\x0D]+"


def standing(sought: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which of the ascending ``sought`` stand in the ascending ``listed``, by galloping.

    Doubling steps from the front find the stretch of ``listed`` that can hold them;
    the probes inside it are binary searches.
    """
    if not len(sought) or not len(listed):
        return np.zeros(len(sought), bool)
    reach = 1
    while reach < len(listed) and listed[reach] <= sought[-1]:
        reach *= 2
    near = listed[: reach + 1]
    at = np.minimum(np.searchsorted(near, sought), len(near) - 1)
    return near[at] == sought


def merged(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Union of two ascending lists: what is new in one is put in its place in the other."""
    if len(longer) < len(shorter):
        longer, shorter = shorter, longer
    new = shorter[~standing(shorter, longer)]
    return np.insert(longer, np.searchsorted(longer, new), new)


def removal_counts(filters: int, marks: int):
    """A function for ``mapInArrow``: counts for each part, filter and set of filters before it.

    Its rows hold ``part``, one boolean per filter and one per mark, in order of id.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(0).dictionary_encode()
            names, code = part.dictionary, part.indices.to_numpy()
            in_parts = np.argsort(code, kind="stable")
            code = code[in_parts]
            flags = [np.flatnonzero(c.to_numpy(zero_copy_only=False)[in_parts]) for c in batch.columns[1:]]
            failing, marked = flags[:filters], flags[filters:]
            per_part = lambda places: np.bincount(code[places], minlength=len(names))
            rows = np.bincount(code, minlength=len(names))
            unions = [np.empty(0, np.int64)]
            for others in range(1, 1 << filters):
                last = others.bit_length() - 1
                unions.append(merged(unions[others ^ (1 << last)], failing[last]))
            out = []
            for own, places in enumerate(failing):
                for others in range(1 << filters):
                    if others >> own & 1:
                        continue
                    removed = places[~standing(places, unions[others])]
                    sizes = [rows - per_part(unions[others | 1 << own]), per_part(removed)]
                    sizes += [per_part(removed[standing(removed, mark)]) for mark in marked]
                    out.append((np.full(len(names), own), np.full(len(names), others), *sizes))
            yield pa.record_batch(
                [pa.concat_arrays([names] * len(out)), *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out))],
                names=["part", "own", "others", "kept", "removed", *(f"mark{i}" for i in range(marks))])

    return count


def audit_filters(verdicts: DataFrame, filters: list[str], marks: list[str], part_col: str = "part", id_col: str = "doc_id") -> DataFrame:
    """Effect of every filter at every place of every order: (part, filter_order, step, ...).

    ``verdicts`` has a row per document with a boolean for each of ``filters`` (true:
    the document fails it; names are single letters) and of ``marks``. Counts within the part: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing this filter only), ``<mark>_lost`` (removed here and
    marked), and ``shapley``, the filter's removals summed over all orders.

    A null part counts as an empty one, null booleans as false. Rows that repeat an id are documents of
    their own. The orders grow as the factorial of the filters: keep to seven at most.
    """
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(f"flag{i}") for i, c in enumerate([*filters, *marks])]
    lists = verdicts.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), *flags)
    ranges = lists.repartitionByRange("id").sortWithinPartitions("id").drop("id")
    sizes = ["kept", "removed", *(f"mark{i}" for i in range(len(marks)))]
    counted = ranges.mapInArrow(removal_counts(len(filters), len(marks)), "part string, own long, others long, " + ", ".join(f"{s} long" for s in sizes))
    cells = counted.groupBy("part", "own", "others").agg(*(F.sum(s).alias(s) for s in sizes))

    n = len(filters)
    everything = (1 << n) - 1
    of_filter = Window.partitionBy("part", "own")
    before = F.bit_count("others")
    orders_with = F.element_at(F.array(*(F.lit(factorial(i) * factorial(n - 1 - i)) for i in range(n))), before + 1)
    cells = cells.select(
        "*", F.max(F.when(F.col("others") == 0, F.col("removed"))).over(of_filter).alias("fails"),
        F.max(F.when(before == n - 1, F.col("removed"))).over(of_filter).alias("unique_fails"),
        F.sum(F.col("removed") * orders_with).over(of_filter).cast("long").alias("shapley"))
    steps = []
    for order in permutations(range(n)):
        name = "".join(filters[i] for i in order)
        steps += [(name, step + 1, own, sum(1 << i for i in order[:step])) for step, own in enumerate(order)]
    table = verdicts.sparkSession.createDataFrame(steps, "filter_order string, step int, own long, others long")
    # The table of orders has a fixed size, whatever the data.
    return cells.join(F.broadcast(table), ["own", "others"]).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails",
        *(F.col(f"mark{i}").alias(f"{mark}_lost") for i, mark in enumerate(marks)), "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters on a text: A few words, B repeated words, C capitals, D unusual signs."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals.cast("long") > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def document_verdicts(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Each document's failures of filters A to E and its labels: (doc_id, part, A..E, good, toxic).

    A to D are those of :func:`text_failures`. E: some document with a smaller id has the
    same text. Null texts count as empty ones. Documents without an id never fail E. A document is good or toxic if
    any row of ``labels`` says so.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    checks = [c.alias(name) for name, c in text_failures(text).items()]
    rows = saved(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), *checks), "verdicts")
    # Joined by id, not by text, so that a text with many copies isn't one task's work.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "doc_id", "part", "A", "B", "C", "D", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"), "good", "toxic")
