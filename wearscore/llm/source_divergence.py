"""How far the vocabulary of each source stands from its language's and from the other sources'.

Texts are cut into terms and counted with Arrow inside the tasks. Spark merges these
partial counts and deals the terms over shards, each of which compares all sources of
a language over its own terms. Only sums leave a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearscore.llm.tables import saved

#: Everything between two terms: ASCII characters other than letters.
TERM_BREAK = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares of terms are whole numbers out of this many.
UNIT = 1_000_000_000
#: Bytes of text that are cut into terms at a time.
TEXT_BYTES = 1 << 23
#: Most shares that a shard lays out at once: its terms times the sources of their language.
SHARD_SHARES = 1 << 17

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about :data:`TEXT_BYTES` of text each, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        limit = TEXT_BYTES + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, for a stretch of rows.

    Each language and source also gets a row without a term, so that it is known even
    if its texts hold no terms.
    """
    for batch in batches:
        for rows in _runs(batch):
            groups = pa.table({"lang": rows["lang"], "source": rows["source"], "row": np.arange(len(rows))})
            words = pc.split_pattern_regex(pc.ascii_lower(rows["text"]), TERM_BREAK)
            coded = pc.list_flatten(words).dictionary_encode()
            found = pa.table({"row": pc.cast(pc.list_parent_indices(words), pa.int64()), "code": coded.indices})
            in_row = found.group_by(["row", "code"]).aggregate([([], "count_all")])
            keyed = groups.take(in_row["row"]).append_column("code", in_row["code"]).append_column("n", in_row["count_all"])
            sums = keyed.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")])
            terms = coded.dictionary.take(sums["code"].combine_chunks())
            counts = pa.table([sums["lang"], sums["source"], terms, sums["n_sum"], sums["n_count"]], schema=_COUNTS)
            yield from counts.filter(pc.not_equal(counts["term"], "")).to_batches()
            known = groups.group_by(["lang", "source"]).aggregate([])
            none = pa.nulls(len(known))
            zero = pa.array(np.zeros(len(known), np.int64))
            yield from pa.table([known["lang"], known["source"], none.cast(pa.string()), zero, zero], schema=_COUNTS).to_batches()


def compare_sources(shard: pa.Table) -> pa.Table:
    """Divergence of each source from each other one over the terms of one shard.

    ``shard`` holds shares (``share``) of terms in sources of one language, and for each
    source a row without a term whose share stands for all terms that it lacks.
    """
    source = shard["source"].combine_chunks().dictionary_encode()
    term = shard["term"].combine_chunks().dictionary_encode()
    names, share = source.dictionary, shard["share"].to_numpy()
    row, column = source.indices.to_numpy(), pc.fill_null(term.indices, -1).to_numpy(zero_copy_only=False)
    shares = np.empty((len(names), len(term.dictionary)), np.int64)
    absent = column < 0
    shares[row[absent]] = share[absent, None]
    shares[row[~absent], column[~absent]] = share[~absent]
    values = np.stack([((own - shares) ** 2 // shares).sum(axis=1) for own in shares])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({
        "lang": pa.repeat(shard["lang"][0], len(a)), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)),
        "value": values[a, b]})


def share(count: Column, all_counts: Column, terms: Column) -> Column:
    """Share of a term in :data:`UNIT` parts, counting each term once more than it occurs; exact at any size."""
    wide = (count + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", wide, (all_counts + terms).cast("decimal(19,0)")) + 1


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    least_docs: int = 3, top: int = 200,
) -> DataFrame:
    """Divergences of each source: (lang, source, part, item, value, rank).

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case. A
    language keeps the terms that stand in ``least_docs`` of its documents. With p the
    share of a term in the source and q the one it is compared with, a term's
    divergence is (p - q)^2 / q, rounded down. Part ``pair`` has the sum over all
    kept terms for each other source of the language (``item``). Part ``term`` has the
    ``top`` terms that the source uses more than its language does, by divergence.

    Null texts, languages and sources count as empty ones. Sources without terms take
    part. Repeated rows are documents of their own. Equal values are ranked by ``item``.
    An empty table gives an empty result.
    """
    blank = lambda name, alias: F.coalesce(F.col(name), F.lit("")).alias(alias)
    texts = docs.select(blank(lang_col, "lang"), blank(source_col, "source"), blank(text_col, "text"))
    partial = texts.mapInArrow(term_counts, "lang string, source string, term string, n long, docs long")
    counts = saved(partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")

    kept = counts.filter("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).drop("docs")
    used = saved(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    terms = used.groupBy("lang", "term").agg(F.max("lang_n").alias("lang_n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_n").alias("lang_all"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    groups = saved(
        counts.filter("term is null").select("lang", "source")
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("all")), ["lang", "source"], "left")
        .join(terms, "lang", "left").select("lang", "source", zero("all"), zero("terms"), zero("lang_all")), "sources")

    largest = groups.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("shares")).agg(F.max("shares")).first()[0] or 0
    shards = largest // SHARD_SHARES + 1
    dealt = groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    # A source's terms meet its totals shard by shard, so a large source is many small groups.
    shares = used.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards))).join(dealt, ["lang", "source", "shard"]).select(
        "lang", "source", "shard", "term", share(F.col("n"), F.col("all"), F.col("terms")).alias("share"),
        share(F.col("lang_n"), F.col("lang_all"), F.col("terms")).alias("lang_share"))
    absent = dealt.select(
        "lang", "source", "shard", F.lit(None).cast("string").alias("term"),
        F.when(F.col("terms") > 0, share(F.lit(0), F.col("all"), F.col("terms"))).otherwise(1).alias("share"))
    pairs = shares.drop("lang_share").unionByName(absent).groupBy("lang", "shard").applyInArrow(
        compare_sources, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more = F.col("share") - F.col("lang_share")
    own = shares.filter(more > 0).select("lang", "source", F.col("term").alias("item"), F.expr(
        "(share - lang_share) * (share - lang_share) div lang_share").alias("value"))
    ranked = lambda rows, part: rows.withColumn("rank", F.row_number().over(by_value)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return ranked(pairs, "pair").unionByName(ranked(own, "term").filter(F.col("rank") <= top))
