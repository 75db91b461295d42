"""Shuffle documents uniformly over shards of exactly equal size.

How many documents each partition sends to each shard is drawn first, with the
probabilities that a uniform permutation of all documents would give. Then every
partition deals its documents out in a random order, and every shard shuffles what it
gets. No task ever sorts more than a small part of a shard.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearscore.llm.tables import saved

#: ln(n!) by Stirling's series at n + 9, where its error is below 1e-9.
LOG_FACTORIAL = (
    "(({n} + 8.5D) * ln({n} + 9D) - ({n} + 9D) + 0.9189385332046727D + 1D / (12D * ({n} + 9D)) - 1D / (360D * pow({n} + 9D, 3))"
    " - ln(({n} + 1D) * ({n} + 2D) * ({n} + 3D) * ({n} + 4D)) - ln(({n} + 5D) * ({n} + 6D) * ({n} + 7D) * ({n} + 8D)))")
ATTEMPTS = 100


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _chance(seed: str, number: str) -> str:
    """A number strictly between 0 and 1 that depends on its arguments alone."""
    return f"(((xxhash64({seed}, {number}) & 9007199254740991) + 0.5D) / 9007199254740992D)"


def hypergeometric(total: str, marked: str, drawn: str, seed: str) -> str:
    """SQL for the number of ``marked`` items among ``drawn`` of ``total``, drawn without putting back.

    A ratio of two uniform numbers proposes a value near the mean, which is accepted by
    its exact probability relative to the likeliest value's (Stadlober's method).
    """
    weight = lambda k: "-(" + " + ".join(
        LOG_FACTORIAL.format(n=n) for n in (k, f"(d.m - {k})", f"(d.n - {k})", f"(d.t - d.m - d.n + {k})")) + ")"
    mode = "floor((d.n + 1D) * (d.m + 1D) / (d.t + 2D))"
    spread = "sqrt(d.n * (d.m / d.t) * (1D - d.m / d.t) * ((d.t - d.n) / (d.t - 1D)) + 0.5D)"
    proposal = f"named_struct('u', {_chance(seed, '2 * i')}, 'v', {_chance(seed, '2 * i + 1')})"
    value = "floor(d.n * (d.m / d.t) + 0.5D + h.width * (p.v - 0.5D) / p.u)"
    accepted = f"CASE WHEN k BETWEEN greatest(0D, d.m + d.n - d.t) AND least(d.m, d.n) AND 2D * ln(p.u) <= {weight('k')} - h.top THEN k ELSE -1D END"
    attempt = _let("p", proposal, _let("k", f"CAST({value} AS DOUBLE)", accepted))
    # Twice the square roots of 2/e and 3/e: the smallest hat over any such distribution.
    hat = f"named_struct('width', 2D * sqrt(2D / e()) * {spread} + 3D - 2D * sqrt(3D / e()), 'top', {_let('k', f'CAST({mode} AS DOUBLE)', weight('k'))})"
    search = f"aggregate(sequence(0, {ATTEMPTS - 1}), -1D, (found, i) -> CASE WHEN found >= 0D THEN found ELSE {attempt} END)"
    drawn_value = f"CASE WHEN least(d.m, d.n) <= greatest(0D, d.m + d.n - d.t) THEN least(d.m, d.n) ELSE {_let('h', hat, search)} END"
    sizes = f"named_struct('t', CAST({total} AS DOUBLE), 'm', CAST({marked} AS DOUBLE), 'n', CAST({drawn} AS DOUBLE))"
    return f"CAST({_let('d', sizes, drawn_value)} AS BIGINT)"


def exchange_counts(partitions: DataFrame, sizes: Column, seed: int, n_partitions: int) -> DataFrame:
    """How many rows each partition gives to each shard: (partition, counts).

    ``partitions`` has one row per partition (partition, n), ``sizes`` is the array of the
    shards' sizes. The partitions are halved again and again; each time, the rows that
    every shard takes from one half are drawn, given those of both.
    """
    listed = partitions.agg(F.sort_array(F.collect_list(F.struct("partition", "n"))).alias("parts"))
    nodes = listed.select("parts", sizes.alias("counts"))
    total = lambda x, of: f"aggregate({x}, 0L, (a, x) -> a + {of})"
    for _ in range(max(n_partitions - 1, 0).bit_length()):
        # Shard after shard: what is left of the half's rows, and of the rows of all later shards.
        seed_text = f"{seed}L, parts[0].partition, size(parts), s"
        draw = hypergeometric("a.rest", "counts[s]", "a.half", seed_text)
        step = _let("k", draw, "named_struct('half', a.half - k, 'rest', a.rest - counts[s], 'taken', concat(a.taken, array(k)))")
        start = f"named_struct('half', {total('slice(parts, 1, size(parts) div 2)', 'x.n')}, 'rest', {total('counts', 'x')}, 'taken', CAST(array() AS ARRAY<BIGINT>))"
        first = F.expr(f"CASE WHEN size(parts) > 1 THEN aggregate(sequence(0, size(counts) - 1), {start}, (a, s) -> {step}).taken END")
        halves = F.expr(
            "CASE WHEN size(parts) > 1 THEN array("
            "named_struct('parts', slice(parts, 1, size(parts) div 2), 'counts', first), "
            "named_struct('parts', slice(parts, size(parts) div 2 + 1, size(parts)), 'counts', zip_with(counts, first, (c, f) -> c - f)))"
            " ELSE array(named_struct('parts', parts, 'counts', counts)) END")
        nodes = nodes.withColumn("first", first).select(F.explode(halves).alias("node")).select("node.*")
    return nodes.filter("size(parts) > 0").select(F.col("parts")[0]["partition"].alias("partition"), "counts")


def shuffle_into_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """A uniformly random shard and place for each document: (id, size, text_crc32, shard, slot).

    Shards are numbered from 0, and their counts of documents differ by one at most. Slots
    run from 0 without gaps. ``size`` is the length of the text in UTF-8 bytes plus 8.
    The result depends on ``seed`` and on the documents alone, not on their order or the cluster.

    Null texts count as empty ones. Documents without an id, or that repeat one, are
    documents of their own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("crc")), "shard-rows")
    n = rows.count()
    # Partitions and their sizes both grow with the root of the number of documents.
    n_partitions = isqrt(n) // 4 + 1
    key = lambda use: F.xxhash64(F.lit(seed), F.lit(use), "id", "size", "crc")
    dealt = rows.withColumn("partition", F.pmod(key("partition"), F.lit(n_partitions)))
    sizes = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor((n + s) / shards).cast("long"))
    counts = exchange_counts(dealt.groupBy("partition").agg(F.count("*").alias("n")), sizes, seed, n_partitions)
    ends = F.expr("transform(sequence(1, size(counts)), i -> aggregate(slice(counts, 1, i), 0L, (a, x) -> a + x))")
    ends = saved(counts.select("partition", ends.alias("ends")), "exchange-counts")

    own_order = Window.partitionBy("partition").orderBy(key("deal"), "id", "crc")
    placed = dealt.withColumn("place", F.row_number().over(own_order)).join(ends, "partition").select(
        "id", "size", "crc", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"))
    # A shard's second shuffle goes piece by piece: a random piece, then a random place in it.
    pieces = isqrt(n // shards) // 4 + 1
    placed = saved(placed.withColumn("piece", F.pmod(key("piece"), F.lit(pieces))), "shard-pieces")
    before = Window.partitionBy("shard").orderBy("piece")
    starts = placed.groupBy("shard", "piece").agg(F.count("*").alias("n")).select(
        "shard", "piece", (F.sum("n").over(before) - F.col("n")).alias("start"))
    in_piece = Window.partitionBy("shard", "piece").orderBy(key("slot"), "id", "crc")
    return placed.withColumn("place", F.row_number().over(in_piece)).join(starts, ["shard", "piece"]).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("start") + F.col("place") - 1).cast("long").alias("slot"))


def write_shards(docs: DataFrame, shards: int, folder: str, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> None:
    """Write ``docs`` to ``folder/shard=<number>`` in the order of their slots.

    An existing folder is refused. A column named ``shard`` gives way to the new one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    copy = F.row_number().over(Window.partitionBy("_id", "_crc", "_size").orderBy(F.lit(1)))
    whole = docs.withColumns({"_id": F.col(id_col), "_crc": F.crc32(text), "_size": F.octet_length(text) + 8}).withColumn("_copy", copy)
    places = shuffle_into_shards(docs, shards, id_col, text_col, seed).toDF("_id", "_size", "_crc", "_shard", "_slot").withColumn("_copy", copy)
    same = [whole[key].eqNullSafe(places[key]) for key in ("_id", "_crc", "_size", "_copy")]
    placed = whole.join(places, reduce(and_, same)).select(*(c for c in docs.columns if c != "shard"), F.col("_shard").alias("shard"), "_slot")
    ordered = placed.repartitionByRange("shard", "_slot").sortWithinPartitions("shard", "_slot")
    ordered.drop("_slot").write.partitionBy("shard").parquet(folder)
