"""Near-duplicate documents by one-permutation MinHash.

Each text's set of word shingles is hashed once. The hash range is cut into
bins, and a bin's smallest hash is its signature value; an empty bin borrows
from a bin picked by a fixed random sequence (optimal densification). Bands of
signature values are bucket keys. Within a bucket a star is compared first: its
hub, the member that shares most buckets with others, against the rest. This links
large groups of near copies with few pairs. Buckets that then still hold documents
of several components are compared in full, block by block, except for members
that the hub's component already holds. So no two documents that share a bucket
stay uncompared unless they are linked.

A bucket of more than one block is split before that, since thousands of texts on one
template fill it without being similar enough. Two similar sets always share one of
their first shingles, whatever the order in which shingles are taken, if enough
of them are looked at. Here those that the hub lacks come first, which are the ones
outside the template, and only members that share one of these are compared.

Every candidate link is decided on the two full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearscore.llm.graph import connected_components
from wearscore.llm.tables import saved
from wearscore.llm.text_bytes import mix, shingles, small_batches

#: Shingles in a block of documents that one task compares with another block, and the most documents in it, on average.
BLOCK_SHINGLES, BLOCK_DOCS = 1 << 20, 1 << 10


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` smallest hashes per shingle set; rows of empty sets are undefined."""
    edges = np.array([b * (1 << 64) // bins for b in range(bins)], np.uint64)
    values = np.zeros((len(sets), bins), np.uint64)
    filled = np.zeros((len(sets), bins), bool)
    for row, hashes in enumerate(sets):
        at = np.append(np.searchsorted(hashes, edges), len(hashes))
        full = at[1:] > at[:-1]
        filled[row] = full
        values[row, full] = hashes[at[:-1][full]]
    rows, empty = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    attempt = 0
    while len(rows):
        attempt += 1
        source = (mix(empty.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(attempt)) % np.uint64(bins)).astype(int)
        found = filled[rows, source]
        values[rows[found], empty[found]] = values[rows[found], source[found]]
        rows, empty = rows[~found], empty[~found]
    return values


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One bucket key per band of each signature; keys of different bands differ."""
    by_band = values.reshape(len(values), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), by_band.shape[:2])
    for k in range(by_band.shape[2]):
        keys = mix(keys) + by_band[:, :, k]
    return mix(keys)


def _sign(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, keys): set_a and set_b together identify the shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = shingles(batch.column("text"), width)
            keys = band_keys(signatures(sets, bands * rows), bands).view(np.int64)
            sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                    for f in (lambda s: s, lambda s: mix(s ^ np.uint64(0x5555555555555555)))]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                *map(pa.array, sums),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), pa.array(keys.ravel())),
            ], ["id", "n_shingles", "set_a", "set_b", "keys"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n_shingles long, set_a long, set_b long, keys array<long>")


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, hashes): the full shingle set of each document."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = [s.tobytes() for s in shingles(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "hashes"])

    return docs.mapInArrow(hashes, f"id {docs.schema['id'].dataType.simpleString()}, hashes binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by ``percent`` of their union or more."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                small, large = sorted((x, y), key=len)
                both = 0
                if 100 * len(small) >= percent * len(large):
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    both = int((large[at] == small).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return (
        pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
        .select("a", "b", "of_a", "of_b").mapInArrow(similar, f"a {kind}, b {kind}")
    )


def _blocks(weight: Column) -> Column:
    return F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / BLOCK_SHINGLES)


def _weight() -> Column:
    return F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_DOCS))


def first_shingles(hashes: np.ndarray, hub: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles of a set that decide whom it meets, those outside ``hub`` first, and how many of them count for larger sets.

    Of two sets that overlap by ``percent`` of their union, the larger one holds, among
    all of its first shingles, one of those of the smaller one that count.
    """
    shared = hub[np.minimum(np.searchsorted(hub, hashes), len(hub) - 1)] == hashes
    size = len(hashes)
    least, least_of_larger = -(-percent * size // 100), -(-2 * percent * size // (100 + percent))
    return np.concatenate([hashes[~shared], hashes[shared]])[: size - least + 1], size - least_of_larger + 1


def _split_buckets(rest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Replace buckets of more than one block by one for each first shingle that members of the same hub share.

    ``rest`` is as for ``_block_pairs``, with the ``hub`` of each bucket.
    """
    sizes = rest.groupBy("bucket").agg((_blocks(_weight()) > 1).alias("large"), (F.min("component") < F.max("component")).alias("open"))
    rest = rest.join(sizes.filter("open"), "bucket")
    columns = ["bucket", "first", "n_shingles", "component", "linked", "passive"]
    # Buckets with the same hub mostly hold the same members, which are split once.
    members = rest.filter("large").select("hub", "first", "n_shingles", "component", "linked").distinct()
    parts = members.groupBy("hub").agg(F.greatest(_blocks(_weight()), F.lit(1)).alias("parts"))
    hubs = parts.join(sets.toDF("hub", "of_hub"), "hub").select("hub", "of_hub", F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part"))
    members = members.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("first"), "parts") + 1).drop("parts")
    members = members.join(sets.toDF("first", "hashes"), "first").join(hubs, ["hub", "part"]).drop("part")
    kept = ["hub", "first", "n_shingles", "component", "linked"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                found = [first_shingles(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair), percent)
                         for pair in zip(some.column("hashes"), some.column("of_hub"))]
                ends = np.cumsum([0] + [len(keys) for keys, _ in found]).astype(np.int32)
                keys = np.concatenate([keys for keys, _ in found]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*map(some.column, kept), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys)), pa.array([n for _, n in found], pa.int32())],
                    [*kept, "keys", "counting"])

    types = ", ".join(f"{c} {members.schema[c].dataType.simpleString()}" for c in kept)
    keyed = members.mapInArrow(split, f"{types}, keys array<long>, counting int").select(*kept, "counting", F.posexplode("keys").alias("place", "key"))
    keyed = keyed.withColumn("bucket", F.xxhash64("hub", "key")).withColumn("passive", F.col("place") >= F.col("counting"))
    return rest.filter("not large").withColumn("passive", F.lit(False)).select(columns).union(keyed.select(columns))


def _block_pairs(rest: DataFrame) -> DataFrame:
    """Deal what the stars left open into pairs of blocks: (bucket, lower, upper, block, first, component).

    ``rest`` has (bucket, first, n_shingles, component, linked, passive). Neither two
    members of the hub's component (``linked``) nor two ``passive`` ones need to meet, so
    each of the four sides has blocks of its own. Each member appears once for each
    block that its own one meets.
    """
    rest = rest.withColumn("side", F.col("linked").cast("int") + 2 * F.col("passive").cast("int"))
    buckets = rest.groupBy("bucket").agg(
        *(_blocks(F.when(F.col("side") == side, _weight())).alias(f"blocks_{side}") for side in range(4)),
        (F.min("component") < F.max("component")).alias("open"), F.min("passive").alias("idle")).filter("open and not idle").drop("open", "idle")
    count = [F.col(f"blocks_{side}") for side in range(4)]
    start = [sum(count[:side], F.lit(0).cast("long")) for side in range(4)]
    place = F.xxhash64("first")
    block = F.coalesce(*(F.when(F.col("side") == side, start[side] + F.pmod(place, count[side])) for side in range(4)))
    meets = F.concat(*(
        F.when((F.col("side").bitwiseAND(side) == 0) & (count[side] > 0), F.sequence(start[side], start[side] + count[side] - 1))
        .otherwise(F.array().cast("array<bigint>")) for side in range(4)))
    return rest.join(buckets, "bucket").withColumn("block", block).withColumn("other", F.explode(meets)).select(
        "bucket", F.least("block", "other").alias("lower"), F.greatest("block", "other").alias("upper"), "block", "first", "component")


def _block_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all components with similar documents in two blocks, without a link to spare."""

    def compare(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("hashes")]
        sizes = np.array([len(h) for h in hashes])
        label = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy().copy()
        block = table.column("block").to_numpy()
        rows, others = (np.flatnonzero(block == table.column(c)[0].as_py()) for c in ("lower", "upper"))
        found: list[tuple[int, int]] = []
        if len(rows) and len(others):
            known, at = np.unique(np.concatenate([hashes[i] for i in others]), return_inverse=True)
            starts = np.cumsum(sizes[others]) - sizes[others]
            for row in rows:
                apart = label[others] != label[row]
                if not apart.any():
                    continue
                held = np.zeros(len(known), np.int32)
                place = np.minimum(np.searchsorted(known, hashes[row]), len(known) - 1)
                held[place[known[place] == hashes[row]]] = 1
                both = np.add.reduceat(held[at], starts)
                near = others[apart & (100 * both >= percent * (sizes[row] + sizes[others] - both))]
                joined, one_each = np.unique(label[near], return_index=True)
                found += [(row, i) for i in near[one_each]]
                label[np.isin(label, joined)] = label[row]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        ids = table.column("first").combine_chunks()
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    kind = pairs.schema["first"].dataType.simpleString()
    links = pairs.join(sets.withColumnRenamed("id", "first"), "first").groupBy("bucket", "lower", "upper").applyInArrow(
        compare, f"a {kind}, b {kind}")
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    width: int = 5, percent: int = 80, bands: int = 20, rows: int = 5,
) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union or more.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included) and
    ``kept`` (whether that is its own id). Documents with the same shingle set
    count as one until the end, so large groups of copies cost no pairs.

    Words are runs of non-space bytes, without regard to the case of A-Z. A text
    of fewer than ``width`` words is one shingle. Null, empty and blank texts have
    no shingles and stay on their own, as do rows with a null id. Rows that
    repeat an id belong to one document. Other columns are ignored, and an empty
    table gives an empty result.

    With 20 bands of 5, two texts at a similarity of 0.8 share no bucket with a
    probability of 4e-4, at 0.85 of 8e-6.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = saved(_sign(docs, width, bands, rows), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = saved(
        signed.filter("n_shingles > 0 and id is not null").groupBy(*same_set)
        .agg(F.min("id").alias("first"), F.any_value("keys").alias("keys")), "shingle-classes")

    entries = classes.select("first", "n_shingles", F.explode("keys").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    members = entries.join(shared, "bucket")
    reach = members.groupBy("first").agg(F.sum("members").alias("reach"))
    members = saved(members.select("bucket", "first", "n_shingles").join(reach, "first"), "buckets")
    sets = saved(_shingle_sets(docs.join(reach.select(F.col("first").alias("id")), "id", "left_semi"), width), "shingle-sets")

    hubs = members.groupBy("bucket").agg(F.max_by(F.struct("first", "n_shingles"), F.struct("reach", "first")).alias("hub"))
    stars = saved(members.join(hubs, "bucket").filter("first != hub.first").drop("reach"), "stars")
    # Sets whose sizes differ too much can't overlap enough.
    pairs = stars.filter(
        100 * F.least("n_shingles", "hub.n_shingles") >= percent * F.greatest("n_shingles", "hub.n_shingles")
    ).select(F.greatest("first", "hub.first").alias("a"), F.least("first", "hub.first").alias("b")).distinct()
    components = connected_components(saved(_confirmed(pairs, sets, percent), "links"))

    rest = stars.join(components.toDF("first", "own"), "first", "left").join(
        components.select(F.col("node").alias("hub_id"), F.col("component").alias("of_hub")), F.col("hub.first") == F.col("hub_id"), "left")
    rest = saved(rest.select(
        "bucket", F.col("hub.first").alias("hub"), "first", "n_shingles", F.coalesce("own", "first").alias("component"),
        F.coalesce(F.col("own") == F.col("of_hub"), F.lit(False)).alias("linked")), "open-buckets")
    split = saved(_split_buckets(rest, sets, percent), "split-buckets")
    found = saved(_block_links(_block_pairs(split), sets, percent), "further-links")
    if not found.isEmpty():  # with the links found before, in their shortest form
        components = connected_components(found.union(components.filter("node != component")))

    out = signed.join(classes.select(*same_set, "first"), same_set, "left")
    out = out.join(components, out["first"] == components["node"], "left")
    own = F.col("id")
    component = F.when(own.isNotNull(), F.coalesce("component", "first", own))
    return out.select(own.alias(id_col), "n_shingles", component.alias("component_id"), own.eqNullSafe(component).alias("kept"))
