"""Nearest vectors by inner product, through shifted space-filling curves.

Vectors are projected to a few dimensions and sorted along a Hilbert curve, where
neighbours on the curve are neighbours in space. Spark range-partitions the curve,
and each query is compared with the window around its key. Shifted copies of the
curve bring together what one curve parts. Merged, the windows give every query a
score that a better vector has to reach.

Blocks of the first curve then complete the search. A block is described by its
centre and radius, which bound the inner product of a query with any vector in
it. Only blocks that may hold something better are compared, so the result is
that of a full search. On clustered vectors most blocks drop out. On vectors
without structure few do, and the queries meet all vectors, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearscore.llm.tables import saved

#: Rounding that two ways of summing the same products may differ by, relative to the norms.
ROUNDING = 1e-12


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of unsigned coordinates below 2**bits (dimensions * bits <= 63)."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    # From the largest cubes to the smallest, turn each cube so that the curve goes through it in one direction.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            upper = (x[d] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            key = key << 1 | (x[d] >> level & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    """Packed rows of doubles as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None):
    """(row, id, score) of the k largest inner products of each query, ties to smaller ids; itself is left out."""
    scores = queries @ vectors.T
    scores[own[:, None] == ids[None]] = -np.inf
    slack = ROUNDING * (1 + np.abs(queries).sum(1) * np.abs(vectors).max(initial=0))
    floor = np.full(len(queries), -np.inf) if least is None else least
    if len(ids) > k:
        floor = np.maximum(floor, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
    for row in range(len(queries)):
        near = np.flatnonzero((scores[row] >= floor[row] - slack[row]) & (scores[row] > -np.inf))
        exact = (vectors[near] * queries[row]).sum(1)  # the same sum for equal vectors, wherever they stand
        for i in np.lexsort((ids[near], -exact))[:k]:
            yield row, int(ids[near[i]]), float(exact[i])


def _pairs(rows: list[tuple[int, int, float]]) -> pa.RecordBatch:
    query, vec, score = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(query, pa.int64()), pa.array(vec, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])


def _top(pairs: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query, ranked."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_vectors(
    vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    curves: int = 3, dims: int = 6, bits: int = 8, block: int = 2048, exact: bool = True,
) -> DataFrame:
    """The ``k`` nearest of all other vectors for each row where the SQL condition ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision. Ties go to the smaller id. With fewer than ``k`` others, all are
    returned. Without ``exact``, only the windows along the curves are searched: the
    work then grows with the vectors alone, but some neighbours are missed.

    Ids are integers. Vectors that are null, empty or zero, or hold null, infinite
    or undefined components take no part, nor do rows with a null id or vectors
    whose length isn't the most frequent one. Rows that repeat an id and its vector
    count once. An empty table gives an empty result.
    """
    values = F.col(vector_col).cast("array<double>")
    fit = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    rows = vectors.filter(fit & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), values.alias("v"), F.expr(is_query).alias("asks")).dropDuplicates(["id"])
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = length["n"] if length else 1
    rows = rows.filter(F.size("v") == width)

    rng = np.random.default_rng(3)
    directions = np.linalg.qr(rng.normal(size=(width, width)))[0][:, : min(dims, width)]
    shifts = rng.random((curves, directions.shape[1]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v").flatten().to_numpy().reshape(len(batch), width)
            unit = v / np.linalg.norm(v, axis=1, keepdims=True) @ directions * np.sqrt(width) / 8 + 0.5
            packed = pa.array([r.tobytes() for r in v], pa.binary())
            for curve in range(curves):
                cells = np.clip((unit + shifts[curve]) / 2, 0, 1 - 1e-9) * (1 << bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), curve), pa.int32()), pa.array(hilbert_keys(cells, bits)), batch.column("id"), batch.column("asks"), packed],
                    ["curve", "key", "id", "asks", "v"])

    keyed = rows.mapInArrow(place, "curve int, key long, id long, asks boolean, v binary")
    ordered = saved(keyed.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id"), "curves")

    def search_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before_ids, before = np.zeros(0, np.int64), np.zeros((0, width))
        for batch in batches:
            for at in range(0, len(batch), block // 2):
                part = batch.slice(at, block // 2)
                ids, v = part.column("id").to_numpy(), _matrix(part.column("v"))
                asks = part.column("asks").to_numpy(zero_copy_only=False).astype(bool)
                near_ids, near = np.concatenate([before_ids, ids]), np.concatenate([before, v])
                own = ids[asks]
                yield _pairs([(int(own[r]), i, s) for r, i, s in _best(v[asks], own, near_ids, near, k)])
                before_ids, before = ids, v

    found = _top(ordered.mapInArrow(search_windows, "query_id long, vec_id long, score double"), k)
    if not exact:
        return found.select("query_id", "rank", "vec_id", "score")
    reached = saved(found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least")), "reached")

    def blocks(asking: bool):
        """Runs of the first curve as one row each; for queries, with the score each has to beat."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), block):
                    part = batch.slice(at, block)
                    v = _matrix(part.column("v"))
                    centre = v.mean(0)
                    columns = [part.column("id").to_numpy().tobytes(), v.tobytes(), centre.tobytes()]
                    least = part.column("least").fill_null(-np.inf).to_numpy().tobytes() if asking else b""
                    radius = float(np.sqrt(((v - centre) ** 2).sum(1).max()))
                    yield pa.RecordBatch.from_pylist([dict(zip(("ids", "v", "centre", "least", "radius"), (*columns, least, radius)))])

        first = ordered.filter("curve = 0")
        if asking:
            first = first.filter("asks").join(reached.withColumnRenamed("query_id", "id"), "id", "left")
        return first.mapInArrow(pack, "ids binary, v binary, centre binary, least binary, radius double")

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                row = {name: batch.column(name)[pair].as_py() for name in batch.schema.names}
                ids, own = (np.frombuffer(row[c], np.int64) for c in ("ids", "q_ids"))
                least = np.frombuffer(row["q_least"], np.float64)
                queries = np.frombuffer(row["q_v"], np.float64).reshape(len(own), width)
                most = queries @ np.frombuffer(row["centre"], np.float64) + np.linalg.norm(queries, axis=1) * row["radius"]
                open_ = most * (1 + np.sign(most) * 1e-9) >= least - ROUNDING
                v = np.frombuffer(row["v"], np.float64).reshape(len(ids), width)
                yield _pairs([(int(own[open_][r]), i, s) for r, i, s in _best(queries[open_], own[open_], ids, v, k, least[open_])])

    asking = blocks(True).select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "v", "least")))
    meetings = saved(blocks(False), "vector-blocks").crossJoin(saved(asking, "query-blocks"))
    better = meetings.select("ids", "v", "centre", "radius", "q_ids", "q_v", "q_least").repartition(F.xxhash64("ids", "q_ids")).mapInArrow(
        search_blocks, "query_id long, vec_id long, score double")
    return _top(better, k).select("query_id", "rank", "vec_id", "score")
