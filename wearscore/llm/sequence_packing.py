"""Pack tokenized documents into few training sequences of a fixed length.

What decides a packing is only how many pieces there are of each length, and
those counts are as many as a sequence has tokens, however large the corpus. So
the plan is made from the counts, as runs of equal sequences, and every piece
then finds its place from its length and its rank among the pieces of that length.

The plan follows the linear grouping scheme. Large pieces are sorted and cut into
groups of equal cardinality, and each group counts as its largest length. For
these few sizes, configurations that fill a sequence best are chosen and repeated
as often as the groups last. The actual pieces take their places, and the small
ones fill the gaps that are left, each the tightest that holds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearscore.llm.tables import saved
from wearscore.llm.text_bytes import small_batches
from wearscore.llm.token_ids import batch_tokenizer

END_OF_TEXT = 0


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every document's ids, which end with id 0.

    Only documents of more than ``capacity`` ids are cut. Their first piece takes
    what is over, so that all others fill a sequence each.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = batch_tokenizer(tokenizer_path)
        for batch in small_batches(batches, "text"):
            ids, bounds = tokenizer.encode(batch.column("text"))
            rows: list[tuple[int, int, int, int, int]] = []
            for doc, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(END_OF_TEXT)).astype("<u4")
                edges = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
                rows += [(doc, piece, s, e - s, zlib.crc32(own[s:e].tobytes()))
                         for piece, (s, e) in enumerate(zip(edges, edges[1:]))]
            doc, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))],
                ["id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


class PackingPlan:
    """Places for ``counts[n]`` pieces of each length n in sequences of ``capacity``."""

    def __init__(self, counts: np.ndarray, capacity: int, groups: int = 128) -> None:
        self.capacity = capacity
        self.sequences = 0
        #: length, first rank, first sequence, offset: ranks and sequences go on side by side.
        self.places: list[tuple[int, int, int, int]] = []
        self.gaps: dict[int, list[tuple[int, int]]] = {}
        self.gap_sizes = 0
        small = capacity // 8
        self._place_large(counts, small, groups)
        for length in range(small, 0, -1):
            self._fill(length, int(counts[length]))

    def _leave(self, gap: int, sequence: int, count: int) -> None:
        if gap:
            self.gaps.setdefault(gap, []).append((sequence, count))
            self.gap_sizes |= 1 << gap

    def _configurations(self, sizes: list[int], left: list[int]) -> Iterator[tuple[list[int], int]]:
        """Groups that share a sequence, and how often: the largest left and what fills the rest best."""
        for largest in range(len(sizes)):
            while left[largest]:
                room = self.capacity - sizes[largest]
                left[largest] -= 1
                within, sums = (1 << (room + 1)) - 1, [1]
                for size, count in zip(sizes, left):
                    bits = sums[-1]
                    for _ in range(min(count, room // size)):
                        bits |= (bits << size) & within
                    sums.append(bits)
                left[largest] += 1
                total, chosen = sums[-1].bit_length() - 1, [largest]
                for g in range(len(sizes) - 1, -1, -1):
                    while not sums[g] >> total & 1:
                        chosen.append(g)
                        total -= sizes[g]
                times = min(left[g] // chosen.count(g) for g in set(chosen))
                for g in chosen:
                    left[g] -= times
                yield chosen, times

    def _place_large(self, counts: np.ndarray, small: int, groups: int) -> None:
        lengths = np.arange(self.capacity, small, -1)
        last = np.cumsum(counts[lengths])
        total = int(last[-1])
        starts = sorted({total * g // groups for g in range(groups)}) if total else []
        length_at = lambda position: int(lengths[np.searchsorted(last, position, "right")])
        sizes = [length_at(s) for s in starts]
        ends = [*starts[1:], total]
        next_one = list(starts)
        for chosen, times in self._configurations(sizes, [e - s for s, e in zip(starts, ends)]):
            taken = []
            for g in chosen:
                taken.append(next_one[g])
                next_one[g] += times
            done = 0
            while done < times:
                own = [length_at(p + done) for p in taken]
                ranks = [p + done - int(last[self.capacity - n] - counts[n]) for p, n in zip(taken, own)]
                run = min(times - done, *(int(counts[n]) - r for n, r in zip(own, ranks)))
                offset = 0
                for n, rank in zip(own, ranks):
                    self.places.append((n, rank, self.sequences, offset))
                    offset += n
                self._leave(self.capacity - offset, self.sequences, run)
                self.sequences += run
                done += run

    def _fill(self, length: int, count: int) -> None:
        rank = 0
        while rank < count:
            fitting = self.gap_sizes >> length
            if not fitting:
                fresh = -(-(count - rank) // (self.capacity // length))
                self._leave(self.capacity, self.sequences, fresh)
                self.sequences += fresh
                continue
            gap = length + (fitting & -fitting).bit_length() - 1
            sequence, room = self.gaps[gap].pop()
            if not self.gaps[gap]:
                self.gap_sizes ^= 1 << gap
            used = min(room, count - rank)
            self.places.append((length, rank, sequence, self.capacity - gap))
            self._leave(gap - length, sequence, used)
            if used < room:
                self._leave(gap, sequence + used, room - used)
            rank += used

    def lookup(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The places in order of length and rank, as arrays."""
        table = np.array(sorted(self.places), np.int64).reshape(-1, 4)
        return tuple(table.T)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
) -> DataFrame:
    """A place for every document in as few sequences of ``capacity`` tokens as the plan can find.

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``sequence_id`` and ``offset`` (place in the sequence, without gaps
    from 0).

    Ids are the tokenizer's, without added special tokens, then id 0. A null or
    empty text is the id 0 alone. Rows that repeat an id are packed as documents
    of their own. An empty table gives an empty result.
    """
    pieces = saved(token_pieces(docs, tokenizer_path, id_col, text_col, capacity), "token-pieces")
    # Most pieces may have one length, so its parts grow in number and in size with all pieces.
    salts = isqrt(pieces.count()) // 8 + 1
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(salts)))
    by_salt = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_salt.groupBy("length").agg(F.sum("n")).collect():  # at most one row per token of a sequence
        counts[length] = n
    of_length, first_rank, first_sequence, offset = PackingPlan(counts, capacity).lookup()
    edges = (of_length << 44) + first_rank

    in_order = Window.partitionBy("length").orderBy("salt")
    firsts = by_salt.select("length", "salt", (F.sum("n").over(in_order) - F.col("n")).alias("first"))
    within = Window.partitionBy("length", "salt").orderBy("id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within)).join(firsts, ["length", "salt"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("rank") - 1).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(edges, (length << 44) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first_sequence[at] + rank - first_rank[at]), pa.array(offset[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    kind = pieces.schema["id"].dataType.simpleString()
    return ranked.mapInArrow(
        place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_col)
