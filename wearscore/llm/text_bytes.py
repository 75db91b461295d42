"""Words, word hashes and shingle sets, computed over the UTF-8 bytes of a whole Arrow batch at once.

A word is a run of bytes that are neither 0x20 nor 0x09 to 0x0D. Hashes ignore
the case of A-Z. Nothing here depends on Python's own string hashing, so every
worker gives a text the same hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

#: Bytes hashed in one go: bounds the working arrays whatever the batch size.
BLOCK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
POWERS = _powers(MULTIPLIER, BLOCK_BYTES)
INVERSES = _powers(pow(MULTIPLIER, -1, 1 << 64), BLOCK_BYTES)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each text starts and ends in them (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word crosses from one text into the next."""
    n = len(data)
    inside = ~IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:n] if n else inside
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:] if n else inside
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
        size = int(ends[j - 1] - first)
        powers, inverses = POWERS, INVERSES
        if size > BLOCK_BYTES:  # one single span that is longer than a block
            powers, inverses = _powers(MULTIPLIER, size), INVERSES
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[first: first + size]] * powers[:size], out=total[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((total[e] - total[s]) * inverses[s] + (e - s).astype(np.uint64))
        i = j
    return out


def shingles(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's set of shingles, as sorted distinct 64-bit hashes.

    A shingle is ``width`` words in a row. A text with fewer words has its whole
    word sequence as its one shingle; a text without words has none.
    """
    data, bounds = text_buffer(column)
    data = LOWER[data]
    starts, ends = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    first = np.searchsorted(starts, bounds)
    runs = words[: max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        runs = mix(runs) + words[k: k + len(runs)]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(runs[a: b - width + 1]))
        elif b > a:
            run = words[a: a + 1]
            for k in range(a + 1, b):
                run = mix(run) + words[k: k + 1]
            sets.append(mix(run + np.uint64(b - a)))
        else:
            sets.append(words[:0])
    return sets


def small_batches(batches: Iterator[pa.RecordBatch], text: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, or one single text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = 0
        while at < len(sizes):
            end = max(at + 1, int(np.searchsorted(total, total[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
