"""Token ids of whole Arrow batches with a byte-level BPE tokenizer."""

from __future__ import annotations

import functools
import os
import string

import numpy as np
import pyarrow as pa

from wearscore.llm.text_bytes import span_hashes, text_buffer

SPACE, LINE_BREAK = 0x20, 0x0A
IS_LETTER = np.isin(np.arange(256), np.frombuffer(string.ascii_letters.encode(), np.uint8))
#: How byte-level vocabularies write a space.
BYTE_LEVEL_SPACE = "\u0120"
#: Punctuation that starts a token of its own after a letter. The apostrophe doesn't
#: ("it's"), and a bar or a greater-than sign may belong to a special token.
IS_MARK = np.isin(np.arange(256), np.frombuffer(b".,;:!?$%&*#()", np.uint8))


class BatchTokenizer:
    """Encodes texts stretch by stretch, each distinct stretch only once.

    Byte-level BPE never merges across the end of a run of letters or of white
    space. So texts are cut before a space between two words, between a letter
    and punctuation, and after a single line break; the ids of a text are those
    of its stretches in a row. Stretches are known by a 64-bit hash; at most
    ``most_known`` are remembered.
    """

    def __init__(self, path: str, most_known: int = 1 << 20) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.most_known = most_known
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _word(self, text: str) -> list[int]:
        return [t.id for t in self.model.tokenize(text.replace(" ", BYTE_LEVEL_SPACE))]

    def _learn(self, keys: list[int], texts: list[str]) -> None:
        # A word of plain letters is one unit for the merges, so it can skip the splitting.
        encoded = [self._word(t) if t.isascii() and t[t[0] == " ":].isalpha() else None for t in texts]
        others = [i for i, ids in enumerate(encoded) if ids is None]
        for i, e in zip(others, self.tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)):
            encoded[i] = e.ids
        first = len(self.ends) - 1
        self.known.update(zip(keys, range(first, first + len(keys))))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(sizes.sum()))
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start and end (null: none)."""
        data, bounds = text_buffer(column)
        n = len(data)
        if not n:
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        cut = np.zeros(n + 1, bool)
        before, here, after = data[:-2], data[1:-1], data[2:]
        # Beyond ASCII, both neighbours might be parts of rarer kinds of space.
        cut[1: n - 1] = (here == SPACE) & (before > SPACE) & (after > SPACE) & ((before < 0x80) | (after < 0x80))
        cut[1: n - 1] |= IS_LETTER[before] & IS_MARK[here]
        cut[2:n] |= (before > SPACE) & (here == LINE_BREAK) & (after > SPACE) & (after < 0x80)
        cut[bounds] = True
        at = np.flatnonzero(cut)
        starts, ends = at[:-1], at[1:]
        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self.known) + len(keys) > self.most_known:
            self._forget()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        raw = data.tobytes()
        self._learn([keys[i] for i in new], [raw[starts[first[i]]: ends[first[i]]].decode() for i in new])
        slot = np.fromiter((self.known[k] for k in keys), np.int64, len(keys))[which]
        sizes = self.ends[slot + 1] - self.ends[slot]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[slot] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(at, bounds)]


@functools.lru_cache(maxsize=2)
def batch_tokenizer(path: str) -> BatchTokenizer:
    """The tokenizer of this worker process, shared by its tasks."""
    return BatchTokenizer(path)
