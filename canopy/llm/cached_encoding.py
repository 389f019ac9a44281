"""Token ids of whole Arrow columns, each distinct word encoded once per worker.

The tokenizers library encodes about one megabyte a second of varied text, nearly all of it
spent on words it has seen before. Texts are therefore cut where a blank follows a word or
punctuation follows a letter, which no pre-token of the byte-level vocabularies crosses, and
the ids of a piece are kept in a table of fixed size and reused.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from canopy.llm.hashed_text import SPACE, distinct, span_hashes, text_slices

#: Places for known pieces (16 bytes each) and ids kept before the table starts anew.
_SLOT_BITS = 21
_MOST_IDS = 1 << 22

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b'.,;:!?()[]{}"*&$%#|<>=+/')] = True


def _wide_space_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends just before each position is white space outside ASCII."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    a, b, c = padded[at], padded[at + 1], padded[at + 2]
    two = (b == 0xC2) & ((c == 0x85) | (c == 0xA0))
    general = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    rest = ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) | ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) \
        | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
    return two | general | rest


class CachedEncoder:
    """Encodes columns of texts with a tokenizer file, to the same ids as whole texts get.

    Texts near one that holds the string of an added token, such as ``<|endoftext|>``, are encoded
    whole, because no piece may end inside it.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._added = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        normalizer = self._tokenizer.normalizer
        self._lower = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self._clear()

    def _clear(self) -> None:
        self._key = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._start = np.zeros(1 << _SLOT_BITS, np.int32)
        self._length = np.zeros(1 << _SLOT_BITS, np.int32)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def _add(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        total = int(lengths.sum())
        while self._used + total > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used:self._used + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
        starts = self._used + np.cumsum(lengths) - lengths
        self._used += total
        return starts, lengths

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids of the rows from there on, each row's offsets into them), slice by slice."""
        for row, end, data, offsets in text_slices(column):
            lower = data.tobytes().lower()
            if any(token in lower for token in self._added):
                found = self._tokenizer.encode_batch_fast([t or "" for t in column.slice(row, end - row).to_pylist()],
                                                          add_special_tokens=False)
                ids = [np.array(e.ids, np.uint32) for e in found]
                yield row, np.concatenate(ids), np.concatenate([[0], np.cumsum([len(i) for i in ids])])
                continue
            space = SPACE[data]
            cut = np.zeros(len(data) + 1, bool)
            cut[1:-1] = space[1:] & ~space[:-1]
            at = np.flatnonzero(cut)
            wide = at[data[at - 1] >= 0x80] if len(at) else at
            cut[wide[_wide_space_before(data, wide)]] = False
            cut[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
            cut[offsets] = True
            edges = np.flatnonzero(cut)
            starts, ends = edges[:-1], edges[1:]
            if self._used > _MOST_IDS:
                self._clear()
            keys = span_hashes(data, starts, ends, self._lower) | np.uint64(1)
            slot = (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            where, length = self._start[slot], self._length[slot]
            missing = np.flatnonzero(self._key[slot] != keys)
            if len(missing):
                first, back = distinct(keys[missing])
                new, body = missing[first], data.tobytes()
                new_start, new_length = self._add(
                    [body[s:e].decode() for s, e in zip(starts[new].tolist(), ends[new].tolist())])
                where[missing], length[missing] = new_start[back], new_length[back]
                self._key[slot[new]] = keys[new]
                self._start[slot[new]], self._length[slot[new]] = new_start, new_length
            total = np.concatenate([[0], np.cumsum(length)])
            ids = self._ids[np.repeat(where - total[:-1], length) + np.arange(total[-1])]
            yield row, ids, total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> CachedEncoder:
    """The encoder that all tasks of a worker process share."""
    return CachedEncoder(path)
