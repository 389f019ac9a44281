"""Fingerprints of texts whose likeness tells how much of two texts is the same.

A text is cut where a rolling hash of its last bytes ends in enough one bits, so a change moves only
the cuts near it. Each chunk gives one character of a signature. The block size, the mean distance
of cuts, is the smallest power of two that makes fewer than 64 blocks of the text. A fingerprint holds
the signatures for that block size and the next one, so texts of up to twice the length can be compared.

Cuts are at least a quarter of a block apart, so a text that repeats one line has no longer signature
than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from canopy.llm.hashed_text import span_hasher, text_slices

#: Bytes that decide on a cut, and the number of blocks that a text has fewer of.
WINDOW, BLOCKS = 7, 64

#: Texts count as alike only if their signatures share so many characters in a row, or half the shorter one.
COMMON_RUN = 7

_CHARACTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _apart(cuts: np.ndarray, offsets: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Of the places ``cuts``, those left if each row keeps its first one and then every next one at its ``distance``."""
    kept, at, ends = [], offsets[:-1], offsets[1:]
    cuts = np.append(cuts, offsets[-1])
    while len(at):
        found = cuts[np.searchsorted(cuts, at)]
        inside = found < ends
        found, ends, distance = found[inside], ends[inside], distance[inside]
        kept.append(found)
        at = np.minimum(found + distance, ends)
    return np.concatenate(kept)


def signatures(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The fingerprint of each row of a slice: ``<power of two>:<signature>:<signature at twice the size>``."""
    rows, lengths = len(offsets) - 1, np.diff(offsets)
    if not len(data):
        return ["0::"] * rows
    row, at, hashes = np.repeat(np.arange(rows), lengths), np.arange(len(data)), span_hasher(data, lower=False)
    rolling = hashes(np.maximum(at - WINDOW + 1, offsets[:-1][row]), at + 1)
    # The lowest zero bit tells how many one bits stand below it.
    ones = np.log2((~rolling & (rolling + np.uint64(1))).astype(np.float64))
    size = np.ceil(np.log2(np.maximum(lengths + 1, BLOCKS) / BLOCKS)).astype(np.int64)
    parts = [size.astype(str)]
    for step in (0, 1):
        cuts = np.flatnonzero(ones >= (size + step)[row])
        kept = _apart(cuts, offsets, np.maximum((1 << (size + step)) // 4, 1))
        ends = np.union1d(kept, offsets[1:][lengths > 0] - 1) + 1
        starts = np.concatenate([[0], ends[:-1]])
        text = _CHARACTERS[(hashes(starts, ends) >> np.uint64(58)).astype(np.int64)].tobytes().decode()
        bounds = np.concatenate([[0], np.cumsum(np.bincount(row[ends - 1], minlength=rows))]).tolist()
        parts.append([text[a:b] for a, b in zip(bounds, bounds[1:])])
    return [":".join(p) for p in zip(*parts)]


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a whole text; equal texts have equal ones. Null counts as empty."""
    @F.arrow_udf("string")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([f for _, _, data, offsets in text_slices(column) for f in signatures(data, offsets)], pa.string())

    return fingerprints(F.col(text) if isinstance(text, str) else text)


def _alike(a: Column, b: Column) -> Column:
    """Likeness of two signatures of one block size."""
    shorter = F.least(F.length(a), F.length(b))
    run = F.least(F.lit(COMMON_RUN), F.ceil(shorter / 2).cast("int"))

    def runs(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(s) - run + 1), lambda i: F.substring(s, i, run))

    common = (shorter > 0) & F.arrays_overlap(runs(a), runs(b))
    return F.when(a == b, 1.0).when(common, 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))).otherwise(0.0)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike the texts of two fingerprints are, from 0 (unrelated) to 1.

    Signatures of the same block size are compared by edit distance: 1 minus the share of characters
    to change. Texts whose block sizes differ by more than one step have a likeness of 0.
    """
    (size_a, one_a, two_a), (size_b, one_b, two_b) = (
        [F.split(F.col(x) if isinstance(x, str) else x, ":")[i] for i in range(3)] for x in (a, b))
    step = size_a.cast("int") - size_b.cast("int")
    return F.when(step == 0, F.greatest(_alike(one_a, one_b), _alike(two_a, two_b))) \
        .when(step == 1, _alike(one_a, two_b)).when(step == -1, _alike(two_a, one_b)).otherwise(0.0)
