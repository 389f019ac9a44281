"""Ranked search through bit-sliced signatures of documents.

Documents are taken in blocks. A block has a matrix of bits with a column per document; each term of
a document sets a few bits of its column, chosen by the term's hash. Laid out by rows, the bits that
a term chooses are slices over all documents of the block, and where all of them are set the document
may hold the term. It may also not, so the slices only overestimate. Terms that occur more often set
further bits, one set for every doubling.

The weights of an item's terms, summed over their slices, bound each document's score from above. A
document whose bound is below the worst of the best scores found so far can't be among the best and
is left out; all others are scored exactly. So the result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.hashed_text import mix, span_hashes, text_slices, word_spans

#: Bytes of terms: digits, letters and every character beyond ASCII.
TERM = np.zeros(256, bool)
TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Text bytes of a block of documents, bits of a document's column, bits that a term sets in it.
BLOCK_BYTES, COLUMN_BITS, TERM_BITS = 2 << 20, 4096, 3

#: Term counts from which further bits are set, and for each the largest count that it stands for.
LEVELS, MOST = (1, 2, 4, 8), (1, 3, 7, math.inf)

#: Items that are searched for at once.
ITEMS_AT_ONCE = 1000

_NO_ID = np.iinfo(np.int64).max


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of a slice, A-Z in lower case, and each row's first term."""
    starts, ends, bounds = word_spans(data, offsets, TERM)
    return span_hashes(data, starts, ends), bounds


def _distinct_terms(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of the distinct terms of every row, by row and hash."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])]) if len(row) else [])
    return row[first], hashes[first], np.diff(np.append(first, len(row)))


def _slices_of(hashes: np.ndarray, level: int, column_bits: int) -> np.ndarray:
    """The ``TERM_BITS`` bits that each term sets for a level, one row of the result per bit."""
    spread = mix(hashes + np.uint64(level + 1))
    return np.stack([(spread >> np.uint64(20 * k)) % np.uint64(column_bits) for k in range(TERM_BITS)]).astype(np.int64)


class Items:
    """The terms of the items searched for."""

    def __init__(self, rows: list[tuple[int | None, str | None]], column_bits: int = COLUMN_BITS):
        self.ids, self.column_bits = [r[0] for r in rows], column_bits
        found = []
        for first, _, data, offsets in text_slices(pa.array([r[1] for r in rows], pa.string())):
            item, hashes, counts = _distinct_terms(*_terms(data, offsets))
            found.append((item + first, hashes, counts))
        items, hashes, counts = (np.concatenate(x) for x in zip(*found))
        self.terms, term = np.unique(hashes, return_inverse=True)
        #: Places in ``terms`` and repeats of the terms of each item.
        self.of = [(term[items == i], counts[items == i]) for i in range(len(rows))]
        self.slices = [_slices_of(self.terms, level, column_bits) for level in range(len(LEVELS))]
        self.weights = np.zeros(len(self.terms), np.int64)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are terms of an item, and their places in ``terms``."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == hashes) if len(self.terms) else np.zeros(0, np.int64)
        return known, at[known]


def count_terms(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each term of an item the documents that hold it."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, totals = np.zeros(len(items.terms), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                hashes, bounds = _terms(data, offsets)
                known, place = items.places(hashes)
                row = np.searchsorted(bounds, known, "right") - 1
                held += np.bincount(np.unique(row * len(held) + place) % max(len(held), 1), minlength=len(held))
                totals += (np.count_nonzero(np.diff(bounds)), len(hashes))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], some])), pa.array(np.concatenate([totals, held[some]]))],
                                         ["place", "n"])

    counts = dict(map(tuple, docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect()))
    held = np.array([counts.get(i, 0) for i in range(len(items.terms))], np.int64)
    return counts.get(-2, 0), counts.get(-1, 0), held


class Best:
    """The best documents for an item so far: highest score first, then smallest id."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs to be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[order], ids[order]


def _search_block(items: Items, best: list[Best], ids: np.ndarray, data: np.ndarray, offsets: np.ndarray,
                  n_docs: int, n_terms: int) -> None:
    """Bring ``best`` up to date with a block of documents."""
    hashes, bounds = _terms(data, offsets)
    length = np.array([75 + 25 * n * n_docs // n_terms for n in np.diff(bounds).tolist()], np.int64)
    row, term, count = _distinct_terms(hashes, bounds)
    if not len(row):
        return

    # How much each level can add to a document's score per unit of weight, and what the slices say.
    limit, before = np.zeros((len(best), len(ids)), np.float32), np.zeros(len(ids))
    for level, least in enumerate(LEVELS):
        often = count >= least
        bits = np.zeros((items.column_bits, len(ids)), bool)
        bits[_slices_of(term[often], level, items.column_bits), row[often]] = True
        packed = np.packbits(bits, axis=1)
        maybe = np.bitwise_and.reduce(packed[items.slices[level]], axis=0)
        maybe = np.unpackbits(maybe, axis=1, count=len(ids)).astype(np.float32)
        most = MOST[level]
        reach = np.full(len(ids), 1e6) if most == math.inf else 1e9 * most / (1000 * most + 12 * length)
        more = (reach - before).astype(np.float32)
        for i, (places, repeats) in enumerate(items.of):
            limit[i] += (items.weights[places] * repeats).astype(np.float32) @ maybe[places] * more
        before = reach
    # The sums are rounded, so the limit gets a margin far above the error.
    open_ = limit * np.float32(1.0001) + 1 >= np.array([[b.least] for b in best], np.float32)
    open_ &= limit > 0

    # Exact scores of all that could be among the best.
    needed = open_.any(axis=0)[row]
    row, term, count = row[needed], term[needed], count[needed]
    known, place = items.places(term)
    row, count = row[known], count[known]
    unit = 1_000_000_000 * count // (1000 * count + 12 * length[row])
    for i, (places, repeats) in enumerate(items.of):
        if not open_[i].any():
            continue
        weight = np.zeros(len(items.terms), np.int64)
        weight[places] = items.weights[places] * repeats
        use = np.flatnonzero(open_[i][row] & (weight[place] > 0))
        scores = np.zeros(len(ids), np.int64)
        np.add.at(scores, row[use], weight[place[use]] * unit[use])
        found = np.flatnonzero(scores >= best[i].least)
        if len(found):
            best[i].add(scores[found], ids[found])


def _search(docs: DataFrame, items: Items, most: int) -> DataFrame:
    n_docs, n_terms, held = count_terms(docs, items)
    items.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in items.ids]
        for batch in batches:
            ids = batch["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch["text"], BLOCK_BYTES):
                _search_block(items, best, ids[first:end], data, offsets, n_docs, max(n_terms, 1))
        for item, b in zip(items.ids, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(b.ids), pa.int64()), pa.array(b.ids, mask=b.ids == _NO_ID),
                                              pa.array(b.scores)], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text",
                   items_at_once: int = ITEMS_AT_ONCE, column_bits: int = COLUMN_BITS) -> DataFrame:
    """The ``most`` best documents for the terms of every item, by scores that weigh rare terms more.

    Terms are the longest runs of digits, letters and characters beyond ASCII, A-Z in lower case, of
    whole texts; a null or empty text has none. With N documents that have a term, L terms in all
    and df documents that hold a term, its weight is floor(1000 ln((2N + 2) / (2df + 1))). A document
    of n terms that holds it tf times gains weight * (10^9 tf div (1000 tf + 12 m)) for each time the
    item has it, where m = 75 + (25 n N) div L. Equal scores go by ascending id, null ids last.
    Documents with a score of 0 aren't listed; repeated rows are listed each.

    Items come to the driver, ``items_at_once`` at a time; each such group reads the documents twice.
    More ``column_bits`` leave out more long documents and take more memory; the result is the same.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = items.select(F.col(item_col).cast("long"), F.col(item_text_col).cast("string")).toLocalIterator()
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    while group := [tuple(r) for r in islice(rows, items_at_once)]:
        found = found.unionByName(_search(docs, Items(group, column_bits), most))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
