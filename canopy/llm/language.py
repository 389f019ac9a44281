"""Language identification by unigram pieces, summed over all segmentations of a word.

A fixed public vocabulary gives the pieces. Each language has a probability for each piece,
fitted by expectation maximisation; a word's probability is the sum over all ways to cut it
into pieces, and a text's that of its words. The work is done per distinct word: a worker
keeps the words it has scored in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.hashed_text import distinct, span_hasher, span_hashes, text_slices, word_spans

#: Documents of each language that the model is fitted on, about.
TRAINING_DOCUMENTS = 300

#: Bytes after which a longer run of letters is cut, before the next character, into several words.
LONGEST_WORD = 32

#: The label of texts that have no letter.
UNDETERMINED = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SLOT_BITS = 20


def vocabulary_hashes(model_path: str) -> tuple[np.ndarray, int]:
    """Sorted hashes of a sentencepiece vocabulary's pieces and of every single byte, and the longest piece's bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = {model.id_to_piece(i).replace("▁", "").lower().encode() for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    pieces = sorted(p for p in pieces if len(p) > 1 and all(_LETTERS[b] for b in p))
    pieces += [bytes([b]) for b in np.flatnonzero(_LETTERS)]
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    return np.unique(span_hashes(data, ends - [len(p) for p in pieces], ends)), max(map(len, pieces))


class _Lattice:
    """The pieces that may stand at each place of some words.

    ``pieces`` has for a place and a length the words with such a piece, and which one it is. The
    longest words come first, so that a place deep in the words only concerns the first ``reach`` of
    them. ``order`` tells which word a row is.
    """

    def __init__(self, vocabulary: np.ndarray, longest_piece: int, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.order = np.argsort(starts - ends, kind="stable")
        starts, ends = starts[self.order], ends[self.order]
        self.lengths = ends - starts
        self.longest = int(self.lengths.max(initial=0))
        reach = np.searchsorted(-self.lengths, -np.arange(self.longest + 1), side="right")
        self.pieces: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        hashes = span_hasher(data)
        for at in range(self.longest):
            for size in range(1, min(longest_piece, self.longest - at) + 1):
                inside = slice(reach[at + size])
                keys = hashes(starts[inside] + at, starts[inside] + at + size)
                place = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
                words = np.flatnonzero(vocabulary[place] == keys)
                if len(words):
                    self.pieces[at, size] = words.astype(np.int32), place[words].astype(np.int32)

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Sum over all segmentations of each prefix."""
        total = np.zeros((self.longest + 1, len(self.lengths), *chance.shape[1:]), chance.dtype)
        total[0] = 1
        for (at, size), (words, piece) in self.pieces.items():
            total[at + size, words] += total[at, words] * chance[piece]
        return total

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected to occur in the words."""
        ahead = self.forward(chance)
        behind = np.zeros_like(ahead)
        behind[self.lengths, np.arange(len(self.lengths))] = counts[self.order] / ahead[self.lengths, np.arange(len(self.lengths))]
        found = np.zeros(len(chance))
        for (at, size), (words, piece) in reversed(self.pieces.items()):
            part = chance[piece] * behind[at + size, words]
            behind[at, words] += part
            found += np.bincount(piece, part * ahead[at, words], len(chance))
        return found


@dataclass
class LanguageModel:
    """Piece probabilities: one row per piece of the vocabulary, one column per language."""

    languages: list[str]
    vocabulary: np.ndarray
    longest_piece: int
    chances: np.ndarray

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language."""
        lattice = _Lattice(self.vocabulary, self.longest_piece, data, starts, ends)
        total = np.empty((len(starts), len(self.languages)))
        total[lattice.order] = lattice.forward(self.chances)[lattice.lengths, np.arange(len(starts))]
        return np.log(np.maximum(total, 1e-300))


def _letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, run_ends, bounds = word_spans(data, offsets, _LETTERS)
    ends, parts = run_ends, (run_ends - starts + LONGEST_WORD - 1) // LONGEST_WORD
    if len(parts) and parts.max() > 1:
        first = np.cumsum(parts) - parts
        starts = np.repeat(starts, parts) + (np.arange(parts.sum()) - np.repeat(first, parts)) * LONGEST_WORD
        cut = np.ones(len(starts), bool)
        cut[first] = False
        for _ in range(3):  # a character has at most three bytes after its first
            starts -= cut & (data[starts] & 0xC0 == 0x80)
        last, ends = first + parts - 1, np.append(starts[1:], 0)
        ends[last] = run_ends
        bounds = np.searchsorted(starts, offsets)
    return starts, ends, bounds


def fit_languages(labelled: DataFrame, model_path: str, text_col: str = "text", lang_col: str = "lang",
                  documents: int = TRAINING_DOCUMENTS, rounds: int = 3) -> LanguageModel:
    """Fit piece probabilities on about ``documents`` whole texts of each language.

    Rows without a label are left out. The sample is chosen by a hash of the text, so reruns agree.
    Without any labelled row the model knows no language.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"),
                                                              F.col(text_col).cast("string").alias("text"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0, np.uint64), 0, np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, documents / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    sample = chosen.toArrow()
    vocabulary, longest_piece = vocabulary_hashes(model_path)
    languages = sorted(sizes)
    chances = np.zeros((len(vocabulary), len(languages)))
    labels = np.array(sample["lang"].to_pylist(), object)
    for k, lang in enumerate(languages):
        texts = pa.array([" ".join(t for t in sample["text"].filter(pa.array(labels == lang)).to_pylist() if t)])
        _, _, data, offsets = next(text_slices(texts))
        starts, ends, _ = _letter_runs(data, offsets)
        first, back = distinct(span_hashes(data, starts, ends))
        chance = np.full(len(vocabulary), 1 / len(vocabulary))
        if len(first):
            lattice, counts = _Lattice(vocabulary, longest_piece, data, starts[first], ends[first]), np.bincount(back)
            for _ in range(rounds):
                found = lattice.expected(chance, counts) + 0.01
                chance = found / found.sum()
        chances[:, k] = chance
    return LanguageModel(languages, vocabulary, longest_piece, chances)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most probable language of every whole text, from the text alone.

    Returns ``doc_id``, ``lang_pred`` (``und`` when the text is null or has no letter) and
    ``score``, the language's share of the total probability (0 for ``und``). A model that knows no
    language gives ``und`` for every text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return _identify(rows, model, 1, [0]).toDF("doc_id", "lang_pred", "score")


def drop_undetermined(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents whose language can be told, with all their columns.

    With a model that knows no language, those with a letter.
    """
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = _identify(docs, model, docs.columns.index(text_col), list(range(len(docs.columns))))
    lang = f"c{len(docs.columns)}"
    return found.where(F.col(lang) != UNDETERMINED).drop(lang, f"c{len(docs.columns) + 1}").toDF(*docs.columns)


def _identify(docs: DataFrame, model: LanguageModel, text_at: int, carry: list[int]) -> DataFrame:
    """The columns at ``carry``, the language and its score, named ``c0`` and so on."""
    if not model.languages:
        return docs.select(*[F.col(f"`{docs.columns[k]}`") for k in carry], F.lit(UNDETERMINED), F.lit(0.0)) \
            .toDF(*[f"c{k}" for k in range(len(carry) + 2)])
    languages = np.array([*model.languages, UNDETERMINED], object)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << _SLOT_BITS, np.uint64)
        values = np.zeros((1 << _SLOT_BITS, len(model.languages)), np.float32)
        for batch in batches:
            texts, best, sure = batch.column(text_at), [], []
            for row, end, data, offsets in text_slices(texts, 1 << 18):
                starts, ends, bounds = _letter_runs(data, offsets)
                keys = span_hashes(data, starts, ends) | np.uint64(1)
                slot = (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
                own = values[slot]
                missing = np.flatnonzero(known[slot] != keys)
                if len(missing):
                    first, back = distinct(keys[missing])
                    new = missing[first]
                    fresh = model.word_scores(data, starts[new], ends[new]).astype(np.float32)
                    own[missing] = fresh[back]
                    known[slot[new]], values[slot[new]] = keys[new], fresh
                sums = np.concatenate([np.zeros((1, own.shape[1])), np.cumsum(own, 0, np.float64)])
                totals = sums[bounds[1:]] - sums[bounds[:-1]]
                totals -= totals.max(1, keepdims=True)
                shares = np.exp(totals)
                pick = totals.argmax(1)
                chance = 1 / shares.sum(1)
                for k in np.flatnonzero(~_any_ascii_letter(data, offsets)):
                    text = texts[row + int(k)].as_py()
                    if not text or not any(c.isalpha() for c in text):
                        pick[k], chance[k] = len(model.languages), 0
                best.append(pick)
                sure.append(chance)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, carry), pa.array(languages[np.concatenate(best)] if best else [], pa.string()),
                 pa.array(np.concatenate(sure) if sure else [], pa.float64())], names)

    names = [f"c{k}" for k in range(len(carry) + 2)]
    schema = T.StructType([T.StructField(n, docs.schema[k].dataType) for n, k in zip(names, carry)]
                          + [T.StructField(names[-2], T.StringType()), T.StructField(names[-1], T.DoubleType())])
    return docs.toDF(*[f"i{k}" for k in range(len(docs.columns))]).mapInArrow(score, schema)


def _any_ascii_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum(_LETTERS[data] & (data < 128))])
    return letters[offsets[1:]] > letters[offsets[:-1]]
