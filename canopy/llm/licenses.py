"""Finding licence notices in texts through a positional index of their rarest words.

Which words are rare is counted over all documents. A notice can only start where its two
rarest words stand at the right distance from each other, so the places of these two words,
each shifted by its position in the notice, are intersected; a mandatory phrase decides.
Everything runs as column expressions inside one scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.exact_dedup import lower_ascii

#: What a word is, once A-Z are lower-cased: digits, a-z and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice: its words, and the phrase in it that must stand there word for word."""

    label: str
    text: str
    phrase: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def required(self) -> list[str]:
        return (self.phrase or self.text).split()

    @property
    def required_at(self) -> int:
        n = len(self.required)
        return next(k for k in range(len(self.words)) if self.words[k:k + n] == self.required)


#: Short phrases that name a licence.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

#: Opening words of common notices.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose",
           "permission to use copy modify"),
    Notice("gpl", "under the terms of the gnu general public license", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("cc-by", "licensed under a creative commons attribution", "creative commons attribution"),
)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def document_frequencies(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> dict[str, int]:
    """In how many documents each word of the vocabulary occurs."""
    own = F.array_intersect(F.array(*map(F.lit, vocabulary)), _words(lower_ascii(F.col(text_col))))
    counts = docs.select(F.explode(own).alias("word")).groupBy("word").count()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts.collect()}


def _starts(notice: Notice, frequency: dict[str, int]) -> Column:
    """Where a notice starts, in words from 0; ``hits`` holds the places of the rare words."""
    required = notice.required
    rare = sorted(range(len(required)), key=lambda k: (frequency[required[k]], k))[:2]

    def shifted(k: int) -> Column:
        own = F.filter("hits", lambda h: h["word"] == required[k])
        return F.transform(own, lambda h: h["at"] - k)

    starts = F.array_intersect(shifted(rare[0]), shifted(rare[-1]))
    phrase = F.array(*map(F.lit, required))
    return F.filter(starts, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(required)) == phrase))


def _labelled(starts: Column, label: str) -> Column:
    return F.transform(starts, lambda s: F.struct(F.lit(label).alias("label"), s.alias("word")))


def _coverage(notice: Notice, starts: Column) -> Column:
    """The largest share of the notice's words that stand in their places around a start."""
    first = notice.required_at

    def share(s: Column) -> Column:
        right = [F.coalesce((F.get("words", s + (k - first)) == w).cast("int"), F.lit(0)) for k, w in enumerate(notice.words)]
        return sum(right[1:], right[0]) / len(right)

    return F.array_max(F.transform(starts, share))


def scan_licenses(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that each whole text names: one row per document.

    Returns ``doc_id``; ``n_words``; ``places`` (label and first word of every phrase, words from
    0); ``n_base``, ``first_word`` and ``last_word`` over them; ``base_labels`` (of the phrases) and
    ``labels`` (of the notices too), sorted and comma-joined; and ``score``, the largest share of a
    found notice's words that stand in their places, 0 when none is found. Null counts as empty.
    """
    every = [*phrases, *notices]
    frequency = document_frequencies(docs, sorted({w for n in every for w in n.required}), text_col)
    rare = sorted({w for n in every for w in sorted(n.required, key=lambda w: frequency[w])[:2]})
    rarest = sorted({min(n.required, key=lambda w: frequency[w]) for n in every})

    words = docs.select(F.col(id_col).alias("doc_id"), _words(lower_ascii(F.col(text_col))).alias("words"))
    some = F.arrays_overlap("words", F.array(*map(F.lit, rarest)))
    places = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    hits = F.when(some, F.filter(places, lambda h: h["word"].isin(rare)))
    found = words.withColumn("hits", hits)
    for k, notice in enumerate(every):
        found = found.withColumn(f"starts_{k}", F.when(F.size("hits") > 0, _starts(notice, frequency)))
    at = lambda k: F.coalesce(f"starts_{k}", F.array().cast("array<int>"))
    base = F.concat(*[_labelled(at(k), n.label) for k, n in enumerate(phrases)])
    own = F.array_compact(F.array(*[F.when(F.size(at(k)) > 0, F.lit(n.label)) for k, n in enumerate(every)]))
    score = F.greatest(*[F.when(F.size(at(k)) > 0, _coverage(n, at(k))).otherwise(0.0) for k, n in enumerate(every)])
    label = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    return found.select("doc_id", F.size("words").cast("long").alias("n_words"), base.alias("places"),
                        label(own).alias("labels"), score.alias("score")) \
        .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                F.array_min("places.word").cast("long").alias("first_word"),
                F.array_max("places.word").cast("long").alias("last_word"),
                label(F.col("places.label")).alias("base_labels"), "labels", "score", "places")
