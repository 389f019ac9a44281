"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from canopy.llm.spelling import cheapest_disjoint, group_spellings

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, min_length=6, min_count=5, dominance=5):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(LOWER)))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= dominance * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_comparing_all_pairs(spark, seed):
    # Made-up words of few letters, so that bigrams repeat and many words are near each other.
    chance = random.Random(seed)
    words = ["".join(chance.choices("abé", k=chance.randint(5, 9))) for _ in range(120)] + ["aaaaaa", "aaaaaaa", "ababab"]
    texts = [" ".join([w] * int(5 ** chance.uniform(0.8, 4))) for w in words] + [None, "", "x" * 5000, "Aaaaaa, AAAAAA-aaaaaa"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    assert {tuple(r) for r in group_spellings(docs).collect()} == expected(texts)


def test_forms_lead_on_to_a_root(spark):
    texts = ["gardan " * 5 + "gardin " * 30 + "garden " * 200 + "gardens " * 1500]
    got = {r.word: (r.form, r.root) for r in group_spellings(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == {"gardan": ("garden", "gardens"), "gardin": ("garden", "gardens"), "garden": ("gardens", "gardens"),
                   "gardens": (None, "gardens")}


def test_no_documents(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
    assert group_spellings(spark.createDataFrame([(None,), ("short words only",)], "text string")).count() == 0


def test_pivots_share_no_character_and_are_rarest_together():
    assert cheapest_disjoint([(0, 5), (1, 1), (2, 5)]) == (0, 2)
    assert cheapest_disjoint([(0, 9), (3, 1), (4, 2), (5, 3)]) == (3, 5)
    assert cheapest_disjoint([(0, 1), (1, 1)]) is None
