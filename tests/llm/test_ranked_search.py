"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from canopy.llm.ranked_search import rank_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def expected(docs, items, most):
    counts = [(d, terms(t)) for d, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, k, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("at_once,bits", [(1000, 4096), (3, 16)])
def test_equals_scoring_every_document(spark, at_once, bits):
    """Also with so few bits that nearly every document may hold every term."""
    # Made-up words, some far more frequent than others, and copies of one text.
    chance = random.Random(5)
    words = ["".join(chance.choices("abcde", k=3)) + chance.choice(["", "É", "9"]) for _ in range(150)]
    text = lambda n: ", ".join(chance.choices(words, weights=[1 / (i + 1) for i in range(150)], k=n))
    docs = [(i, text(chance.choice([1, 5, 40, 300]))) for i in range(250)] + [(1000 + i, "Same words, same WORDS") for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "rare " * 5000)]
    items = [(i, text(12)) for i in range(6)] + [(6, "same words"), (7, "rare rare"), (8, "unknown"), (9, None), (10, "")]
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(5)
    got = rank_documents(df, spark.createDataFrame(items, "item_id long, text string"), most=7,
                         items_at_once=at_once, column_bits=bits)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items).count() == 1
