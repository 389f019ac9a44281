"""Fingerprints: equal for equal texts, alike for texts that share much, unlike for others."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from canopy.llm.fingerprints import fingerprint, likeness


def prose(seed: int, n: int) -> str:
    """Made-up words without meaning."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("aeioulnrstdk", k=chance.randint(2, 9))) for _ in range(n))


def compare(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    prints = df.select("i", fingerprint("a").alias("a"), fingerprint(F.col("b")).alias("b"))
    return prints.select("*", likeness("a", "b").alias("alike"), likeness("b", "a").alias("back")).orderBy("i").collect()


def test_likeness_follows_the_shared_part(spark):
    pairs = []
    for seed, n in enumerate([20, 60, 300, 2000, 9000]):
        text, other = prose(seed, n), prose(seed + 100, n)
        cut = len(text) * 2 // 3
        pairs += [(text, text), (text, text[:cut] + other[cut:]), (text, "Some words before it. " + text), (text, other)]
    rows = compare(spark, pairs)
    for same, edited, moved, other in zip(*[iter(rows)] * 4):
        assert same.a == same.b and same.alike == 1
        assert 0.45 < edited.alike < 0.85
        assert moved.alike > 0.6
        assert other.alike < 0.2
    assert all(r.alike == r.back for r in rows)


def test_odd_texts(spark):
    rows = compare(spark, [("", None), ("", "word"), ("a", "a"), ("植物" * 400, "植物" * 400), ("x" * 100_000, "x" * 99_000), ("ab", "cd"),
                           ("one line\n" * 3000, "one line\n" * 2000 + prose(1, 1200))])
    assert [r.alike for r in rows][:4] == [1, 0, 1, 1]
    assert rows[5].alike == 0
    assert all(0 <= r.alike <= 1 and len(r.a) < 600 for r in rows)


def test_fingerprints_do_not_depend_on_neighbours(spark):
    texts = [prose(i, 1 + i * 7 % 90) for i in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fingerprint("t").alias("f"))
    alone = {t: df.sparkSession.createDataFrame([(t,)], "t string").select(fingerprint("t")).first()[0] for t in texts[:3]}
    together = {r.t: r.f for r in df.repartition(7).collect()}
    assert {t: together[t] for t in alone} == alone
