"""Spelling variants of words, found through pivotal bigrams.

Two words are near if one inserted, deleted or replaced character turns one into the other. Such an
edit touches at most one of two bigrams that share no character. So each word gets two pivots: of
its rarest bigrams, the pair without a common character that is rarest together. The edit lies
either behind the first pivot, and all up to that pivot's end stands in the other word as well, or
before the second, and all from there on does.

The other word needs to be looked up by its rarest bigrams alone: of two near words, the pivots of
the one whose rare bigrams are rarer are among those of the other. Words that meet this way are
compared; no other pair is ever made.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.exact_dedup import lower_ascii
from canopy.session import fresh_dir

#: A word: letters of Latin scripts in a row, A-Z in lower case.
LETTERS = "a-zÀ-ÿ"

#: Characters of a gram, and the pivots that a word needs so that one edit leaves one of them whole.
GRAM, PIVOTS = 2, 2


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every distinct ``word`` of the whole texts and its number of occurrences ``n``; null has none."""
    return docs.select(F.explode(F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(f"[{LETTERS}]+"), 0)).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def cheapest_disjoint(grams: list[tuple[int, int]], count: int = PIVOTS) -> tuple[int, ...] | None:
    """Positions of ``count`` grams without a common character and with the least total frequency.

    ``grams`` are (position, frequency) by position. None if there aren't so many disjoint ones.
    """
    best: list[tuple[int, tuple[int, ...]] | None] = [(0, ())] * (len(grams) + 1)
    for _ in range(count):
        row: list[tuple[int, tuple[int, ...]] | None] = [None]
        free = 0  # grams that end before the current one starts
        for position, frequency in grams:
            while grams[free][0] + GRAM <= position:
                free += 1
            before = best[free]
            taken = before and (before[0] + frequency, (*before[1], position))
            row.append(min(filter(None, (row[-1], taken)), default=None))
        best = row
    return best[-1][1] if best[-1] else None


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of near words, ``a`` before ``b``, among distinct words of :data:`LETTERS`.

    Words need at least four characters for two pivots; shorter ones give no pair.
    """
    words = words.select("word").where(F.char_length("word") >= GRAM * PIVOTS)
    grams = words.select(F.explode(F.expr(f"transform(sequence(1, char_length(word) - {GRAM - 1}), i -> substring(word, i, {GRAM}))"))
                         .alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    # There are at most (number of letters) ** 2 bigrams, under 10,000.
    order = {gram: (k, n) for k, (gram, n) in enumerate(sorted(map(tuple, grams.collect()), key=lambda g: (g[1], g[0])))}

    @F.pandas_udf("struct<rank int, first int, second int, places array<int>>")
    def rare_grams(column: pd.Series) -> pd.DataFrame:
        rows = []
        for word in column:
            ranked = sorted((*order[word[i:i + GRAM]], i) for i in range(len(word) - GRAM + 1))
            rank = ranked[GRAM * (PIVOTS - 1)][0]
            prefix = sorted((i, n) for k, n, i in ranked if k <= rank)
            rows.append((rank, *cheapest_disjoint(prefix), [i for i, _ in prefix]))
        return pd.DataFrame(rows, columns=["rank", "first", "second", "places"])

    folder = fresh_dir(words.sparkSession, "near-words")
    words.withColumn("g", rare_grams("word")).select("word", "g.*").write.parquet(f"{folder}/grams")
    ranked = words.sparkSession.read.parquet(f"{folder}/grams")
    head, tail = f"substring(word, 1, {{0}} + {GRAM})", "substring(word, {0} + 1)"

    def parts(*of: str) -> F.Column:
        return F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.expr(e).alias("part")) for side, e in enumerate(of)]))

    pivots = ranked.select(F.col("word").alias("a"), F.col("rank").alias("rank_a"), parts(head.format("first"), tail.format("second")).alias("p")) \
        .select("a", "rank_a", "p.*")
    others = ranked.withColumn("at", F.explode("places")) \
        .select(F.col("word").alias("b"), F.col("rank").alias("rank_b"), parts(head.format("at"), tail.format("at")).alias("p")) \
        .select("b", "rank_b", "p.*")
    near = F.expr("rank_a <= rank_b AND a != b AND abs(char_length(a) - char_length(b)) <= 1 AND levenshtein(a, b, 1) = 1")
    return pivots.join(others, ["side", "part"]).where(near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_spellings(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                    dominance: int = 5) -> DataFrame:
    """The likely form and root of every word with ``min_length`` characters and ``min_count`` occurrences.

    A word's form is its most frequent near word (of equally frequent ones, the first in code-point
    order) if that occurs ``dominance`` times as often; its root is where following forms ends.
    Whole texts count; null and empty ones have no word, and repeated rows count again.

    Returns ``word``, ``form`` (null if none), ``root`` (the word itself if it has no form), ``n``,
    ``n_near`` (its near words) and ``form_n``.
    """
    if min_length < GRAM * PIVOTS or dominance < 2:
        raise ValueError(f"words need {GRAM * PIVOTS} characters, and forms twice as many occurrences")
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "spellings")
    count_words(docs, text_col).where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)) \
        .write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    pairs = near_words(words)
    links = pairs.union(pairs.select("b", "a")).join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = links.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"),
                                                       F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best"))
    found = F.expr(f"-best.less >= {dominance} * n")
    words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(found, F.col("best.b")).alias("form"), F.when(found, -F.col("best.less")).alias("form_n")) \
        .write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Each step along the forms multiplies the occurrences, so few steps are possible; every turn doubles them.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most, steps = forms.agg(F.max("n")).first()[0] or 0, 1
    while min_count * dominance ** (steps + 1) <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        steps *= 2
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
