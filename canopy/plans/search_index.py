"""The index behind the app's search for plants by words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters, combining marks and decimal digits in a row.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def word_index(plants: DataFrame, faqs: DataFrame, instructions: DataFrame) -> DataFrame:
    """Every word of each plant's texts, questions and care steps, from staged tables.

    Words are runs of :data:`WORD` within one value, in lower case. Rows of unknown plants are left out.

    Returns ``word``, ``plant_id``, ``occurrences`` and ``score``: the word's share of the plant's
    words, times the natural logarithm of the number of plants by that of plants with the word.
    """
    def words(df: DataFrame, plant: str, *columns: str) -> DataFrame:
        found = F.flatten(F.array(*[F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD), F.lit(0)) for c in columns]))
        return df.select(F.col(plant).alias("plant_id"), F.explode(found).alias("word"))

    texts = [words(plants, "id", "name", "description", "additional_tips"), words(faqs, "plant_id", "question", "answer"),
             words(instructions, "plant_id", "step_title", "step_description", "additional_tips")]
    counts = reduce(DataFrame.unionByName, texts).groupBy("plant_id", F.lower("word").alias("word")) \
        .agg(F.count(F.lit(1)).alias("occurrences")) \
        .join(plants.select(F.col("id").alias("plant_id")), "plant_id", "left_semi")
    totals = counts.groupBy("plant_id").agg(F.sum("occurrences").alias("all_words"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    every = plants.select(F.count(F.lit(1))).scalar()
    return counts.join(totals, "plant_id").join(spread, "word").select(
        "word", "plant_id", "occurrences", (F.col("occurrences") / F.col("all_words") * F.log(every / F.col("having"))).alias("score"))
