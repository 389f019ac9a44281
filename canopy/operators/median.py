"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_by(df: DataFrame, key: str, value: str, width: float) -> DataFrame:
    """Per ``key``, the number of its values and their median: ``key``, ``n``, ``median``.

    The median of an even number of values is the mean of the middle two. Null values don't count.

    Values are first counted in ranges of ``width``. Only the one or two ranges that hold the middle
    are then sorted, so a key with a large share of all rows is never sorted as a whole.
    """
    rows = df.select(key, F.col(value).cast("double").alias("__value")).where("__value IS NOT NULL") \
        .withColumn("__range", F.floor(F.col("__value") / width))
    upward = Window.partitionBy(key).orderBy("__range")
    every = Window.partitionBy(key)
    ranges = rows.groupBy(key, "__range").agg(F.count(F.lit(1)).alias("__in")) \
        .withColumn("n", F.sum("__in").over(every)).withColumn("__before", F.sum("__in").over(upward) - F.col("__in"))
    # The places of the middle, counted from 0.
    low, high = F.expr("(n - 1) div 2"), F.expr("n div 2")
    middle = ranges.where((high >= F.col("__before")) & (low < F.col("__before") + F.col("__in"))) \
        .select(F.col(key).alias("__key"), F.col("__range").alias("__middle"), "n", "__before")
    inside = rows.join(middle, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__range") == F.col("__middle")))
    place = F.col("__before") + F.row_number().over(Window.partitionBy(key, "__range").orderBy("__value")) - 1
    return inside.withColumn("__place", place).where((F.col("__place") == low) | (F.col("__place") == high)) \
        .groupBy(key, "n").agg(F.avg("__value").alias("median"))
