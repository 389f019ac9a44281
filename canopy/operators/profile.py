"""Table profiling: row count and, per column, type and present-value count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from canopy.operators.cleanse import qcol


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type, rows, non_null, has_missing.

    ``non_null`` counts values that are neither null nor NaN; empty strings count as
    present. All counts come from one aggregation, combined map-side, then the single
    result row is turned into one row per column.
    """
    fields = df.schema.fields
    counts = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = qcol(f.name)
        present = c.isNotNull() & ~F.isnan(c) if isinstance(f.dataType, (FloatType, DoubleType)) else c.isNotNull()
        counts.append(F.count(F.when(present, F.lit(1))).alias(f"__c{i}"))
    summary = df.agg(*counts)
    per_column = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").alias("rows"),
            F.col(f"__c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return (
        summary.select(F.inline(per_column))
        .withColumn("has_missing", F.col("non_null") < F.col("rows"))
    )
