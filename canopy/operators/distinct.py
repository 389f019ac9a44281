"""Table-wide distinct counts attached to rows, exact or estimated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.cleanse import qcol

#: Relative standard deviation asked of the HyperLogLog++ sketch. Estimates then stay well
#: inside a 5% error.
APPROX_RSD = 0.01


def attach_distinct_counts(df: DataFrame, counted: Mapping[str, str]) -> DataFrame:
    """Append, for each ``new_name: column``, the table-wide count of distinct non-null values.

    Each count is a scalar subquery: a separate distributed aggregation whose one value
    is then read as a constant by every task. No window over the whole table (one task)
    and no join against a one-row table is needed.
    """
    return df.withColumns({
        new: df.select(F.count_distinct(qcol(col))).scalar() for new, col in counted.items()
    })


def distinct_count_row(sources: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row of exact distinct counts: ``{name: (frame, column)}``."""
    items = list(sources.items())
    first_name, (first_df, first_col) = items[0]
    row = first_df.agg(F.count_distinct(qcol(first_col)).alias(first_name))
    return row.withColumns({
        name: frame.select(F.count_distinct(qcol(col))).scalar() for name, (frame, col) in items[1:]
    })


def approx_distinct_counts(sources: Mapping[str, tuple[DataFrame, str]], rsd: float = APPROX_RSD) -> DataFrame:
    """One row of HyperLogLog++ estimates of distinct non-null counts, as doubles.

    Each sketch is merged from per-partition sketches, so the cost is one scan and a
    constant-size exchange whatever the number of distinct values.
    """
    items = list(sources.items())

    def estimate(col: str):
        return F.approx_count_distinct(qcol(col), rsd).cast("double")

    first_name, (first_df, first_col) = items[0]
    row = first_df.agg(estimate(first_col).alias(first_name))
    return row.withColumns({
        name: frame.select(estimate(col)).scalar() for name, (frame, col) in items[1:]
    })
