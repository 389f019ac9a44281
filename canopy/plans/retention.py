"""How many users stay active in the months after they signed up."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.time import to_timestamp_ntz


def _month(df: DataFrame) -> Column:
    """The first day of the month of ``created_at``; text times are parsed, null if that fails."""
    return F.trunc(to_timestamp_ntz("created_at", df.schema["created_at"].dataType).cast("date"), "month")


def user_retention(users: DataFrame, activities: Iterable[DataFrame]) -> DataFrame:
    """Per sign-up month and month since, the users active then and their share of all who signed up.

    ``activities`` are tables with ``user_id`` and ``created_at``; a row makes its user active in its
    month. Rows without a time, before the sign-up month, or of unknown users don't count, and
    neither do repeated rows. Users without ``created_at`` are left out.

    Events are first brought down to one row per user and month, before anything is exchanged.

    Returns ``cohort_month``, ``months_since``, ``cohort_users``, ``active_users`` and ``active_share``.
    """
    signed_up = users.select(F.col("id").alias("user_id"), _month(users).alias("cohort_month")) \
        .where("user_id IS NOT NULL AND cohort_month IS NOT NULL").distinct()
    active = reduce(DataFrame.unionByName, [a.select("user_id", _month(a).alias("month")) for a in activities]) \
        .where("user_id IS NOT NULL AND month IS NOT NULL").distinct()
    cohorts = signed_up.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    since = F.expr("(year(month) - year(cohort_month)) * 12L + month(month) - month(cohort_month)")
    months = active.join(signed_up, "user_id").where("month >= cohort_month") \
        .groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_users"))
    return months.join(cohorts, "cohort_month").select(
        "cohort_month", "months_since", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("active_share"))
