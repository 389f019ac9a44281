"""A dimension that keeps every version of its rows across refreshes.

Each refresh sees the whole table as it is then. Versions that it still finds stay open; those it
finds changed or gone are closed. A history is a folder with a part per refresh: ``open`` holds the
versions valid after it, ``closed`` those that it ended, and ``applied`` says that both are whole.
So a refresh costs as much as the table, not as the history, and one that was stopped, or is
applied again, replaces its own part and changes nothing else.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.cleanse import qcol
from canopy.plans.layers import staged_from_source
from canopy.plans.star import dim_users
from canopy.session import now_literal
from canopy.sources.tables import list_folder


def _part(at: str | _dt.datetime) -> str:
    """The name of a refresh's part; names sort by time."""
    at = at if isinstance(at, _dt.datetime) else _dt.datetime.fromisoformat(str(at))
    return f"refresh={at:%Y%m%dT%H%M%S%f}"


def _applied(spark: SparkSession, folder: str) -> list[str]:
    return [name for name, _ in list_folder(spark, f"{folder}/applied")]


def apply_refresh(spark: SparkSession, folder: str, rows: DataFrame, key: str, at: str | _dt.datetime) -> None:
    """Bring the history in ``folder`` up to the refresh of the time ``at``, which sees ``rows``.

    ``rows`` has one row per ``key`` and, beside it, only the columns whose changes count. They are
    compared exactly, null equal to null. Refreshes come in the order of their times; a time before
    the latest one raises ``ValueError``. Applying the latest again changes nothing.
    """
    part, known = _part(at), _applied(spark, folder)
    if known and known[-1] > part:
        raise ValueError(f"a later refresh than {at} was applied before")
    earlier = [p for p in known if p < part]
    time = now_literal(at)
    if earlier:
        versions = spark.read.parquet(f"{folder}/open/{earlier[-1]}")
    else:
        versions = rows.withColumn("valid_from", time).limit(0)
    old = versions.select([qcol(c).alias(f"__old_{c}") for c in versions.columns])
    same = reduce(lambda a, b: a & b, [qcol(c).eqNullSafe(qcol(f"__old_{c}")) for c in rows.columns])
    ended = old.join(rows, same, "left_anti").select(*[qcol(f"__old_{c}").alias(c) for c in versions.columns],
                                                      time.alias("valid_to"))
    current = rows.join(old, same, "left").select(*[qcol(c) for c in rows.columns],
                                                  F.coalesce("__old_valid_from", time).alias("valid_from"))
    ended.write.mode("overwrite").parquet(f"{folder}/closed/{part}")
    current.write.mode("overwrite").parquet(f"{folder}/open/{part}")
    spark.range(1).write.mode("overwrite").parquet(f"{folder}/applied/{part}")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version with ``valid_from`` and ``valid_to``; null in the latter for those still valid."""
    known = _applied(spark, folder)
    if not known:
        raise ValueError(f"no refresh was applied to {folder}")
    closed = spark.read.parquet(*[f"{folder}/closed/{p}" for p in known])
    return closed.unionByName(spark.read.parquet(f"{folder}/open/{known[-1]}")
                              .withColumn("valid_to", F.lit(None).cast("timestamp_ntz")))


def user_versions(users: DataFrame, now=None) -> DataFrame:
    """What the users' history keeps of a refresh's users: id, name and status, staged as in the user dimension."""
    return dim_users(staged_from_source(users, now)).select("user_id", "user_name", "is_active")
