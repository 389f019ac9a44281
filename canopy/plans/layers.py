"""The raw and staged layers.

RAW(t) = COERCE(CLEANSE(t)): one cleansing pass, then type repair. STAGED(t) =
CLEANSE(E(RAW(t))), where E turns empty strings into nulls: a second cleansing pass, so
text is stripped and decoded twice. ``last_watered_at`` is never null-filled in either:
a missing watering time stays unknown instead of becoming "now".
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from canopy.operators.cleanse import (
    clean_text_columns,
    cleanse_table,
    coerce_types,
    drop_duplicate_rows,
    empty_strings_to_null,
    fill_nulls_by_type,
)
from canopy.runs import run_parallel
from canopy.sources.csv import row_counts
from canopy.sources.tables import LayerFolder

#: Columns that keep their nulls through cleansing.
NEVER_FILLED = ("last_watered_at",)

#: Prefix of staged table names.
STAGED_PREFIX = "dim_"


def raw_table(df: DataFrame, now=None) -> DataFrame:
    """RAW(t): cleanse once (last watering time exempt from filling), then coerce types."""
    return coerce_types(cleanse_table(df, now, exempt=NEVER_FILLED), now)


def staged_table(raw: DataFrame, now=None) -> DataFrame:
    """STAGED(t) from RAW(t): empty strings to null, then one more cleansing pass."""
    return cleanse_table(empty_strings_to_null(raw), now, exempt=NEVER_FILLED)


def raw_rows(df: DataFrame, now=None) -> DataFrame:
    """The row-wise part of RAW(t): cleansing and type repair, no deduplication."""
    return coerce_types(clean_text_columns(fill_nulls_by_type(df, now, exempt=NEVER_FILLED)), now)


def staged_rows(df: DataFrame, now=None) -> DataFrame:
    """The row-wise part of STAGED(source): both cleansing passes and the type repair, no deduplication."""
    return clean_text_columns(fill_nulls_by_type(empty_strings_to_null(raw_rows(df, now)), now, exempt=NEVER_FILLED))


def staged_from_source(df: DataFrame, now=None) -> DataFrame:
    """STAGED(t) straight from a source table, with one deduplication instead of two.

    Every step between the two deduplications of RAW and STAGED maps rows one by one,
    and dropping repeats, mapping, then dropping repeats again keeps the same rows as
    mapping and dropping repeats once. So one shuffle gives the staged table when the raw
    layer itself is not wanted.
    """
    return drop_duplicate_rows(staged_rows(df, now))


def staged_name(name: str) -> str:
    return STAGED_PREFIX + name


def database_snapshot(spark: SparkSession, source, raw_folder: str, now=None,
                      parallelism: int = 8, cleanse: bool = True) -> DataFrame:
    """Write RAW(t) for every table the source lists; report ``table_name, rows`` per table.

    ``source`` is any table set with ``names()`` and ``read(name)`` (a Parquet folder, a
    JDBC database). Each raw table replaces an earlier one of the same name. With
    ``cleanse=False`` the tables are written as the source delivers them.
    """
    names = source.names()
    layer = LayerFolder(spark, raw_folder)

    def build(n: str) -> DataFrame:
        return raw_table(source.read(n), now) if cleanse else source.read(n)

    run_parallel([(lambda n=n: layer.write(n, build(n))) for n in names], parallelism)
    return row_counts({n: layer.read(n) for n in names})


def stage_tables(spark: SparkSession, raw_folder: str, staged_folder: str, now=None,
                 names: Iterable[str] | None = None, parallelism: int = 8) -> DataFrame:
    """Write STAGED(t) as ``dim_<t>`` for every raw table; report staged names and rows."""
    raw = LayerFolder(spark, raw_folder)
    staged = LayerFolder(spark, staged_folder)
    found = list(names) if names is not None else raw.names()
    run_parallel([(lambda n=n: staged.write(staged_name(n), staged_table(raw.read(n), now))) for n in found],
                 parallelism)
    return row_counts({staged_name(n): staged.read(staged_name(n)) for n in found})
