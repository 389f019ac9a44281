"""Table cleansing: null filling by type, text cleaning, deduplication and type repair.

Each operator is one schema-driven projection (or one aggregation for deduplication), so
a chain of them stays a single stage up to the deduplication shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from canopy.functions.text import decode_html_entities, strip_html_tags
from canopy.functions.time import to_timestamp_ntz
from canopy.session import now_literal

#: Columns parsed as times by the type repair, when present.
TIME_COLUMNS = ("created_at", "updated_at", "last_watered_at")
#: Audit columns that get the run's clock when missing.
AUDIT_COLUMNS = ("created_at", "updated_at")


def qcol(name: str) -> Column:
    """A column reference that tolerates any character in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def _is_float(t: DataType) -> bool:
    return isinstance(t, (FloatType, DoubleType))


def _is_number(t: DataType) -> bool:
    return isinstance(t, (IntegralType, FloatType, DoubleType, DecimalType))


def _present_number(c: Column, t: DataType) -> Column:
    """Null for a missing number: null, or NaN in a float column."""
    return F.when(~F.isnan(c), c) if _is_float(t) else c


def fill_nulls_by_type(df: DataFrame, now=None, exempt: Iterable[str] = ()) -> DataFrame:
    """Replace nulls by a default chosen by column type.

    Integers get 0, floats 0.0 (NaN too), text '-', timestamps the run's ``now``; booleans
    and other types keep their nulls, as do the ``exempt`` columns. Non-null values,
    empty strings included, are untouched and no row is removed.
    """
    skip = set(exempt)
    clock = now_literal(now)
    out = []
    for f in df.schema.fields:
        c, t = qcol(f.name), f.dataType
        if f.name in skip:
            expr = c
        elif _is_number(t):
            expr = F.coalesce(_present_number(c, t), F.lit(0).cast(t))
        elif isinstance(t, StringType):
            expr = F.coalesce(c, F.lit("-"))
        elif isinstance(t, TimestampNTZType):
            expr = F.coalesce(c, clock)
        elif isinstance(t, TimestampType):
            expr = F.coalesce(c, clock.cast("timestamp"))
        else:
            expr = c
        out.append(expr.alias(f.name))
    return df.select(*out)


def fill_fact_sentinel(df: DataFrame, sentinel: int = -1) -> DataFrame:
    """Replace null (and NaN) numbers by ``sentinel``, meaning "no such dimension row"."""
    out = []
    for f in df.schema.fields:
        c, t = qcol(f.name), f.dataType
        expr = F.coalesce(_present_number(c, t), F.lit(sentinel).cast(t)) if _is_number(t) else c
        out.append(expr.alias(f.name))
    return df.select(*out)


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Strip HTML tags, then decode entities, once, in every text column; nulls pass.

    Stripping is its own projection, so the stripped text is computed once and both the
    decoder's input and its pass-through branch read that column.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    if not text:
        return df
    stripped = df.select(*[(strip_html_tags(qcol(c)) if c in text else qcol(c)).alias(c) for c in df.columns])
    return stripped.select(*[(decode_html_entities(qcol(c)) if c in text else qcol(c)).alias(c)
                             for c in df.columns])


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Turn empty strings into nulls; any other text, such as 'NA' or 'null', stays."""
    out = []
    for f in df.schema.fields:
        c = qcol(f.name)
        out.append((F.nullif(c, F.lit("")) if isinstance(f.dataType, StringType) else c).alias(f.name))
    return df.select(*out)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, every column compared, a null equal to a null.

    The aggregation combines map-side, so a row repeated many times is collapsed in its
    own partition before the shuffle and a hot duplicate never lands whole on one task.
    """
    return df.dropDuplicates()


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``duplicate_rows`` (rows beyond the first of each equal group)."""
    groups = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    total = F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint")
    return groups.agg(total.alias("rows"), (total - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"))


def truncate_floats(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Turn every float column into BIGINT, truncating toward zero; NaN and null give null."""
    skip = set(exclude)
    out = []
    for f in df.schema.fields:
        c = qcol(f.name)
        if _is_float(f.dataType) and f.name not in skip:
            c = F.when(~F.isnan(c), c).try_cast("bigint")
        out.append(c.alias(f.name))
    return df.select(*out)


def default_audit_timestamps(df: DataFrame, now=None) -> DataFrame:
    """Set missing ``created_at`` and ``updated_at`` to ``now``; other columns stay."""
    clock = now_literal(now)
    out = []
    for f in df.schema.fields:
        c = qcol(f.name)
        if f.name in AUDIT_COLUMNS and isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            c = F.coalesce(c, clock.cast(f.dataType))
        out.append(c.alias(f.name))
    return df.select(*out)


def parse_time_columns(df: DataFrame, columns: Iterable[str] = TIME_COLUMNS, fmt: str | None = None) -> DataFrame:
    """Make each named column that exists a TIMESTAMP_NTZ; text is parsed, failures give null."""
    wanted = set(columns)
    out = []
    for f in df.schema.fields:
        c = qcol(f.name)
        if f.name in wanted:
            c = to_timestamp_ntz(c, f.dataType, fmt)
        out.append(c.alias(f.name))
    return df.select(*out)


def coerce_types(df: DataFrame, now=None, fmt: str | None = None) -> DataFrame:
    """Schema-driven type repair: floats to whole numbers, time columns parsed, audit times defaulted.

    In order: every float column becomes BIGINT (toward zero, NaN giving null); each of
    ``created_at``, ``updated_at`` and ``last_watered_at`` that exists becomes
    TIMESTAMP_NTZ; null ``created_at`` and ``updated_at`` become ``now``, while
    ``last_watered_at`` keeps its nulls. No row is removed.
    """
    return default_audit_timestamps(parse_time_columns(truncate_floats(df), TIME_COLUMNS, fmt), now)


def cleanse_table(df: DataFrame, now=None, exempt: Iterable[str] = ()) -> DataFrame:
    """One cleansing pass: fill nulls by type, clean all text, then drop whole-row duplicates.

    Rows that become equal only after filling or cleaning collapse. The pass is not
    idempotent: '&lt;b&gt;x' becomes '<b>x', and a second pass makes it 'x'.
    """
    return drop_duplicate_rows(clean_text_columns(fill_nulls_by_type(df, now, exempt)))
