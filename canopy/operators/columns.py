"""Column selection and renaming."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from canopy.operators.cleanse import qcol


def project_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep and order the named columns."""
    return df.select(*[qcol(c) for c in columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names the frame does not have are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns; names the frame does not have are ignored. Order is kept."""
    gone = set(columns)
    return df.select(*[qcol(c) for c in df.columns if c not in gone])
