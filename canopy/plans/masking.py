"""A copy of the app's tables without its users' personal data and secrets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.plans.layers import staged_rows
from canopy.runs import run_parallel
from canopy.sources.tables import ParquetFolder

#: Columns that become null, by table. Users' names become aliases.
REMOVED = {"users": ("email", "password", "otp", "url_image", "fcm_token"), "user_plants": ("customize_name",)}


def alias(name: Column, key: str) -> Column:
    """A name's alias: hexadecimal digits that can't be found from the name without ``key``."""
    inner = F.sha2(F.concat(F.lit(f"{key}|inner|"), name), 256)
    return F.left(F.sha2(F.concat(F.lit(f"{key}|outer|"), inner), 256), F.lit(32))


def masked_table(df: DataFrame, name: str, key: str) -> DataFrame:
    """All rows and columns of the table ``name`` without personal data.

    Users have the same alias exactly if they have the same display name in the warehouse, so joins
    by name match the same rows as before.
    """
    if name == "users":
        # Only the name is staged; the row itself travels along unchanged.
        df = staged_rows(df.select("name", F.struct("*").alias("row"))) \
            .select(*[alias(F.col("name"), key).alias(c) if c == "name" else F.col(f"row.{c}") for c in df.columns])
    return df.withColumns({c: F.lit(None).cast(df.schema[c].dataType) for c in REMOVED.get(name, ()) if c in df.columns})


def masked_copy(spark: SparkSession, source, names: Iterable[str], folder: str, key: str, parallelism: int = 8) -> ParquetFolder:
    """Write the masked tables ``names`` of a table set to a folder, which is a table set again."""
    copy = ParquetFolder(spark, folder)
    run_parallel([(lambda n=n: masked_table(source.read(n), n, key).write.mode("overwrite").parquet(copy.path(n)))
                  for n in names], parallelism)
    return copy
