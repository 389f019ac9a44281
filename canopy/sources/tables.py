"""Sets of tables: a folder of Parquet tables, and the layer folders the pipeline writes.

A table set is read lazily: listing gives names, ``read`` gives a DataFrame over the
files. Listing asks the cluster's file system (HDFS, object store or local), so the same
code works on a laptop and on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.schemas import source_schema


def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """Entries of a folder as ``(name, is_folder)``, skipping hidden and bookkeeping entries."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        out.append((name, bool(status.isDirectory())))
    return sorted(out)


class ParquetFolder:
    """A folder holding one ``<name>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def names(self) -> list[str]:
        return [n[: -len(".parquet")] for n, _ in list_folder(self.spark, self.folder) if n.endswith(".parquet")]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class LayerFolder:
    """A layer of the lake: one Parquet table folder per table, named by the table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def names(self) -> list[str]:
        return [n for n, is_dir in list_folder(self.spark, self.folder) if is_dir]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> str:
        """Replace the table ``name`` with ``df``'s rows (column order kept)."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.path(name)


def as_declared(df: DataFrame, name: str) -> DataFrame:
    """A table's columns in their declared types, where the source reports others.

    Databases report 0/1 flags as booleans or narrow integers; they become whole numbers again
    (true 1, false 0, null stays null). Columns and tables without a declaration stay as they are.
    """
    declared = source_schema(name)
    types = {f.name.lower(): f.dataType for f in declared.fields} if declared is not None else {}
    return df.select(*[
        F.col(f"`{f.name}`").cast(types.get(f.name.lower(), f.dataType)).alias(f.name) for f in df.schema.fields])


def read_source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table of a Parquet folder, checked against its declared columns when known."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    declared = source_schema(name)
    if declared is not None:
        missing = [f.name for f in declared.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
    return df
