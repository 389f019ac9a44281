"""CSV exports that other tools wrote: large files, line breaks in values, mixed formats.

Spark reads a CSV file with line breaks inside quoted values in one task. Here a file is read as
lines, split over tasks like any text, and the lines of a split are cut into blocks. A line starts a
record if an even number of quotes stands before it in the file; the quotes of each block are counted
first, so every block knows how it begins. Records that run over the end of a block are put together
afterwards.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType, TimestampNTZType

from canopy.functions.time import parse_timestamp
from canopy.operators.joins import materialize
from canopy.schemas import source_schema
from canopy.sources.csv import csv_tables

#: Stands for an empty field while records are parsed, which tells it from an empty text ("").
_NO_VALUE = "\u0001no value\u0001"

#: Lines of a block. A task holds whole blocks, so they are much smaller than the splits of a file.
BLOCK_LINES = 20_000

_FIELD_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST", "nullValue": _NO_VALUE,
                  "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file set as text (column ``record``), each file's header left out."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"))
    lines = lines.withColumn("block", F.struct("split", F.floor(F.col("line") / BLOCK_LINES).alias("part"))).drop("split")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    in_file = Window.partitionBy("file").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")) \
        .select("file", "block", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("quotes_before"),
                (F.row_number().over(in_file) == 1).alias("first"))

    block = Window.partitionBy("file", "block").orderBy("line")
    before = block.rowsBetween(Window.unboundedPreceding, -1)
    # Broadcast, as a join of the two would deal out the lines by file: a row per block is little.
    placed = lines.join(F.broadcast(blocks), ["file", "block"]) \
        .withColumn("quotes_before", F.col("quotes_before") + F.coalesce(F.sum(quotes).over(before), F.lit(0))) \
        .withColumn("header", F.col("first") & (F.row_number().over(block) == 1)).where("NOT header")
    # "start" is the line where a line's record began; null if that lies in an earlier block.
    started = placed.withColumn("start", F.max(F.expr("IF(quotes_before % 2 = 0, line, NULL)")).over(block))
    pieces = materialize(started.groupBy("file", "block", "start").agg(
        F.expr("array_join(transform(sort_array(collect_list(struct(line, value))), x -> x.value), '\n')").alias("record"))
        .withColumn("last", F.max("start").over(Window.partitionBy("file", "block")).eqNullSafe(F.col("start"))))

    # At most two pieces of a block can belong to a record that runs over its ends.
    at_ends = pieces.where("last OR start IS NULL")
    order = Window.partitionBy("file").orderBy("block", F.col("start").asc_nulls_first())
    whole = at_ends.withColumn("number", F.count("start").over(order)) \
        .groupBy("file", "number").agg(F.expr(
            "array_join(transform(sort_array(collect_list(struct(block, start, record))), x -> x.record), '\n')").alias("record"))
    return pieces.where("NOT last AND start IS NOT NULL").select("record").unionByName(whole.select("record"))


def _header(spark: SparkSession, path: str) -> tuple[list[str], bool]:
    """Column names of a CSV file set, and whether its lines end in a carriage return."""
    first = spark.read.option("lineSep", "\n").text(path).first()
    line = "" if first is None else first[0].removeprefix("\ufeff")
    return next(csv.reader([line.removesuffix("\r")]), []), line.endswith("\r")


def from_text(value: Column, data_type: DataType) -> Column:
    """A text as a value of a declared type.

    Whole numbers may be written as true (1) or false (0). Times may have seconds and up to six
    digits of a fraction. A number that can't be read is an error, a time that can't is null.
    """
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(value)
    if isinstance(data_type, LongType):
        flag = F.lower(value)
        return F.when(flag == "true", 1).when(flag == "false", 0).otherwise(value.cast(data_type))
    return value.cast(data_type)


def read_export(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """One exported table with the types of ``schema``; columns are found by the header's names.

    An empty field is null and ``""`` an empty text. Columns that ``schema`` doesn't declare are
    text; one that the file lacks raises ``ValueError``. A file without any line gives no row.
    """
    names, returns = _header(spark, path)
    declared = schema or StructType([StructField(n, StringType()) for n in names])
    if not names:
        return spark.createDataFrame([], declared)
    missing = [f.name for f in declared.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    record = F.regexp_replace("record", "\r$", "") if returns else F.col("record")
    fields = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
    parsed = csv_records(spark, path).where("record != ''" if len(names) > 1 else "true") \
        .select(F.from_csv(record, fields.simpleString()[7:-1].replace(":", " "), _FIELD_OPTIONS).alias("r")).select("r.*")
    types = {f.name: f.dataType for f in declared.fields}
    order = [f.name for f in declared.fields] + [n for n in names if n not in types]
    return parsed.select(*[from_text(F.col(f"c{names.index(n)}"), types.get(n, StringType())).alias(n) for n in order])


class ExportFolder:
    """A folder of CSV exports as a table set: one ``<name>.csv`` file or file set per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.paths = csv_tables(spark, folder)

    def names(self) -> list[str]:
        return list(self.paths)

    def read(self, name: str) -> DataFrame:
        return read_export(self.spark, self.paths[name], source_schema(name))
