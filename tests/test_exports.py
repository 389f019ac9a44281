"""CSV exports of other tools, and database flags."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from canopy.session import fresh_dir
from canopy.sources import exports
from canopy.sources import ExportFolder, as_declared, read_export
from canopy.sources.exports import csv_records


@pytest.fixture(params=["50", "300", "128m"])
def split_size(spark, request):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def save(spark, folder, text):
    """One file with exactly this text, written by Spark as all exports here are."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\n").text(folder)
    return folder


def test_values_survive_any_split(spark, split_size):
    # Made-up values with everything that CSV has to quote.
    texts = ["a,b", 'say "hi"', "one\ntwo\n\nthree", "", None, "  both sides  ", "Bäume\r\n植物", '"', '"\n"', "x" * 400 + '\n"' + "y" * 400]
    rows = [(i, texts[i % len(texts)], texts[i * 7 % len(texts)]) for i in range(50)]
    folder = f"{fresh_dir(spark, 'export')}/t.csv"
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    df.repartition(2).write.options(header="true", quote='"', escape='"', nullValue="", emptyValue='""',
                                    ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(folder)
    assert sorted(map(tuple, read_export(spark, folder, df.schema).collect())) == rows


def test_a_split_is_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(exports, "BLOCK_LINES", 3, raising=False)
    # Made-up values, every third with line breaks.
    rows = [(i, "a\n\"b\"\n\nc" if i % 3 == 0 else "d") for i in range(60)]
    lines = [f'{i},"{text.replace(chr(34), chr(34) * 2)}"' for i, text in rows]
    path = save(spark, f"{fresh_dir(spark, 'export')}/t.csv", "\n".join(["id,a", *lines]))
    schema = StructType([StructField("id", StringType()), StructField("a", StringType())])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = csv_records(spark, path).select(F.spark_partition_id()).distinct().count()
        assert sorted((int(r.id), r.a) for r in read_export(spark, path, schema).collect()) == rows
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 2


def test_types_formats_and_header_order(spark):
    folder = fresh_dir(spark, "export")
    save(spark, f"{folder}/users.csv",
         'name,id,is_active,created_at,updated_at,email,password,otp,url_image,fcm_token,extra\r\n'
         'Ada,1,true,2024-01-02 03:04:05,2024-01-02 03:04:05.123456,"",,007,,,x\r\n'
         '"B ""b""",2,FALSE,,2024-01-02 03:04,,,,,,\r')
    source = ExportFolder(spark, folder)
    assert source.names() == ["users"]
    first, second = sorted(source.read("users").collect())
    assert (first.id, first.name, first.is_active, first.email, first.password, first.otp, first.extra) == (1, "Ada", 1, "", None, "007", "x")
    assert first.created_at == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert first.updated_at == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert (second.name, second.is_active, second.created_at, second.extra) == ('B "b"', 0, None, None)
    assert second.updated_at == dt.datetime(2024, 1, 2, 3, 4)


def test_header_only_and_missing_columns(spark):
    folder = save(spark, f"{fresh_dir(spark, 'export')}/t.csv", "a,b")
    assert read_export(spark, folder).columns == ["a", "b"]
    assert read_export(spark, folder).count() == csv_records(spark, folder).count() == 0
    with pytest.raises(ValueError, match="lacks columns"):
        read_export(spark, folder, StructType([StructField("c", StringType())]))


def test_boolean_flags_become_declared_numbers(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, is_toxic boolean")
    assert as_declared(df, "plants").dtypes == [("id", "bigint"), ("is_toxic", "bigint")]
    assert sorted(map(tuple, as_declared(df, "plants").collect())) == [(1, 1), (2, 0), (3, None)]
    assert as_declared(df, "unknown").dtypes == df.dtypes
