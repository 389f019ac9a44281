"""The full refresh over a small app database built from the given tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from canopy.plans import (
    build_star_schema,
    database_snapshot,
    raw_table,
    stage_tables,
    staged_table,
)
from canopy.plans.layers import staged_from_source
from canopy.runs import run_parallel, with_retry
from canopy.schemas import APP_TABLES
from canopy.session import fresh_dir
from canopy.sources import ParquetFolder


def app_db(spark, sf_dir, names=APP_TABLES):
    folder = fresh_dir(spark, "db")
    for n in names:
        spark.read.parquet(f"{sf_dir}/{n}.parquet").write.parquet(f"{folder}/{n}.parquet")
    return folder


def report(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_missing_table_stops_the_model(spark, sf0001):
    lake = fresh_dir(spark, "lake")
    database_snapshot(spark, ParquetFolder(spark, app_db(spark, sf0001, ["users", "plants"])), f"{lake}/raw")
    stage_tables(spark, f"{lake}/raw", f"{lake}/staged")
    with pytest.raises(ValueError, match="missing"):
        build_star_schema(spark, f"{lake}/staged", f"{lake}/final")


def test_staging_drops_rows_that_truncation_makes_equal(spark):
    df = spark.createDataFrame([(1, 1.2), (1, 1.7)], "id bigint, x double")
    assert staged_table(raw_table(df)).count() == 1


def test_snapshot_of_empty_table(spark, sf0001):
    folder = app_db(spark, sf0001, ["plant_faqs"])
    spark.read.parquet(f"{sf0001}/plant_faqs.parquet").limit(0).write.parquet(f"{folder}/fertilizers.parquet")
    lake = fresh_dir(spark, "lake")
    raw = report(database_snapshot(spark, ParquetFolder(spark, folder), f"{lake}/raw"))
    assert raw["fertilizers"] == 0


def test_retry_runs_a_failed_step_once_more():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("first attempt fails")
        return "done"

    assert with_retry(flaky, "flaky") == "done"
    assert len(calls) == 2
    calls.clear()

    def broken():
        calls.append(1)
        raise RuntimeError("always fails")

    try:
        with_retry(broken, "broken")
    except RuntimeError:
        pass
    assert len(calls) == 2
    assert run_parallel([lambda i=i: i * i for i in range(5)], 3) == [0, 1, 4, 9, 16]


def test_staged_from_source_equals_staging_the_raw_table(spark, data_dir):
    odd = f"{data_dir}/odd" if os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/sf0.001"
    for name in APP_TABLES:
        source = spark.read.parquet(f"{odd}/{name}.parquet")
        one_pass = sorted(map(tuple, staged_from_source(source).collect()), key=str)
        two_pass = sorted(map(tuple, staged_table(raw_table(source)).collect()), key=str)
        assert one_pass == two_pass, name


def test_staging_keeps_declared_types_and_text_words(spark):
    # Made-up users: the code and text values only exercise staging.
    users = spark.createDataFrame(
        [(1, "", "0123", None, None), (2, "NA", None, None, None), (3, "null", "0007", None, None)],
        "id bigint, name string, otp string, last_watered_at timestamp_ntz, created_at timestamp_ntz")
    raw = {r.id: r for r in raw_table(users).collect()}
    assert raw[1].name == "" and raw[1].otp == "0123"
    staged = {r.id: r for r in staged_table(raw_table(users)).collect()}
    assert staged[1].name == "-"
    assert staged[2].name == "NA" and staged[3].name == "null"
    assert staged[1].otp == "0123" and staged[2].otp == "-" and staged[3].otp == "0007"
    assert all(r.last_watered_at is None for r in staged.values())
    assert all(r.created_at == dt.datetime(2024, 7, 1) for r in staged.values())
