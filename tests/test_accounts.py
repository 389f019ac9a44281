"""Erasing accounts, and the history of users across refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canopy import jobs
from canopy.plans.history import apply_refresh, read_history
from canopy.session import fresh_dir


def contents(folder):
    return {n: sorted(map(tuple, folder.read(n).collect()), key=str) for n in folder.names()}


def test_masked_users_keep_their_matches(spark, sf0001):
    folder = fresh_dir(spark, "masked")
    masked = jobs.masked_copy(spark, sf0001, "invented key", folder)
    users = spark.read.parquet(f"{sf0001}/users.parquet")
    assert masked.count() == users.count() and masked.dtypes == users.dtypes
    assert masked.where("coalesce(email, password, otp, url_image, fcm_token) IS NOT NULL OR name NOT RLIKE '^[0-9a-z]+$'").count() == 0
    assert spark.read.parquet(f"{folder}/user_plants.parquet").where("customize_name IS NOT NULL").count() == 0
    pairs = masked.select("id", "name").join(jobs.dim_users(spark, sf0001).select(F.col("user_id").alias("id"), "user_name"), "id").distinct()
    assert pairs.select("name").distinct().count() == pairs.select("user_name").distinct().count() == pairs.select("name", "user_name").distinct().count()
    other = {r.name for r in jobs.masked_copy(spark, sf0001, "another key").collect()}
    assert not other & {r.name for r in masked.collect()}


def test_history_of_changes_deletions_and_returns(spark):
    folder = fresh_dir(spark, "history")
    refreshes = {
        "2024-01-01 00:00:00": [(1, "Ada", 1), (2, None, 1)],
        "2024-02-01 00:00:00": [(1, "Ada", 1), (2, None, 1), (3, "Eve", 0)],
        "2024-03-01 00:00:00": [(1, "Ada B", 1), (3, "Eve", 0)],
        "2024-04-01 00:00:00": [(1, "Ada", 1), (2, None, 1), (3, "eve", 0)],
    }

    def history():
        return sorted((tuple(r) for r in read_history(spark, folder).collect()), key=str)

    for time, rows in refreshes.items():
        df = spark.createDataFrame(rows, "id bigint, name string, active bigint")
        apply_refresh(spark, folder, df, "id", time)
        once = history()
        apply_refresh(spark, folder, df, "id", time)
        assert history() == once
    january, february, march, april = (dt.datetime(2024, m, 1) for m in range(1, 5))
    assert once == sorted([
        (1, "Ada", 1, january, march), (1, "Ada B", 1, march, april), (1, "Ada", 1, april, None),
        (2, None, 1, january, march), (2, None, 1, april, None),
        (3, "Eve", 0, february, april), (3, "eve", 0, april, None)], key=str)
    with pytest.raises(ValueError, match="later refresh"):
        apply_refresh(spark, folder, df, "id", "2024-03-01 00:00:00")
