"""Reports over the source tables, on a few invented rows each."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from canopy.operators.median import median_by
from canopy.operators.overlap import closest_companions, items_with_common_owners
from canopy.operators.running import maximum_before
from canopy.operators.similar_names import closest_names
from canopy.plans.links import LINKS, check_links
from canopy.plans.retention import user_retention
from canopy.plans.search_index import word_index
from canopy.plans.watering_reports import advised_intervals, late_arrivals, overdue_waterings, watering_practice
from canopy.schemas import APP_TABLES, source_schema
from canopy.session import fresh_dir


def at(day, hour=0, minute=0, second=0, micro=0, month=1):
    return dt.datetime(2024, month, day, hour, minute, second, micro)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("width", [2, 3, 10, 1_000_000])
def test_maximum_before_equals_a_plain_loop(spark, width):
    chance = random.Random(width)
    positions = chance.sample(range(-500, 500), 60) + [10**12, -(10**12)]
    data = [(p, None if chance.random() < 0.2 else chance.randrange(1000)) for p in positions]
    expected, best = {}, None
    for p, v in sorted(data):
        expected[p] = best
        best = v if best is None else best if v is None else max(best, v)
    got = maximum_before(spark.createDataFrame(data, "p bigint, v bigint"), "p", F.col("v"), "before", width)
    assert {r.p: r.before for r in got.collect()} == expected


def test_late_arrivals(spark):
    events = [(1, at(5)), (2, at(3, 12)), (2, at(3, 12)), (3, at(5)), (4, at(4, 23, 59, 59, 999999)), (5, None), (6, at(3))]
    df = spark.createDataFrame(events, "id bigint, created_at timestamp_ntz")
    for width in (2, 1000):
        assert rows(late_arrivals(df, width)) == rows(spark.createDataFrame([
            (dt.date(2024, 1, 3), 2, 2, 2 * 86400), (dt.date(2024, 1, 4), 1, 1, 0), (dt.date(2024, 1, 5), 2, 0, None),
            (None, 1, 0, None)], "day date, events bigint, late_events bigint, max_delay_seconds bigint"))
    assert late_arrivals(df.limit(0)).count() == 0


def test_overdue_waterings(spark):
    advice = spark.createDataFrame([(1, 2, "Day"), (1, 1, "WEEK"), (2, 7, "week"), (3, 0, "Day"), (3, 1, "Year"), (4, None, "Day")],
                                   "plant_id bigint, watering_frequency bigint, each string")
    assert rows(advised_intervals(advice)) == [(1, 43200), (2, 86400)]
    owned = [(1, 7, 1, at(1), None), (1, 7, 1, at(1), None), (2, 7, 2, at(1), at(9)), (3, 8, 2, at(1), at(8)), (4, 8, 3, at(1), None),
             (5, None, 1, at(2), None), (6, 9, 2, None, None)]
    owned = spark.createDataFrame(owned, "id bigint, user_id bigint, plant_id bigint, created_at timestamp_ntz, "
                                         "last_watered_at timestamp_ntz")
    waterings = spark.createDataFrame([(7, 1, at(3)), (7, 1, at(2)), (8, 2, at(9, 1)), (None, 1, at(9))],
                                      "user_id bigint, plant_id bigint, created_at timestamp_ntz")
    assert rows(overdue_waterings(owned, waterings, advice, "2024-01-10 00:00:00")) == [
        (1, 7, 1, at(3), at(3, 12)), (5, None, 1, None, at(2, 12))]


def test_companions_by_shared_owners(spark):
    links = [(1, 10), (1, 20), (1, 20), (2, 10), (2, 20), (2, 30), (3, 30), (None, 10), (4, None), (5, 40)]
    df = spark.createDataFrame(links, "u bigint, p bigint")
    expected = [(10, 1, 20, 2, 1.0), (10, 2, 30, 1, 1 / 3), (20, 1, 10, 2, 1.0), (20, 2, 30, 1, 1 / 3),
                (30, 1, 10, 1, 1 / 3), (30, 2, 20, 1, 1 / 3)]
    assert rows(closest_companions(df, "u", "p")) == expected
    # A tiny budget splits the pairs of every owner over several tasks.
    assert rows(closest_companions(df, "u", "p", pairs_per_task=2)) == expected
    assert rows(closest_companions(df, "u", "p", most=1)) == [r for r in expected if r[1] == 1]


def test_no_task_counts_more_pairs_when_there_are_more(spark):
    for owners in (10, 40):
        # Each owner has 30 items of their own, so all pairs are different.
        df = spark.range(owners * 30).selectExpr("id div 30 AS u", "id AS p")
        pairs = items_with_common_owners(df, "u", "p", pairs_per_task=900)
        tasks = [r["count"] for r in pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()]
        assert sum(tasks) == owners * 30 * 29
        assert max(tasks) < 900


@pytest.mark.parametrize("common_rows", [100_000, 1])
def test_broken_links(spark, common_rows):
    tables = {n: spark.createDataFrame([], source_schema(n)) for n in APP_TABLES}

    def table(name, columns, data):
        rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in source_schema(name).fields if f.name not in columns]
        tables[name] = spark.createDataFrame(data, ", ".join(f"{c} bigint" for c in columns)).select("*", *rest)

    table("users", ["id"], [(1,), (2,)])
    table("plants", ["id", "plant_category_id"], [(5, 1), (6, None)])
    table("watering_histories", ["id", "user_id", "plant_id"], [(1, 1, 5), (2, 0, 5), (2, 0, 5), (3, None, 9), (4, 3, None)])
    folder = fresh_dir(spark, "broken")
    report = {(r.table_name, r.column_name): (r.rows, r.missing_links, r.broken_links)
              for r in check_links(tables, folder, common_rows).collect()}
    assert len(report) == sum(map(len, LINKS.values())) == 13
    assert report.pop(("watering_histories", "user_id")) == (5, 1, 3)
    assert report.pop(("watering_histories", "plant_id")) == (5, 1, 1)
    assert report.pop(("plants", "plant_category_id")) == (2, 1, 1)
    assert set(report.values()) == {(0, 0, 0)}
    assert rows(spark.read.parquet(folder)) == [
        ("plants", 5, "plant_category_id", 1), ("watering_histories", 2, "user_id", 0), ("watering_histories", 2, "user_id", 0),
        ("watering_histories", 3, "plant_id", 9), ("watering_histories", 4, "user_id", 3)]


def test_retention(spark):
    users = spark.createDataFrame([(1, at(5)), (2, at(31)), (3, at(1, month=2)), (4, None)], "id bigint, created_at timestamp_ntz")
    events = spark.createDataFrame([(1, at(1)), (1, at(9)), (1, at(3, month=3)), (2, at(4, month=3)), (2, at(4, month=3)),
                                    (3, at(9)), (4, at(9)), (9, at(9))], "user_id bigint, created_at timestamp_ntz")
    texts = spark.createDataFrame([(2, "2025-01-02 10:00"), (2, "soon")], "user_id bigint, created_at string")
    january = dt.date(2024, 1, 1)
    assert rows(user_retention(users, [events, texts])) == [
        (january, 0, 2, 1, 0.5), (january, 12, 2, 1, 0.5), (january, 2, 2, 2, 1.0)]


@pytest.mark.parametrize("width", [0.5, 3.0, 1000.0])
def test_medians_equal_sorting_each_group(spark, width):
    chance = random.Random(4)
    data = {k: [chance.choice([1.0, 2.5, 7.0, chance.uniform(-9, 99)]) for _ in range(n)] for k, n in enumerate([1, 2, 3, 10, 101, 200])}
    df = spark.createDataFrame([(k, v) for k, values in data.items() for v in [*values, None]], "k int, v double")
    got = {r.k: (r.n, r.median) for r in median_by(df, "k", "v", width).collect()}
    assert got == {k: (len(v), pytest.approx(statistics.median(v))) for k, v in data.items()}


def test_watering_practice(spark):
    events = [(1, 5, at(1)), (1, 5, at(1)), (1, 5, at(3)), (1, 5, at(7)), (2, 5, at(1)), (2, 5, at(2)), (3, 5, at(1)), (1, 9, at(1)), (1, 9, at(2)),
              (None, 5, at(9)), (1, 6, at(1)), (1, 6, at(1, 12))]
    waterings = spark.createDataFrame(events, "user_id bigint, plant_id bigint, created_at timestamp_ntz")
    advice = spark.createDataFrame([(5, 2, "week"), (5, 1, "Month"), (6, 1, "Year")], "plant_id bigint, watering_frequency bigint, each string")
    assert rows(watering_practice(waterings, spark.createDataFrame([(5,), (6,)], "id bigint"), advice)) == [(5, 2, 2.0, 3.5), (6, 1, 0.5, None)]


def test_closest_names(spark):
    typed = ["Basil", "basil", "Bazil", "Bassil", "Mint ", "Fg", "Ölbaum", "Tomato", "", "Rose"]
    known = ["Basil", "BASIL", "Mint", "Fig", "Fog", "Olbaum", "Rosa", "Tomate", ""]
    names = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    got = {r.name: (r.closest, r.edits) for r in closest_names(names(typed), names(known)).collect()}
    assert got == {"Basil": ("Basil", 0), "basil": ("BASIL", 0), "Bazil": ("BASIL", 1), "Bassil": ("BASIL", 1), "Mint ": ("Mint", 1),
                   "Fg": ("Fig", 1), "Ölbaum": ("Olbaum", 1), "Tomato": ("Tomate", 1), "Rose": ("Rosa", 1)}
    assert {r.name: r.edits for r in closest_names(names(["Tmatoe", "Bsl"]), names(known), 2).collect()} == {"Tmatoe": 2, "Bsl": 2}


def test_word_index(spark):
    plants = spark.createDataFrame([(1, "Fig Tree", "A fig's tree", "-"), (2, "Fig", None, "Été 2")], "id bigint, name string, description string, additional_tips string")
    faqs = spark.createDataFrame([(1, "Sun?", "fig"), (7, "gone", "gone")], "plant_id bigint, question string, answer string")
    steps = spark.createDataFrame([(2, "Dig", "dig-DIG", None)], "plant_id bigint, step_title string, step_description string, additional_tips string")
    half = lambda n, all_words: (n, pytest.approx(n / all_words * math.log(2)))
    assert {(r.word, r.plant_id): (r.occurrences, r.score) for r in word_index(plants, faqs, steps).collect()} == {
        ("fig", 1): (3, 0), ("fig", 2): (1, 0), ("tree", 1): half(2, 8), ("a", 1): half(1, 8), ("s", 1): half(1, 8), ("sun", 1): half(1, 8),
        ("été", 2): half(1, 6), ("2", 2): half(1, 6), ("dig", 2): half(3, 6)}
