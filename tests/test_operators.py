"""Table operators on small invented tables, including odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from canopy.operators import (
    attach_distinct_counts,
    cleanse_table,
    clean_text_columns,
    coerce_types,
    count_duplicate_rows,
    drop_duplicate_rows,
    fill_fact_sentinel,
    fill_nulls_by_type,
    full_outer_join,
    inner_product,
    left_lookup_join,
    outer_product,
    product_join,
    profile_table,
    truncate_floats,
)

NOW = dt.datetime(2024, 7, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_fill_nulls_by_type(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), None, None, None, ""), (1, 2.5, "x", dt.datetime(2024, 1, 1), True, "-")],
        "a bigint, b double, c string, d timestamp_ntz, e boolean, f string")
    out = sorted(rows(fill_nulls_by_type(df)), key=lambda r: r[0])
    assert out[0] == (0, 0.0, "-", NOW, None, "")
    assert out[1] == (1, 2.5, "x", dt.datetime(2024, 1, 1), True, "-")
    assert [(f.name, f.dataType) for f in fill_nulls_by_type(df).schema] == [(f.name, f.dataType) for f in df.schema]


def test_fill_fact_sentinel_keeps_times_and_text(spark):
    df = spark.createDataFrame([(None, float("nan"), None, None)], "a bigint, b double, c string, d timestamp_ntz")
    assert rows(fill_fact_sentinel(df)) == [(-1, -1.0, None, None)]


def test_cleanse_collapses_rows_equal_after_cleaning_and_is_not_idempotent(spark):
    df = spark.createDataFrame([(1, "<i>a</i>"), (1, "a"), (2, "&lt;b&gt;x"), (3, None)], "id bigint, t string")
    once = cleanse_table(df)
    assert sorted(rows(once)) == [(1, "a"), (2, "<b>x"), (3, "-")]
    assert sorted(rows(cleanse_table(once))) == [(1, "a"), (2, "x"), (3, "-")]


def test_clean_text_columns_keeps_rows_and_nulls(spark):
    df = spark.createDataFrame([(1, "<p>a</p>"), (1, "<p>a</p>"), (2, None)], "id bigint, t string")
    assert sorted(rows(clean_text_columns(df)), key=str) == sorted([(1, "a"), (1, "a"), (2, None)], key=str)


def test_truncate_floats(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (0.4,), (float("nan"),), (None,)], "h double")
    assert rows(truncate_floats(df)) == [(2,), (-2,), (0,), (None,), (None,)]
    assert truncate_floats(df).schema["h"].dataType.simpleString() == "bigint"


def test_coerce_types_parses_and_defaults(spark):
    df = spark.createDataFrame(
        [(1, "2024-03-05 10:20", None, None), (2, "-", "2024/03/05 10:20:00", dt.datetime(2024, 1, 1)),
         (3, "", "0000-00-00 00:00:00", None)],
        "id bigint, created_at string, updated_at string, last_watered_at timestamp_ntz")
    out = sorted(rows(coerce_types(df, NOW)))
    assert out == [(1, dt.datetime(2024, 3, 5, 10, 20), NOW, None),
                   (2, NOW, NOW, dt.datetime(2024, 1, 1)),
                   (3, NOW, NOW, None)]


def test_duplicates_count_and_drop_with_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "a"), (2, "a"), (3, "b")], "id bigint, t string")
    assert rows(count_duplicate_rows(df)) == [(6, 3)]
    assert sorted(rows(drop_duplicate_rows(df)), key=str) == sorted([(1, None), (2, "a"), (3, "b")], key=str)
    empty = spark.createDataFrame([], "id bigint")
    assert rows(count_duplicate_rows(empty)) == [(0, 0)]


def test_profile_table(spark):
    df = spark.createDataFrame([(1, float("nan"), ""), (None, 1.0, None)], "a bigint, b double, c string")
    out = {r.column_name: (r.data_type, r.rows, r.non_null, r.has_missing) for r in profile_table(df).collect()}
    assert out == {"a": ("bigint", 2, 1, True), "b": ("double", 2, 1, True), "c": ("string", 2, 1, True)}


def test_left_lookup_join_orphans_suffixes_and_null_keys(spark):
    left = spark.createDataFrame([(1, 10, NOW), (2, 99, NOW), (3, None, NOW)], "id bigint, user_id bigint, created_at timestamp_ntz")
    users = spark.createDataFrame([(10, "Ann", dt.datetime(2020, 1, 1)), (None, "Nobody", dt.datetime(2020, 1, 2))],
                                  "id bigint, name string, created_at timestamp_ntz")
    out = left_lookup_join(left, users, "user_id", "id", suffix="_user")
    assert out.columns == ["id", "user_id", "created_at", "name", "created_at_user"]
    assert sorted(rows(out)) == [(1, 10, NOW, "Ann", dt.datetime(2020, 1, 1)), (2, 99, NOW, None, None),
                                 (3, None, NOW, "Nobody", dt.datetime(2020, 1, 2))]


def test_full_outer_join_null_keys_match(spark):
    left = spark.createDataFrame([(None, 1), (None, 2)], "k string, a bigint")
    right = spark.createDataFrame([(None, 3)], "k string, b bigint")
    assert sorted(rows(full_outer_join(left, right, "k"))) == [(None, 1, 3), (None, 2, 3)]


def naive_product(left, right, key):
    out = []
    for (lk, *lv), (rk, *rv) in itertools.product(left, right):
        if lk == rk:
            out.append((lk, *lv, *rv))
    return Counter(out)


def test_product_join_splits_hot_keys_without_changing_rows(spark):
    # A made-up hot key: key "h" has 300 x 40 pairs, far above the tiny per-task budget used here.
    left = [("h", i) for i in range(300)] + [("c", 1), ("c", 2), (None, 7)]
    right = [("h", 1000 + j) for j in range(40)] + [("c", 5), (None, 8), (None, 9), ("x", 1)]
    ldf = spark.createDataFrame(left, "k string, a bigint")
    rdf = spark.createDataFrame(right, "k string, b bigint")
    out = product_join(ldf, rdf, ["k"], pairs_per_task=500)
    assert Counter(rows(out)) == naive_product(left, right, "k")


def test_outer_product_matches_chained_pandas_outer_merges(spark):
    a = [("u", "p", 1), ("u", "p", 2), (None, "p", 3), ("v", None, 4)]
    b = [("u", "p", 10), (None, "p", 11), (None, "p", 12), ("w", "q", 13)]
    c = [("u", "p", 20), ("w", "q", 21), ("z", "z", 22), (None, None, 23)]
    frames = [spark.createDataFrame(x, f"user_name string, plant_name string, {n} bigint")
              for x, n in ((a, "a"), (b, "b"), (c, "c"))]
    out = outer_product(frames, ["user_name", "plant_name"], pairs_per_task=2)
    pa, pb, pc = (pd.DataFrame(x, columns=["user_name", "plant_name", n]) for x, n in ((a, "a"), (b, "b"), (c, "c")))
    merged = pa.merge(pb, on=["user_name", "plant_name"], how="outer").merge(pc, on=["user_name", "plant_name"],
                                                                             how="outer")
    expected = Counter(tuple(None if pd.isna(v) else v for v in r) for r in merged.itertuples(index=False))
    got = Counter(tuple(None if v is None else v for v in r) for r in rows(out))
    assert got == Counter({k: v for k, v in expected.items()})


def test_inner_product_drops_keys_missing_anywhere(spark):
    sides = [spark.createDataFrame(x, f"plant_id bigint, {n} bigint")
             for x, n in (([(1, 1), (1, 2), (2, 3)], "r"), ([(1, 10), (1, 11), (1, 12)], "f"), ([(1, 20)], "i"))]
    out = inner_product(sides, ["plant_id"], pairs_per_task=2)
    assert Counter(rows(out)) == Counter((1, r, f, 20) for r in (1, 2) for f in (10, 11, 12))


def test_attach_distinct_counts(spark):
    df = spark.createDataFrame([(1, 5), (1, None), (2, 5), (2, 5)], "u bigint, p bigint")
    out = attach_distinct_counts(df, {"users": "u", "plants": "p"})
    assert sorted(rows(out), key=str) == sorted([(1, 5, 2, 1), (1, None, 2, 1), (2, 5, 2, 1), (2, 5, 2, 1)], key=str)
    assert "CartesianProduct" not in out._jdf.queryExecution().executedPlan().toString()


def test_hot_key_product_is_spread_over_tasks(spark):
    # Made-up skew: one key holds most rows on both sides; its 2,000 x 500 pairs must not
    # all be built by one task.
    left = spark.range(2000).select(F.lit("hot").alias("k"), F.col("id").alias("a")).unionByName(
        spark.range(50).select(F.concat(F.lit("cold"), F.col("id").cast("string")).alias("k"), F.col("id").alias("a")))
    right = spark.range(500).select(F.lit("hot").alias("k"), (F.col("id") + 10_000).alias("b")).unionByName(
        spark.range(50).select(F.concat(F.lit("cold"), F.col("id").cast("string")).alias("k"), F.col("id").alias("b")))
    out = product_join(left, right, ["k"], pairs_per_task=50_000)
    hot = out.where(F.col("k") == "hot")
    tasks = hot.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert sum(r["count"] for r in tasks) == 2000 * 500
    assert len(tasks) >= 4
    assert max(r["count"] for r in tasks) < 2000 * 500 / 2
    assert out.where(F.col("k") != "hot").count() == 50


def test_product_join_sizes_tasks_by_their_output(spark):
    # 64 keys of 20 x 20 pairs each, just within the budget: none is split, yet no task may build many.
    left = spark.range(64 * 20).select((F.col("id") % 64).alias("k"), F.col("id").alias("a"))
    right = spark.range(64 * 20).select((F.col("id") % 64).alias("k"), F.col("id").alias("b"))
    out = product_join(left, right, ["k"], pairs_per_task=400)
    tasks = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(tasks) == 64 * 400
    assert max(tasks) <= 6 * 400


def test_grid_splits_only_keys_that_need_it(spark):
    from canopy.operators.joins import _grid

    cases = [(1, 1), (1, 1000), (1000, 1), (300, 40), (2000, 500), (10, 10)]
    df = spark.createDataFrame(cases, "l bigint, r bigint")
    p, q = _grid(F.col("l"), F.col("r"), 500)
    got = {(r.l, r.r): (r.p, r.q) for r in df.select("l", "r", p.alias("p"), q.alias("q")).collect()}
    assert got[(1, 1)] == (1, 1)
    assert got[(10, 10)] == (1, 1)
    assert got[(1, 1000)] == (1, 2)
    assert got[(1000, 1)] == (2, 1)
    for (l, r), (pp, qq) in got.items():
        assert 1 <= pp <= l and 1 <= qq <= r
        assert pp * qq * 500 >= l * r or (pp == l and qq == r)


side_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "", None]), st.sampled_from(["x", "y", None]),
                               st.integers(0, 5)), max_size=12)


@settings(max_examples=15, deadline=None)
@given(side_rows, side_rows, side_rows, st.sampled_from([1, 2, 5, 1000]))
def test_outer_product_property(spark, a, b, c, budget):
    frames = [spark.createDataFrame(x, f"user_name string, plant_name string, {n} bigint")
              for x, n in ((a, "a"), (b, "b"), (c, "c"))]
    out = outer_product(frames, ["user_name", "plant_name"], pairs_per_task=budget)
    expected = Counter()
    keys = {(u, p) for u, p, _ in a + b + c}
    for k in keys:
        ra = [v for u, p, v in a if (u, p) == k] or [None]
        rb = [v for u, p, v in b if (u, p) == k] or [None]
        rc = [v for u, p, v in c if (u, p) == k] or [None]
        for x, y, z in itertools.product(ra, rb, rc):
            expected[(*k, x, y, z)] += 1
    assert Counter(rows(out)) == expected


def test_column_operators_and_outer_join_suffixes(spark):
    from canopy.operators import drop_columns, project_columns, rename_columns

    df = spark.createDataFrame([(1, "a", NOW)], "id bigint, name string, created_at timestamp_ntz")
    assert project_columns(df, ["name", "id"]).columns == ["name", "id"]
    assert rename_columns(df, {"id": "user_id", "missing": "x"}).columns == ["user_id", "name", "created_at"]
    assert drop_columns(df, ["name", "missing"]).columns == ["id", "created_at"]
    other = spark.createDataFrame([(1, NOW, 5)], "id bigint, created_at timestamp_ntz, n bigint")
    out = full_outer_join(df, other, "id", suffixes=("_my_plants", "_planting"))
    assert out.columns == ["id", "name", "created_at_my_plants", "created_at_planting", "n"]
    assert rows(out) == [(1, "a", NOW, NOW, 5)]


def test_missing_shared_folder_stops_a_cluster_but_not_a_local_session():
    from types import SimpleNamespace

    from canopy.session import checkpoint_dir

    def session(master):
        chosen = []
        context = SimpleNamespace(master=master, getConf=dict, getCheckpointDir=lambda: None,
                                  setCheckpointDir=chosen.append)
        return SimpleNamespace(sparkContext=context), chosen

    cluster, chosen = session("spark://made-up-host:7077")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(cluster)
    assert chosen == []
    local, chosen = session("local[2]")
    assert checkpoint_dir(local) == chosen[0]
