"""Star-schema builders on small invented tables: fan-out laws and edge cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from canopy.plans import star

T = dt.datetime(2024, 1, 1)


def dims(spark, owned, planted, watered):
    a = spark.createDataFrame([(i, u, p, T, T, None) for i, u, p in owned],
                              "my_plant_id bigint, user_name string, plant_name string, created_at timestamp_ntz, "
                              "updated_at timestamp_ntz, last_watered_at timestamp_ntz")
    b = spark.createDataFrame([(i, u, p, "-", T, T) for i, u, p in planted],
                              "planting_history_id bigint, user_name string, plant_name string, plant_category string, "
                              "created_at timestamp_ntz, updated_at timestamp_ntz")
    c = spark.createDataFrame([(i, u, p, T, T) for i, u, p in watered],
                              "watering_history_id bigint, user_name string, plant_name string, "
                              "created_at timestamp_ntz, updated_at timestamp_ntz")
    return a, b, c


def test_namesakes_mix(spark):
    # Two users named alike, each owning and watering the same plant once: 2 x 2 rows.
    a, b, c = dims(spark, [(1, "Ann", "Fig"), (2, "Ann", "Fig")], [], [(10, "Ann", "Fig"), (11, "Ann", "Fig")])
    out = [tuple(r) for r in star.fact_user_activities(a, b, c).collect()]
    assert Counter(r[:3] for r in out) == Counter({(1, -1, 10): 1, (1, -1, 11): 1, (2, -1, 10): 1, (2, -1, 11): 1})
    assert {r[3:] for r in out} == {(2, 0, 2)}


def test_counts_before_sentinel(spark):
    a, b, c = dims(spark, [(1, "Ann", "Fig")], [], [])
    assert [tuple(r) for r in star.fact_user_activities(a, b, c).collect()] == [(1, -1, -1, 0, 0, 1)]


def test_all_seven_patterns_and_null_keys(spark):
    a, b, c = dims(
        spark,
        [(1, "u1", "p"), (2, "u2", "p"), (3, "u3", "p"), (4, "u4", "p"), (5, None, None), (6, None, None)],
        [(10, "u1", "p"), (11, "u2", "p"), (12, "u5", "p"), (13, "u6", "p"), (14, None, None)],
        [(20, "u1", "p"), (21, "u3", "p"), (22, "u5", "p"), (23, "u7", "p")])
    out = Counter(tuple(r)[:3] for r in star.fact_user_activities(a, b, c, pairs_per_task=1).collect())
    assert out == Counter({(1, 10, 20): 1, (2, 11, -1): 1, (3, -1, 21): 1, (4, -1, -1): 1, (5, 14, -1): 1,
                           (6, 14, -1): 1, (-1, 12, 22): 1, (-1, 13, -1): 1, (-1, -1, 23): 1})
    fanout = {(r.user_name, r.plant_name): r.fact_rows for r in star.activity_fanout_by_key(a, b, c).collect()}
    assert sum(fanout.values()) == sum(out.values())
    assert fanout[(None, None)] == 2


def test_owned_vs_planted_null_keys(spark):
    a, b, _ = dims(spark, [(1, None, None), (2, None, None)], [(10, None, None)], [])
    out = sorted(tuple(r) for r in star.owned_vs_planted(a, b).collect())
    assert out == [(None, None, 1, 10), (None, None, 2, 10)]


def plant_tables(spark):
    plants = spark.createDataFrame([(1, "A - X", 0), (2, "B", 0)], "plant_id bigint, plant_name string, x bigint")
    reminders = spark.createDataFrame([(100, 1), (101, 1), (102, 2), (103, 9)], "id bigint, plant_id bigint")
    faqs = spark.createDataFrame([(200, 1), (201, 1), (202, 1)], "id bigint, plant_id bigint")
    instr = spark.createDataFrame([(300, 1), (301, 2)], "plant_instruction_id bigint, plant_id bigint")
    chars = spark.createDataFrame([(400, 1), (401, 2)], "id bigint, plant_id bigint")
    return plants, reminders, faqs, instr, chars


def test_fact_plants_data_product_and_total(spark):
    plants, reminders, faqs, instr, chars = plant_tables(spark)
    out = [tuple(r) for r in star.fact_plants_data(plants, reminders, faqs, instr, chars, pairs_per_task=2).collect()]
    assert len(out) == 6
    assert {r[0] for r in out} == {1}
    assert {r[5] for r in out} == {1}
    assert Counter((r[1], r[4]) for r in out) == Counter({(f, w): 1 for f in (200, 201, 202) for w in (100, 101)})


def test_plant_fanout_law(spark):
    plants, reminders, faqs, instr, chars = plant_tables(spark)
    catalog = spark.createDataFrame([(1,), (2,)], "id bigint")
    fan = {r.plant_id: tuple(r)[1:] for r in star.plant_fanout_by_plant(
        catalog, reminders, faqs, instr.withColumnRenamed("plant_instruction_id", "id"), chars).collect()}
    assert fan == {1: (2, 3, 1, 1, 6), 2: (1, 0, 1, 1, 0)}


def test_dim_users_drop_list(spark):
    # Made-up account: the hash, code and token are placeholders, not real credentials.
    users = spark.createDataFrame([(1, "Ann", "a@x", "hash", 1, "0123", "-", T, T, "tok")],
                                  "id bigint, name string, email string, password string, is_active bigint, otp string, "
                                  "url_image string, created_at timestamp_ntz, updated_at timestamp_ntz, fcm_token string")
    assert star.dim_users(users).columns[:2] == ["user_id", "user_name"]
    assert star.dim_users(users, ["password", "otp", "fcm_token", "nope"]).columns == [
        "user_id", "user_name", "email", "is_active", "url_image", "created_at", "updated_at"]
    assert star.dim_users(users, []).collect() == star.dim_users(users).collect()


def test_facts_of_empty_inputs_are_empty(spark):
    a, b, c = dims(spark, [], [], [])
    fact = star.fact_user_activities(a, b, c)
    assert fact.count() == 0
    assert fact.columns[3:] == ["watering_count", "planting_count", "user_plant_count"]
    plants, reminders, faqs, instr, chars = plant_tables(spark)
    empty_faqs = faqs.limit(0)
    assert star.fact_plants_data(plants, reminders, empty_faqs, instr, chars).count() == 0
