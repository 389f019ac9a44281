"""Each dimension from a few invented staged rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canopy.plans import star
from canopy.schemas import OUTPUT_COLUMNS, source_schema

MADE, CHANGED = dt.datetime(2024, 1, 2), dt.datetime(2024, 3, 4)


def table(spark, name, *rows):
    """Rows of a table given by column name; the rest is null but for the audit times."""
    schema = source_schema(name)
    audit = {"created_at": MADE, "updated_at": CHANGED}
    return spark.createDataFrame([tuple((audit | r).get(f.name) if f.dataType.typeName() != "string" or f.name in r else None
                                        for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def users(spark):
    return star.dim_users(table(spark, "users", {"id": 1, "name": "Ann", "is_active": 1, "otp": "0042"}, {"id": 2, "name": "Ann"}))


@pytest.fixture(scope="module")
def plants(spark):
    return table(spark, "plants", {"id": 5, "name": "aloe VERA - Asphodelaceae", "plant_category_id": 7, "is_toxic": 1},
                 {"id": 6, "name": "fig-Moraceae", "plant_category_id": 9})


def check(df, name, *rows):
    assert tuple(df.columns) == OUTPUT_COLUMNS[name]
    assert sorted(map(tuple, df.collect()), key=str) == sorted(rows, key=str)


def test_admins_and_users(spark, users):
    check(star.dim_admins(table(spark, "admins", {"id": 3, "name": "Root"})), "dim_admins", (3, "Root", None, None, None, MADE, CHANGED))
    check(users, "dim_users", (1, "Ann", None, None, 1, "0042", None, MADE, CHANGED, None),
          (2, "Ann", None, None, None, None, None, MADE, CHANGED, None))


def test_owned_planted_and_watered(spark, users, plants):
    owned = table(spark, "user_plants", {"id": 10, "user_id": 1, "plant_id": 5, "last_watered_at": CHANGED}, {"id": 11, "user_id": 0, "plant_id": 99})
    check(star.dim_my_plants(owned, users, plants), "dim_my_plants", (10, "Ann", "Aloe Vera", MADE, CHANGED, CHANGED),
          (11, None, None, MADE, CHANGED, None))
    histories = table(spark, "user_plant_histories", {"id": 20, "user_id": 2, "plant_name": "SWEET basil - x", "plant_category": "Herbs"},
                      {"id": 21, "user_id": 8, "plant_name": "-"}).withColumns({c: F.lit(MADE) for c in ("created_at", "updated_at")})
    check(star.dim_planting_histories(histories, users), "dim_planting_histories", (20, "Ann", "Sweet Basil", "Herbs", MADE, MADE),
          (21, None, "", None, MADE, MADE))
    waterings = table(spark, "watering_histories", {"id": 30, "user_id": 1, "plant_id": 6}, {"id": 31})
    check(star.dim_watering_histories(waterings, users, plants), "dim_watering_histories", (30, "Ann", "Fig", MADE, CHANGED),
          (31, None, None, MADE, CHANGED))


def test_reminders(spark):
    own = table(spark, "customize_watering_reminders", {"id": 1, "my_plant_id": "-", "time": " 7:30", "recurring": 1, "type": "Daily", "user_id": 2, "plant_id": 5})
    check(star.dim_customize_watering_reminders(own), "dim_customize_watering_reminders", (1, "-", " 7:30", 1, "Daily", MADE, CHANGED, 2, 5))
    advice = table(spark, "plant_reminders", {"id": 4, "plant_id": 5, "watering_frequency": 2, "each": "Week", "watering_amount": 300, "unit": "ml"})
    check(star.dim_watering_reminders(advice), "dim_watering_reminders", (4, 2, "Week", 300, "ml", None, None, None, MADE, CHANGED))


def test_catalog(spark, plants):
    categories = table(spark, "plant_categories", {"id": 7, "name": "Succulents"})
    check(star.dim_plants(plants, categories), "dim_plants",
          (5, "Aloe Vera", None, 1, None, None, None, "Succulents", None, None, MADE, CHANGED),
          (6, "Fig", None, None, None, None, None, None, None, None, MADE, CHANGED))
    check(star.dim_plant_faqs(table(spark, "plant_faqs", {"id": 1, "plant_id": 5, "question": "Sun?", "answer": "Yes."})), "dim_plant_faqs",
          (1, "Sun?", "Yes.", MADE, CHANGED))
    steps = table(spark, "plant_instructions", {"id": 2, "plant_id": 5, "step_number": 1, "step_title": "Dig", "instruction_category_id": 3},
                  {"id": 3, "plant_id": 5, "step_number": 2, "instruction_category_id": 0})
    sections = table(spark, "plant_instruction_categories", {"id": 3, "name": "Planting"})
    check(star.dim_plant_instructions(steps, sections), "dim_plant_instructions", (2, "Planting", 1, "Dig", None, None, None, MADE, CHANGED),
          (3, None, 2, None, None, None, None, MADE, CHANGED))
    sizes = table(spark, "plant_characteristics", {"id": 8, "plant_id": 5, "height": 1.9, "height_unit": "Meter", "wide": -0.5, "leaf_color": "green"})
    check(star.dim_plant_characteristics(sizes), "dim_plant_characteristics", (8, 1, "Meter", 0, None, "green"))
