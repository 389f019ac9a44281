"""Declared schemas of the app's source tables and the column order of every warehouse table.

Declared types matter: inferring them from CSV text turns an all-empty column into a float
and drops the leading zero of a one-time code. Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_AUDIT = "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"

#: Source tables of the app database, as Spark DDL.
SOURCE_DDL: dict[str, str] = {
    "admins": f"id BIGINT, name STRING, email STRING, password STRING, url_image STRING, {_AUDIT}",
    "users": (
        "id BIGINT, name STRING, email STRING, password STRING, is_active BIGINT, otp STRING, "
        f"url_image STRING, {_AUDIT}, fcm_token STRING"
    ),
    "plants": (
        "id BIGINT, name STRING, description STRING, is_toxic BIGINT, harvest_duration BIGINT, "
        "sunlight STRING, planting_time STRING, plant_category_id BIGINT, climate_condition STRING, "
        f"plant_characteristic_id BIGINT, {_AUDIT}, additional_tips STRING"
    ),
    "plant_categories": f"id BIGINT, name STRING, image_url STRING, {_AUDIT}",
    "plant_instruction_categories": f"id BIGINT, name STRING, description STRING, image_url STRING, {_AUDIT}",
    "user_plants": (
        f"id BIGINT, user_id BIGINT, plant_id BIGINT, {_AUDIT}, last_watered_at TIMESTAMP_NTZ, "
        "customize_name STRING, instruction_category1 BIGINT, instruction_category2 BIGINT, "
        "instruction_category3 BIGINT, instruction_category4 BIGINT"
    ),
    "user_plant_histories": (
        "id BIGINT, user_id BIGINT, plant_name STRING, plant_category STRING, "
        "created_at STRING, updated_at STRING"
    ),
    "watering_histories": f"id BIGINT, plant_id BIGINT, user_id BIGINT, {_AUDIT}",
    "customize_watering_reminders": (
        f"id BIGINT, my_plant_id STRING, time STRING, recurring BIGINT, type STRING, {_AUDIT}, "
        "user_id BIGINT, plant_id BIGINT"
    ),
    "plant_reminders": (
        "id BIGINT, plant_id BIGINT, watering_frequency BIGINT, each STRING, watering_amount BIGINT, "
        "unit STRING, watering_time STRING, weather_condition STRING, condition_description STRING, "
        f"{_AUDIT}"
    ),
    "plant_faqs": f"id BIGINT, plant_id BIGINT, question STRING, answer STRING, {_AUDIT}",
    "plant_instructions": (
        "id BIGINT, plant_id BIGINT, step_number BIGINT, step_title STRING, step_description STRING, "
        f"step_image_url STRING, additional_tips STRING, {_AUDIT}, instruction_category_id BIGINT"
    ),
    "plant_characteristics": (
        "id BIGINT, plant_id BIGINT, height DOUBLE, height_unit STRING, wide DOUBLE, "
        "wide_unit STRING, leaf_color STRING"
    ),
    "articles": f"id BIGINT, title STRING, content STRING, image STRING, {_AUDIT}",
    "plant_images": f"id BIGINT, plant_id BIGINT, file_name STRING, is_primary BIGINT, {_AUDIT}",
    "plant_progresses": f"id BIGINT, plant_id BIGINT, user_id BIGINT, image_url STRING, {_AUDIT}",
    "fertilizers": (
        "id BIGINT, name STRING, compostition STRING, create_at TIMESTAMP_NTZ, plant_id BIGINT, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "plant_earliest_waterings": "plant_id BIGINT, watering_time STRING, id BIGINT",
}

#: The app tables this data set delivers as a snapshot (admins are not part of it).
APP_TABLES: tuple[str, ...] = (
    "users",
    "plants",
    "plant_categories",
    "plant_instruction_categories",
    "user_plants",
    "user_plant_histories",
    "watering_histories",
    "customize_watering_reminders",
    "plant_reminders",
    "plant_faqs",
    "plant_instructions",
    "plant_characteristics",
)

#: Column order of the warehouse tables.
OUTPUT_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_admins": ("admin_id", "admin_name", "email", "password", "url_image", "created_at", "updated_at"),
    "dim_users": (
        "user_id", "user_name", "email", "password", "is_active", "otp", "url_image",
        "created_at", "updated_at", "fcm_token",
    ),
    "dim_my_plants": ("my_plant_id", "user_name", "plant_name", "created_at", "updated_at", "last_watered_at"),
    "dim_planting_histories": (
        "planting_history_id", "user_name", "plant_name", "plant_category", "created_at", "updated_at",
    ),
    "dim_watering_histories": ("watering_history_id", "user_name", "plant_name", "created_at", "updated_at"),
    "dim_customize_watering_reminders": (
        "customize_watering_reminder_id", "my_plant_id", "time", "recurring", "type",
        "created_at", "updated_at", "user_id", "plant_id",
    ),
    "dim_plants": (
        "plant_id", "plant_name", "description", "is_toxic", "harvest_duration", "sunlight",
        "planting_time", "plant_category", "climate_condition", "additional_tips", "created_at", "updated_at",
    ),
    "dim_watering_reminders": (
        "watering_reminders_id", "watering_frequency", "each", "watering_amount", "unit",
        "watering_time", "weather_condition", "condition_description", "created_at", "updated_at",
    ),
    "dim_plant_faqs": ("plant_faqs_id", "question", "answer", "created_at", "updated_at"),
    "dim_plant_instructions": (
        "plant_instruction_id", "name_instruction_categories", "step_number", "step_title",
        "step_description", "step_image_url", "additional_tips", "created_at", "updated_at",
    ),
    "dim_plant_characteristics": (
        "plant_characteristic_id", "height", "height_unit", "wide", "wide_unit", "leaf_color",
    ),
    "fact_user_activities": (
        "my_plant_id", "planting_history_id", "watering_history_id",
        "watering_count", "planting_count", "user_plant_count",
    ),
    "fact_plants_data": (
        "plant_id", "plant_faqs_id", "plant_characteristic_id", "plant_instruction_id",
        "watering_reminders_id", "total_plants",
    ),
}

#: The thirteen warehouse tables in build order.
WAREHOUSE_TABLES: tuple[str, ...] = tuple(OUTPUT_COLUMNS)


_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def ddl_columns(ddl: str) -> list[tuple[str, DataType]]:
    """``name TYPE, ...`` of a flat table as (name, type) pairs, without a Spark session."""
    out = []
    for part in ddl.split(","):
        name, type_name = part.split()
        out.append((name, _TYPES[type_name.upper()]))
    return out


def source_schema(name: str) -> StructType | None:
    """The declared schema of a source table, or None for a table the app does not declare."""
    ddl = SOURCE_DDL.get(name)
    return StructType([StructField(n, t, True) for n, t in ddl_columns(ddl)]) if ddl else None
