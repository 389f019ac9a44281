"""Row-multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

SOURCE_TABLES = (
    "users", "plants", "plant_categories", "plant_instruction_categories", "user_plants",
    "user_plant_histories", "watering_histories", "customize_watering_reminders", "plant_reminders",
    "plant_faqs", "plant_instructions", "plant_characteristics", "supplier",
)


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW \"{t}\" AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(sql_rows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}")
