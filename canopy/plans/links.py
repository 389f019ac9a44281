"""Checking the links between the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.joins import materialize

#: The linking columns of each table and the table whose ``id`` they hold.
LINKS: dict[str, dict[str, str]] = {
    "plants": {"plant_category_id": "plant_categories"},
    "user_plants": {"user_id": "users", "plant_id": "plants"},
    "user_plant_histories": {"user_id": "users"},
    "watering_histories": {"user_id": "users", "plant_id": "plants"},
    "customize_watering_reminders": {"user_id": "users", "plant_id": "plants"},
    "plant_reminders": {"plant_id": "plants"},
    "plant_faqs": {"plant_id": "plants"},
    "plant_instructions": {"plant_id": "plants", "instruction_category_id": "plant_instruction_categories"},
    "plant_characteristics": {"plant_id": "plants"},
}

_LINK = ["table_name", "column_name", "value"]

#: Rows from which a value is common. There can't be many such values.
COMMON_ROWS = 100_000


def _links(name: str, df: DataFrame) -> DataFrame:
    """One row per row and linking column of a table, from one scan."""
    columns = [F.struct(F.lit(c).alias("column_name"), F.lit(target).alias("target"), F.col(c).cast("bigint").alias("value"))
               for c, target in LINKS[name].items()]
    return df.select(F.lit(name).alias("table_name"), "id", F.explode(F.array(*columns)).alias("link")) \
        .select("table_name", "id", "link.*")


def _broken_links(links: DataFrame, checked: DataFrame, common_rows: int) -> DataFrame:
    """The links with a broken value. Those with a common value are told where they are read, so none is sent to one task."""
    known = F.broadcast(checked.where(F.col("rows") > common_rows).select(*_LINK, F.col("broken").alias("common_broken")))
    told = links.where("value IS NOT NULL").join(known, _LINK, "left")
    others = checked.where("broken").where(F.col("rows") <= common_rows).select(*_LINK)
    return told.where("common_broken").drop("common_broken") \
        .unionByName(told.where("common_broken IS NULL").drop("common_broken").join(others, _LINK))


def check_links(tables: Mapping[str, DataFrame], broken_rows: str, common_rows: int = COMMON_ROWS) -> DataFrame:
    """Count missing and broken links of every table, and write the rows with a broken one.

    A link is missing if it is null, and broken if no row of the table it points to has it as ``id``.
    Tables are taken as they are, copies of a row counted each. Each is read once for the counts:
    its links are brought down to distinct values, and only those are looked up, so a value that a
    large share of all rows holds is one row.

    The folder ``broken_rows`` gets a Parquet table of ``table_name, id, column_name, value``, one
    row per broken link. Returns ``table_name``, ``column_name``, ``rows``, ``missing_links`` and
    ``broken_links``, zeros for an empty table.
    """
    links = reduce(DataFrame.unionByName, [_links(name, tables[name]) for name in LINKS])
    targets = sorted({t for columns in LINKS.values() for t in columns.values()})
    ids = reduce(DataFrame.unionByName, [
        tables[t].select(F.lit(t).alias("target"), F.col("id").cast("bigint").alias("value")) for t in targets
    ]).where("value IS NOT NULL").distinct().withColumn("found", F.lit(True))
    values = links.groupBy(*_LINK, "target").agg(F.count(F.lit(1)).alias("rows"))
    checked = materialize(values.join(ids, ["target", "value"], "left")
                          .withColumn("broken", F.expr("value IS NOT NULL AND found IS NULL")).select(*_LINK, "rows", "broken"))
    _broken_links(links, checked, common_rows).select("table_name", "id", "column_name", "value") \
        .write.mode("overwrite").parquet(broken_rows)

    none = checked.sparkSession.createDataFrame([(t, c, None, 0, False) for t, columns in LINKS.items() for c in columns],
                                                checked.schema)
    return checked.unionByName(none).groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.expr("IF(value IS NULL, rows, 0)")).alias("missing_links"),
        F.sum(F.expr("IF(broken, rows, 0)")).alias("broken_links"))
