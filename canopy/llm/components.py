"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` has the long columns ``a`` and ``b``. Links are turned toward the smallest
    neighbour, in turn among larger and smaller ones, until each node points at the smallest of
    its component. No step gathers a node's neighbours; each is written below the checkpoint
    folder, which cuts the lineage.
    """
    spark = links.sparkSession
    folder, turn, before = fresh_dir(spark, "components"), 0, None
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(edges.select("b", "b").distinct())
        before, turn = state, turn + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.where("a != b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        edges = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b") \
            .union(least).distinct()
