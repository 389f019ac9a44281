"""Mixing the documents of many sources to target weights.

Targets share a total by weight, none above a number of repeats of its source. A
low-discrepancy sequence then deals draws to the sources, so every stretch of the mix holds
them in nearly the target shares, and the draws of a source go through its shuffled blocks of
equal word counts again and again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import fresh_dir

#: Draws that make up a mix, about. More give smaller blocks and shares nearer to the targets.
DRAWS = 1 << 20

#: Blocks of a source at least, if it has as many words, so that a tiny one meets its target too.
LEAST_BLOCKS = 64

#: Documents whose word positions one task adds up.
DOCUMENTS_PER_BUCKET = 50_000

_GOLDEN = 0.6180339887498949
_CELLS = 4096


def word_count(text: Column) -> Column:
    """Number of runs without blanks, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, share: float = 1.0, repeats: int = 3) -> DataFrame:
    """The words that each source should give: ``source``, ``source_size``, ``rank``, ``target``.

    ``sizes`` has a row per source. ``weight`` may use ``rank``, the source's place by code
    point from 0, null last. Targets stop at ``repeats`` times the source's size; what is above
    is shared out again by weight until no target is above. With every source at its limit the
    mix is smaller than asked for.
    """
    every, up_to = Window.partitionBy(), Window.orderBy("limit_per_weight", "rank")
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) \
        .withColumn("weight", weight.cast("double")) \
        .withColumn("limit", F.lit(float(repeats)) * F.col("source_size")) \
        .withColumn("limit_per_weight", F.col("limit") / F.nullif("weight", F.lit(0.0))) \
        .withColumn("total", F.sum("source_size").over(every) * share)
    # With the k sources of the smallest limits per weight at their limits, the others get `level`
    # words per unit of weight; the right k is the one with the highest level.
    rest = F.sum("weight").over(every) - F.sum("weight").over(up_to)
    level = F.when(rest > 1e-9, (F.col("total") - F.sum("limit").over(up_to)) / rest)
    return ranked.withColumn("level", level) \
        .withColumn("level", F.greatest(F.max("level").over(every), F.col("total") / F.sum("weight").over(every))) \
        .select("source", "source_size", "rank", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weight: Column, share: float = 1.0, repeats: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words a mix takes from each document: one row per document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of its source),
    ``taken`` (words, repeats counted, at most ``repeats`` times the size) and ``order``, the hash of
    id and text that documents are shuffled by, so reruns agree. A null text has no words and
    gives none.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "mixing")
    docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                F.xxhash64(id_col, text_col).alias("order")).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")) \
        .write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    block = (sizes.agg(F.sum("source_size")).first()[0] or 0) // DRAWS + 1

    width = F.greatest(F.lit(1), F.least(F.lit(block), F.floor(F.col("source_size") / LEAST_BLOCKS)))
    source_targets(sizes.drop("n"), weight, share, repeats).join(sizes.select("source", "n").withColumnRenamed("source", "same"),
                                                                 F.col("source").eqNullSafe(F.col("same"))).drop("same") \
        .withColumn("width", width) \
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("width"))) \
        .withColumn("draws", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)) * F.col("blocks"), F.lit(0.0))) \
        .write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    used = _blocks_used(targets, repeats)

    # Where a document stands among its source's shuffled words: sums by bucket, then inside each.
    buckets = F.floor(F.col("n") / DOCUMENTS_PER_BUCKET) + 1
    placed = rows.join(targets.select(F.col("source").alias("same"), "source_size", "rank", "target", "n", "width"),
                       F.col("source").eqNullSafe(F.col("same"))).drop("same") \
        .withColumn("bucket", F.pmod("order", buckets))
    earlier = Window.partitionBy("rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("rank", "bucket").agg(F.sum("size").alias("in_bucket")) \
        .select("rank", "bucket", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("bucket_start"))
    inside = Window.partitionBy("rank", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    spread = placed.join(starts, ["rank", "bucket"]) \
        .withColumn("start", F.col("bucket_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))) \
        .withColumn("end", F.col("start") + F.col("size"))

    # A document takes part in each block that it touches as often as the block is drawn.
    width = F.col("width")
    touched = spread.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / width), F.floor(F.greatest("start", F.col("end") - 1) / width))))
    words = F.least("end", (F.col("block") + 1) * width) - F.greatest("start", F.col("block") * width)
    return touched.join(used, ["rank", "block"], "left") \
        .groupBy("doc_id", "source", "size", "source_size", "target", "rank", "start", "order") \
        .agg(F.sum(words * F.coalesce("times", F.lit(0))).alias("taken")) \
        .select("doc_id", "source", "size", "source_size", "target", "taken", "order")


def mixed_documents(docs: DataFrame, weight: Column, share: float = 1.0, repeats: int = 3,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    Documents are taken whole: the words that the mix takes are rounded to full copies. One without
    words is never taken.
    """
    mix = mix_sources(docs, weight, share, repeats, id_col, text_col, source_col)
    copies = mix.groupBy("order").agg(F.round(F.sum("taken") / F.nullif(F.sum("size"), F.lit(0))).cast("int").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.xxhash64(id_col, text_col).alias("order"))
    return rows.join(copies, "order").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def draw_schedule(targets: DataFrame, repeats: int) -> DataFrame:
    """The order of the mix: ``draw``, the source's ``rank``, and the ``block`` of it that comes next."""
    total = round(targets.agg(F.sum("draws")).first()[0] or 0)
    upper = F.sum("draws").over(Window.orderBy("rank")) / F.sum("draws").over(Window.partitionBy())
    shares = targets.where("draws > 0").withColumn("high", upper) \
        .withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("rank"))) \
        .withColumn("high", F.when(F.lead("rank").over(Window.orderBy("rank")).isNull(), F.lit(1.0)).otherwise(F.col("high"))) \
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))))
    points = targets.sparkSession.range(total).select(F.col("id").alias("draw"), ((F.col("id") + 0.5) * _GOLDEN % 1).alias("point")) \
        .withColumn("cell", F.floor(F.col("point") * _CELLS))
    return points.join(shares, "cell").where("point >= low AND point < high") \
        .withColumn("turn", F.row_number().over(Window.partitionBy("rank").orderBy("draw")) - 1) \
        .where(F.col("turn") < repeats * F.col("blocks")) \
        .select("draw", "rank", (F.col("turn") % F.col("blocks")).alias("block"))


def _blocks_used(targets: DataFrame, repeats: int) -> DataFrame:
    return draw_schedule(targets, repeats).groupBy("rank", "block").agg(F.count("*").alias("times"))
