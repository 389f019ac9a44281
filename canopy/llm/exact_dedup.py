"""Exact deduplication of documents through an extendible-hash index on shared files.

Every text gets a 64-bit key. A directory over the leading bits of the keys is doubled until
each bucket is small enough; a bucket keeps as few bits as it needs. Range-partitioned owner
tasks write the buckets as files. Texts under a key that occurs more than once are then
compared byte by byte, so equal keys of different texts only form a chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import fresh_dir

#: Distinct keys that a bucket may hold before it is split.
BUCKET_KEYS = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; empty for null."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _slot(depth: int) -> Column:
    """The first ``depth`` bits of ``key``."""
    return F.shiftrightunsigned("key", 64 - depth)


def build_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """The directory over distinct ``key`` values and its depth in bits.

    Each ``slot`` (the leading bits) names its ``bucket``, the first slot that shares it, and the
    bucket's own ``bits``. The directory doubles until no slot holds more than ``bucket_keys``.
    """
    depth = max(1, (keys.count() // bucket_keys).bit_length())
    while True:
        slots = keys.groupBy(_slot(depth).alias("slot")).agg(F.count("*").alias("keys"))
        if depth >= 48 or (slots.agg(F.max("keys")).first()[0] or 0) <= bucket_keys:
            break
        depth += 1
    step = F.expr(f"shiftleft(1L, {depth} - bits)")
    levels = slots.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(depth)))) \
        .withColumn("bucket", F.floor(F.col("slot") / step) * step)
    fitting = levels.groupBy("bits", "bucket").agg(F.sum("keys").alias("keys"), F.collect_list("slot").alias("slots")) \
        .where((F.col("keys") <= bucket_keys) | (F.col("bits") == depth)) \
        .withColumn("slot", F.explode("slots"))
    return fitting.groupBy("slot").agg(F.min(F.struct("bits", "bucket")).alias("own")) \
        .select("slot", "own.bucket", "own.bits"), depth


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of a
    group, the row with the largest id stays, and of rows repeated with that id, one.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``row`` (the order
    in which the rows were read) and ``bucket``.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "exact-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), lower_ascii(F.col(text_col)).alias("text"))
    texts.select("doc_id", F.xxhash64("text").alias("key"), F.unhex(F.sha2("text", 256)).alias("digest"),
                 F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    # One entry per distinct text, so a group of any size takes one place in its bucket.
    rows.groupBy("key", "digest").agg(F.count("*").alias("copies"), F.max(F.struct("doc_id", "row")).alias("newest")) \
        .write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    directory, depth = build_directory(entries.select("key").distinct(), bucket_keys)
    owned = entries.withColumn("slot", _slot(depth)).join(directory, "slot").drop("slot")
    chain = Window.partitionBy("bucket", "key")
    owned.repartitionByRange("bucket").withColumn("chain", F.count("*").over(chain)).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    # Only texts whose key occurs again are read again and compared.
    repeated = index.where("copies > 1 OR chain > 1")
    doubtful = rows.join(repeated.select("key").distinct(), "key", "left_semi").select("doc_id").distinct()
    same = texts.alias("t").join(doubtful.alias("d").hint("shuffle_hash"), F.expr("t.doc_id <=> d.doc_id"), "left_semi") \
        .groupBy(F.xxhash64("text").alias("key"), "text").agg(F.count("*").alias("group_size")).where("group_size > 1") \
        .select("key", F.unhex(F.sha2("text", 256)).alias("digest"), "group_size")
    groups = same.join(repeated.select("key", "digest", "newest", "bucket"), ["key", "digest"])
    return rows.join(groups, ["key", "digest"], "left").select(
        "doc_id", F.when(F.col("newest").isNull(), F.col("doc_id")).otherwise(F.col("newest.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("newest.row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "row")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without repeated texts, with all their columns.

    Rows that repeat both the id and the text of a row that stays count as that row: one stays.
    """
    marked = mark_copies(docs, id_col, text_col).where("group_size > 1")
    own_id, own_text = F.col(id_col).cast("long"), F.sha2(lower_ascii(F.col(text_col)), 256)
    gone = marked.where("NOT kept").groupBy(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_text")) \
        .agg(F.max(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("repeated"))
    tagged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                         own_id.alias("own_id"), own_text.alias("own_text")) \
        .join(gone, F.col("own_id").eqNullSafe(F.col("gone_id")) & (F.col("own_text") == F.col("gone_text")), "left")
    single = tagged.where("gone_text IS NULL").select("document.*")
    repeated = tagged.where("repeated").groupBy("own_id", "own_text").agg(F.first("document").alias("document")).select("document.*")
    return single.unionByName(repeated)
