"""Raw tables kept current from a database's change log.

A change has the table's columns, a number ``change`` and a flag ``deleted``. Of the changes of an id, the one with
the highest number decides, so they may arrive in any order and more than once. A deleted row leaves
only its id and number behind, which keep late changes from bringing it back.

A table's rows lie in buckets by id. A batch writes the buckets that it touches anew, under its own
number, and then lists them as complete; readers take each bucket's last complete version. A batch that
was stopped and comes again replaces what it had left. Older versions stay until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.plans.layers import raw_rows
from canopy.sources.tables import list_folder

#: Buckets of a table. A batch with few changes writes few of them.
BUCKETS = 64


def _last_changes(changes: DataFrame) -> DataFrame:
    """The change with the highest number of each id; a deletion without the row's values.

    Changes are dealt out by bucket, as they are written, so they are exchanged only once.
    """
    values = [c for c in changes.columns if c not in ("id", "change", "deleted", "bucket")]
    kept = F.struct("change", "deleted", *[F.when(~F.col("deleted"), F.col(f"`{c}`")).alias(c) for c in values])
    return changes.repartition("bucket").groupBy("bucket", "id").agg(F.max_by(kept, "change").alias("last")).select("bucket", "id", "last.*")


def _current(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """Every bucket's last complete version, of the batches before ``before`` if given."""
    if not list_folder(spark, f"{folder}/complete"):
        return None
    complete = spark.read.parquet(f"{folder}/complete")
    if before is not None:
        complete = complete.where(F.col("batch") < before)
    newest = complete.groupBy("bucket").agg(F.max("batch").alias("batch"))  # a row per bucket at most
    return spark.read.parquet(f"{folder}/rows").join(F.broadcast(newest), ["bucket", "batch"]).drop("batch")


def apply_changes(spark: SparkSession, changes: DataFrame, batch: int, folder: str, now=None, buckets: int = BUCKETS) -> None:
    """Bring the raw table in ``folder`` up to date with ``changes``, as batch number ``batch``.

    ``buckets`` must stay the same for a folder.
    """
    part = f"batch={batch}"
    # Copies of a change need no look here: one change of each id is kept below.
    new = raw_rows(changes, now).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]  # numbers below `buckets`
    if not touched:
        return
    before = _current(spark, folder, batch)
    known = new if before is None else new.unionByName(before.where(F.col("bucket").isin(touched)))
    _last_changes(known).write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/rows/{part}")
    spark.createDataFrame([(b,) for b in touched], "bucket int").coalesce(1).write.mode("overwrite").parquet(f"{folder}/complete/{part}")


def read_changed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after the last complete batch, without deleted rows."""
    rows = _current(spark, folder)
    if rows is None:
        raise FileNotFoundError(f"no change has been applied in {folder}")
    return rows.where("NOT deleted").drop("bucket", "change", "deleted")


def stream_change_log(spark: SparkSession, incoming: str, folder: str, checkpoint: str, now=None,
                      max_files_per_trigger: int | None = None, until_caught_up: bool = True) -> StreamingQuery:
    """Keep one raw table current with the change files that arrive in ``incoming``.

    Started again with the same ``checkpoint``, the query goes on after the last complete batch.
    """
    reader = spark.readStream.schema(spark.read.parquet(incoming).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(incoming).writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda changes, number: apply_changes(spark, changes, number, folder, now))
    query = (writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")).start()
    if until_caught_up:
        query.awaitTermination()
    return query
