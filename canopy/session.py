"""Session defaults, the run's clock and shared working folders."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The fixed "now" of a run unless the caller passes another one. One value per run keeps
#: results reproducible: a rerun with the same sources and clock gives the same tables.
DEFAULT_NOW = "2024-07-01 00:00:00"


def now_literal(now: str | _dt.datetime | None = None) -> Column:
    """The run's clock as a TIMESTAMP_NTZ literal.

    Strings are cast, not parsed through Python's local zone, so the value is the same
    wall-clock time whatever zone the driver or the session uses.
    """
    if now is None:
        now = DEFAULT_NOW
    if isinstance(now, _dt.datetime):
        now = now.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(now)).cast("timestamp_ntz")


def build_session(
    master: str | None = None,
    app_name: str = "canopy",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs rely on.

    * UTC session zone: text times are wall-clock values without zone.
    * Adaptive execution with skew-join splitting and partition coalescing: hot keys
      (one account holds a large share of all waterings) are split at run time and
      small lookup sides are broadcast only after their real size is measured.
    * RocksDB state for streaming deduplication, whose state grows with the stream.
    * Arrow batches of at most 2,000 values for the entity decoder, so batches of long
      article texts stay small in the Python workers.
    * A temporary checkpoint folder for local sessions that name none; checkpoint
      files Spark wrote are removed once nothing refers to them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    A local session that names none gets a new temporary folder. On a cluster that would put
    each executor's files on its own disk, so there a missing setting is an error.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
        folder = tempfile.mkdtemp(prefix="canopy-checkpoints-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint folder, for one run's intermediate tables."""
    return f"{checkpoint_dir(spark)}/canopy/{label}-{uuid.uuid4().hex[:12]}"
