"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import hashlib
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

LAKE_CONF = "spark.airlake.lake.dir"

TASK_BYTES = "16m"  # about a million messages
SHUFFLE_PARTS = "400"  # at most; small ones are merged up to TASK_BYTES

_saved_at = WeakKeyDictionary()  # folders that materialized() wrote, by the frame that reads them


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Instants are stored and compared in UTC; London wall-clock time is always
    derived explicitly, never taken from the session zone.

    Sensor rows compress to a few bytes each, in files and in shuffles.  Spark
    sizes tasks by compressed bytes, so its defaults give a task ten million rows
    and more, which don't fit in memory when it sorts them.  Shuffles start with
    many parts: Spark merges small ones but can't split a part that keys keep
    together, so with few of them tasks would grow with the tables.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", SHUFFLE_PARTS)
    return spark


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write.

    ``spark.airlake.lake.dir`` wins; otherwise a folder under the session's
    warehouse directory, which on a cluster is shared storage.
    """
    root = spark.conf.get(LAKE_CONF, None)
    return (root or f"{_warehouse(spark)}/airlake").rstrip("/")


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder holding the tables of one named job over one input folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{lake_root(spark)}/{job}/{tag}"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: ``spark.checkpoint.dir`` when the
    cluster names one, else a folder inside the lake."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{lake_root(spark)}/_checkpoints"


def is_folder(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(target) and fs.getFileStatus(target).isDirectory())


def materialized(df):
    """``df`` computed once and written as Parquet in the shared checkpoint
    folder, with its lineage cut.  Later plans read the saved columns they
    need instead of recomputing the rows, and a lost executor costs a
    re-read, not a recomputation.  (An RDD checkpoint would compute the rows
    twice and store them without column pruning.)  The file system deletes
    the copy when the application ends."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/frames/{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    saved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    saved.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(saved)
    copy = spark.read.schema(df.schema).parquet(path)
    _saved_at[copy] = path
    return copy


def discard(*copies) -> None:
    """Delete what :func:`materialized` wrote for these frames, before the
    application ends.  Nothing that is still to be computed may read them."""
    for copy in copies:
        spark = copy.sparkSession
        saved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_saved_at.pop(copy))
        saved.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(saved, True)


def stream_checkpoint(spark: SparkSession, job: str, table_folder: str) -> str:
    """Checkpoint folder of a stream writing the tables in ``table_folder``;
    tied to that folder, so a stream into other tables starts afresh."""
    tag = hashlib.sha1(table_folder.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{job}/{tag}"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
