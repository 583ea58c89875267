"""Hourly history responses ingested as a restartable stream.

Each micro-batch keeps, per workspace and window, only a response newer
(by fetched_at, then response_id) than the one already applied, and applies it
with the batch job's window replacement.  A small ledger table records the
applied version of every window; it is written after the tables, so a batch
replayed after a crash re-applies the same responses to the same effect.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.operators.tables import read_current, switch_table
from airlake.plans.history import SensorTables
from airlake.session import job_dir, prepare, stream_checkpoint
from airlake.sources import archive, tables
from airlake.sources import history as src_history

LEDGER = T.StructType(
    [
        T.StructField("workspace_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("response_id", T.LongType()),
    ]
)


def _newer_than(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows of ``candidates`` newer than the ledger's row for their window."""
    old = ledger.select(
        "workspace_id",
        "window_start",
        F.struct(F.col("fetched_at").alias("f"), F.col("response_id").alias("r")).alias("_old"),
    )
    new_version = F.struct(F.col("fetched_at").alias("f"), F.col("response_id").alias("r"))
    return (
        candidates.join(old, ["workspace_id", "window_start"], "left")
        .filter(F.col("_old").isNull() | (new_version > F.col("_old")))
        .drop("_old")
    )


def _merge_ledger(spark: SparkSession, path: str, applied: DataFrame) -> None:
    current = read_current(spark, path, LEDGER)
    merged = (
        current.unionByName(applied.select(*LEDGER.fieldNames()))
        .groupBy("workspace_id", "window_start")
        .agg(F.max(F.struct("fetched_at", "response_id")).alias("v"))
        .select("workspace_id", "window_start", "v.fetched_at", "v.response_id")
    )
    switch_table(merged, path)


def apply_response_batch(spark: SparkSession, store: SensorTables, batch: DataFrame) -> None:
    """Apply one micro-batch of history responses to ``store``."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fetched = archive.latest_fetches(batch)
        to_archive = _newer_than(fetched, read_current(spark, f"{store.folder}/archived", LEDGER))
        store.archive(to_archive)
        _merge_ledger(spark, f"{store.folder}/archived", to_archive)

        store.report_rejected(batch)

        latest = src_history.latest_usable(batch)
        newer = _newer_than(latest, read_current(spark, f"{store.folder}/applied", LEDGER))
        newer = newer.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.apply(newer)
            _merge_ledger(spark, f"{store.folder}/applied", newer)
        finally:
            newer.unpersist()
    finally:
        batch.unpersist()


def run_response_stream(spark: SparkSession, source_dir: str, store: SensorTables, checkpoint: str) -> None:
    """Process every response file present in ``source_dir`` and stop."""
    stream = tables.stream_input(spark, source_dir, "history_responses")
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: apply_response_batch(spark, store, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the responses onto the stored messages' raw and clean tables
    and return the clean table after the stream."""
    prepare(spark)
    folder = job_dir(spark, "stream_ingest", source_dir)
    store = SensorTables(spark, folder)
    if not store.exists():
        store.load_messages(tables.read_messages(spark, source_dir))
    checkpoint = stream_checkpoint(spark, "stream_ingest", folder)
    run_response_stream(spark, source_dir, store, checkpoint)
    return store.clean().drop("day")
