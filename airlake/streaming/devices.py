"""The device table kept current from a stream of catalogue snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.plans.devices import merge_devices
from airlake.schemas import DEVICE_COLUMNS
from airlake.session import job_dir, prepare, stream_checkpoint
from airlake.sources import tables
from airlake.operators.tables import read_current
from airlake.plans.devices import DEVICE_STORED


def device_sync_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every snapshot file as it arrives; returns the device table.

    Each batch merges by version (fetched_at, snapshot_id), so an older
    snapshot arriving late never overwrites newer values, and a replayed batch
    changes nothing.
    """
    prepare(spark)
    folder = job_dir(spark, "device_sync_stream", source_dir)
    path = f"{folder}/device"
    checkpoint = stream_checkpoint(spark, "device_sync_stream", folder)
    stream = tables.stream_input(spark, source_dir, "device_snapshots")
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: merge_devices(spark, df, path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(spark, path, DEVICE_STORED).select(*DEVICE_COLUMNS)
