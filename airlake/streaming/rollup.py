"""The per-minute rollup kept current from a stream of messages.

State lives in a day-partitioned table of every device-minute, complete or
not.  Each micro-batch rolls its own messages up, merges them with the stored
minutes of the days it touches (maxima merge exactly, in any order and any
number of times) and rewrites those days of the rollup and the clean table.
Late messages update their minute however late they come; nothing is dropped
by a watermark, and no state grows inside the streaming engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions import parse_instant, utc_day
from airlake.operators import messages
from airlake.operators.day_tables import DayTables
from airlake.plans.ingest import CLEAN_STORED
from airlake.schemas import CLEAN_METRICS
from airlake.session import job_dir, prepare, stream_checkpoint
from airlake.sources import tables as inputs


def merge_minutes(tables: DayTables, batch: DataFrame) -> None:
    """Merge a batch of messages into the ``rollup`` and ``clean`` tables."""
    partial = messages.minute_rollup(batch).withColumn("day", utc_day("time_"))
    days = sorted(r["day"] for r in batch.select(utc_day(parse_instant("time_")).alias("day")).distinct().collect())
    if not days:
        return
    merged = (
        tables.read("rollup", days)
        .unionByName(partial)
        .groupBy("device_id", "time_", "day")
        .agg(*[F.max(m).alias(m) for m in CLEAN_METRICS])
    )
    tables.stage("rollup", merged, days)
    tables.stage("clean", messages.complete(tables.staged("rollup")), days)
    tables.commit()


def minute_rollup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered messages into the clean table; returns it."""
    prepare(spark)
    folder = job_dir(spark, "minute_rollup_stream", source_dir)
    tables = DayTables(spark, folder, {"rollup": CLEAN_STORED, "clean": CLEAN_STORED})
    checkpoint = stream_checkpoint(spark, "minute_rollup_stream", folder)
    stream = inputs.stream_input(spark, source_dir, "sensor_messages")
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: merge_minutes(tables, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read("clean").drop("day")
