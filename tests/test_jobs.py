"""Whole jobs: reruns, restarts, streams against batches, the archive."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airlake.plans import base, devices, ingest, materialize, reading
from airlake.session import job_dir
from airlake.streaming import devices as stream_devices
from airlake.streaming import ingest as stream_ingest
from airlake.streaming import rollup as stream_rollup
from conftest import data_dir

TABLES = ["sensor_messages", "history_responses", "device_snapshots", "deployment_sheet"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def landing(src: str, split: dict[str, list]) -> str:
    """A copy of ``src`` where each table in ``split`` arrives as several
    files, one per list of row positions, in list order."""
    folder = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    for t in TABLES:
        table = pq.read_table(f"{src}/{t}.parquet")
        if t not in split:
            shutil.copy(f"{src}/{t}.parquet", f"{folder}/{t}.parquet")
            continue
        for i, positions in enumerate(split[t]):
            pq.write_table(table.take(positions), f"{folder}/{t}-{i:04d}.parquet")
            os.utime(f"{folder}/{t}-{i:04d}.parquet", (1_000_000 + i, 1_000_000 + i))
    return folder


def test_minute_rollup_stream_resumes_after_a_stop(spark, lake):
    src = data_dir("sf0.001")
    n = pq.read_metadata(f"{src}/sensor_messages.parquet").num_rows
    positions = list(range(n))
    halves = [positions[::2], positions[1::2]]
    folder = landing(src, {"sensor_messages": halves[:1]})
    stream_rollup.minute_rollup_stream(spark, folder)
    table = pq.read_table(f"{src}/sensor_messages.parquet")
    pq.write_table(table.take(halves[1]), f"{folder}/sensor_messages-0001.parquet")
    out = rows(stream_rollup.minute_rollup_stream(spark, folder))
    assert out == rows(base.clean(spark, src))


def test_device_stream_equals_device_sync_when_snapshots_arrive_late(spark, lake):
    src = data_dir("sf0.01")
    n = pq.read_metadata(f"{src}/device_snapshots.parquet").num_rows
    folder = landing(src, {"device_snapshots": [[i] for i in reversed(range(n))]})
    streamed = rows(stream_devices.device_sync_stream(spark, folder))
    assert streamed == rows(devices.device_sync(spark, src))


def test_materialized_reading_equals_the_view_and_reruns_rewrite_nothing(spark, lake):
    src = data_dir("sf0.001")
    stored = materialize.reading_materialize(spark, src)
    view = reading.reading_view(spark, src)
    assert rows(stored.drop("day")) == rows(view)
    context = base.context(spark, src)
    tables = materialize.reading_tables(spark, job_dir(spark, "reading_materialize", src), context)
    assert materialize.store_reading(tables, context) == []


def test_one_changed_reading_rewrites_only_the_days_it_reaches(spark, lake):
    context = base.context(spark, data_dir("sf0.001"))
    tables = materialize.reading_tables(spark, f"{lake}/view", context)
    every = materialize.store_reading(tables, context)
    one = context.where("zone IS NOT NULL").orderBy("time_utc", "device_id").first()
    chosen = (F.col("device_id") == one.device_id) & (F.col("time_utc") == one.time_utc)
    for changed in (
        context.withColumn("co2", F.when(chosen, F.col("co2") + 5000).otherwise(F.col("co2"))),
        context.where(~chosen),
    ):
        days = materialize.store_reading(tables, changed)
        assert one.time_utc.date() in days and len(days) < len(every) / 2
        full = base.reading_from(changed).select(*tables.read("reading").columns)
        about = lambda df: rows(df.select(*(F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes)))
        assert about(tables.read("reading")) == about(full)


def test_every_minute_is_clean_or_quarantined(spark, lake):
    src = data_dir("sf0.001")
    rollup = ingest.minute_rollup(spark, src).count()
    assert rollup == ingest.clean_rebuild(spark, src).count() + ingest.incomplete_minutes(spark, src).count()
