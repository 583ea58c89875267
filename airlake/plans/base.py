"""Lazy builders of the main tables from an input folder.

Each returns a DataFrame plan over the input tables; nothing runs until the
caller acts, so the reports below compose them into single plans that Catalyst
prunes and pushes down as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions import co2_excess, local_time
from airlake.operators import joins, messages, windows
from airlake.operators.deployments import deployment_rows
from airlake.operators.devices import device_versions, latest_devices
from airlake.schemas import READING_COLUMNS, READING_CONTEXT_COLUMNS
from airlake.session import materialized, prepare
from airlake.sources import devices as device_source
from airlake.sources import sheets, tables

# Open deployments end here in the reports over the archived period
# (2021-09-20 to 2021-11-15); pass ``as_of=None`` to use the current time.
REPORT_AS_OF = "2021-11-16 00:00:00"

# Rows of the reading view repeat where deployments overlap; this order is
# total on them.
READING_ORDER = ["time_utc", "device_id", "start_time"]


def raw(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return messages.raw_rows(tables.read_messages(spark, source_dir))


def rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return messages.minute_rollup(tables.read_messages(spark, source_dir))


def clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.complete(rollup(spark, source_dir))


def device(spark: SparkSession, source_dir: str) -> DataFrame:
    """The device table that applying every snapshot in fetch order gives."""
    prepare(spark)
    listed = device_source.listed_devices(tables.read_snapshots(spark, source_dir))
    return latest_devices(device_versions(listed)).drop("version")


def deployment(spark: SparkSession, source_dir: str, strict: bool = True) -> DataFrame:
    prepare(spark)
    records = sheets.sheet_records(tables.read_sheet(spark, source_dir))
    return deployment_rows(records, strict=strict)


def context_from(clean_df: DataFrame, device_df: DataFrame, deployment_df: DataFrame, as_of, keep: tuple = ()) -> DataFrame:
    """Every clean reading with device and deployment context.

    Columns are those of the reading view's first 20, plus the deployment's
    ``start_time`` (NULL when none matched) and those named in ``keep``.
    """
    df = clean_df.withColumnRenamed("time_", "time_utc")
    df = joins.attach_device(df, device_df)
    dep = deployment_df.drop("verbose_name")
    df = joins.attach_deployment(df, dep, as_of, "time_utc")
    df = df.withColumn("time_europe_london", local_time(F.col("time_utc"))).withColumn(
        "co2_excess", co2_excess(F.col("co2"), F.col("co2_baseline"))
    )
    return df.select(*READING_CONTEXT_COLUMNS, "start_time", *keep)


def context(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF, keep: tuple = ()) -> DataFrame:
    return context_from(clean(spark, source_dir), device(spark, source_dir), deployment(spark, source_dir), as_of, keep)


def reading_from(
    ctx: DataFrame,
    day_tz: str = "Europe/London",
    plain_rolling: bool = False,
    materialize: bool = True,
    saved: bool = False,
    by_day: bool = False,
) -> DataFrame:
    """The reading view over context rows: daily area and zone statistics by
    ``day_tz`` date and rolling zone CO2 over all days.  Keeps ``start_time``
    and adds ``day``; ordering is left to the caller.

    The statistics read the context rows five times (two daily aggregates,
    and the counts, tails and rows of the rolling windows), so with
    ``materialize`` the context is computed once and checkpointed first.
    ``saved`` says that it already is.  With neither, no row is computed here.

    With ``by_day`` each task of the result holds one or a few days, ready to be
    written by day.  Tasks then sort their rows again, so blocks are smaller.
    """
    if materialize:
        ctx = materialized(ctx)
    ctx = ctx.withColumn("day", F.to_date(F.from_utc_timestamp(F.col("time_utc"), day_tz)))
    save = {"save": materialized} if materialize or saved else {}
    if plain_rolling:
        df = windows.rolling_by_zone_plain(ctx, "zone", READING_ORDER)
    else:
        blocks = {"within": "day", "rows_per_task": 250_000} if by_day else {}
        df = windows.rolling_by_zone(ctx, "zone", READING_ORDER, **blocks, **save)
    df = windows.daily_stats(df, "area", "day", "area", of=ctx, **save)
    df = windows.daily_stats(df, "zone", "day", "zone", of=ctx, **save)
    return df.select(*READING_COLUMNS, "start_time", "day")


def reading(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reading_from(context(spark, source_dir, as_of))

