"""The reading view and the reports over it.

The view joins every clean reading to its device and to every deployment of
that device's serial number covering the reading's time, then adds CO2 above
baseline, daily statistics per area and per zone on the London date, and
rolling CO2 per zone.  Reports filter or group its rows; filters always come
after the statistics, which cover the whole input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions import local_day, local_time, site_matches, utc_day
from airlake.operators import windows
from airlake.plans import base
from airlake.schemas import READING_COLUMNS
from airlake.session import materialized
from airlake.sources.export import write_csv_export

SITE_EXTRACT_COLUMNS = [
    "serial_number",
    "verbose_name",
    "time_europe_london",
    "area",
    "room",
    "air_quality",
    "co2",
    "humidity",
    "temperature",
]

# The researchers' example: sites like '%Hall%', local time from 30 October
# to 1 November 2021, both ends included.
EXTRACT_START = "2021-10-30 00:00:00"
EXTRACT_END = "2021-11-01 00:00:00"
EXTRACT_SITE = "%Hall%"


def reading_context(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Clean readings with device and deployment context, London time and
    CO2 above baseline; a reading matching k deployments appears k times."""
    return base.context(spark, source_dir, as_of)


def reading_view(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """The main product: 41 columns, ordered by time_utc then device_id.
    SQL users find it under the name ``reading`` afterwards."""
    df = base.reading(spark, source_dir, as_of)
    df = df.orderBy(*[F.col(c).asc_nulls_first() for c in base.READING_ORDER]).select(*READING_COLUMNS)
    df.createOrReplaceTempView("reading")
    return df


def zone_rolling_co2(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """The rolling zone CO2 statistics on their own."""
    ctx = materialized(base.context(spark, source_dir, as_of))
    df = windows.rolling_by_zone(ctx, "zone", base.READING_ORDER, save=materialized)
    return df.select(
        "zone",
        "device_id",
        "time_utc",
        "start_time",
        "co2",
        "co2_mean_rolling_5_rows",
        "co2_min_rolling_30_rows",
        "co2_max_rolling_30_rows",
    )


def _day_summary(spark, source_dir, key, day_fn, as_of) -> DataFrame:
    ctx = base.context(spark, source_dir, as_of).withColumn("day", day_fn(F.col("time_utc")))
    return windows.group_summary(ctx, key, "day")


def area_day_summary(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Daily statistics per area and London day."""
    return _day_summary(spark, source_dir, "area", local_day, as_of)


def zone_day_summary(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Daily statistics per zone and London day."""
    return _day_summary(spark, source_dir, "zone", local_day, as_of)


def area_day_summary_utc(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Daily statistics per area with the day taken as the UTC date."""
    return _day_summary(spark, source_dir, "area", utc_day, as_of)


def site_day_summary(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Per site and London day: readings, active devices and CO2 levels."""
    ctx = base.context(spark, source_dir, as_of).filter(F.col("site").isNotNull())
    return (
        ctx.withColumn("day", local_day(F.col("time_utc")))
        .groupBy("site", "day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("device_id").alias("n_devices"),
            F.avg("co2").alias("co2_mean"),
            F.max("co2").alias("co2_max"),
            F.max("co2_excess").alias("co2_excess_max"),
        )
    )


def extract_from(
    reading: DataFrame, start: str = EXTRACT_START, end: str = EXTRACT_END, site_like: str = EXTRACT_SITE
) -> DataFrame:
    """Nine columns of the reading view, or of its context, for matching sites
    over a local-time range, both ends included."""
    local = F.col("time_europe_london")
    cond = (
        (local >= F.lit(start).cast("timestamp_ntz"))
        & (local <= F.lit(end).cast("timestamp_ntz"))
        & site_matches(F.col("site"), site_like)
    )
    return reading.filter(cond).select(*SITE_EXTRACT_COLUMNS)


def site_extract(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """The researchers' query.  None of its columns is a statistic of the
    reading view, so the context rows answer it."""
    return extract_from(base.context(spark, source_dir, as_of))


def reading_preview(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the site extract in time order."""
    order = ["time_europe_london", "serial_number", "area", "room"]
    return site_extract(spark, source_dir, as_of).orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def site_extract_csv(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Writes the site extract as a CSV file with a header line, named with
    the run's timestamp, and returns the file read back."""
    from airlake.session import job_dir

    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    folder = f"{job_dir(spark, 'site_extract_csv', source_dir)}/site_extract_{stamp}"
    extract = site_extract(spark, source_dir, as_of)
    return write_csv_export(spark, extract, folder, f"site_extract_{stamp}.csv")


def deployment_summary(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Per deployment: readings, first and last, mean CO2 and mean excess."""
    ctx = base.context(spark, source_dir, as_of).filter(F.col("start_time").isNotNull())
    return ctx.groupBy("serial_number", "start_time").agg(
        F.first("site").alias("site"),
        F.first("area").alias("area"),
        F.first("zone").alias("zone"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("time_utc").alias("first_time"),
        F.max("time_utc").alias("last_time"),
        F.avg("co2").alias("co2_mean"),
        F.avg("co2_excess").alias("co2_excess_mean"),
    )


def undeployed_readings(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Clean readings of known devices that no deployment covers, per device
    and London day."""
    ctx = base.context(spark, source_dir, as_of)
    ctx = ctx.filter(F.col("serial_number").isNotNull() & F.col("start_time").isNull())
    return (
        ctx.withColumn("day", local_day(F.col("time_utc")))
        .groupBy("device_id", "serial_number", "day")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def zone_time_ties(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Zone readings that tie on time, where rolling order depends on ties."""
    ctx = base.context(spark, source_dir, as_of)
    return (
        ctx.groupBy("zone", "time_utc")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("device_id").alias("n_devices"))
        .filter(F.col("n_rows") >= 2)
    )



def zone_hour_summary(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Per zone and hour: readings, devices and mean CO2, humidity and
    temperature, a table about thirty times smaller than the view for
    dashboards.

    Hours are UTC hours, so the repeated London hour of the autumn change
    stays two rows; ``hour_europe_london`` labels each with its wall-clock
    start.  Readings without a location form the NULL zone's rows.
    """
    ctx = base.context(spark, source_dir, as_of)
    hour = F.date_trunc("hour", F.col("time_utc"))
    return (
        ctx.groupBy("zone", hour.alias("hour_utc"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("device_id").alias("n_devices"),
            F.avg("co2").alias("co2_mean"),
            F.avg("humidity").alias("humidity_mean"),
            F.avg("temperature").alias("temperature_mean"),
        )
        .select(
            "zone",
            "hour_utc",
            local_time(F.col("hour_utc")).alias("hour_europe_london"),
            "n_rows",
            "n_devices",
            "co2_mean",
            "humidity_mean",
            "temperature_mean",
        )
    )


# Indoor CO2 level above which ventilation guidance asks for action, in ppm.
CO2_LIMIT = 1000.0

# Silence longer than this ends a run of high readings: nobody knows what the
# air was like in between.
RUN_GAP_MINUTES = 30


def co2_exceedance_minutes(
    spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF, limit: float = CO2_LIMIT
) -> DataFrame:
    """Per site and London day: the minutes with readings, those whose
    highest CO2 is above ``limit``, the time spent above it, and the longest
    run above it (its length in elapsed minutes, first and last minute).

    Sensors report every few minutes, so time is counted from the first to the
    last high reading of a run, not by readings; see :func:`exceedance_runs`.
    The first aggregate leaves at most one row per site and minute (1,500 a
    day), so the windows that number the runs work on bounded groups however
    many sensors a site has.
    """
    ctx = base.context(spark, source_dir, as_of).filter(F.col("site").isNotNull())
    return exceedance_runs(ctx.withColumn("day", local_day(F.col("time_utc"))), ["site", "day"], limit)


def exceedance_runs(
    df: DataFrame, keys: list[str], limit: float, value: str = "co2", gap_minutes: int = RUN_GAP_MINUTES
) -> DataFrame:
    """Per ``keys`` group of ``df`` (rows with ``time_utc`` and ``value``):
    minutes with rows, minutes whose highest ``value`` is above ``limit``,
    elapsed minutes above it, and the longest run above it (ties go to the
    earliest run).

    A run goes on until a minute at or below the limit, one without a value,
    or more than ``gap_minutes`` of silence.  It lasts from its first minute
    to the end of its last one, both included.
    """
    minutes = df.groupBy(*keys, F.col("time_utc").alias("minute")).agg(
        F.coalesce(F.max(value) > F.lit(limit), F.lit(False)).alias("above")
    )
    order = Window.partitionBy(*keys).orderBy("minute")
    silent = F.unix_seconds("minute") - F.unix_seconds(F.lag("minute").over(order)) > gap_minutes * 60
    begins = silent | (F.col("above") != F.lag("above").over(order))
    numbered = minutes.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("run", F.sum("begins").over(order))
    runs = numbered.groupBy(*keys, "above", "run").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("minute").alias("first"),
        F.max("minute").alias("last"),
    )
    elapsed = F.floor((F.unix_seconds("last") - F.unix_seconds("first")) / 60) + 1
    runs = runs.withColumn("elapsed", F.when(F.col("above"), elapsed))
    # Longest first, then earliest: the greatest (elapsed, -start) among runs above.
    rank = F.struct(F.col("elapsed"), -F.unix_micros(F.col("first")))
    longest = F.max(F.when(F.col("above"), F.struct(rank.alias("rank"), "elapsed", "first", "last")))
    return runs.groupBy(*keys).agg(
        F.sum("n").alias("n_minutes"),
        F.coalesce(F.sum(F.when(F.col("above"), F.col("n"))), F.lit(0)).alias("n_minutes_above"),
        F.coalesce(F.sum("elapsed"), F.lit(0)).alias("elapsed_minutes_above"),
        longest.alias("longest"),
    ).select(
        *keys,
        "n_minutes",
        "n_minutes_above",
        "elapsed_minutes_above",
        F.coalesce(F.col("longest.elapsed"), F.lit(0)).cast("long").alias("longest_run_minutes"),
        F.col("longest.first").alias("longest_run_start"),
        F.col("longest.last").alias("longest_run_end"),
    )
