"""Reports for those who keep the sensors running: outages, and baselines that
the deployment sheet lacks or has wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions import local_day, try_parse_instant
from airlake.operators import joins
from airlake.plans import base
from airlake.session import materialized
from airlake.sources import tables

SILENT_MINUTES = 60


def sensor_outages(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Periods of more than an hour in which a device sent nothing, and whether
    its whole site was silent too: then the gateway is at fault, not the sensor.

    ``silent_until`` is NULL for a device that never came back; its outage runs
    to the latest message of all.  ``site`` is where the device was when it
    fell silent, by the latest deployment covering that instant, and
    ``site_silent`` is NULL without one.  Messages whose time text does not
    parse are left out.
    """
    deployment = base.deployment(spark, source_dir).select("serial_number", "start_time", "end_time", "site")
    messages = tables.read_messages(spark, source_dir).select(
        F.lower("device_id").alias("device_id"), try_parse_instant(F.col("time_")).alias("instant")
    )
    placed = joins.attach_device(messages.filter(F.col("instant").isNotNull()), base.device(spark, source_dir))
    placed = joins.attach_deployment(placed, deployment, as_of, "instant")
    placed = placed.groupBy("device_id", "instant").agg(F.max(F.struct("start_time", "site")).alias("at"))
    return outages(placed.select("device_id", "instant", "at.site"))


def outages(messages: DataFrame) -> DataFrame:
    """Outages among messages (``device_id``, ``instant``, ``site``).

    A silence longer than an hour starts at the last message of a clock hour
    and ends at the first one of a later hour, so first and last messages per
    hour are all it takes.  The windows run over a device's or a site's hours,
    never over its messages.
    """
    hour = F.date_trunc("hour", "instant").alias("hour")
    hours = materialized(
        messages.groupBy("device_id", "site", hour).agg(F.min("instant").alias("first"), F.max("instant").alias("last"))
    )
    latest = F.lit(hours.agg(F.max("last")).first()[0]).cast("timestamp")
    following = lambda key: F.lead("first").over(Window.partitionBy(key).orderBy("hour"))

    devices = hours.groupBy("device_id", "hour").agg(F.min("first").alias("first"), F.max(F.struct("last", "site")).alias("at"))
    silences = devices.select(
        "device_id",
        "hour",
        F.col("at.last").alias("silent_from"),
        following("device_id").alias("silent_until"),
        "at.site",
    ).withColumn("end", F.coalesce("silent_until", latest))
    silences = silences.filter(F.col("end") > F.col("silent_from") + F.expr(f"INTERVAL {SILENT_MINUTES} MINUTES"))

    sites = hours.groupBy("site", "hour").agg(F.min("first").alias("first"), F.max("last").alias("site_last"))
    sites = sites.filter(F.col("site").isNotNull()).select("site", "hour", "site_last", following("site").alias("site_next"))
    quiet = (F.col("site_last") <= F.col("silent_from")) & F.coalesce(F.col("site_next") >= F.col("end"), F.lit(True))
    return silences.join(sites, ["site", "hour"], "left").select(
        "device_id", "silent_from", "silent_until", "site", F.when(F.col("site").isNotNull(), quiet).alias("site_silent")
    )


def co2_baseline_estimate(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Per deployment, the CO2 level its rooms fall back to when empty, next to
    the baseline that the sheet states.

    An empty room's air is as good as outdoor air, so the lowest hourly mean of
    a London day is near the baseline; the median over the days keeps single
    bad days out.  Readings that are zero, negative or not finite don't count.
    """
    co2 = F.col("co2")
    context = base.context(spark, source_dir, as_of).filter(
        F.col("start_time").isNotNull() & (co2 > 0) & ~F.isnan(co2) & (co2 < float("inf"))
    )
    key = ["serial_number", "start_time"]
    hourly = context.groupBy(*key, F.date_trunc("hour", "time_utc").alias("hour")).agg(F.avg("co2").alias("mean"))
    daily = hourly.groupBy(*key, local_day(F.col("hour")).alias("day")).agg(F.min("mean").alias("lowest"))
    estimates = daily.groupBy(*key).agg(F.median("lowest").alias("estimated_baseline"), F.count("*").alias("n_days"))
    return base.deployment(spark, source_dir).join(estimates, key, "left").select(
        *key,
        "site",
        F.col("co2_baseline").alias("sheet_baseline"),
        "estimated_baseline",
        F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
    )
