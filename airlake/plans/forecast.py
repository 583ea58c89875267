"""CO2 forecasts for the coming hour.

A space's CO2 follows the day: it rises when people come and falls when they
leave.  A forecast takes the usual level of the coming hour and adds a share of
what the hour before was above or below its own usual level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions import floor_hour, local_time
from airlake.operators.tables import read_current, switch_table
from airlake.plans import base
from airlake.plans.ventilation import OUTDOOR_PPM
from airlake.session import job_dir, materialized

FORECAST_FROM = "2021-11-08 00:00:00"

# The model as a table, one number a row: the usual level per hour of the day
# on working days and at weekends, each device's mean distance from it, the line
# from one hour's distance to the next one's, and the mean of all readings.
MODEL = "part string, slot int, device_id string, value double"


def _slot(hour: Column) -> Column:
    """0 to 23 on working days, 24 to 47 at weekends, in London."""
    local = local_time(hour)
    return F.hour(local) + F.when(F.weekday(local) >= 5, 24).otherwise(0)


def hourly_means(clean: DataFrame) -> DataFrame:
    """Each device's mean CO2 per UTC hour, and that of the hour before
    (``previous``) if it has readings."""
    usable = clean.where((F.col("co2") > 0) & (F.col("co2") < float("inf")))
    hours = materialized(usable.groupBy("device_id", floor_hour("time_").alias("hour")).agg(F.avg("co2").alias("co2")))
    before = hours.select("device_id", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("co2").alias("previous"))
    return hours.join(before, ["device_id", "hour"], "left")


def _with_usual(hours: DataFrame, model: DataFrame) -> DataFrame:
    """Adds the usual level of each hour and of the one before."""
    mean = F.coalesce(F.first("value", ignorenulls=True), F.lit(float(OUTDOOR_PPM)))
    overall = model.where("part = 'mean'").agg(mean).first()[0]
    for name, hour in (("usual", F.col("hour")), ("usual_before", F.col("hour") - F.expr("INTERVAL 1 HOUR"))):
        level = model.where("part = 'usual'").select(F.col("slot").alias(f"slot_{name}"), F.col("value").alias(name))
        hours = hours.join(F.broadcast(level), _slot(hour) == F.col(f"slot_{name}"), "left")  # 48 rows
        hours = hours.withColumn(name, F.coalesce(name, F.lit(overall))).drop(f"slot_{name}")
    return hours


def learn(hours: DataFrame) -> DataFrame:
    """The model of these hours, as a table of :data:`MODEL`."""
    row = lambda part, value, slot=F.lit(None), device=F.lit(None): (
        F.lit(part).alias("part"), slot.cast("int").alias("slot"), device.cast("string").alias("device_id"), value.alias("value")
    )
    levels = hours.groupBy(_slot(F.col("hour")).alias("at")).agg(F.avg("co2").alias("level")).select(*row("usual", F.col("level"), F.col("at")))
    model = materialized(levels.union(hours.agg(F.avg("co2").alias("level")).select(*row("mean", F.col("level")))))
    placed = _with_usual(hours, model).withColumn("above", F.col("co2") - F.col("usual"))
    devices = placed.groupBy("device_id").agg(F.avg("above").alias("above")).select(*row("device", F.col("above"), device=F.col("device_id")))
    before = F.col("previous") - F.col("usual_before")
    line = placed.agg(F.regr_slope("above", before).alias("slope"), F.regr_intercept("above", before).alias("intercept"))
    line = line.select(F.explode(F.create_map(F.lit("slope"), "slope", F.lit("intercept"), "intercept")).alias("part", "level"))
    return model.union(devices).union(line.select("part", F.lit(None).cast("int"), F.lit(None).cast("string"), "level"))


def forecast(hours: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``co2_forecast`` to device hours with ``previous``.

    Without readings in the hour before, a device is taken to be as far from
    the usual level as it mostly is; an unknown device, to be at that level.
    """
    line = {r["part"]: r["value"] for r in model.where("part IN ('slope', 'intercept')").collect()}
    slope, intercept = (line.get(part) if line.get(part) is not None else other for part, other in (("slope", 1.0), ("intercept", 0.0)))
    devices = model.where("part = 'device'").select("device_id", F.col("value").alias("mostly"))
    placed = _with_usual(hours, model).join(devices, "device_id", "left")
    above = F.coalesce(slope * (F.col("previous") - F.col("usual_before")) + intercept, "mostly", F.lit(0.0))
    return placed.withColumn("co2_forecast", F.greatest(F.col("usual") + above, F.lit(0.0))).drop("usual", "usual_before", "mostly")


def co2_forecast(spark: SparkSession, source_dir: str, start: str = FORECAST_FROM) -> DataFrame:
    """Forecast and actual mean CO2 of each device and hour from ``start`` on.

    The model is learned from the hours before and kept in the job's folder;
    :func:`saved_model` reads it to forecast later hours without learning again.
    """
    hours = hourly_means(base.clean(spark, source_dir))
    first = F.lit(start).cast("timestamp")
    switch_table(learn(hours.where(F.col("hour") < first)), _model_path(spark, source_dir))
    found = forecast(hours.where(F.col("hour") >= first), saved_model(spark, source_dir))
    return found.select("device_id", "hour", F.col("co2").alias("co2_actual"), "co2_forecast")


def _model_path(spark: SparkSession, source_dir: str) -> str:
    return f"{job_dir(spark, 'co2_forecast', source_dir)}/model"


def saved_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_current(spark, _model_path(spark, source_dir), spark.createDataFrame([], MODEL).schema)
