"""Implausible readings, kept apart from those that can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.functions import utc_day
from airlake.operators.day_tables import DayTables
from airlake.plans import base
from airlake.plans.ingest import CLEAN_SCHEMA, DAY
from airlake.session import job_dir, materialized

# What a reading can be: co2 from here on, humidity and temperature within.
CO2_FROM, HUMIDITY, TEMPERATURE = 300, (0, 100), (-40, 85)
SPIKE_PPM = 500
STUCK_ROWS = 30

QUARANTINE = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType())), DAY])


def _out_of_range() -> Column:
    within = lambda c, span: F.col(c).between(*span)
    return ~((F.col("co2") >= CO2_FROM) & (F.col("co2") < float("inf")) & within("humidity", HUMIDITY) & within("temperature", TEMPERATURE))


def with_spikes(clean: DataFrame) -> DataFrame:
    """Adds ``spike``: CO2 far above, or far below, both neighbours within ten
    minutes.  Windows run over a device's days and see ten minutes beyond."""
    day, ten = F.date_trunc("day", "time_"), F.expr("INTERVAL 10 MINUTES")
    one = F.expr("INTERVAL 1 DAY")
    seen_in = F.array_compact(
        F.array(day, F.when(F.col("time_") <= day + ten, day - one), F.when(F.col("time_") >= day + one - ten, day + one))
    )
    seen = clean.withColumn("seen", F.explode(seen_in))
    in_order = Window.partitionBy("device_id", "seen").orderBy("time_")

    def above(beside) -> Column:
        near = F.abs(F.unix_micros(beside("time_").over(in_order)) - F.unix_micros("time_")) <= 600_000_000
        return F.when(near, F.nanvl(F.col("co2") - beside("co2").over(in_order), F.lit(0.0)))

    seen = seen.withColumn("over_last", above(F.lag)).withColumn("over_next", above(F.lead))
    up, down = F.least("over_last", "over_next") > SPIKE_PPM, F.greatest("over_last", "over_next") < -SPIKE_PPM
    both = F.col("over_last").isNotNull() & F.col("over_next").isNotNull()
    return seen.where(F.col("seen") == day).withColumn("spike", both & (up | down)).drop("seen", "over_last", "over_next")


def with_stuck(clean: DataFrame) -> DataFrame:
    """Adds ``stuck``: one of many consecutive rows with the same values.

    Runs of equal rows are found day by day.  Only a day's first and last run
    can go on in the next, so these alone are put together over a device's
    whole history.
    """
    values = F.struct("co2", "humidity", "temperature")
    in_order = Window.partitionBy("device_id", "day").orderBy("time_")
    starts = F.when(values.eqNullSafe(F.lag(values).over(in_order)), 0).otherwise(1)
    rows = clean.withColumn("day", utc_day("time_")).withColumn("starts", starts)
    rows = materialized(rows.withColumn("run", F.sum("starts").over(in_order)).drop("starts"))

    runs = rows.groupBy("device_id", "day", "run").agg(F.count("*").alias("n"), F.first(values).alias("values"))
    runs = runs.withColumn("last", F.max("run").over(Window.partitionBy("device_id", "day")))
    edge = (F.col("run") == 1) | (F.col("run") == F.col("last"))
    history = Window.partitionBy("device_id").orderBy("day", "run")
    goes_on = F.col("values").eqNullSafe(F.lag("values").over(history)) & (F.col("day") != F.lag("day").over(history))
    edges = runs.where(edge).withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("chain", F.sum("starts").over(history))
    edges = edges.withColumn("n", F.sum("n").over(Window.partitionBy("device_id", "chain")))
    key = ["device_id", "day", "run"]
    long = runs.where(~edge).select(*key, "n").union(edges.select(*key, "n")).where(F.col("n") >= STUCK_ROWS)
    return rows.join(long.select(*key, F.lit(True).alias("stuck")), key, "left").drop("run").withColumn("stuck", F.coalesce("stuck", F.lit(False)))


def with_reasons(clean: DataFrame) -> DataFrame:
    """Clean rows with ``day`` and ``reasons`` against them, an empty list if none."""
    judged = with_stuck(with_spikes(clean)).withColumn("range", _out_of_range())
    reasons = F.array_compact(F.array(*(F.when(F.col(r), F.lit(r)) for r in ("range", "spike", "stuck"))))
    return judged.select(*CLEAN_SCHEMA.fieldNames(), reasons.alias("reasons"), "day")


def reading_quality_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal the clean readings into two tables, ``quarantine`` and ``trusted``,
    and return the former.  Both change together, so that a reading is always
    in exactly one."""
    folder = job_dir(spark, "reading_quality_control", source_dir)
    tables = DayTables(spark, folder, {"quarantine": QUARANTINE, "trusted": T.StructType(CLEAN_SCHEMA.fields + [DAY])})
    judged = materialized(with_reasons(base.clean(spark, source_dir)))
    tables.stage("quarantine", judged.where(F.size("reasons") > 0))
    tables.stage("trusted", judged.where(F.size("reasons") == 0))
    tables.commit()
    return tables.read("quarantine").drop("day")
