"""How well spaces are aired, from the CO2 that people breathe out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions import local_day
from airlake.plans import base

OUTDOOR_PPM = 420  # background where a deployment has no baseline
EXHALED_PPM = 38000

# A decay: so many quarter hours or more, none with less excess than this.
DECAY_INTERVALS = 4
DECAY_PPM = 50

INFECTIOUS_SHARE = 0.01  # of the people present
QUANTA_PER_HOUR = 25  # infectious doses that an infectious person exhales

DEPLOYMENT = ["serial_number", "start_time"]


def deployed_excess(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Readings of deployed sensors with a usable CO2 value, and ``excess``, the
    CO2 above the deployment's baseline or, without one, above outdoor air."""
    co2, baseline = F.col("co2"), F.col("co2_baseline").cast("double")
    readings = base.context(spark, source_dir, as_of, keep=("co2_baseline",))
    readings = readings.where(F.col("start_time").isNotNull() & (co2 > 0) & (co2 < float("inf")))
    excess = co2 - F.when(baseline > 0, baseline).otherwise(F.lit(float(OUTDOOR_PPM)))
    return readings.select(*DEPLOYMENT, "site", "area", "zone", "time_utc", excess.alias("excess"))


def decays(readings: DataFrame) -> DataFrame:
    """Stretches in which a space's excess CO2 only falls, and the air changes
    per hour that explain them.

    When people have left, fresh air thins the excess exponentially; its
    logarithm falls in a line whose slope is the air change rate.  The lines
    are fitted to means of quarter hours, so windows run over a deployment's
    quarter hours, not its readings.
    """
    quarter = F.timestamp_seconds(F.floor(F.unix_seconds("time_utc") / 900) * 900)
    place = F.max(F.struct("site", "area", "zone")).alias("place")
    means = readings.groupBy(*DEPLOYMENT, quarter.alias("at")).agg(F.avg("excess").alias("mean"), place)
    in_order = Window.partitionBy(*DEPLOYMENT).orderBy("at")
    falls = (F.lag("at").over(in_order) == F.col("at") - F.expr("INTERVAL 15 MINUTES")) & (F.col("mean") < F.lag("mean").over(in_order))
    means = means.where(F.col("mean") >= DECAY_PPM).withColumn("starts", F.when(falls, 0).otherwise(1))
    runs = means.withColumn("run", F.sum("starts").over(in_order))
    hours = (F.unix_seconds("at") - F.unix_seconds("start_time")) / 3600
    found = runs.groupBy(*DEPLOYMENT, "run").agg(
        F.max("place").alias("place"),
        F.min("at").alias("decay_start"),
        F.max("at").alias("decay_end"),
        F.count("*").alias("n_intervals"),
        (-F.regr_slope(F.log("mean"), hours)).alias("air_changes_per_hour"),
    )
    return found.where(F.col("n_intervals") >= DECAY_INTERVALS).select(
        *DEPLOYMENT, "place.*", "decay_start", "decay_end", "n_intervals", "air_changes_per_hour"
    )


def ventilation_rate(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Air changes per hour of each monitored space, one row per decay."""
    return decays(deployed_excess(spark, source_dir, as_of))


def with_duration(readings: DataFrame) -> DataFrame:
    """Adds ``seconds``, for which a reading stands: until the deployment's next
    one, ten minutes at most.

    The windows run over single hours.  Each also sees the readings of the
    ten minutes behind it, which is as far as a duration can reach.
    """
    hour, ten = F.date_trunc("hour", "time_utc"), F.expr("INTERVAL 10 MINUTES")
    seen_in = F.when(F.col("time_utc") < hour + ten, F.array(hour, hour - F.expr("INTERVAL 1 HOUR"))).otherwise(F.array(hour))
    seen = readings.withColumn("hour", F.explode(seen_in))
    in_order = Window.partitionBy(*DEPLOYMENT, "hour").orderBy("time_utc", "excess")
    until = F.least(F.lead("time_utc").over(in_order), F.col("time_utc") + ten)  # the lesser that isn't NULL
    timed = seen.withColumn("seconds", F.unix_seconds(until) - F.unix_seconds("time_utc"))  # readings are whole minutes
    return timed.where(F.col("hour") == hour).drop("hour")


def infection_risk(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Per deployment and London day, the risk of infection for someone present
    throughout, from the share of the air that others have breathed out."""
    return daily_risk(deployed_excess(spark, source_dir, as_of))


def daily_risk(readings: DataFrame) -> DataFrame:
    """The risk over all readings of a day: with each hour of fully rebreathed
    air a person takes in the doses that the infectious share exhales."""
    rebreathed = F.greatest("excess", F.lit(0.0)) / EXHALED_PPM * F.col("seconds") / 3600
    days = with_duration(readings).groupBy(*DEPLOYMENT, local_day("time_utc").alias("day"))
    days = days.agg(
        F.max(F.struct("site", "area", "zone")).alias("place"),
        (F.sum("seconds") / 3600).alias("hours"),
        F.sum(rebreathed).alias("rebreathed_hours"),
    )
    doses = QUANTA_PER_HOUR * INFECTIOUS_SHARE * F.col("rebreathed_hours")
    return days.select(*DEPLOYMENT, "day", "place.*", "hours", "rebreathed_hours", (1 - F.exp(-doses)).alias("risk"))
