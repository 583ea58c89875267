"""Jobs and checks over the delivered messages: the raw and clean tables.

The raw table keeps every distinct message with its time text; the clean
table holds one row per device and UTC minute with all four metrics.  Both are
stored partitioned by UTC day, so reloading a period rewrites only its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.functions import day_prefix, floor_minute, local_day, parse_instant, utc_day
from airlake.operators import messages
from airlake.operators.tables import gathered, read_table, validated_write, write_table
from airlake.operators.validate import count_breaches
from airlake.plans import base
from airlake.schemas import METRIC_NAMES, RAW
from airlake.session import job_dir, prepare
from airlake.sources import tables

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("time_", T.TimestampType()),
        T.StructField("air_quality", T.StringType()),
        T.StructField("co2", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)
DAY = T.StructField("day", T.DateType())
RAW_STORED = T.StructType(RAW.fields + [DAY])
CLEAN_STORED = T.StructType(CLEAN_SCHEMA.fields + [DAY])

# The raw time window of the autumn clock change, both ends included.
WINDOW_START = "2021-10-31 00:00:00"
WINDOW_END = "2021-10-31 02:00:00"


def store_raw(spark: SparkSession, delivered: DataFrame, path: str) -> DataFrame:
    """Collapse exact repeats, validate the rows and write them partitioned by
    UTC day.

    Fails, writing nothing, on a bad id, time text or length, or when two
    different rows share (device_id, time_).
    """
    key = ["day", "device_id", "time_"]
    staged = gathered(messages.with_checked_day(messages.with_lower_ids(delivered)).drop("_bad_time"), key)
    breaches = lambda rows: count_breaches(rows, messages.gathered_rules())
    validated_write(staged, breaches, "raw", path, ["day"], drop=["_same_key"], sort=key)
    return read_table(spark, path, RAW_STORED)


def store_clean(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Check one row per (device_id, time_) and write by UTC day."""
    staged = clean.withColumn("day", utc_day(F.col("time_")))
    validated_write(staged, messages.clean_key_breaches, "clean", path, ["day"])
    return read_table(spark, path, CLEAN_STORED)


def raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all delivered messages into the raw table and return it."""
    prepare(spark)
    path = f"{job_dir(spark, 'raw_load', source_dir)}/raw"
    stored = store_raw(spark, tables.read_messages(spark, source_dir), path)
    return stored.drop("day")


def raw_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every breach of the raw table's rules in the messages as delivered."""
    prepare(spark)
    return messages.raw_breaches(tables.read_messages(spark, source_dir))


def raw_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct first ten characters of the raw time text, ascending."""
    return base.raw(spark, source_dir).select(day_prefix("time_").alias("day")).distinct().orderBy("day")


def raw_time_window(
    spark: SparkSession, source_dir: str, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Raw rows whose parsed instant lies in [start, end], compared as
    instants, never as text."""
    prepare(spark)
    t = parse_instant(F.col("time_"))
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    return base.raw(spark, source_dir).filter((t >= lo) & (t <= hi))


def time_text_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How time text is written: offset form and fractional seconds."""
    prepare(spark)
    t = F.col("time_")
    form = (
        F.when(t.endswith("+00:00"), "+00:00")
        .when(t.endswith("+01:00"), "+01:00")
        .when(t.endswith("Z"), "Z")
        .when(~t.rlike(r"([+-]\d{2}:?\d{2}|[A-Za-z])$"), "none")
        .otherwise("other")
    )
    fraction = t.rlike(r"T?\d{2}:\d{2}:\d{2}[.,]\d")
    return (
        tables.read_messages(spark, source_dir)
        .groupBy(form.alias("form"), fraction.alias("fraction"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("time_").alias("min_text"), F.max("time_").alias("max_text"))
    )


def duplicate_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """(device, instant) pairs delivered more than once, with or without the
    same time text, and whether all copies agree."""
    prepare(spark)
    m = tables.read_messages(spark, source_dir).select(
        F.lower("device_id").alias("device_id"),
        parse_instant(F.col("time_")).alias("time_utc"),
        "time_",
        F.struct(*METRIC_NAMES).alias("_values"),
    )
    return (
        m.groupBy("device_id", "time_utc")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("time_").alias("n_texts"),
            F.min("_values").eqNullSafe(F.max("_values")).alias("identical"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def minute_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per device and minute, incomplete minutes included."""
    return base.rollup(spark, source_dir)


def incomplete_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device-minutes the clean table drops, naming the missing metrics,
    written as a quarantine table beside the clean table."""
    rows = messages.incomplete(base.rollup(spark, source_dir))
    path = f"{job_dir(spark, 'incomplete_minutes', source_dir)}/incomplete_minutes"
    write_table(rows.withColumn("day", utc_day(F.col("time_"))), path, ["day"])
    schema = T.StructType(
        CLEAN_SCHEMA.fields + [T.StructField("missing", T.ArrayType(T.StringType())), DAY]
    )
    return read_table(spark, path, schema).drop("day")


def clean_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean table from all delivered messages and return it."""
    prepare(spark)
    path = f"{job_dir(spark, 'clean_rebuild', source_dir)}/clean"
    return store_clean(spark, base.clean(spark, source_dir), path).drop("day")


def clean_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct London dates with clean readings, ascending."""
    return base.clean(spark, source_dir).select(local_day("time_").alias("day")).distinct().orderBy("day")


def clean_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean table's rule counts; all zero for a correct rebuild."""
    return messages.clean_breaches(base.clean(spark, source_dir))


def device_day_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per device and London day: messages, minutes covered, clean rows."""
    prepare(spark)
    m = tables.read_messages(spark, source_dir).select(
        F.lower("device_id").alias("device_id"), parse_instant(F.col("time_")).alias("t")
    )
    arrived = (
        m.withColumn("day", local_day("t"))
        .groupBy("device_id", "day")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct(floor_minute("t")).alias("n_minutes"))
    )
    cleaned = (
        base.clean(spark, source_dir)
        .withColumn("day", local_day("time_"))
        .groupBy("device_id", "day")
        .agg(F.count(F.lit(1)).alias("n_clean"))
    )
    return arrived.join(cleaned, ["device_id", "day"], "left").select(
        "device_id", "day", "n_messages", "n_minutes", F.coalesce("n_clean", F.lit(0)).cast("long").alias("n_clean")
    )

