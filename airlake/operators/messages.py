"""Delivered messages: raw rows, their rules, and the per-minute rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import floor_minute, is_uuid, parse_instant, too_long, try_parse_instant, utc_day
from airlake.operators.validate import Rule, UniqueRule, count_breaches
from airlake.schemas import CLEAN_METRICS, METRIC_NAMES, RAW

RAW_COLUMNS = RAW.fieldNames()

# Length limits of the raw table's text columns.
RAW_LENGTHS = [("air_quality", 128), ("battery", 128), ("time_", 128), ("lorawan_datarate", 16)]


def with_lower_ids(messages: DataFrame) -> DataFrame:
    """Messages with the raw table's columns, exact repeats still included."""
    return messages.select(F.lower("device_id").alias("device_id"), *[c for c in RAW_COLUMNS if c != "device_id"])


def raw_rows(messages: DataFrame) -> DataFrame:
    """Messages as raw-table rows: lower-case ids, exact repeats collapsed.

    ``time_`` keeps its text, so one instant written two ways stays as two rows.
    """
    return with_lower_ids(messages).distinct()


def with_instant(df: DataFrame, strict: bool = True, name: str = "instant") -> DataFrame:
    parse = parse_instant if strict else try_parse_instant
    return df.withColumn(name, parse(F.col("time_")))


def with_raw_day(raw: DataFrame) -> DataFrame:
    """Adds the UTC day of the parsed time, the raw table's partition; bad
    time text fails the job."""
    return raw.withColumn("day", utc_day(parse_instant(F.col("time_"))))


def with_checked_day(raw: DataFrame) -> DataFrame:
    """Adds the UTC day and ``_bad_time``; the time text is parsed once and
    bad text gives a NULL day for :func:`raw_table_breaches` to count."""
    instant = try_parse_instant(F.col("time_"))
    return raw.withColumn("_instant", instant).select(
        *raw.columns,
        utc_day(F.col("_instant")).alias("day"),
        (F.col("time_").isNotNull() & F.col("_instant").isNull()).alias("_bad_time"),
    )


def raw_rules(lower_ids: bool, bad_time=None) -> list[Rule]:
    if bad_time is None:
        bad_time = F.col("time_").isNotNull() & try_parse_instant(F.col("time_")).isNull()
    rules = [
        Rule("not_null", "device_id", F.col("device_id").isNull()),
        Rule("not_null", "time_", F.col("time_").isNull()),
        Rule("uuid", "device_id", F.col("device_id").isNotNull() & ~is_uuid(F.col("device_id"), lower_ids)),
        Rule("parse", "time_", bad_time),
    ]
    rules += [Rule("length", c, too_long(F.col(c), n)) for c, n in RAW_LENGTHS]
    return rules


def raw_breaches(messages: DataFrame) -> DataFrame:
    """Breaches of the raw table's rules in messages as delivered.

    ``unique`` counts the rows of every (lower-cased id, time text) group with
    more than one row; ``unique_distinct`` counts those groups whose rows
    differ somewhere.
    """
    keyed = messages.withColumn("_id", F.lower("device_id"))
    return count_breaches(
        keyed,
        raw_rules(lower_ids=False),
        [
            UniqueRule("unique", "device_id,time_", ("_id", "time_")),
            UniqueRule("unique_distinct", "device_id,time_", ("_id", "time_"), tuple(METRIC_NAMES)),
        ],
    )


def raw_table_breaches(raw: DataFrame) -> DataFrame:
    """Rules a would-be raw table must pass: valid ids and times, lengths, and
    one row per (device_id, time_).  Uses ``_bad_time`` when present."""
    bad_time = F.col("_bad_time") if "_bad_time" in raw.columns else None
    return count_breaches(
        raw, raw_rules(lower_ids=False, bad_time=bad_time), [UniqueRule("unique", "device_id,time_", ("device_id", "time_"))]
    )


def gathered_rules() -> list[Rule]:
    """The same rules for rows with ``day`` that
    :func:`airlake.operators.tables.gathered` has dealt by device and time."""
    bad_time = F.col("time_").isNotNull() & F.col("day").isNull()
    return [*raw_rules(lower_ids=False, bad_time=bad_time), Rule("unique", "device_id,time_", F.col("_same_key") > 1)]


def minute_rollup(messages: DataFrame, by_time: bool = False) -> DataFrame:
    """One row per device and UTC minute with at least one message.

    ``air_quality`` is the greatest text in binary code-point order ('9' beats
    '10'); co2, humidity and temperature are each their own maximum.  NULLs
    are ignored.  Partial aggregates are combined map-side, so a device that
    sends a third of all messages still spreads over its many minutes.

    With ``by_time`` each task holds a stretch of time instead, so the result can
    be written by day without another shuffle.
    """
    timed = messages.select(
        F.lower("device_id").alias("device_id"),
        floor_minute(parse_instant(F.col("time_"))).alias("time_"),
        *CLEAN_METRICS,
    )
    if by_time:
        timed = timed.repartitionByRange("time_", "device_id")
    return timed.groupBy("device_id", "time_").agg(*[F.max(m).alias(m) for m in CLEAN_METRICS])


def complete(rollup: DataFrame) -> DataFrame:
    """Minutes that have all four metrics: the clean table's rows."""
    cond = None
    for m in CLEAN_METRICS:
        c = F.col(m).isNotNull()
        cond = c if cond is None else cond & c
    return rollup.filter(cond)


def incomplete(rollup: DataFrame) -> DataFrame:
    """Minutes the clean table drops, with the names of the missing metrics."""
    missing = F.filter(
        F.array(*[F.when(F.col(m).isNull(), F.lit(m)) for m in CLEAN_METRICS]), lambda x: x.isNotNull()
    )
    return rollup.withColumn("missing", missing).filter(F.size("missing") > 0)


def clean_rows(messages: DataFrame, by_time: bool = False) -> DataFrame:
    return complete(minute_rollup(messages, by_time))


def clean_breaches(clean: DataFrame) -> DataFrame:
    """The clean table's rules; all zero for a correct rebuild."""
    whole_minute = F.date_trunc("minute", F.col("time_")) == F.col("time_")
    rules = [
        Rule("not_null", "device_id", F.col("device_id").isNull()),
        Rule("not_null", "time_", F.col("time_").isNull()),
        Rule("uuid", "device_id", F.col("device_id").isNotNull() & ~is_uuid(F.col("device_id"), True)),
        Rule("minute", "time_", F.col("time_").isNotNull() & ~whole_minute),
        Rule("complete", "metrics", complete_breach()),
    ]
    return count_breaches(clean, rules, [UniqueRule("unique", "device_id,time_", ("device_id", "time_"))])


def complete_breach():
    cond = None
    for m in CLEAN_METRICS:
        c = F.col(m).isNull()
        cond = c if cond is None else cond | c
    return cond


def clean_key_breaches(clean: DataFrame) -> DataFrame:
    return count_breaches(clean, [], [UniqueRule("unique", "device_id,time_", ("device_id", "time_"))])
