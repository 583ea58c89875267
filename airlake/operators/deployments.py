"""Deployment rows from sheet records, and the deployment table's rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions import bad_uk_date, is_blank, too_long, uk_date_to_instant
from airlake.operators.validate import Rule, UniqueRule, count_breaches
from airlake.schemas import BASELINE_TYPE, DEPLOYMENT_COLUMNS, HEIGHT_TYPE

REQUIRED_HEADERS = ["serial_number", "start_date", "name"]

# Text columns copied from the sheet header of the same name.
TEXT_COLUMNS = ["city", "site", "area", "floor", "room", "zone", "description", "comments", "person"]

# Length limits of the deployment table's text columns.
LENGTHS = [
    ("serial_number", 128),
    ("verbose_name", 128),
    ("city", 128),
    ("site", 128),
    ("area", 128),
    ("floor", 128),
    ("room", 128),
    ("zone", 128),
    ("person", 128),
    ("description", 256),
]

# A value is out of range at this absolute value or more (decimal(4,2), decimal(9,4)).
RANGES = [("height", 100), ("co2_baseline", 100000)]


def _cell(name: str) -> Column:
    return F.try_element_at(F.col("record"), F.lit(name))


def _number(name: str, dtype, strict: bool) -> Column:
    text = _cell(name)
    value = F.when(is_blank(text), F.lit(None).cast(dtype)).otherwise(text.try_cast(dtype))
    if not strict:
        return value
    return F.when(
        ~is_blank(text) & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{name} is not a number in range: "), text)),
    ).otherwise(value)


def check_headers(records: DataFrame) -> Column:
    """Fails the job when a sheet lacks a required header."""
    missing = [~F.map_contains_key("record", h) for h in REQUIRED_HEADERS]
    cond = missing[0] | missing[1] | missing[2]
    return F.when(
        cond, F.raise_error(F.concat(F.lit("sheet lacks a required header: "), F.col("workspace_id")))
    )


def deployment_rows(records: DataFrame, strict: bool = True) -> DataFrame:
    """Typed deployment rows, one per sheet data row.

    Dates are d/M/yyyy at London midnight; a blank date, height or baseline is
    NULL.  ``co2_baseline`` is 0 when the sheet has no such column.  With
    ``strict`` a missing required header or a bad date or number fails the
    job; otherwise they give NULL, and the raw cells are kept as ``_start``,
    ``_end``, ``_height`` and ``_baseline`` for the rule checks.
    """
    df = records
    baseline = F.when(
        F.map_contains_key("record", "co2_baseline"), _number("co2_baseline", BASELINE_TYPE, strict)
    ).otherwise(F.lit(0).cast(BASELINE_TYPE))
    serial = F.coalesce(check_headers(df), _cell("serial_number")) if strict else _cell("serial_number")
    cols = {
        "serial_number": serial,
        "start_time": uk_date_to_instant(_cell("start_date"), strict=strict),
        "end_time": uk_date_to_instant(_cell("end_date"), strict=strict),
        "verbose_name": _cell("name"),
        "height": _number("height", HEIGHT_TYPE, strict),
        "co2_baseline": baseline,
    }
    for c in TEXT_COLUMNS:
        cols[c] = _cell(c)
    out = [cols[c].alias(c) for c in DEPLOYMENT_COLUMNS]
    if strict:
        return df.select(*out)
    raw = [
        _cell("start_date").alias("_start"),
        _cell("end_date").alias("_end"),
        _cell("height").alias("_height"),
        F.when(F.map_contains_key("record", "co2_baseline"), _cell("co2_baseline"))
        .otherwise(F.lit("0"))
        .alias("_baseline"),
    ]
    return df.select(*out, *raw)


def deployment_breaches(rows: DataFrame) -> DataFrame:
    """Eighteen rule counts over rows built by ``deployment_rows(strict=False)``."""
    rules = [
        Rule("not_null", "serial_number", F.col("serial_number").isNull()),
        Rule("not_null", "start_time", F.col("start_time").isNull()),
        Rule("date", "start_time", bad_uk_date(F.col("_start"))),
        Rule("date", "end_time", bad_uk_date(F.col("_end"))),
    ]
    rules += [Rule("length", c, too_long(F.col(c), n)) for c, n in LENGTHS]
    for c, limit in RANGES:
        raw = F.col("_height" if c == "height" else "_baseline")
        lost = ~is_blank(raw) & F.col(c).isNull()  # not a number, or one that rounds out of range
        rules.append(Rule("range", c, lost | (F.abs(raw.try_cast("double")) >= limit)))
    rules.append(Rule("order", "end_time", F.col("end_time") < F.col("start_time")))
    unique = [UniqueRule("unique", "serial_number,start_time", ("serial_number", "start_time"))]
    return count_breaches(rows, rules, unique)
