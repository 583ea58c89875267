"""Column functions on hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlake.functions import (
    local_day,
    local_time,
    normalize_header,
    parse_instant,
    site_matches,
    try_parse_instant,
    uk_date_to_instant,
    window_key,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2021-10-31T01:30:00+01:00", dt.datetime(2021, 10, 31, 0, 30)),
        ("2021-10-31T02:30:00+00:00", dt.datetime(2021, 10, 31, 2, 30)),
        ("2021-09-24T22:55:02.066808Z", dt.datetime(2021, 9, 24, 22, 55, 2, 66808)),
        ("2021-07-09T12:00:00", dt.datetime(2021, 7, 9, 11, 0)),
        ("2021-11-09T12:00:00", dt.datetime(2021, 11, 9, 12, 0)),
    ],
)
def test_parse_instant(spark, text, expected):
    assert one(spark, parse_instant, text) == expected


def test_parse_instant_fails_on_bad_text(spark):
    with pytest.raises(Exception, match="ISO 8601"):
        one(spark, parse_instant, "yesterday")
    assert one(spark, try_parse_instant, "yesterday") is None


def test_local_time_repeats_the_autumn_hour(spark):
    a = one(spark, local_time, dt.datetime(2021, 10, 31, 0, 30), "timestamp")
    b = one(spark, local_time, dt.datetime(2021, 10, 31, 1, 30), "timestamp")
    assert a == b == dt.datetime(2021, 10, 31, 1, 30)


def test_local_day_versus_utc_day(spark):
    late = dt.datetime(2021, 7, 8, 23, 30)
    assert one(spark, local_day, late, "timestamp") == dt.date(2021, 7, 9)
    assert one(spark, lambda c: local_day(c, "UTC"), late, "timestamp") == dt.date(2021, 7, 8)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("16/04/2021", dt.datetime(2021, 4, 15, 23, 0)),
        ("6/4/2021", dt.datetime(2021, 4, 5, 23, 0)),
        ("1/12/2021", dt.datetime(2021, 12, 1, 0, 0)),
        ("", None),
        (None, None),
    ],
)
def test_uk_dates_are_london_midnight(spark, text, expected):
    assert one(spark, uk_date_to_instant, text) == expected


@pytest.mark.parametrize("text", ["31/02/2021", "2021-04-16"])
def test_bad_uk_dates_fail(spark, text):
    with pytest.raises(Exception, match="d/M/yyyy"):
        one(spark, uk_date_to_instant, text)


@pytest.mark.parametrize(
    "raw, expected",
    [
        (" Serial Number ", "serial_number"),
        ("Height (m)", "height_m"),
        ("Start-Date", "startdate"),
        ("START DATE", "start_date"),
        ("CO2 Baseline", "co2_baseline"),
        ("\tRoom ", "room"),
        ("Straße", "strasse"),
    ],
)
def test_normalize_header(spark, raw, expected):
    assert one(spark, normalize_header, raw) == expected


def test_site_like_is_case_sensitive_and_null_safe(spark):
    assert one(spark, lambda c: site_matches(c, "%Hall%"), "Saint Aldric's Hall") is True
    assert one(spark, lambda c: site_matches(c, "%Hall%"), "hall") is False
    assert one(spark, lambda c: site_matches(c, "%Hall%"), None) is False


def test_window_key_has_no_colons(spark):
    assert one(spark, window_key, dt.datetime(2021, 11, 14, 23, 0), "timestamp") == "20211114T230000Z"


def test_zone_names_are_no_iso_time(spark):
    zones = ["UTC", " UTC", " GMT0", " GMT+1", " UTC+1", " America/New_York", " EST5EDT", " Etc/GMT-5", " BST"]
    df = spark.createDataFrame([(f"2021-07-01T10:00:00{z}",) for z in zones], "t string")
    assert [r[0] for r in df.select(try_parse_instant("t")).collect()] == [None] * len(zones)
    good = spark.createDataFrame([("2021-07-01T10:00:00Z",), ("2021-07-01 10:00:00.5+01:00 ",), (" 2021-07-01",)], "t string")
    assert all(r[0] for r in good.select(try_parse_instant("t")).collect())
