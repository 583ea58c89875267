"""Outages worked out by hand.  All messages are made up."""

import datetime as dt

from airlake.plans.monitoring import outages

T0 = dt.datetime(2021, 10, 1, 9, 50)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_outages(spark, lake):
    rows = [
        # exactly an hour is no outage; the next silence lasts a minute longer
        ("a", at(0), "north"), ("a", at(60), "north"), ("a", at(121), "north"), ("a", at(121), "north"),
        # speaks while "a" is silent, and is moved to another site
        ("b", at(61), "north"), ("b", at(300), "south"),
        # nobody else is at its site
        ("c", at(0), "west"), ("c", at(200), "west"),
        ("d", at(0), None),
    ]
    df = spark.createDataFrame(rows, "device_id string, instant timestamp, site string")
    assert sorted(map(tuple, outages(df).collect())) == [
        ("a", at(60), at(121), "north", False),
        ("a", at(121), None, "north", True),
        ("b", at(61), at(300), "north", False),
        ("c", at(0), at(200), "west", True),
        ("c", at(200), None, "west", True),
        ("d", at(0), None, None, None),
    ]
    assert outages(df.limit(0)).count() == 0
