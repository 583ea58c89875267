"""Catalogue reports, rule counts and the objects for SQL users, worked out by
hand.  All devices and readings are made up."""

import datetime as dt

import pytest

from airlake.operators.messages import clean_breaches
from airlake.plans import catalog, devices, ingest, reading
from airlake.schemas import READING_COLUMNS
from conftest import data_dir
from inputs import DEV1, DEV2, HEADER, device_object, message, sheet_rows, snapshot, write_inputs

DAY = dt.datetime(2021, 10, 1)
LATER = dt.datetime(2021, 10, 2)


def measured(name, unit):
    return {"field": {"id": name, "fieldName": name, "verboseFieldName": name.title(), "unit": unit, "description": ""}}


@pytest.fixture(scope="module")
def source(spark):
    one = device_object(DEV1.upper(), " S1 ", "Café", softwareVersion="1.2", online=None)
    again = device_object(DEV1, "S2", "Café", currentMeasurements=[measured("PM25", "µg/m³"), measured("CO2", "ppm")])
    other = device_object(DEV2, "S2", "n" * 129, currentMeasurements=None, lastHeard=None, product=None)
    full = dict(air_quality="Good", humidity=40.0, temperature=20.0)
    return write_inputs(
        spark,
        messages=[
            message(DEV1, "2021-10-01T10:00:05Z", co2=float("nan"), **full),
            message(DEV1, "2021-10-01T10:01:05Z", co2=500.0, **full),
            message(DEV2, "2021-10-01T10:01:05Z", co2=None, **full),
        ],
        snapshots=[
            snapshot(2, LATER, [again, other]),
            snapshot(1, DAY, [one]),
            (3, "ws", LATER, '{"errors": [], "data": null}'),
            (4, "ws", LATER, "not JSON"),
        ],
        sheet=sheet_rows([HEADER, ["S2", "Café", "1/10/2021", "", "site", "area", "zone", "2", "400"]]),
    )


def test_device_scan(spark, source):
    got = {(r.snapshot_id, r.device_id): tuple(r)[3:] for r in devices.device_scan(spark, source).collect()}
    heard = dt.datetime(2021, 10, 1, 10)
    assert got == {
        (1, DEV1): (" S1 ", "Café", "1.2", "indoor-co2", heard, None, 1),
        (2, DEV1): ("S2", "Café", None, "indoor-co2", heard, True, 2),
        (2, DEV2): ("S2", "n" * 129, None, None, None, True, 0),
    }


def test_measurement_fields_come_from_the_latest_snapshot(spark, source):
    got = sorted(tuple(r) for r in devices.device_measurement_fields(spark, source).collect())
    assert got == [(DEV1, 2, "CO2", "Co2", "ppm", ""), (DEV1, 2, "PM25", "Pm25", "µg/m³", "")]


def test_device_validation(spark, source):
    counts = {(r.rule, r.column_name): r.n_rows for r in devices.device_validation(spark, source).collect()}
    assert len(counts) == 8
    assert {k: n for k, n in counts.items() if n} == {("unique", "serial_number"): 2, ("length", "verbose_name"): 1}


def test_clean_validation(spark, source):
    assert [r.n_rows for r in ingest.clean_validation(spark, source).collect()] == [0] * 6
    minute, good = dt.datetime(2021, 10, 1, 10), ("Good", 1.0, 1.0, 1.0)
    rows = [
        (DEV1, minute, *good),
        (DEV1, minute, *good),
        (DEV1, minute + dt.timedelta(microseconds=1), *good),
        (DEV1.replace("-", ""), minute, *good),
        (DEV2, minute, None, 1.0, 1.0, 1.0),
        (None, None, *good),
    ]
    bad = spark.createDataFrame(rows, "device_id string, time_ timestamp, air_quality string, co2 double, humidity double, temperature double")
    assert {(r.rule, r.column_name): r.n_rows for r in clean_breaches(bad).collect()} == {
        ("not_null", "device_id"): 1,
        ("not_null", "time_"): 1,
        ("uuid", "device_id"): 1,
        ("minute", "time_"): 1,
        ("complete", "metrics"): 1,
        ("unique", "device_id,time_"): 2,
    }


def test_table_profile(spark, source):
    got = {(r.table_name, r.column_name): (r.type, r.n_rows, r.n_non_null) for r in catalog.table_profile(spark, source).collect()}
    assert got["raw", "co2"] == ("double", 3, 2)  # NaN is a value
    assert got["raw", "battery"] == ("string", 3, 0)
    assert got["clean", "time_"] == ("timestamp", 2, 2)
    assert got["device", "serial_number"] == ("string", 2, 2)
    assert got["deployment", "end_time"] == ("timestamp", 1, 0)
    assert {c for t, c in got if t == "reading"} == set(READING_COLUMNS)


def test_catalog_lists_columns_in_order(spark, source):
    rows = catalog.catalog_columns(spark, source).collect()
    assert {r.object_name: r.is_view for r in rows} == {
        "raw": False, "clean": False, "device": False, "deployment": False, "reading": True, "device_deployment": True,
    }
    listed = sorted((r.ordinal, r.column_name) for r in rows if r.object_name == "reading")
    assert listed == list(enumerate(READING_COLUMNS, start=1))


def test_a_users_sql_sees_the_named_objects(spark, source):
    query = "SELECT d.verbose_name, count(*) AS n FROM clean c JOIN device d USING (device_id) GROUP BY ALL"
    assert [tuple(r) for r in catalog.adhoc_sql(spark, source, query).collect()] == [("Café", 2)]


def test_preview_is_the_start_of_the_extract(spark):
    src = data_dir("sf0.001")
    key = lambda r: [(v is not None, v) for v in (r.time_europe_london, r.serial_number, r.area, r.room)]
    extract = sorted(reading.site_extract(spark, src).collect(), key=key)
    assert len(extract) > 5
    assert [key(r) for r in reading.reading_preview(spark, src).collect()] == [key(r) for r in extract[:5]]
