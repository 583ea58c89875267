"""Hand-made rows for the semantics the jobs must keep.  All values are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlake.operators import windows
from airlake.plans import base, devices, ingest, reading
from inputs import (
    DEV1,
    DEV2,
    DEV3,
    HEADER,
    device_object,
    message,
    sheet_rows,
    snapshot,
    write_inputs,
)

T0 = dt.datetime(2021, 10, 1)


def test_minute_rollup_merges_partial_messages(spark):
    src = write_inputs(
        spark,
        messages=[
            message(DEV1, "2021-07-09T10:00:05+00:00", air_quality="Good", co2=500.0),
            message(DEV1, "2021-07-09T10:00:40+00:00", co2=480.0, humidity=45.5, temperature=21.0),
            message(DEV2, "2021-07-09T10:00:30+00:00", air_quality="9", co2=1.0, humidity=1.0, temperature=1.0),
            message(DEV2, "2021-07-09T10:00:50+00:00", air_quality="10", co2=1.0, humidity=1.0, temperature=1.0),
            message(DEV2, "2021-07-09T10:01:30+00:00", air_quality="Poor", co2=1.0, humidity=1.0),
        ],
    )
    rows = {(r.device_id, r.time_): r for r in base.clean(spark, src).collect()}
    one = rows[(DEV1, dt.datetime(2021, 7, 9, 10, 0))]
    assert (one.air_quality, one.co2, one.humidity, one.temperature) == ("Good", 500.0, 45.5, 21.0)
    assert rows[(DEV2, dt.datetime(2021, 7, 9, 10, 0))].air_quality == "9"
    assert (DEV2, dt.datetime(2021, 7, 9, 10, 1)) not in rows
    missing = ingest.incomplete_minutes(spark, src).collect()
    assert [(r.device_id, r.missing) for r in missing] == [(DEV2, ["temperature"])]


def test_repeated_and_reformatted_messages_change_nothing(spark):
    msgs = [message(DEV1, "2021-07-09T10:00:05+00:00", air_quality="Good", co2=500.0, humidity=40.0, temperature=20.0)]
    again = msgs + [
        message(DEV1.upper(), "2021-07-09T10:00:05+00:00", air_quality="Good", co2=500.0, humidity=40.0, temperature=20.0),
        message(DEV1, "2021-07-09T10:00:05Z", air_quality="Good", co2=500.0, humidity=40.0, temperature=20.0),
        message(DEV1, "2021-07-09T11:00:05+01:00", air_quality="Good", co2=500.0, humidity=40.0, temperature=20.0),
    ]
    a = base.clean(spark, write_inputs(spark, messages=msgs)).collect()
    b = base.clean(spark, write_inputs(spark, messages=again)).collect()
    assert a == b
    dups = ingest.duplicate_messages(spark, write_inputs(spark, messages=again)).collect()
    assert [(d.n_rows, d.n_texts, d.identical) for d in dups] == [(4, 3, True)]


def test_raw_load_rejects_conflicting_rows_and_writes_nothing(spark, lake):
    src = write_inputs(
        spark,
        messages=[
            message(DEV1, "2021-07-09T10:00:05+00:00", co2=500.0),
            message(DEV1.upper(), "2021-07-09T10:00:05+00:00", co2=501.0),
        ],
    )
    with pytest.raises(Exception, match="unique"):
        ingest.raw_load(spark, src)
    from airlake.operators.tables import path_exists
    from airlake.session import job_dir

    assert not path_exists(spark, f"{job_dir(spark, 'raw_load', src)}/raw")


def test_raw_validation_counts_every_rule(spark):
    src = write_inputs(
        spark,
        messages=[
            message("not-a-uuid", "2021-07-09T10:00:05+00:00"),
            message(DEV1, "tuesday"),
            message(DEV1, "2021-07-09T10:00:05+00:00", lorawan_datarate="X" * 17),
            message(DEV1, "2021-07-09T10:00:05+00:00", co2=1.0),
        ],
    )
    counts = {(r.rule, r.column_name): r.n_rows for r in ingest.raw_validation(spark, src).collect()}
    assert len(counts) == 10
    assert counts[("uuid", "device_id")] == 1
    assert counts[("parse", "time_")] == 1
    assert counts[("length", "lorawan_datarate")] == 1
    assert counts[("unique", "device_id,time_")] == 2
    assert counts[("unique_distinct", "device_id,time_")] == 1
    assert counts[("not_null", "device_id")] == 0


def test_raw_time_window_compares_instants(spark):
    src = write_inputs(
        spark,
        messages=[
            message(DEV1, "2021-10-31T01:30:00+01:00"),
            message(DEV1, "2021-10-31T02:30:00+00:00"),
            message(DEV1, "2021-10-31T02:00:00Z"),
        ],
    )
    got = sorted(r.time_ for r in ingest.raw_time_window(spark, src).collect())
    assert got == ["2021-10-31T01:30:00+01:00", "2021-10-31T02:00:00Z"]


def _rolling_input(spark, n=40):
    rows = [("Z1", T0 + dt.timedelta(minutes=i), DEV1, None, float(i + 1)) for i in range(n)]
    return spark.createDataFrame(rows, "zone string, time_utc timestamp, device_id string, start_time timestamp, co2 double")


@pytest.mark.parametrize("bucket, per_task", [("hour", 1_000_000), ("minute", 1), ("minute", 7)])
def test_rolling_frames_count_rows(spark, bucket, per_task):
    df = windows.rolling_by_zone(
        _rolling_input(spark), "zone", ["time_utc", "device_id", "start_time"], bucket=bucket, rows_per_task=per_task
    )
    last = df.orderBy(F.desc("time_utc")).first()
    assert (last.co2_mean_rolling_5_rows, last.co2_min_rolling_30_rows, last.co2_max_rolling_30_rows) == (37.5, 10.0, 40.0)


def test_rolling_by_buckets_equals_one_window_per_zone(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(600):
        zone = rnd.choice(["A", "B", None])
        t = T0 + dt.timedelta(minutes=rnd.choice([0, 1, 2, 3, 50, 51, 130, 400, 401, 402]) + rnd.randint(0, 3) * 1000)
        rows.append((zone, t, f"d{i % 7}", T0 + dt.timedelta(days=i % 3) if i % 5 else None, float(rnd.randint(300, 900))))
    df = spark.createDataFrame(rows, "zone string, time_utc timestamp, device_id string, start_time timestamp, co2 double")
    df = df.dropDuplicates(["zone", "time_utc", "device_id", "start_time"])
    order = ["time_utc", "device_id", "start_time"]
    cols = ["zone", "time_utc", "device_id", "start_time", "co2_mean_rolling_5_rows", "co2_min_rolling_30_rows", "co2_max_rolling_30_rows"]
    plain = sorted(map(tuple, windows.rolling_by_zone_plain(df, "zone", order).select(*cols).collect()), key=repr)
    for bucket, per_task in [("minute", 1), ("minute", 25), ("hour", 3), ("hour", 100), ("day", 1_000_000)]:
        fast = windows.rolling_by_zone(df, "zone", order, bucket=bucket, rows_per_task=per_task)
        assert sorted(map(tuple, fast.select(*cols).collect()), key=repr) == plain


FOYER_SHEET = sheet_rows(
    [
        HEADER,
        ["SN1", "Foyer", "16/04/2021", "9/7/2021", "North Theatre", "Hall", "Z1", "1.5", "410"],
        ["SN1", "Foyer", "09/07/2021", "", "North Theatre"],
    ]
)


def _context_inputs(spark, messages):
    return write_inputs(
        spark,
        messages=messages,
        snapshots=[snapshot(1, T0, [device_object(DEV1, "SN1", "Foyer"), device_object(DEV3, "SN3", "Attic")])],
        sheet=FOYER_SHEET,
    )


def full(device, time_, co2=500.0):
    return message(device, time_, air_quality="Good", co2=co2, humidity=40.0, temperature=20.0)


def test_interval_join_keeps_every_match(spark):
    src = _context_inputs(
        spark,
        [
            full(DEV1, "2021-07-09T00:00:00+01:00"),
            full(DEV1, "2021-07-09T00:01:00+01:00"),
            full(DEV2, "2021-07-09T00:01:00+01:00"),
            full(DEV1, "2021-12-01T10:00:00+00:00"),
        ],
    )
    rows = reading.reading_context(spark, src, as_of="2021-11-16 00:00:00").collect()
    at = {}
    for r in rows:
        at.setdefault((r.device_id, r.time_utc), []).append(r)
    assert len(at[(DEV1, dt.datetime(2021, 7, 8, 23, 0))]) == 2
    assert len(at[(DEV1, dt.datetime(2021, 7, 8, 23, 1))]) == 1
    after = at[(DEV1, dt.datetime(2021, 12, 1, 10, 0))]
    assert len(after) == 1 and after[0].site is None and after[0].co2_excess == 500.0
    unknown = at[(DEV2, dt.datetime(2021, 7, 8, 23, 1))]
    assert unknown[0].serial_number is None and unknown[0].co2_excess == 500.0
    first = [r for r in at[(DEV1, dt.datetime(2021, 7, 8, 23, 0))] if r.height is not None][0]
    assert first.co2_excess == 90.0


def test_site_extract_filters_after_statistics(spark):
    src = _context_inputs(
        spark,
        [
            full(DEV1, "2021-10-09T23:00:00+00:00", co2=400.0),
            full(DEV1, "2021-10-09T23:01:00+00:00", co2=800.0),
            full(DEV1, "2021-10-10T23:00:00+00:00", co2=600.0),
        ],
    )
    view = reading.reading_view(spark, src).collect()
    assert [r.co2_mean_rolling_5_rows for r in view] == [400.0, 600.0, 600.0]
    from airlake.plans.reading import extract_from

    got = extract_from(base.reading(spark, src), "2021-10-10 00:00:00", "2021-10-10 00:00:00", "%Theatre%").collect()
    assert [r.co2 for r in got] == [400.0]


def test_device_sync_keeps_values_and_missing_devices(spark, lake):
    src = write_inputs(
        spark,
        snapshots=[
            snapshot(1, T0, [device_object(DEV1, "SN1", "Old name"), device_object(DEV2, "SN2", "Bar")]),
            snapshot(2, T0 + dt.timedelta(hours=6), [device_object(DEV1, "SN1", "King's Hall")]),
        ],
    )
    rows = {r.device_id: r for r in devices.device_sync(spark, src).collect()}
    assert rows[DEV1].verbose_name == "King's Hall" and rows[DEV2].verbose_name == "Bar"
    changes = devices.device_changes(spark, src).collect()
    assert [(c.old_verbose_name, c.new_verbose_name) for c in changes] == [("Old name", "King's Hall")]
    clash = write_inputs(spark, snapshots=[snapshot(1, T0, [device_object(DEV1, "SN1", "A"), device_object(DEV2, "SN1", "B")])])
    with pytest.raises(Exception, match="unique"):
        devices.device_sync(spark, clash)


def _hour(h):
    return dt.datetime(2021, 11, 14, h)
