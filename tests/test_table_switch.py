"""Whole-table replacement that a stop or a refused check can interrupt.  All
rows are made up."""

import datetime as dt

import pytest

from airlake.operators import tables
from airlake.operators.validate import ValidationError
from airlake.plans import devices
from inputs import DEV1, DEV2, device_object, snapshot, write_inputs


def stored(spark, path, df):
    return sorted(r.n for r in tables.read_current(spark, path, df.schema).collect())


def test_a_stopped_write_leaves_the_old_rows(spark, lake, monkeypatch):
    path = f"{lake}/numbers"
    one, two, three = (spark.range(n).withColumnRenamed("id", "n") for n in (1, 2, 3))
    assert stored(spark, path, one) == []
    tables.switch_table(one, path)
    tables.switch_table(two, path)
    assert stored(spark, path, one) == [0, 1]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tables, "mark", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.switch_table(three, path)
    assert stored(spark, path, one) == [0, 1]
    tables.switch_table(three, path)
    assert stored(spark, path, one) == [0, 1, 2]


def test_a_table_can_be_replaced_from_itself(spark, lake):
    path = f"{lake}/numbers"
    df = spark.range(2).withColumnRenamed("id", "n")
    tables.switch_table(df, path)
    for _ in range(2):
        tables.switch_table(tables.read_current(spark, path, df.schema).union(df), path)
    assert stored(spark, path, df) == [0, 0, 0, 1, 1, 1]


def test_a_refused_catalogue_leaves_the_device_table(spark, lake):
    def snapshots(number, *objects):
        folder = write_inputs(spark, snapshots=[snapshot(number, dt.datetime(2021, 10, number), list(objects))])
        return spark.read.parquet(f"{folder}/device_snapshots.parquet")

    path = f"{lake}/device"
    devices.merge_devices(spark, snapshots(1, device_object(DEV1, "s1", "one")), path)
    with pytest.raises(ValidationError):
        devices.merge_devices(spark, snapshots(2, device_object(DEV2, "s1", "two")), path)
    kept = tables.read_current(spark, path, devices.DEVICE_STORED).collect()
    assert [r.device_id for r in kept] == [DEV1]
    merged = devices.merge_devices(spark, snapshots(3, device_object(DEV2, "s2", "two")), path)
    assert merged.count() == 2
