"""How often the sensor jobs shuffle their rows, and how many go to one task.
All rows are made up."""

import datetime as dt
import pathlib
import tempfile

from airlake.operators import windows
from airlake.operators.tables import gathered
from airlake.plans.catalog import outlines, profile
from airlake.session import SHUFFLE_PARTS, materialized, prepare

HOUR = dt.datetime(2021, 10, 1, 10)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_copies_and_shared_keys_are_found_in_one_shuffle(spark):
    rows = [("2021-10-01", "a", 1), ("2021-10-01", "a", 1), ("2021-10-01", "b", 1), ("2021-10-01", "b", 2)]
    df = gathered(spark.createDataFrame(rows, "day string, device_id string, co2 int"), ["day", "device_id"])
    assert shuffles(df) == 1
    assert sorted((r.device_id, r.co2, r._same_key) for r in df.collect()) == [("a", 1, 1), ("b", 1, 2), ("b", 2, 2)]


def test_small_files_do_not_all_go_to_one_task(spark):
    folder = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/rows"
    spark.range(12).repartition(12).write.parquet(folder)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert prepare(spark).read.parquet(folder).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_rolling_statistics_shuffle_the_rows_once(spark, lake):
    prepare(spark)
    rows = [("Z", HOUR + dt.timedelta(minutes=n), "d", None, float(n)) for n in range(90)]
    df = materialized(spark.createDataFrame(rows, "zone string, time_utc timestamp, device_id string, start_time timestamp, co2 double"))
    order = ["time_utc", "device_id", "start_time"]
    found = windows.rolling_by_zone(df, "zone", order, rows_per_task=40, save=materialized)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    columns = ["time_utc", "co2_mean_rolling_5_rows", "co2_min_rolling_30_rows", "co2_max_rolling_30_rows"]
    plain = windows.rolling_by_zone_plain(df, "zone", order)
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(map(tuple, plain.select(*columns).collect()))


def test_rolling_statistics_lie_by_day_after_one_shuffle(spark, lake):
    prepare(spark)
    times = [HOUR + dt.timedelta(hours=n) for n in range(90)]
    rows = [(zone, t, "d", None, float(t.day * 7 % 5 + t.hour), t.date()) for zone in ("Z", None) for t in times]
    df = materialized(spark.createDataFrame(rows, "zone string, time_utc timestamp, device_id string, start_time timestamp, co2 double, day date"))
    order = ["time_utc", "device_id", "start_time"]
    found = windows.rolling_by_zone(df, "zone", order, rows_per_task=40, save=materialized, within="day")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(_part" in plan and "SortMergeJoin" not in plan
    key = lambda row: (row[0] or "", *row[1:])
    columns = ["zone", "time_utc", "co2_mean_rolling_5_rows", "co2_min_rolling_30_rows", "co2_max_rolling_30_rows"]
    plain = windows.rolling_by_zone_plain(df, "zone", order)
    assert sorted(map(key, found.select(*columns).collect())) == sorted(map(key, plain.select(*columns).collect()))


def test_copies_are_found_without_shuffling_whole_rows(spark):
    rows = [("a", None, 1.0), ("a", None, 1.0), (None, "a", 1.0), ("a", "a", None), ("a", None, float("nan")), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    assert outlines(df).columns == ["filled", "h1", "h2"]
    found = {r.column_name: (r.n_rows, r.n_non_null) for r in profile(df, "t", distinct=True).collect()}
    assert found == {"x": (5, 3), "y": (5, 2), "z": (5, 3)}


def test_grouping_starts_with_more_parts_than_the_session_asks_for(spark):
    prepare(spark)
    plan = spark.range(9).selectExpr("id % 2 AS half").groupBy("half").count()._jdf.queryExecution().executedPlan().toString()
    assert f", {SHUFFLE_PARTS})" in plan
