"""Input layouts, and values that must reach tables and files unchanged.  All
input is made up."""

import pytest
from pyspark.sql import functions as F

from airlake.functions import parse_instant
from airlake.plans import  ingest, materialize
from airlake.sources.export import write_csv_export
from airlake.streaming import rollup
from inputs import DEV1, DEV2, message, write_inputs


def test_streams_read_a_folder_of_part_files(spark, lake):
    full = dict(air_quality="Good", co2=500.0, humidity=40.0, temperature=20.0)
    messages = [message(d, "2021-10-01T10:00:05Z", **full) for d in (DEV1, DEV2)]
    src = write_inputs(spark, messages=messages)
    assert rollup.minute_rollup_stream(spark, src).count() == 2


@pytest.mark.parametrize("offset", ["Z", "+00:00", "+0000", "+00"])
def test_every_form_of_offset_is_read(spark, offset):
    df = spark.createDataFrame([(f"2021-07-01T10:00:00{offset}",)], "t string")
    assert df.select(parse_instant("t").cast("string")).first()[0] == "2021-07-01 10:00:00"


def test_time_window_keeps_text_with_outer_blanks(spark):
    src = write_inputs(spark, messages=[message(DEV1, t) for t in (" 2021-10-01T10:00:00Z", "2021-10-01T10:00:01Z")])
    found = ingest.raw_time_window(spark, src, "2021-10-01 09:00:00", "2021-10-01 11:00:00")
    assert found.count() == 2


def test_exported_text_keeps_its_white_space(spark, tmp_path):
    df = spark.createDataFrame([(1, " "), (2, ""), (3, None), (4, " a\n")], "n int, t string")
    back = write_csv_export(spark, df, str(tmp_path / "out"))
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_a_value_that_moves_to_an_empty_column_changes_the_day(spark):
    day = F.lit("2021-10-01").cast("date").alias("day")
    rows = (("z", "x", None, 0.3), ("z", None, "x", 0.3), ("z", "x", None, 0.3))
    old, new, same = (materialize.cells(spark.createDataFrame([r], "zone string, a string, b string, c double").select("*", day)) for r in rows)
    assert len(materialize.reached_days(new, old)) == 1
    assert materialize.reached_days(same, old) == []
