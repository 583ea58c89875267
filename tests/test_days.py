"""Days covered by raw and clean data.  All messages are made up."""

import datetime as dt

from airlake.plans import ingest
from inputs import DEV1, message, write_inputs


def test_days_of_raw_text_and_of_clean_readings(spark, lake):
    full = dict(air_quality="Good", co2=500.0, humidity=40.0, temperature=20.0)
    times = ["2021-07-01T23:30:00Z", "2021-07-03T00:10:00+01:00", "2021-12-01T23:30:00Z"]
    messages = [message(DEV1, t, **full) for t in times] + [message(DEV1, "2021-08-01T10:00:00Z", co2=500.0)]
    src = write_inputs(spark, messages=messages)
    assert [r.day for r in ingest.raw_days(spark, src).collect()] == ["2021-07-01", "2021-07-03", "2021-08-01", "2021-12-01"]
    # London is an hour ahead in July; the message of August lacks metrics.
    assert [r.day for r in ingest.clean_days(spark, src).collect()] == [dt.date(2021, 7, 2), dt.date(2021, 7, 3), dt.date(2021, 12, 1)]
