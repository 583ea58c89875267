"""Ventilation, infection risk, quality control, forecasts and the open data
set against plain Python.  All hand-made rows are made up."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.plans import base, forecast, quality, release, ventilation
from conftest import data_dir

T0 = dt.datetime(2021, 10, 30, 21, 0)
READING = "serial_number string, start_time timestamp, site string, area string, zone string, time_utc timestamp, excess double"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def readings(spark, rows):
    return spark.createDataFrame([(s, T0 - dt.timedelta(days=3), "site", "area", None, t, x) for s, t, x in rows], READING)


def test_decays_equal_plain_python(spark):
    draw, rows = random.Random(2), []
    for serial in ("a", "b"):
        level = 900.0
        for minute in range(0, 60 * 40, 3):
            level = max(20.0, level * draw.choice([0.93, 0.97, 0.99])) if minute % 400 > 60 else level + draw.choice([40, 80])
            if draw.random() < 0.5:
                rows.append((serial, at(minute), float(round(level))))
    rows += [("flat", at(15 * i), 300.0 - 50 * min(i, 4)) for i in range(8)]  # equal means end a decay
    means = defaultdict(list)
    for serial, time, excess in rows:
        means[serial, time.replace(minute=time.minute // 15 * 15)].append(excess)
    want, quarter = {}, dt.timedelta(minutes=15)
    for serial in ("a", "b", "flat"):
        level = {t: sum(x) / len(x) for (s, t), x in means.items() if s == serial}
        run = []
        for t in [*sorted(level), None]:
            if t and level[t] >= 50 and run and t - run[-1] == quarter and level[t] < level[run[-1]]:
                run.append(t)
                continue
            if len(run) >= 4:
                want[serial, run[0], run[-1]] = -np.polyfit([i / 4 for i in range(len(run))], [math.log(level[x]) for x in run], 1)[0]
            run = [t] if t and level[t] >= 50 else []
    found = {(r.serial_number, r.decay_start, r.decay_end): r for r in ventilation.decays(readings(spark, rows)).collect()}
    assert set(found) == set(want) and len(want) > 3
    for key, row in found.items():
        assert row.air_changes_per_hour == pytest.approx(want[key])
        assert row.n_intervals == (row.decay_end - row.decay_start) / quarter + 1


def test_infection_risk_of_a_hand_worked_example(spark):
    # These stand for 4 minutes, 10 (the next one is far), 6 (beyond London midnight, still the old day's) and 10.
    rows = [("a", at(0), 380.0), ("a", at(4), 760.0), ("a", at(115), -50.0), ("a", at(121), 3800.0)]
    days = {r.day: r for r in ventilation.daily_risk(readings(spark, rows)).collect()}
    first, second = days[dt.date(2021, 10, 30)], days[dt.date(2021, 10, 31)]
    assert first.hours == pytest.approx(20 / 60)
    assert first.rebreathed_hours == pytest.approx(0.01 * 4 / 60 + 0.02 * 10 / 60)
    assert first.risk == pytest.approx(1 - math.exp(-0.25 * first.rebreathed_hours))
    assert second.hours == pytest.approx(10 / 60) and second.rebreathed_hours == pytest.approx(0.1 * 10 / 60)


def faults(rows):
    """Reasons per row of one device, in time order."""
    out = []
    inside = lambda x, low, high: low <= x <= high
    for i, (time, co2, humidity, temperature) in enumerate(rows):
        reasons = []
        if not (300 <= co2 < math.inf and inside(humidity, 0, 100) and inside(temperature, -40, 85)):
            reasons.append("range")
        if 0 < i < len(rows) - 1:
            beside = [rows[i - 1], rows[i + 1]]
            if all(abs(time - b[0]) <= dt.timedelta(minutes=10) for b in beside):
                if all(co2 - b[1] > 500 for b in beside) or all(b[1] - co2 > 500 for b in beside):
                    reasons.append("spike")
        same = lambda a, b: repr(a[1:]) == repr(b[1:])
        low = high = i
        while low and same(rows[low - 1], rows[i]):
            low -= 1
        while high + 1 < len(rows) and same(rows[high + 1], rows[i]):
            high += 1
        if high - low + 1 >= 30:
            reasons.append("stuck")
        out.append(reasons)
    return out


def test_faulty_readings_equal_plain_python(spark):
    draw, series = random.Random(8), {}
    for device in "abc":
        rows, minute = [], 0
        while len(rows) < 500:
            minute += draw.choice([1, 3, 9, 11, 40])
            value = (draw.choice([500.0, 600.0, 900.0, 1400.0, 0.0, math.nan, math.inf]), draw.choice([40.0, 101.0]), 20.0)
            for _ in range(draw.choice([1, 1, 1, 29, 30, 45]) if draw.random() < 0.1 else 1):
                rows.append((at(minute), *value))
                minute += draw.choice([2, 60])
        series[device] = rows
    schema = "device_id string, time_ timestamp, co2 double, humidity double, temperature double"
    clean = spark.createDataFrame([(d, *r) for d, rows in series.items() for r in rows], schema).withColumn("air_quality", F.lit("Good"))
    found = {(r.device_id, r.time_): r.reasons for r in quality.with_reasons(clean).collect()}
    want = {(d, r[0]): reasons for d, rows in series.items() for r, reasons in zip(rows, faults(rows))}
    assert found == want
    assert {r for reasons in want.values() for r in reasons} == {"range", "spike", "stuck"}


def test_every_reading_is_trusted_or_in_quarantine(spark, lake):
    src = data_dir("sf0.01")
    flagged = quality.reading_quality_control(spark, src)
    trusted = spark.read.parquet(f"{quality.job_dir(spark, 'reading_quality_control', src)}/trusted")
    clean = base.clean(spark, src)
    both = trusted.select(*clean.columns).union(flagged.select(*clean.columns))
    assert flagged.count() > 0 and both.count() == clean.count()
    assert both.exceptAll(clean).count() == 0


def test_forecasts_beat_the_last_hour_and_ignore_later_readings(spark, lake):
    src = data_dir("sf0.01")
    rows = {(r.device_id, r.hour): r for r in forecast.co2_forecast(spark, src).collect()}
    known = [(r, rows[d, h - dt.timedelta(hours=1)]) for (d, h), r in rows.items() if (d, h - dt.timedelta(hours=1)) in rows]
    error = sum(abs(r.co2_actual - r.co2_forecast) for r, _ in known)
    assert len(known) >= 200 and error < 0.8 * sum(abs(r.co2_actual - before.co2_actual) for r, before in known)
    assert all(r.co2_forecast >= 0 for r in rows.values())

    model, clean = forecast.saved_model(spark, src), base.clean(spark, src)
    hour = sorted(h for _, h in rows)[len(rows) // 2]
    changed = clean.withColumn("co2", F.when(F.col("time_") >= F.lit(hour), F.col("co2") * 3).otherwise(F.col("co2")))
    new = clean.limit(1).select(F.lit("new").alias("device_id"), F.lit(hour).alias("time_"), "air_quality", F.lit(500.0).alias("co2"), "humidity", "temperature")
    hours = forecast.hourly_means(changed.union(new)).where(F.col("hour") == F.lit(hour))
    later = {r.device_id: r.co2_forecast for r in forecast.forecast(hours, model).collect()}
    assert later.pop("new") > 0
    assert later == pytest.approx({d: r.co2_forecast for (d, h), r in rows.items() if h == hour})


def test_a_release_names_nobody_and_keeps_its_codes(spark, lake):
    src = data_dir("sf0.001")
    first = release.research_release(spark, src)
    context = base.context(spark, src)
    assert first.count() == context.count()
    codes = lambda df: {(r.sensor_code, r.site_code) for r in df.select("sensor_code", "site_code").distinct().collect()}
    named = {(r.device_id, r.site) for r in context.select("device_id", "site").distinct().collect()}
    assert len(codes(first)) == len(named)
    assert {s is None for _, s in codes(first)} == {s is None for _, s in named}
    before = codes(first)
    assert codes(release.research_release(spark, src)) == before
    assert codes(release.released(context, "another secret")).isdisjoint(before)
    values = spark.createDataFrame([(" A",), ("A",), ("a",), ("A",), (None,)], "value string")
    assert len({r.code for r in release.pseudonyms(values, "x").collect()}) == 3
