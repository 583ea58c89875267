"""Reports over the reading view, checked against brute force on hand-made
rows.  All values are made up."""

import datetime as dt
import random

from airlake.plans.reading import exceedance_runs

T0 = dt.datetime(2021, 10, 1, 9, 0)


def brute_force_runs(rows, limit, gap=30):
    """Longest run per site by walking each site's minutes in order."""
    by_site = {}
    for site, minute, co2 in rows:
        top = by_site.setdefault(site, {})
        prev = top.get(minute)
        if co2 is None:
            top[minute] = prev
        else:
            top[minute] = co2 if prev is None else max(co2, prev)
    out = {}
    for site, top in by_site.items():
        best, runs, last = (0, None, None), [], None
        for minute in sorted(top):
            above = top[minute] is not None and top[minute] > limit
            if above and last and last[1] and minute - last[0] <= dt.timedelta(minutes=gap):
                runs[-1].append(minute)
            elif above:
                runs.append([minute])
            last = (minute, above)
        lengths = [int((run[-1] - run[0]).total_seconds()) // 60 + 1 for run in runs]
        for length, run in zip(lengths, runs):
            if length > best[0]:
                best = (length, run[0], run[-1])
        out[site] = (len(top), sum(map(len, runs)), sum(lengths), *best)
    return out


def m(k):
    return T0 + dt.timedelta(minutes=k)


def test_exceedance_runs_small_cases(spark):
    rows = [
        # two sensors on one minute: the higher one counts
        ("A", m(0), 900.0), ("A", m(0), 1200.0),
        ("A", m(1), 1001.0),
        # a gap of ten minutes does not end a run
        ("A", m(11), 1500.0),
        # exactly at the limit ends it
        ("A", m(12), 1000.0),
        ("A", m(13), 1100.0), ("A", m(14), 1100.0), ("A", m(15), 1100.0),
        # NULL ends a run too
        ("A", m(16), None),
        # site B: two runs of equal length, the earlier one wins
        ("B", m(0), 2000.0), ("B", m(1), 2000.0), ("B", m(2), 10.0),
        ("B", m(3), 2000.0), ("B", m(4), 2000.0),
        # half an hour of silence does not end a run, a minute more does
        ("D", m(0), 2000.0), ("D", m(30), 2000.0), ("D", m(61), 2000.0),
        # site C never goes above
        ("C", m(0), 400.0), ("C", m(0), 400.0),
    ]
    df = spark.createDataFrame(rows, "site string, time_utc timestamp, co2 double")
    got = {r["site"]: tuple(r)[1:] for r in exceedance_runs(df, ["site"], 1000.0).collect()}
    assert got["A"] == (8, 6, 15, 12, m(0), m(11))
    assert got["B"] == (5, 4, 4, 2, m(0), m(1))
    assert got["C"] == (1, 0, 0, 0, None, None)
    assert got["D"] == (3, 3, 32, 31, m(0), m(30))
    assert got == brute_force_runs(rows, 1000.0)


def test_exceedance_runs_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for site in ["A", "B", "C", "D"]:
        for k in rng.sample(range(3000), 300):
            for _ in range(rng.randint(1, 3)):
                co2 = None if rng.random() < 0.02 else rng.choice([400.0, 999.0, 1000.0, 1001.0, 1800.0])
                rows.append((site, T0 + dt.timedelta(minutes=k), co2))
    df = spark.createDataFrame(rows, "site string, time_utc timestamp, co2 double")
    got = {r["site"]: tuple(r)[1:] for r in exceedance_runs(df, ["site"], 1000.0).collect()}
    assert got == brute_force_runs(rows, 1000.0)


def test_device_battery_report_edge_cases(spark):
    from airlake.plans.devices import device_battery_report
    from inputs import DEV1, DEV2, DEV3, device_object, message, snapshot, write_inputs

    unknown = "00000000-0000-4000-8000-0000000000ff"
    messages = [
        # DEV1: LOW twice (one exact repeat), then a reading in volts
        message(DEV1, "2021-11-01T10:00:00Z", battery="LOW"),
        message(DEV1, "2021-11-01T10:00:00Z", battery="LOW"),
        message(DEV1.upper(), "2021-11-02T23:30:00Z", battery=" low "),
        message(DEV1, "2021-11-03T09:00:00+01:00", battery="3.61"),
        # a later message without battery text leaves the latest text alone
        message(DEV1, "2021-11-04T00:00:00", battery=None),
        # DEV2: two texts at one instant, the larger text wins
        message(DEV2, "2021-11-10T12:00:00Z", battery="3.20"),
        message(DEV2, "2021-11-10T12:00:00Z", battery="3.30"),
        # a device missing from the catalogue
        message(unknown, "2021-11-15T23:59:00Z", battery="3.00"),
    ]
    devices = [device_object(DEV1, "S1", "one"), device_object(DEV2, "S2", "two"), device_object(DEV3, "S3", "idle")]
    folder = write_inputs(spark, messages=messages, snapshots=[snapshot(1, dt.datetime(2021, 11, 1), devices)])
    got = {r["device_id"]: r.asDict() for r in device_battery_report(spark, folder).collect()}
    assert set(got) == {DEV1, DEV2, DEV3, unknown}

    one = got[DEV1]
    assert one["last_message_utc"] == dt.datetime(2021, 11, 4, 0, 0)
    assert one["battery_latest"] == "3.61" and one["battery_volts"] == 3.61
    assert one["battery_latest_utc"] == dt.datetime(2021, 11, 3, 8, 0)
    assert one["n_low_messages"] == 2
    # 23:30 UTC on 2 November is still 2 November in London (GMT)
    assert one["last_low_day"] == dt.date(2021, 11, 2)
    assert one["days_since_last_message"] == 12

    assert got[DEV2]["battery_latest"] == "3.30" and got[DEV2]["n_low_messages"] == 0
    assert got[DEV3]["last_message_utc"] is None and got[DEV3]["n_low_messages"] == 0
    assert got[unknown]["serial_number"] is None and got[unknown]["days_since_last_message"] == 0


def d(day):
    return dt.datetime(2021, 10, 1) + dt.timedelta(days=day - 1)


def test_coverage_gaps_against_brute_force(spark):
    from airlake.operators.joins import attach_gap, coverage_gaps

    as_of = dt.datetime(2021, 11, 16)
    deployments = [
        # S1: two overlapping deployments, then a later one left open
        ("S1", d(2), d(6)), ("S1", d(4), d(5)), ("S1", d(10), None),
        # S2: one that touches the next exactly, then a gap
        ("S2", d(1), d(3)), ("S2", d(3), d(4)), ("S2", d(8), d(9)),
    ]
    deps = spark.createDataFrame(deployments, "serial_number string, start_time timestamp, end_time timestamp")
    rng = random.Random(3)
    readings = [(s, d(1) + dt.timedelta(hours=rng.randint(-48, 24 * 50))) for s in ["S1", "S2", "S3"] for _ in range(200)]
    readings += [("S1", d(6)), ("S1", d(10)), ("S2", d(4)), ("S2", d(8))]

    def covered(serial, t):
        return any(s == serial and a <= t <= (b or as_of) for s, a, b in deployments)

    def brute_gap(serial, t):
        ends = [b or as_of for s, a, b in deployments if s == serial and (b or as_of) < t]
        starts = [a for s, a, b in deployments if s == serial and a > t]
        return (max(ends) if ends else None, min(starts) if starts else None)

    outside = [(s, t) for s, t in readings if not covered(s, t)]
    df = spark.createDataFrame(outside, "serial_number string, time_utc timestamp")
    got = sorted(
        (r["serial_number"], r["time_utc"], r["gap_start"], r["gap_end"])
        for r in attach_gap(df, coverage_gaps(deps, as_of)).collect()
    )
    assert got == sorted((s, t, *brute_gap(s, t)) for s, t in outside)
