"""Small input tables built by the tests.  All values are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from airlake.schemas import DEPLOYMENT_SHEET, DEVICE_SNAPSHOTS, HISTORY_RESPONSES, SENSOR_MESSAGES

DEV1 = "00000000-0000-4000-8000-000000000001"
DEV2 = "00000000-0000-4000-8000-000000000002"
DEV3 = "00000000-0000-4000-8000-000000000003"

HEADER = ["Serial Number", "Name", "Start date", "End date", "Site", "Area", "Zone", "Height", "CO2 baseline"]


def message(device, time_, **metrics):
    row = {f.name: None for f in SENSOR_MESSAGES.fields}
    row.update(device_id=device, time_=time_, **metrics)
    return tuple(row[f.name] for f in SENSOR_MESSAGES.fields)


def device_object(device, serial, name, **extra):
    obj = {
        "id": device,
        "serialNumber": serial,
        "verboseName": name,
        "location": None,
        "lastHeard": "2021-10-01T10:00:00+00:00",
        "online": True,
        "product": {"id": "p1", "name": "Indoor CO2 Sensor", "slug": "indoor-co2"},
        "currentMeasurements": [{"field": {"id": "f1", "fieldName": "CO2", "verboseFieldName": "CO2", "unit": "ppm", "description": ""}}],
    }
    obj.update(extra)
    return obj


def snapshot(snapshot_id, fetched_at, devices):
    return (snapshot_id, "ws", fetched_at, json.dumps({"data": {"allDevices": devices}}))


def history_body(devices):
    """``devices`` is a list of (id, serial, name, entries or raw history text)."""
    listed = []
    for device, serial, name, entries in devices:
        history = entries if entries is None or isinstance(entries, str) else json.dumps(entries)
        listed.append({"id": device, "verboseName": name, "serialNumber": serial, "history": history})
    return json.dumps({"data": {"allDevices": listed}})


def response(response_id, start, fetched_at, body, workspace="ws"):
    return (response_id, workspace, start, start + dt.timedelta(hours=1), fetched_at, body)


ERROR_BODY = json.dumps({"errors": [{"message": "Too many requests"}], "data": None})


def write_inputs(spark, messages=(), responses=(), snapshots=(), sheet=()) -> str:
    folder = tempfile.mkdtemp(prefix="run-inputs-", dir="/tmp")
    for name, schema, rows in [
        ("sensor_messages", SENSOR_MESSAGES, messages),
        ("history_responses", HISTORY_RESPONSES, responses),
        ("device_snapshots", DEVICE_SNAPSHOTS, snapshots),
        ("deployment_sheet", DEPLOYMENT_SHEET, sheet),
    ]:
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def sheet_rows(rows, workspace="ws"):
    return [(workspace, i, cells) for i, cells in enumerate(rows)]
