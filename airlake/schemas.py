"""Explicit schemas of the inputs, the JSON documents and the stored tables.

Nothing is ever inferred: every reader passes one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()

# Metrics of a delivered message, in table order.
METRIC_COLUMNS = [
    ("air_quality", S),
    ("co2", D),
    ("humidity", D),
    ("temperature", D),
    ("lorawan_datarate", S),
    ("lorawan_rssi", D),
    ("lorawan_snr", D),
    ("battery", S),
    ("pm1", D),
    ("pm25", D),
    ("pm10", D),
]
METRIC_NAMES = [name for name, _ in METRIC_COLUMNS]

# The four metrics a clean minute must have, in this order.
CLEAN_METRICS = ["air_quality", "co2", "humidity", "temperature"]

SENSOR_MESSAGES = T.StructType(
    [T.StructField("device_id", S), T.StructField("time_", S)]
    + [T.StructField(n, t) for n, t in METRIC_COLUMNS]
)
RAW = SENSOR_MESSAGES

HISTORY_RESPONSES = T.StructType(
    [
        T.StructField("response_id", L),
        T.StructField("workspace_id", S),
        T.StructField("window_start", TS),
        T.StructField("window_end", TS),
        T.StructField("fetched_at", TS),
        T.StructField("body", S),
    ]
)

DEVICE_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", L),
        T.StructField("workspace_id", S),
        T.StructField("fetched_at", TS),
        T.StructField("body", S),
    ]
)

DEPLOYMENT_SHEET = T.StructType(
    [
        T.StructField("workspace_id", S),
        T.StructField("row_no", L),
        T.StructField("cells", T.ArrayType(S)),
    ]
)

INPUTS = {
    "sensor_messages": SENSOR_MESSAGES,
    "history_responses": HISTORY_RESPONSES,
    "device_snapshots": DEVICE_SNAPSHOTS,
    "deployment_sheet": DEPLOYMENT_SHEET,
}

# History response body; ``history`` is a string that holds a JSON array.
HISTORY_BODY = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "allDevices",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("id", S),
                                    T.StructField("verboseName", S),
                                    T.StructField("serialNumber", S),
                                    T.StructField("history", S),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

# Device catalogue body, each device kept as its JSON text so that the
# whole object can be stored; typed fields are parsed from that text.
DEVICE_BODY = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType([T.StructField("allDevices", T.ArrayType(S))]),
        )
    ]
)

MEASUREMENT_FIELD = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("fieldName", S),
        T.StructField("verboseFieldName", S),
        T.StructField("unit", S),
        T.StructField("description", S),
    ]
)

DEVICE_OBJECT = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("serialNumber", S),
        T.StructField("verboseName", S),
        T.StructField("location", S),
        T.StructField("lastHeard", S),
        T.StructField("tags", T.ArrayType(S)),
        T.StructField("metadata", S),
        T.StructField("softwareVersion", S),
        T.StructField("claimed", T.BooleanType()),
        T.StructField("claimCode", S),
        T.StructField("online", T.BooleanType()),
        T.StructField("ttnDevId", S),
        T.StructField("internalId", S),
        T.StructField("isKemperDevice", T.BooleanType()),
        T.StructField(
            "product",
            T.StructType(
                [T.StructField("id", S), T.StructField("name", S), T.StructField("slug", S)]
            ),
        ),
        T.StructField(
            "currentMeasurements",
            T.ArrayType(T.StructType([T.StructField("field", MEASUREMENT_FIELD)])),
        ),
    ]
)

CLEAN_COLUMNS = ["device_id", "time_", "air_quality", "co2", "humidity", "temperature"]

DEVICE_COLUMNS = ["device_id", "serial_number", "verbose_name", "object"]

# Deployment table columns and the sheet header each comes from.
DEPLOYMENT_COLUMNS = [
    "serial_number",
    "start_time",
    "end_time",
    "verbose_name",
    "city",
    "site",
    "area",
    "floor",
    "room",
    "zone",
    "description",
    "height",
    "comments",
    "person",
    "co2_baseline",
]

# Normalised sheet headers the deployment load reads.
SHEET_HEADERS = [
    "serial_number",
    "name",
    "start_date",
    "end_date",
    "city",
    "site",
    "area",
    "floor",
    "room",
    "zone",
    "description",
    "height",
    "comments",
    "person",
    "co2_baseline",
]

HEIGHT_TYPE = T.DecimalType(4, 2)
BASELINE_TYPE = T.DecimalType(9, 4)

READING_CONTEXT_COLUMNS = [
    "device_id",
    "serial_number",
    "verbose_name",
    "time_utc",
    "time_europe_london",
    "city",
    "site",
    "area",
    "room",
    "floor",
    "zone",
    "height",
    "description",
    "comments",
    "person",
    "air_quality",
    "co2",
    "co2_excess",
    "humidity",
    "temperature",
]

STAT_METRICS = ["co2", "humidity", "temperature"]


def daily_stat_columns(scope: str) -> list[str]:
    """``co2_area_min, humidity_area_min, ..., temperature_area_max``."""
    return [f"{m}_{scope}_{agg}" for agg in ("min", "mean", "max") for m in STAT_METRICS]


ROLLING_COLUMNS = ["co2_mean_rolling_5_rows", "co2_min_rolling_30_rows", "co2_max_rolling_30_rows"]

READING_COLUMNS = (
    READING_CONTEXT_COLUMNS + daily_stat_columns("area") + daily_stat_columns("zone") + ROLLING_COLUMNS
)

DEVICE_DEPLOYMENT_COLUMNS = [
    "device_id",
    "serial_number",
    "verbose_name",
    "start_time",
    "end_time",
    "city",
    "site",
    "area",
    "zone",
    "person",
    "description",
    "floor",
    "room",
    "height",
    "comments",
]
