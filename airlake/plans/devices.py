"""Device catalogue jobs: the device table and reports on the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.functions import local_day, try_parse_instant
from airlake.operators import joins
from airlake.operators.devices import device_breaches, device_versions, latest_devices
from airlake.operators.tables import read_current, switch_table
from airlake.operators.validate import enforce
from airlake.plans import base
from airlake.schemas import DEVICE_COLUMNS
from airlake.session import job_dir, prepare
from airlake.sources import devices as device_source
from airlake.sources import tables

DEVICE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in DEVICE_COLUMNS])
VERSION = T.StructField(
    "version",
    T.StructType([T.StructField("fetched_at", T.TimestampType()), T.StructField("snapshot_id", T.LongType())]),
)
DEVICE_STORED = T.StructType(DEVICE_SCHEMA.fields + [VERSION])


def _listed(spark, source_dir):
    prepare(spark)
    return device_source.listed_devices(tables.read_snapshots(spark, source_dir))


def device_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listed device of every snapshot with its main fields typed."""
    prepare(spark)
    return device_source.device_scan(tables.read_snapshots(spark, source_dir))


def merge_devices(spark: SparkSession, snapshots: DataFrame, table_path: str) -> DataFrame:
    """Apply catalogue snapshots to the device table at ``table_path``.

    New devices are inserted, known ones overwritten by the latest-fetched
    snapshot listing them, none deleted.  The stored rows keep the version
    (fetched_at, snapshot_id) that produced them, so snapshots may arrive in
    any order and applying one twice changes nothing.  The merged table is
    written beside the current one, checked there (not-null, unique serial
    number and name) and then takes its place.  An empty device list changes
    nothing.
    """
    listed = device_source.listed_devices(snapshots)
    incoming = device_versions(listed)
    current = read_current(spark, table_path, DEVICE_STORED)
    switch_table(latest_devices(current.unionByName(incoming)), table_path, _check_devices)
    return read_current(spark, table_path, DEVICE_STORED)


def _check_devices(stored: DataFrame) -> None:
    """Refuse a table in which a serial number or name is missing or repeated.
    Other oddities of the catalogue are counted in :func:`device_validation`."""
    counts = device_breaches(stored.drop("version"))
    enforce(counts.where(F.col("rule").isin("not_null", "unique") & (F.col("column_name") != "object")), "device")


def device_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the device table from every snapshot; returns the table."""
    prepare(spark)
    path = f"{job_dir(spark, 'device_sync', source_dir)}/device"
    snapshots = tables.read_snapshots(spark, source_dir)
    fresh = latest_devices(device_versions(device_source.listed_devices(snapshots)))
    switch_table(fresh, path, _check_devices)
    return read_current(spark, path, DEVICE_STORED).select(*DEVICE_COLUMNS)


def device_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts of the device table all snapshots produce."""
    return device_breaches(base.device(spark, source_dir))


def device_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name or serial number changes between consecutive snapshots listing a
    device."""
    scan = device_scan(spark, source_dir)
    w = Window.partitionBy("device_id").orderBy("fetched_at", "snapshot_id")
    prev = scan.withColumn("old_serial_number", F.lag("serial_number").over(w)).withColumn(
        "old_verbose_name", F.lag("verbose_name").over(w)
    ).withColumn("_first", F.row_number().over(w) == 1)
    changed = ~F.col("_first") & (
        ~F.col("serial_number").eqNullSafe(F.col("old_serial_number"))
        | ~F.col("verbose_name").eqNullSafe(F.col("old_verbose_name"))
    )
    return prev.filter(changed).select(
        "device_id",
        "snapshot_id",
        "fetched_at",
        "old_serial_number",
        F.col("serial_number").alias("new_serial_number"),
        "old_verbose_name",
        F.col("verbose_name").alias("new_verbose_name"),
    )


def device_measurement_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurement fields each device reports in the latest snapshot listing it."""
    listed = _listed(spark, source_dir).select(
        F.lower("obj.id").alias("device_id"),
        "snapshot_id",
        F.struct("fetched_at", "snapshot_id").alias("version"),
        F.col("obj.currentMeasurements").alias("fields"),
    )
    latest = listed.groupBy("device_id").agg(
        F.max_by(F.struct("snapshot_id", "fields"), "version").alias("v")
    )
    return latest.select("device_id", "v.snapshot_id", F.explode("v.fields").alias("m")).select(
        "device_id",
        "snapshot_id",
        F.col("m.field.fieldName").alias("field_name"),
        F.col("m.field.verboseFieldName").alias("verbose_field_name"),
        F.col("m.field.unit").alias("unit"),
        F.col("m.field.description").alias("description"),
    )


def device_last_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalogued device, its latest clean reading and how many it has."""
    clean = base.clean(spark, source_dir).groupBy("device_id").agg(
        F.max("time_").alias("last_time"), F.count(F.lit(1)).alias("n_rows")
    )
    return base.device(spark, source_dir).join(clean, "device_id", "left").select(
        "device_id",
        "serial_number",
        "verbose_name",
        "last_time",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def unknown_device_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean readings of devices missing from the device table, per device."""
    known = base.device(spark, source_dir).select(F.lower("device_id").alias("device_id"))
    clean = base.clean(spark, source_dir).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("time_").alias("first_time"), F.max("time_").alias("last_time")
    )
    return clean.join(known, "device_id", "left_anti")


def device_battery_report(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Per device: its last message, its latest battery text (and volts when
    the text is a number), how many messages said ``LOW``, the last London
    day one did, and whole days from the last message to ``as_of``.

    Built from the delivered messages, so devices never catalogued appear
    too (with NULL catalogue fields) and catalogued devices that sent nothing
    have NULL message fields.  Each figure is a partial aggregate per device,
    so a device sending a third of all messages costs one row per task
    before the shuffle.  Messages whose time text does not parse are left
    out; the raw load reports them.  Repeats of one (device, time text,
    battery text) count once, as in the raw table.
    """
    instant = try_parse_instant(F.col("time_"))
    low = F.upper(F.trim(F.col("battery"))) == F.lit("LOW")
    messages = (
        tables.read_messages(spark, source_dir)
        .select(F.lower("device_id").alias("device_id"), "time_", "battery")
        .distinct()
        .select("device_id", instant.alias("instant"), "battery")
        .filter(F.col("instant").isNotNull())
    )
    per_device = messages.groupBy("device_id").agg(
        F.max("instant").alias("last_message_utc"),
        F.max(F.when(F.col("battery").isNotNull(), F.struct("instant", "battery"))).alias("_latest"),
        F.count_if(low).alias("n_low_messages"),
        F.max(F.when(low, local_day(F.col("instant")))).alias("last_low_day"),
    )
    until = joins.as_of_column(as_of)
    known = base.device(spark, source_dir).select(
        F.lower("device_id").alias("device_id"), "serial_number", "verbose_name"
    )
    return known.join(per_device, "device_id", "full").select(
        "device_id",
        "serial_number",
        "verbose_name",
        "last_message_utc",
        F.col("_latest.battery").alias("battery_latest"),
        F.col("_latest.instant").alias("battery_latest_utc"),
        F.trim(F.col("_latest.battery")).try_cast("double").alias("battery_volts"),
        F.coalesce("n_low_messages", F.lit(0)).cast("long").alias("n_low_messages"),
        "last_low_day",
        F.floor((F.unix_seconds(until) - F.unix_seconds(F.col("last_message_utc"))) / 86400)
        .cast("long")
        .alias("days_since_last_message"),
    )
