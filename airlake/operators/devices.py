"""The device table: latest catalogue values per device, and its rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import is_uuid, too_long
from airlake.operators.validate import Rule, UniqueRule, count_breaches


def device_versions(listed: DataFrame) -> DataFrame:
    """Device rows of every snapshot with the version that orders them
    (fetched_at, then snapshot_id)."""
    return listed.select(
        F.lower("obj.id").alias("device_id"),
        F.col("obj.serialNumber").alias("serial_number"),
        F.col("obj.verboseName").alias("verbose_name"),
        "object",
        F.struct("fetched_at", "snapshot_id").alias("version"),
    )


def latest_devices(versions: DataFrame) -> DataFrame:
    """Per device_id, the values of the latest-fetched snapshot listing it.

    Applying snapshots one by one in fetch order (insert new ids, overwrite
    known ones, delete none) ends in exactly this table, so it is computed as
    one grouped ``max_by``, combined map-side, in any arrival order.
    """
    values = F.struct("serial_number", "verbose_name", "object")
    return versions.groupBy("device_id").agg(
        F.max_by(values, F.col("version")).alias("v"), F.max("version").alias("version")
    ).select("device_id", "v.serial_number", "v.verbose_name", "v.object", "version")


def device_breaches(device: DataFrame) -> DataFrame:
    """Eight rule counts over a device table."""
    rules = [
        Rule("not_null", "serial_number", F.col("serial_number").isNull()),
        Rule("not_null", "verbose_name", F.col("verbose_name").isNull()),
        Rule("not_null", "object", F.col("object").isNull()),
        Rule("uuid", "device_id", ~F.coalesce(is_uuid(F.col("device_id"), True), F.lit(False))),
        Rule("length", "serial_number", too_long(F.col("serial_number"), 128)),
        Rule("length", "verbose_name", too_long(F.col("verbose_name"), 128)),
    ]
    unique = [
        UniqueRule("unique", "serial_number", ("serial_number",), skip_nulls=True),
        UniqueRule("unique", "verbose_name", ("verbose_name",), skip_nulls=True),
    ]
    return count_breaches(device, rules, unique)

