"""Device catalogue responses: one row per listed device and snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import parse_instant
from airlake.functions.text import parse_document
from airlake.schemas import DEVICE_BODY, DEVICE_OBJECT


def listed_devices(snapshots: DataFrame) -> DataFrame:
    """Every device object of every snapshot whose body holds
    ``data.allDevices``, with the object's JSON text in ``object`` and its
    fields parsed into ``obj``."""
    doc = parse_document(F.col("body"), DEVICE_BODY)
    usable = snapshots.withColumn("doc", doc).filter(F.col("doc.data.allDevices").isNotNull())
    return usable.select(
        "snapshot_id",
        "workspace_id",
        "fetched_at",
        F.explode("doc.data.allDevices").alias("object"),
    ).withColumn("obj", F.from_json("object", DEVICE_OBJECT))


def device_scan(snapshots: DataFrame) -> DataFrame:
    """Typed main fields of every listed device, nothing deduplicated."""
    d = listed_devices(snapshots)
    return d.select(
        "snapshot_id",
        "fetched_at",
        F.lower("obj.id").alias("device_id"),
        F.col("obj.serialNumber").alias("serial_number"),
        F.col("obj.verboseName").alias("verbose_name"),
        F.col("obj.softwareVersion").alias("software_version"),
        F.col("obj.product.slug").alias("product_slug"),
        parse_instant(F.col("obj.lastHeard")).alias("last_heard"),
        F.col("obj.online").alias("online"),
        F.coalesce(F.size("obj.currentMeasurements"), F.lit(0)).cast("int").alias("n_measurements"),
    )
