"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlake.schemas import INPUTS
from airlake.session import is_folder


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table (``sensor_messages``, ``history_responses``,
    ``device_snapshots`` or ``deployment_sheet``) from ``source_dir``."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(source_dir, name))


def read_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered messages, the largest input."""
    return read_input(spark, source_dir, "sensor_messages")


def read_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "history_responses")


def read_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "device_snapshots")


def read_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "deployment_sheet")


def stream_input(spark: SparkSession, source_dir: str, name: str, max_files: int = 100) -> DataFrame:
    """Read an input table as a file stream, up to ``max_files`` at a time.

    A table stored as a folder of part files is watched itself.  Otherwise the
    stream watches ``source_dir`` for files named like the table
    (``name.parquet``, ``name-0001.parquet`` ...).
    """
    reader = spark.readStream.schema(INPUTS[name]).option("maxFilesPerTrigger", max_files)
    if is_folder(spark, table_path(source_dir, name)):
        return reader.parquet(table_path(source_dir, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(source_dir.rstrip("/"))
