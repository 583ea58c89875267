"""The readings as an open data set that names no person, sensor or building."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airlake.operators.tables import read_current, switch_table
from airlake.plans import base
from airlake.session import job_dir, materialized

SECRET_CONF = "spark.airlake.release.secret"

# Column, meaning, unit.
DICTIONARY = [
    ("sensor_code", "Pseudonym of the sensor; the same in every release", ""),
    ("site_code", "Pseudonym of the building or site; empty if the sensor wasn't deployed", ""),
    ("time_utc", "Minute of the reading, UTC", ""),
    ("area", "Part of the site in which the sensor was", ""),
    ("zone", "Zone of air that the area belongs to", ""),
    ("floor", "Floor of the building", ""),
    ("air_quality", "Air quality class that the sensor reported", ""),
    ("co2", "Carbon dioxide", "ppm"),
    ("co2_excess", "Carbon dioxide above the deployment's baseline", "ppm"),
    ("humidity", "Relative humidity", "%"),
    ("temperature", "Air temperature", "°C"),
]
COLUMNS = [name for name, _, _ in DICTIONARY]


def pseudonyms(values: DataFrame, secret: str) -> DataFrame:
    """``code`` for each distinct, non-null ``value``: the first 128 bits of
    its HMAC-SHA256.  Without the secret nobody can tell a value's code, not
    even by trying out all likely values.  The secret reaches the tasks, but no
    query plan."""
    key = secret.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [hmac.new(key, value.encode(), hashlib.sha256).hexdigest()[:32] for value in batch.column("value").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("value"), pa.array(codes, pa.string())], ["value", "code"])

    return values.where("value IS NOT NULL").distinct().mapInArrow(run, "value string, code string")


def released(context: DataFrame, secret: str) -> DataFrame:
    """One row per row of ``context``, with codes for the sensor and the site."""
    for column, kind in (("device_id", "sensor"), ("site", "site")):
        codes = pseudonyms(context.select(context[column].alias("value")), f"{kind}:{secret}")
        codes = codes.withColumnsRenamed({"value": f"{kind}_value", "code": f"{kind}_code"})
        context = context.join(codes, context[column] == codes[f"{kind}_value"], "left")
    return context.select(*COLUMNS)


def release_secret(spark: SparkSession, folder: str) -> str:
    """The secret that ``spark.airlake.release.secret`` gives, else one drawn
    at the first release and kept in ``folder``, apart from the released files."""
    given = spark.conf.get(SECRET_CONF, None)
    if given:
        return given
    schema = spark.createDataFrame([], "secret string").schema
    kept = read_current(spark, f"{folder}/private", schema).first()
    if kept is None:
        switch_table(spark.createDataFrame([(secrets.token_hex(32),)], schema), f"{folder}/private")
        kept = read_current(spark, f"{folder}/private", schema).first()
    return kept["secret"]


def research_release(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Publish all readings: Parquet files in ``release/readings`` of the job's
    folder, with a data dictionary in ``release/dictionary``."""
    folder = job_dir(spark, "research_release", source_dir)
    context = materialized(base.context(spark, source_dir, as_of))
    rows = released(context, release_secret(spark, folder))
    switch_table(rows, f"{folder}/release/readings")
    dictionary = spark.createDataFrame(DICTIONARY, "column string, meaning string, unit string")
    dictionary.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{folder}/release/dictionary")
    return read_current(spark, f"{folder}/release/readings", rows.schema)
