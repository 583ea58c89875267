"""Reading the text tables, and streaming their rows through Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_written_order(rows: DataFrame) -> DataFrame:
    """The rows of a table in the order in which Spark wrote them.

    A sorted table is written as numbered files, but read back largest file
    first.  ``rows`` must come straight from Parquet files.  They are
    range-partitioned and sorted by file and by place in it.
    """
    name = F.col("_metadata.file_name")
    number = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")  # longer than five digits in huge tables
    order = ["_number", "_file", "_row"]
    placed = rows.select(F.struct("*").alias("row"), number.alias("_number"), name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: each holds about ``max_bytes`` of
    ``column`` at most, or a single longer row.  Keeps a task's memory apart
    from how long the texts are."""
    for batch in batches:
        at, size = 0, 0
        lengths = pa.compute.binary_length(batch.column(column)).to_pylist()
        for i, length in enumerate(lengths):
            if size and size + (length or 0) > max_bytes:
                yield batch.slice(at, i - at)
                at, size = i, 0
            size += length or 0
        if at < batch.num_rows:
            yield batch.slice(at)
