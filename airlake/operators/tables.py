"""Table storage: Parquet folders, partitioned by day where the data is a
time series.  Tables of which single days change are in
:mod:`airlake.operators.day_tables`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.operators.validate import enforce
from airlake.session import lake_root, new_run_id

COMPLETE = "_COMPLETE"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file that says that a step is complete."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created (never a table folder)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(p, True)


def laid_out(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows arranged for a partitioned write.

    A rebalance on the partition columns lets adaptive execution cut each
    partition's rows into tasks of the advisory size, so a day becomes a few
    files of sensible size whatever its volume, instead of one file per day
    and upstream task.  Within a file rows are sorted by the remaining key
    columns, which keeps Parquet min/max statistics tight for filters on
    device and time.
    """
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *row_order(df))


def row_order(df: DataFrame) -> list[str]:
    """The columns that a table's rows are sorted by within a file."""
    return [c for c in ("device_id", "time_", "time_utc") if c in df.columns]


def gathered(df: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct rows of ``df``, with ``_same_key``: how many of them share
    the row's ``keys``.

    The rows are dealt by ranges of ``keys``, so equal rows and equal keys meet
    in one task, and a table partitioned by the first keys can be written
    from there.  All of it takes one shuffle.
    """
    rows = df.repartitionByRange(*keys).distinct()
    return rows.withColumn("_same_key", F.count("*").over(Window.partitionBy(*keys)))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole table."""
    if partition_by:
        laid_out(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrite exactly the partitions present in ``df``; others stay."""
    (
        laid_out(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def current_copy(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest complete copy of the table that
    :func:`switch_table` keeps at ``path``, or None before the first."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    finished = []
    for slot in ("a", "b"):
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{slot}/{COMPLETE}")
        fs = done.getFileSystem(conf)
        if fs.exists(done):
            finished.append((fs.getFileStatus(done).getModificationTime(), f"{path}/{slot}"))
    return max(finished)[1] if finished else None


def switch_table(df: DataFrame, path: str, check: Callable[[DataFrame], None] | None = None) -> None:
    """Replace the whole table at ``path`` so that a stop at any point leaves
    either the old rows or the new ones.

    Two folders take turns.  The rows go to the one not in use, ``check`` may
    refuse them there by raising, and a marker then makes it the current one.
    ``df`` may read the table that it replaces.
    """
    spark = df.sparkSession
    target = f"{path}/b" if current_copy(spark, path) == f"{path}/a" else f"{path}/a"
    df.write.mode("overwrite").parquet(target)
    if check:
        check(spark.read.schema(df.schema).parquet(target))
    mark(spark, f"{target}/{COMPLETE}")


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that :func:`switch_table` keeps at ``path``; empty before its
    first complete write."""
    copy = current_copy(spark, path)
    return read_table(spark, copy, schema) if copy else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return read_table(spark, path, schema)
    return spark.createDataFrame([], schema)


def validated_write(
    df: DataFrame,
    counts_of,
    table: str,
    path: str,
    partition_by: list[str] | None = None,
    drop: list[str] = (),
    sort: list[str] = (),
) -> None:
    """Check ``df`` with ``counts_of(df)`` and write it only if no rule breaks.

    ``df`` is persisted between the check and the write so that it is built
    once; lost blocks are rebuilt from lineage.  Rows that :func:`gathered` has
    dealt by ``sort`` are written from where they are.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        enforce(counts_of(df), table)
        if sort:
            df.drop(*drop).sortWithinPartitions(*sort).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        else:
            write_table(df.drop(*drop), path, partition_by)
    finally:
        df.unpersist()


class Staged:
    """A DataFrame written once to a run-private folder in the lake.

    Used where a job must overwrite a table it also reads, and to cut long
    lineage.  The folder is removed by :meth:`drop`.
    """

    def __init__(self, spark: SparkSession, df: DataFrame, name: str):
        self.spark = spark
        self.path = f"{lake_root(spark)}/_staging/{name}-{new_run_id()}"
        self.schema = df.schema
        df.write.mode("errorifexists").parquet(self.path)

    def df(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def drop(self) -> None:
        remove_own_folder(self.spark, self.path)
