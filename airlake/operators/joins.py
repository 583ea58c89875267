"""The joins of the reading and device-deployment views and the coverage
gaps between deployments.

No join here is hinted: the device and deployment tables are small, and the
planner broadcasts them after checking their size against
``spark.sql.autoBroadcastJoinThreshold`` (statically from file sizes, or at
run time under adaptive execution); past that size it falls back to a
shuffled join, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AS_OF_DEFAULT = None


def as_of_column(as_of) -> Column:
    """``as_of`` stands in for an open deployment's end; default now."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return F.lit(as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    return F.lit(str(as_of)).cast("timestamp")


def attach_device(clean: DataFrame, device: DataFrame) -> DataFrame:
    """Many-to-one left join on device_id; unknown sensors keep NULLs."""
    return clean.join(device.select("device_id", "serial_number", "verbose_name"), "device_id", "left")


def attach_deployment(df: DataFrame, deployment: DataFrame, as_of=None, time_col: str = "time_utc") -> DataFrame:
    """Left interval join: same serial number (exact text) and
    start_time <= time <= coalesce(end_time, as_of).

    Every matching deployment is kept, so overlapping periods repeat a row;
    a row with no match appears once with NULL deployment columns.
    """
    dep = deployment.select(
        F.col("serial_number").alias("_dep_serial"),
        *[F.col(c) for c in deployment.columns if c != "serial_number"],
    )
    t = F.col(time_col)
    cond = (
        (F.col("serial_number") == F.col("_dep_serial"))
        & (t >= F.col("start_time"))
        & (t <= F.coalesce(F.col("end_time"), as_of_column(as_of)))
    )
    return df.join(dep, cond, "left").drop("_dep_serial")


def device_history(device: DataFrame, deployment: DataFrame) -> DataFrame:
    """Each device with every deployment of its serial number (exact text).

    Undeployed devices stay with NULLs; deployments of unknown serial numbers
    drop out.
    """
    dep = deployment.withColumnRenamed("serial_number", "_dep_serial").withColumnRenamed(
        "verbose_name", "_dep_name"
    )
    return device.join(dep, F.col("serial_number") == F.col("_dep_serial"), "left").drop("_dep_serial")


def coverage_gaps(deployment: DataFrame, as_of=None) -> DataFrame:
    """Per serial number, the open periods no deployment covers: before its
    first deployment (``gap_start`` NULL), between deployments, and after
    the last end (``gap_end`` NULL; an open deployment ends at ``as_of``).

    Coverage is ``[start_time, coalesce(end_time, as_of)]`` as in
    :func:`attach_deployment`; overlapping deployments merge, since a gap
    starts only after the latest end so far.  The deployment table is a
    spreadsheet, so the per-sensor windows here are small.
    """
    until = F.coalesce(F.col("end_time"), as_of_column(as_of))
    by_start = Window.partitionBy("serial_number").orderBy("start_time")
    covered = (
        deployment.filter(F.col("serial_number").isNotNull() & F.col("start_time").isNotNull())
        .select("serial_number", "start_time", until.alias("_until"))
        .withColumn("_before", F.max("_until").over(by_start.rowsBetween(Window.unboundedPreceding, -1)))
    )
    inner = covered.filter(F.col("_before").isNull() | (F.col("_before") < F.col("start_time"))).select(
        "serial_number", F.col("_before").alias("gap_start"), F.col("start_time").alias("gap_end")
    )
    trailing = covered.groupBy("serial_number").agg(
        F.max("_until").alias("gap_start"), F.lit(None).cast("timestamp").alias("gap_end")
    )
    return inner.unionByName(trailing)


def attach_gap(df: DataFrame, gaps: DataFrame, time_col: str = "time_utc") -> DataFrame:
    """Left interval join of rows to the gap holding ``time_col`` strictly
    inside it (same serial number); rows of sensors never deployed keep
    NULL bounds.  Gaps of one sensor do not overlap, so no row repeats."""
    g = gaps.withColumnRenamed("serial_number", "_gap_serial")
    t = F.col(time_col)
    cond = (
        (F.col("serial_number") == F.col("_gap_serial"))
        & (F.col("gap_start").isNull() | (t > F.col("gap_start")))
        & (F.col("gap_end").isNull() | (t < F.col("gap_end")))
    )
    return df.join(g, cond, "left").drop("_gap_serial")
