"""The reading view stored as a table partitioned by London day.

Only days that a change can reach are computed again.  A changed reading
touches the daily statistics of its own day and the rolling statistics of the
next rows of its zone, which may lie days later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.functions import local_day
from airlake.operators.day_tables import DayTables
from airlake.plans import base
from airlake.schemas import READING_COLUMNS
from airlake.session import job_dir, materialized, prepare

REACH = 30  # rows of a zone that a rolling statistic looks back

SUM = T.DecimalType(38, 0)
CELLS = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("h1", SUM),
        T.StructField("h2", SUM),
        T.StructField("day", T.DateType()),
    ]
)


def cells(context: DataFrame) -> DataFrame:
    """Per zone and day: the rows and the sums of two independent row hashes.
    Spark's hashes pass over NULLs, so which columns are NULL is hashed too."""
    columns = [c for c in context.columns if c != "day"]
    row = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return context.groupBy("zone", "day").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*row).cast(SUM)).cast(SUM).alias("h1"), F.sum(F.hash(*row).cast(SUM)).cast(SUM).alias("h2")
    )


def _same_cell(one: str, other: str) -> Column:
    return F.col(f"{one}.zone").eqNullSafe(F.col(f"{other}.zone")) & (F.col(f"{one}.day") == F.col(f"{other}.day"))


def reached_days(new: DataFrame, old: DataFrame) -> list:
    """Days with rows that differ once the cells ``old`` have become ``new``.

    Behind a changed day, a zone's days are reached until ``REACH`` rows lie
    in between.  One date per day comes back to the driver.
    """
    both = new.alias("new").join(old.alias("old"), _same_cell("new", "old"), "full")
    sums = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in ("n", "h1", "h2")))
    both = both.select(
        F.coalesce("new.zone", "old.zone").alias("zone"),
        F.coalesce("new.day", "old.day").alias("day"),
        F.coalesce("new.n", F.lit(0)).alias("n"),
        (~sums("new").eqNullSafe(sums("old"))).alias("changed"),
    )
    earlier = Window.partitionBy("zone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    change = F.max(F.when(F.col("changed"), F.col("before") + F.col("n"))).over(earlier)
    both = both.withColumn("between", F.col("before") - change)
    return sorted(r["day"] for r in both.where(F.col("changed") | (F.col("between") < REACH)).select("day").distinct().collect())


def rows_for(context: DataFrame, sizes: DataFrame, days: list) -> DataFrame:
    """The context rows that the statistics of ``days`` rest on: those days,
    and of each zone enough days before them for ``REACH`` rows."""
    by_day = Window.partitionBy("zone").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    wanted = F.min(F.when(F.col("day").isin(days), F.col("before"))).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    placed = placed.withColumn("between", wanted - F.col("before") - F.col("n"))
    needed = placed.where(F.col("day").isin(days) | (F.col("between") < REACH)).select("zone", "day")
    return context.alias("row").join(needed.alias("cell"), _same_cell("row", "cell"), "left_semi")


def reading_tables(spark: SparkSession, folder: str, context: DataFrame) -> DayTables:
    """The stored view, and the cells of the context that it was made from."""
    view = base.reading_from(context, materialize=False).select(*READING_COLUMNS, "day")
    return DayTables(spark, folder, {"reading": view.schema, "cells": CELLS})


def store_reading(tables: DayTables, context: DataFrame) -> list:
    """Bring the stored view up to ``context``; returns the days rewritten."""
    context = materialized(context.withColumn("day", local_day("time_utc")))
    new = materialized(cells(context).select(*CELLS.fieldNames()))
    days = reached_days(new, tables.read("cells"))
    if days:
        view = base.reading_from(rows_for(context, new, days), materialize=False, saved=True, by_day=True)
        tables.stage("reading", view.where(F.col("day").isin(days)), days, by_day=True)
        tables.stage("cells", new.where(F.col("day").isin(days)), days)
        tables.commit()
    return days


def reading_materialize(spark: SparkSession, source_dir: str, as_of=base.REPORT_AS_OF) -> DataFrame:
    """Store the reading view by London day and return the stored rows."""
    prepare(spark)
    context = base.context(spark, source_dir, as_of)
    tables = reading_tables(spark, job_dir(spark, "reading_materialize", source_dir), context)
    store_reading(tables, context)
    return tables.read("reading")
