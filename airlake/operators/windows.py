"""Window statistics of the reading view.

Daily statistics are plain grouped aggregates joined back to the rows: the
aggregation combines map-side, so a hot group (the NULL zone, a busy area)
never lands whole in one task, and the small result is broadcast back.

Rolling statistics count rows, not minutes, over a zone's whole history.
Partitioning by zone alone would put a zone's entire history in one task, so
:func:`rolling_by_zone` numbers the rows of each zone from per-hour counts,
cuts the zone into blocks of a bounded number of rows, and carries the last
rows before each block into it as a halo.  The result is exact, and no task
holds more than one block plus the halo.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.schemas import STAT_METRICS


def _key_cols(key: str) -> tuple[Column, Column]:
    """A nullable key as two non-null join columns (value, is-null)."""
    return F.coalesce(F.col(key), F.lit("")), F.col(key).isNull()


def daily_stats(
    df: DataFrame,
    key: str,
    day_col: str,
    scope: str,
    metrics=STAT_METRICS,
    of: DataFrame | None = None,
    save: Callable[[DataFrame], DataFrame] = lambda small: small,
) -> DataFrame:
    """Adds ``{metric}_{scope}_{min,mean,max}`` over all rows with the same
    ``key`` and ``day_col``; a NULL key is one group.

    ``of`` are the same rows as ``df`` where they are cheaper to read.  ``save``
    may store the statistics, which are small, so that the planner knows it.
    """
    kv, kn = _key_cols(key)
    aggs = []
    for m in metrics:
        aggs += [
            F.min(m).alias(f"{m}_{scope}_min"),
            F.avg(m).alias(f"{m}_{scope}_mean"),
            F.max(m).alias(f"{m}_{scope}_max"),
        ]
    stats = save(
        (df if of is None else of)
        .select(kv.alias("_kv"), kn.alias("_kn"), F.col(day_col).alias("_kd"), *metrics)
        .groupBy("_kv", "_kn", "_kd")
        .agg(*aggs)
    )
    joined = df.withColumn("_kv", kv).withColumn("_kn", kn).withColumn("_kd", F.col(day_col))
    return joined.join(stats, ["_kv", "_kn", "_kd"], "left").drop("_kv", "_kn", "_kd")


def group_summary(df: DataFrame, key: str, day_col: str, metrics=STAT_METRICS) -> DataFrame:
    """One row per (key, day) with n_rows and min/mean/max of each metric."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in metrics:
        aggs += [F.min(m).alias(f"{m}_min"), F.avg(m).alias(f"{m}_mean"), F.max(m).alias(f"{m}_max")]
    return df.groupBy(key, day_col).agg(*aggs)


def _order(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _reverse_order(order: list[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order]


def _add_rolling(df: DataFrame, w: Window, value: str, short: int, long: int) -> DataFrame:
    return (
        df.withColumn(f"{value}_mean_rolling_{short}_rows", F.avg(value).over(w.rowsBetween(-short, 0)))
        .withColumn(f"{value}_min_rolling_{long}_rows", F.min(value).over(w.rowsBetween(-long, 0)))
        .withColumn(f"{value}_max_rolling_{long}_rows", F.max(value).over(w.rowsBetween(-long, 0)))
    )


def rolling_by_zone_plain(
    df: DataFrame, zone: str, order: list[str], value: str = "co2", short: int = 5, long: int = 30
) -> DataFrame:
    """Plain form: one window per zone over its whole history."""
    w = Window.partitionBy(zone).orderBy(*_order(order))
    return _add_rolling(df, w, value, short, long)


def rolling_by_zone(
    df: DataFrame,
    zone: str,
    order: list[str],
    value: str = "co2",
    short: int = 5,
    long: int = 30,
    bucket: str = "hour",
    rows_per_task: int = 1_000_000,
    save: Callable[[DataFrame], DataFrame] = lambda small: small,
    within: str | None = None,
) -> DataFrame:
    """Rolling mean over the row and ``short`` rows before it, and min and max
    over the row and ``long`` rows before it, per zone (NULL is one group)
    in ``order``.  ``order[0]`` must be a timestamp.

    1. Count rows per (zone, ``bucket`` of time) and turn the counts into each
       bucket's offset in the zone's row order (a small table).
    2. Group consecutive buckets into blocks of about ``rows_per_task`` rows
       (a bucket is never split, so a block holds at most ``rows_per_task``
       plus one bucket).
    3. Each block after a zone's first asks for the ``long`` positions just
       before its first row.  Only the few buckets holding them are read
       again: their last rows (a per-group top-k) get their positions and join
       the block as halo rows.
    4. One window per (zone, block) over its rows and halo; the halo rows are
       then dropped.  The result equals one window over each zone's whole
       history, but no task holds more than a block.

    ``save`` may store the small tables of steps 1 to 3.  The planner then knows
    how small they are and joins them to the rows without shuffling these.

    ``within`` names a column that never falls as time passes and changes only
    between buckets, such as the day.  Blocks then end where it changes, and each
    task gets neighbouring values of it, so that the result can be written
    partitioned by that column without another shuffle.
    """
    span = max(short, long)
    kv, kn = _key_cols(zone)
    ts = order[0]
    part = F.col(within) if within else F.lit(0)
    base = df.withColumns({"_b": F.date_trunc(bucket, F.col(ts)), "_kv": kv, "_kn": kn, "_part": part})

    counts = base.groupBy("_kv", "_kn", "_b").agg(F.count(F.lit(1)).alias("_n"), F.min("_part").alias("_part"))
    wz = Window.partitionBy("_kv", "_kn").orderBy("_b")
    offsets = save(
        counts.withColumn(
            "_off", F.coalesce(F.sum("_n").over(wz.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        )
        .withColumn("_blk", F.floor(F.col("_off") / F.lit(rows_per_task)))
        .withColumn("_k", F.row_number().over(wz))
    )

    # Block starts after a zone's first row, with the buckets just before
    # them that hold the halo (each bucket has a row, so at most ``span``).
    starts = (
        offsets.groupBy("_part", "_kv", "_kn", "_blk")
        .agg(F.min("_off").alias("_start"), F.min("_k").alias("_k0"))
        .filter(F.col("_start") > 0)
    )
    near = starts.select(
        "_kv", "_kn", "_start", F.explode(F.sequence(F.greatest(F.col("_k0") - span, F.lit(1)), F.col("_k0") - 1)).alias("_k")
    )
    needed = save(
        near.join(offsets, ["_kv", "_kn", "_k"])
        .filter(F.col("_off") + F.col("_n") > F.col("_start") - span)
        .select("_kv", "_kn", "_b", "_n", "_off")
        .distinct()
    )
    requests = starts.select(
        "_part",
        "_kv",
        "_kn",
        F.col("_blk").alias("_target"),
        F.explode(F.sequence(F.greatest(F.col("_start") - span, F.lit(0)), F.col("_start") - 1)).alias("_g"),
    )

    wt = Window.partitionBy("_kv", "_kn", "_b").orderBy(*_reverse_order(order))
    tails = (
        base.join(needed, ["_kv", "_kn", "_b"])
        .withColumn("_p", F.row_number().over(wt))
        .filter(F.col("_p") <= span)
        .withColumn("_g", F.col("_off") + F.col("_n") - F.col("_p"))
        .drop("_p", "_n", "_off", "_b", "_part")
    )
    halo = (
        tails.join(requests, ["_kv", "_kn", "_g"])
        .drop("_g")
        .withColumnRenamed("_target", "_blk")
        .withColumn("_halo", F.lit(True))
    )

    # A block is a stretch of a zone's buckets, so its first and last say it all.
    key = ["_part", "_kv", "_kn", "_blk"]
    blocks = save(offsets.groupBy(*key).agg(F.min("_b").alias("_first"), F.max("_b").alias("_last")))
    block = blocks.withColumnsRenamed({"_part": "_zp", "_kv": "_zv", "_kn": "_zn"})
    same_zone = (F.col("_part") == F.col("_zp")) & (F.col("_kv") == F.col("_zv")) & (F.col("_kn") == F.col("_zn"))
    in_block = same_zone & F.col("_b").between(F.col("_first"), F.col("_last"))
    rows = (
        base.join(block, in_block)
        .drop("_b", "_zp", "_zv", "_zn", "_first", "_last")
        .withColumn("_halo", F.lit(False))
        .unionByName(halo)
    )
    if within:
        rows = rows.repartitionByRange(*key)
    w = Window.partitionBy(*key).orderBy(*_order(order))
    out = _add_rolling(rows, w, value, short, long)
    return out.filter(~F.col("_halo")).drop(*key, "_halo")


def numbered_per_key(df: DataFrame, key: str, order_desc: str, name: str) -> DataFrame:
    """Numbers each key's rows from 1 by ``order_desc`` descending, NULLs
    first (a key with no match has one row with a NULL there)."""
    w = Window.partitionBy(key).orderBy(F.col(order_desc).desc_nulls_first())
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def latest_per_key(df: DataFrame, key: str, order_desc: str, name: str = "latest_") -> DataFrame:
    """Top row per key; planned as a per-group limit that cuts rows map-side."""
    return numbered_per_key(df, key, order_desc, name).filter(F.col(name) == 1)
