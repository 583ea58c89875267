"""Named tables and views for SQL users, their columns, and a column profile.

Researchers query the six objects by name from their own clients; here they
are temporary views over the jobs' plans, so any SQL over them is planned by
Catalyst together with the views' own joins and windows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.operators.messages import with_lower_ids
from airlake.plans import base, deployments
from airlake.schemas import DEPLOYMENT_COLUMNS, DEVICE_COLUMNS, READING_COLUMNS, RAW
from airlake.session import materialized, prepare
from airlake.sources.tables import read_messages

VIEWS = {"reading", "device_deployment"}

# A researcher's question over the views: readings and mean CO2 per site.
EXAMPLE_SQL = """
SELECT site, count(*) AS n_readings, avg(co2) AS co2_mean, max(co2_excess) AS co2_excess_max
FROM reading
GROUP BY site
ORDER BY site NULLS FIRST
"""


def objects(spark: SparkSession, source_dir: str, materialize: bool = True) -> dict[str, DataFrame]:
    """The six objects, each with its documented columns in order.

    With ``materialize`` the clean rows and the reading view's context rows are
    computed once up front (see :func:`airlake.plans.base.reading_from`); listing
    columns needs no rows and skips that.
    """
    prepare(spark)
    clean = base.clean(spark, source_dir)
    if materialize:
        clean = materialized(clean)
    ctx = base.context_from(clean, base.device(spark, source_dir), base.deployment(spark, source_dir), base.REPORT_AS_OF)
    reading = base.reading_from(ctx, materialize=materialize).select(*READING_COLUMNS)
    return {
        "raw": base.raw(spark, source_dir).select(*RAW.fieldNames()),
        "clean": clean,
        "device": base.device(spark, source_dir).select(*DEVICE_COLUMNS),
        "deployment": base.deployment(spark, source_dir).select(*DEPLOYMENT_COLUMNS),
        "reading": reading,
        "device_deployment": deployments.device_deployment_view(spark, source_dir),
    }


def register(spark: SparkSession, source_dir: str) -> list[str]:
    """Register the six objects as temporary views under their names.  No
    rows are computed before a query reads them."""
    names = []
    for name, df in objects(spark, source_dir, materialize=False).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def catalog_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered objects and their columns, from the session catalog."""
    rows = []
    for name in register(spark, source_dir):
        for i, col in enumerate(spark.catalog.listColumns(name), start=1):
            rows.append((name, i, col.name, name in VIEWS))
    schema = T.StructType(
        [
            T.StructField("object_name", T.StringType()),
            T.StructField("ordinal", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("is_view", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def adhoc_sql(spark: SparkSession, source_dir: str, query: str = EXAMPLE_SQL) -> DataFrame:
    """Run a user's SQL over the registered objects."""
    register(spark, source_dir)
    return spark.sql(query)


def outlines(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` (of at most 63 columns): ``filled``,
    with a bit set for each column that is not NULL, and two hashes of the row.

    These 24 bytes are all that is shuffled to find copies.  Spark's hashes pass
    over NULLs; ``filled`` tells such rows apart.
    """
    filled = reduce(add, [F.col(c).isNotNull().cast("long") * F.lit(1 << i) for i, c in enumerate(df.columns)])
    row = [F.col(c) for c in df.columns]
    return df.select(filled.alias("filled"), F.xxhash64(*row).alias("h1"), F.xxhash64(F.lit(1), *reversed(row)).alias("h2")).distinct()


def profile(df: DataFrame, table_name: str, distinct: bool = False) -> DataFrame:
    """Row count and non-NULL count of every column in one pass; NaN is a
    value, not NULL.  With ``distinct``, copies of a row count once."""
    cols = df.columns
    if distinct:
        rows, filled = outlines(df), [F.col("filled").bitwiseAND(F.lit(1 << i)) != 0 for i in range(len(cols))]
    else:
        rows, filled = df, [F.col(c).isNotNull() for c in cols]
    agg = rows.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(f).alias(f"_c{i}") for i, f in enumerate(filled)])
    entries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("type"),
            F.col("_n").cast("long").alias("n_rows"),
            F.col(f"_c{i}").cast("long").alias("n_non_null"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(F.inline(F.array(*entries)))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profiles of raw, clean, device, deployment and reading."""
    objs = objects(spark, source_dir)
    delivered = with_lower_ids(read_messages(spark, source_dir)).select(*RAW.fieldNames())
    out = profile(delivered, "raw", distinct=True)
    for name in ("clean", "device", "deployment", "reading"):
        out = out.unionByName(profile(objs[name], name))
    return out
