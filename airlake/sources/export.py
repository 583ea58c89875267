"""CSV export of a result, as the researchers' clients save it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "multiLine": "true",
}


# Spark's CSV writer strips outer white space unless told not to.
_KEEP_SPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _name_single_file(spark: SparkSession, folder: str, file_name: str) -> str:
    """Give the one CSV part file Spark wrote into ``folder`` (a folder this
    run created) the name ``file_name``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().endswith(".csv")]
    target = jvm.org.apache.hadoop.fs.Path(folder, file_name)
    if len(parts) == 1:
        fs.rename(parts[0], target)
    return target.toString()


def write_csv_export(spark: SparkSession, df: DataFrame, folder: str, file_name: str | None = None) -> DataFrame:
    """Write ``df`` as one CSV file with a header line into a new ``folder``
    and return the rows read back with ``df``'s types.

    NULL is an empty field and an empty string is ``""``; text with commas,
    quotes or line breaks is quoted with its quotes doubled, so everything
    reads back unchanged.  The result is gathered into one file after the
    plan has run in parallel (``repartition(1)``, not ``coalesce(1)``, which
    would pull the whole upstream plan into one task); an export holds a
    report's rows, not a table.
    """
    df.repartition(1).write.mode("errorifexists").options(**_OPTIONS, **_KEEP_SPACE, nullValue="", emptyValue='""').csv(folder)
    if file_name:
        _name_single_file(spark, folder, file_name)
    # Read back: an unquoted empty field is NULL, a quoted one ("") is ''.
    return (
        spark.read.schema(df.schema)
        .options(**_OPTIONS, **_KEEP_SPACE, nullValue="\u0000", emptyValue="", pathGlobFilter="*.csv")
        .csv(folder)
    )
