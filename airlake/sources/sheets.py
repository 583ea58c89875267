"""Deployment spreadsheets: ragged rows of cell text, header first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions import normalize_header
from airlake.schemas import SHEET_HEADERS


def _last_positions(headers: Column) -> Column:
    """0-based positions of headers that no later cell repeats."""
    n = F.size(headers)
    return F.filter(
        F.sequence(F.lit(0), n - 1),
        lambda i: ~F.exists(
            F.slice(headers, i + 2, F.greatest(n - i - 1, F.lit(0))),
            lambda h: h == F.element_at(headers, i + 1),
        ),
    )


def split_sheet(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data rows) of every workspace's sheet.

    Repeated copies of a row are read once.  The header is the row with the
    smallest ``row_no``; ``headers`` holds one row per workspace with the raw
    cells, their normalised names and the positions that count.
    """
    rows = sheet.dropDuplicates(["workspace_id", "row_no"])
    first = rows.groupBy("workspace_id").agg(F.min("row_no").alias("header_row_no"))
    headers = (
        rows.join(first, "workspace_id")
        .filter(F.col("row_no") == F.col("header_row_no"))
        .select(
            "workspace_id",
            "header_row_no",
            F.col("cells").alias("raw_headers"),
            F.transform("cells", normalize_header).alias("headers"),
        )
        .withColumn("positions", _last_positions(F.col("headers")))
    )
    data = rows.join(first, "workspace_id").filter(F.col("row_no") > F.col("header_row_no"))
    return headers, data.drop("header_row_no")


def sheet_header_map(sheet: DataFrame) -> DataFrame:
    """How each header cell normalises and whether the deployment load reads it."""
    headers, _ = split_sheet(sheet)
    cells = headers.select(
        "workspace_id",
        "positions",
        F.posexplode(F.arrays_zip(F.col("raw_headers").alias("raw"), F.col("headers").alias("norm"))).alias(
            "cell_no", "cell"
        ),
    )
    known = F.array(*[F.lit(h) for h in SHEET_HEADERS])
    return cells.select(
        "workspace_id",
        F.col("cell_no").cast("int").alias("cell_no"),
        F.col("cell.raw").alias("raw_header"),
        F.col("cell.norm").alias("header"),
        (
            F.array_contains(known, F.col("cell.norm"))
            & F.array_contains(F.col("positions"), F.col("cell_no"))
        ).alias("used"),
    )


def sheet_records(sheet: DataFrame) -> DataFrame:
    """Each data row as a map from normalised header to cell text.

    Of two equal headers the later position wins; a short row maps the missing
    headers to NULL and cells past the header are unused.
    """
    headers, data = split_sheet(sheet)
    joined = data.join(headers.select("workspace_id", "headers", "positions"), "workspace_id")
    record = F.map_from_arrays(
        F.transform("positions", lambda i: F.element_at(F.col("headers"), i + 1)),
        F.transform("positions", lambda i: F.get(F.col("cells"), i)),
    )
    return joined.select("workspace_id", "row_no", record.alias("record"))
