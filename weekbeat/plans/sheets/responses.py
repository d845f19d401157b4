"""Helpers for parsing spreadsheet API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HTTP_OK = 200
MAX_ATTEMPTS = 3


def is_successful() -> Column:
    """Return whether a response has HTTP status 200."""
    return F.col("status_code") == HTTP_OK


def header_cells() -> Column:
    """Return the header row of a response's first range."""
    return F.get(_cell_rows(), 0)


def _cell_rows() -> Column:
    return F.get("value_ranges", 0)["cell_rows"]


def explode_sheet_rows(
    responses: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode each response's first range into data rows of ``row_no`` and variable-length ``cells``.

    Rows are numbered as in the sheet, where the header is row 1. ``passthrough_cols`` are evaluated
    once per response.
    """
    sheets = responses.select(*passthrough_cols, _cell_rows().alias("cell_rows"))
    rows = sheets.select("*", F.posexplode("cell_rows").alias("row_no", "cells")).drop(
        "cell_rows"
    )
    return rows.filter("row_no > 0").withColumn("row_no", F.col("row_no") + 1)
