"""Flatten fetched spreadsheet ranges into one row per cell, labeled with its column name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.functions.text import sheet_document_id
from weekbeat.operators.ranking import first_row
from weekbeat.plans.sheets.responses import (
    MAX_ATTEMPTS,
    header_cells,
    explode_sheet_rows,
    is_successful,
)
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_table
from weekbeat.workspace import resolve_output_dir


def extract_named_cells(responses: DataFrame) -> DataFrame:
    """Extract the cells from each fetch's first successful attempt.

    Rows are truncated or null-padded to the header length.
    """
    successes = responses.filter(
        is_successful() & F.col("attempt").between(1, MAX_ATTEMPTS)
    )
    first_successes = first_row(successes, ["fetch_id"], ["attempt"])
    document_id = sheet_document_id("sheet_url").alias("document_id")
    rows = explode_sheet_rows(
        first_successes, "fetch_id", document_id, header_cells().alias("header")
    )
    return rows.select(
        "*", F.posexplode("header").alias("place", "column_name")
    ).select(
        "fetch_id",
        "row_no",
        (F.col("place") + 1).alias("column_no"),
        "document_id",
        "column_name",
        F.get("cells", "place").alias("cell_text"),
    )


def sheet_range_import(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the cells of all fetched sheets to ``sheet_cells``."""
    cells = extract_named_cells(read_table(spark, data_dir, "sheet_responses"))
    return write_dataset(cells, resolve_output_dir(spark, output_dir), "sheet_cells")
