"""Tests for spreadsheet responses with retries and ragged rows. All URLs are fictitious."""

from datetime import datetime

from tests.support.compare import assert_rows
from tests.support.tables import LAST_WEEK, THIS_WEEK, make_fact, make_row
from weekbeat.plans.sheets.sheet_document_register import sheet_document_register
from weekbeat.plans.sheets.sheet_range_import import sheet_range_import
from weekbeat.plans.sheets.target_attainment import target_attainment
from weekbeat.sources.tables import FACTS

URL = "https://sheets.example.test/spreadsheets/d/Plan/edit"


def response(fetch_id: int, attempt: int, *cell_rows: list | None) -> dict:
    """Build a response fetched on day ``fetch_id`` of March, with status 503 if it has no rows."""
    ranges = (
        [{"range_name": "Targets", "cell_rows": list(cell_rows)}] if cell_rows else None
    )
    fetched_at = datetime(2025, 3, fetch_id, attempt)
    status = 200 if cell_rows else 503
    return make_row(
        "sheet_responses", fetch_id, attempt, URL, fetched_at, status, ranges
    )


def test_import_truncates_or_pads_first_successful_response_to_header(
    spark, tables, output_dir
):
    success = response(1, 2, ["a", "b"], ["1"], None, [" 3", "4", "5"])
    tables.add(
        "sheet_responses",
        [response(1, 3, ["x"], ["y"]), success, success, response(1, 1)],
    )

    sheet_range_import(spark, tables.path, output_dir=output_dir)

    cells_df = spark.read.parquet(f"{output_dir}/sheet_cells")
    assert_rows(
        cells_df.groupBy("row_no").pivot("column_name").agg({"cell_text": "max"}),
        [(2, "1", None), (3, None, None), (4, " 3", "4")],
    )
    assert cells_df.count() == 6


def test_fetch_counts_as_failed_only_if_all_attempts_fail(spark, tables):
    attempts = [response(1, 1), response(1, 2, ["a"]), response(2, 1), response(2, 2)]

    register_df = sheet_document_register(
        spark, tables.add("sheet_responses", attempts * 2).path
    )

    assert_rows(register_df, [("Plan", 4, 2, 1, datetime(2025, 3, 1, 2))])


def test_attainment_uses_latest_valid_target(spark, tables):
    header = ["Target_Submissions ", "week_start", "project_group_id"]
    earlier = response(
        1, 1, header, ["5", "2025-02-24", "1"], ["1,000", "2025-02-17", "1"]
    )
    later = response(
        2, 1, header, ["16", " 2025-02-24", "1"], ["tbd", "2025-02-17", "1"]
    )
    tables.add("sheet_responses", [later, earlier]).add(
        FACTS, [make_fact(submissions=8)]
    )

    assert_rows(
        target_attainment(spark, tables.path),
        [(1, THIS_WEEK, 16, 8, 0.5), (1, LAST_WEEK, 1000, 0, 0)],
    )
