"""Compare actual submissions with the weekly targets in planning spreadsheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_COL, WEEK_COL
from weekbeat.functions.dates import parse_iso_date
from weekbeat.functions.text import ascii_lower
from weekbeat.operators.ranking import first_row
from weekbeat.operators.weeks import weekly_submissions
from weekbeat.plans.sheets.responses import (
    header_cells,
    explode_sheet_rows,
    is_successful,
)
from weekbeat.sources.tables import read_facts, read_table

TARGET = "target_submissions"
_RECENCY_ORDER = ("fetched_at", "fetch_id", "attempt")


def get_latest_targets(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched valid target for each project and week.

    Columns are resolved by header name. A valid row has a numeric id, a Monday date and a positive
    integer target, optionally with comma separators. Totals, notes and other rows are skipped.
    """
    column_names = F.transform(header_cells(), lambda name: ascii_lower(F.trim(name)))
    parsed_rows = explode_sheet_rows(
        responses.filter(is_successful()), *_RECENCY_ORDER, column_names.alias("names")
    ).select(
        *_RECENCY_ORDER,
        "row_no",
        _parse_integer(_cell_by_name(PROJECT_COL), digits=18).alias(PROJECT_COL),
        parse_iso_date(_cell_by_name(WEEK_COL)).alias(WEEK_COL),
        _parse_integer(F.replace(_cell_by_name(TARGET), F.lit(",")), digits=15).alias(
            TARGET
        ),
    )
    valid_rows = parsed_rows.filter(
        F.isnotnull(PROJECT_COL) & (F.weekday(WEEK_COL) == 0) & (F.col(TARGET) > 0)
    )
    newest_first = [F.desc(name) for name in (*_RECENCY_ORDER, "row_no")]
    return first_row(valid_rows, [PROJECT_COL, WEEK_COL], newest_first).select(
        PROJECT_COL, WEEK_COL, TARGET
    )


def _cell_by_name(column_name: str) -> Column:
    return F.trim(
        F.get("cells", F.array_position("names", column_name).cast("int") - 1)
    )


def _parse_integer(text: Column, digits: int) -> Column:
    return F.when(text.rlike(rf"\A[0-9]{{1,{digits}}}\z"), text.try_cast("bigint"))


def compare_with_targets(targets: DataFrame, facts: DataFrame) -> DataFrame:
    """Join targets to weekly submissions and compute attainment as actual / target."""
    actual_submissions = F.zeroifnull("num_submissions")
    return targets.join(
        weekly_submissions(facts), [PROJECT_COL, WEEK_COL], "left"
    ).withColumns(
        {
            "num_submissions": actual_submissions,
            "attainment": actual_submissions / F.col(TARGET),
        }
    )


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attainment against the latest target for each project and week."""
    targets = get_latest_targets(read_table(spark, data_dir, "sheet_responses"))
    return compare_with_targets(targets, read_facts(spark, data_dir))
