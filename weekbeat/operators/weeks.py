"""Date filters, weekly grouping and week-over-week comparison of fact rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekbeat.columns import (
    DATE_COL,
    LOADED_AT_COL,
    PROJECT_COL,
    SUBMISSIONS_COL,
    WEEK_COL,
)
from weekbeat.functions.dates import week_start
from weekbeat.periods import ONE_DAY, ONE_WEEK, REPORT_HOUR, monday_of


def delivered_between(start_date: date, end_date: date) -> Column:
    """Return a predicate for dates in ``[start_date, end_date)`` that pushes down to the scan."""
    return F.col(DATE_COL).between(start_date, end_date - ONE_DAY)


def loaded_by_report_time(report_date: Column) -> Column:
    """Return a predicate for rows loaded before the report was generated on ``report_date``."""
    report_time = report_date.cast("timestamp_ntz") + F.expr(
        f"INTERVAL {REPORT_HOUR} HOURS"
    )
    return F.col(LOADED_AT_COL) < report_time


def report_rows(facts: DataFrame, report_date: date) -> DataFrame:
    """Return rows from the fourteen days before a report; ``is_current`` flags the last seven."""
    period_facts = facts.filter(
        delivered_between(report_date - 2 * ONE_WEEK, report_date)
    )
    return period_facts.withColumn(
        "is_current", F.col(DATE_COL) >= report_date - ONE_WEEK
    )


def filter_complete_weeks(
    facts: DataFrame, history_start: date, report_date: date
) -> DataFrame:
    """Keep rows from the complete calendar weeks between the two dates."""
    first_monday = monday_of(history_start + 6 * ONE_DAY)
    return facts.filter(delivered_between(first_monday, monday_of(report_date)))


def with_week(facts: DataFrame, *required_columns: str) -> DataFrame:
    """Add ``week_start``, dropping rows with a null date or a null in ``required_columns``."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in (DATE_COL, *required_columns)
    )
    return facts.filter(not_null_filter).withColumn(WEEK_COL, week_start(DATE_COL))


def weekly_submissions(facts: DataFrame) -> DataFrame:
    """Compute ``num_submissions`` for each non-null project and week with data."""
    project_weeks = with_week(facts, PROJECT_COL).groupBy(PROJECT_COL, WEEK_COL)
    return project_weeks.agg(F.sum(SUBMISSIONS_COL).alias("num_submissions"))


def with_previous_week(
    weekly: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_prev`` from the row with the same keys exactly one week earlier, or null.

    ``weekly`` has one row per key and week, so the number of weeks bounds each window partition.
    """
    week_window = Window.partitionBy(*keys).orderBy(WEEK_COL)
    is_consecutive = F.datediff(WEEK_COL, F.lag(WEEK_COL).over(week_window)) == 7
    return weekly.withColumns(
        {
            f"{name}_prev": F.when(is_consecutive, F.lag(name).over(week_window))
            for name in columns
        }
    )


def pair_weeks(weekly: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Like ``with_previous_week``, plus a row with null ``column`` each week a key drops out."""
    week_window = Window.partitionBy(*keys).orderBy(WEEK_COL)
    next_week = F.date_add(WEEK_COL, 7)
    prev_column = f"{column}_prev"
    paired = with_previous_week(weekly, keys, [column]).withColumn(
        "stays", F.lead(WEEK_COL).over(week_window) == next_week
    )
    active_row = F.struct(WEEK_COL, column, prev_column)
    churn_row = F.struct(
        next_week.alias(WEEK_COL),
        F.lit(None).alias(column),
        F.col(column).alias(prev_column),
    )
    output_rows = F.when(F.col("stays"), F.array(active_row)).otherwise(
        F.array(active_row, churn_row)
    )
    return paired.select(*keys, F.inline(output_rows))
