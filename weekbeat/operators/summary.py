"""Project summary: current and previous week metrics with their week-over-week movement."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, PROJECT_NAME_COL, PROJECT_COL, WEEK_COL
from weekbeat.functions.numbers import relative_change, round_hundredths
from weekbeat.operators.metrics import (
    METRIC_NAMES,
    METRICS,
    compute_metric_partials,
    sum_both_weeks,
)
from weekbeat.operators.weeks import delivered_between
from weekbeat.periods import ONE_WEEK

_MOVEMENT_COLUMNS = tuple(f"{name}_movt" for name in METRIC_NAMES)


def summarize_reports(
    facts: DataFrame, first_report_date: date, last_report_date: date
) -> DataFrame:
    """Build the summary of each weekly report in an inclusive date range, keyed by ``as_of``.

    A report lists each project id and name with rows in the preceding seven days. The ``_prev``
    columns match on both id and name, so a renamed project is treated as new, and a group with a
    null id or name has no previous week values.
    """
    days_into_week = F.pmod(F.datediff(DATE_COL, F.lit(first_report_date)), 7)
    period_facts = facts.filter(
        delivered_between(first_report_date - 2 * ONE_WEEK, last_report_date)
    )
    partials = compute_metric_partials(
        period_facts.withColumn(WEEK_COL, F.date_sub(DATE_COL, days_into_week)),
        [PROJECT_COL, PROJECT_NAME_COL, WEEK_COL],
    )
    # Each week is the current week of the report that follows it and the previous week of the next.
    stack_expr = F.expr(
        f"stack(2, {WEEK_COL} + 7, true, {WEEK_COL} + 14, false) AS (as_of, is_current)"
    )
    metric_columns = (
        metric.value("{0}" + suffix).alias(metric.name + suffix)
        for metric in METRICS
        for suffix in ("", "_prev")
    )
    return (
        partials.select("*", stack_expr)
        .filter(F.col("as_of").between(first_report_date, last_report_date))
        .filter(
            f"is_current OR ({PROJECT_COL} IS NOT NULL AND {PROJECT_NAME_COL} IS NOT NULL)"
        )
        .groupBy("as_of", PROJECT_COL, PROJECT_NAME_COL)
        .agg(F.bool_or("is_current").alias("is_listed"), *sum_both_weeks())
        .filter("is_listed")
        .select("as_of", PROJECT_COL, PROJECT_NAME_COL, *metric_columns)
    )


def summarize_report(facts: DataFrame, report_date: date) -> DataFrame:
    """Build the summary of a single report in one scan of its fourteen days."""
    return summarize_reports(facts, report_date, report_date).drop("as_of")


def with_movements(summary: DataFrame) -> DataFrame:
    """Add the eight movements and round all doubles; ``is_missing`` flags all-null movements."""
    movements = summary.withColumns(
        {f"{name}_movt": relative_change(name) for name in METRIC_NAMES}
    )
    double_columns = [name for name, dtype in movements.dtypes if dtype == "double"]
    rounded = movements.withColumns(
        {name: round_hundredths(F.col(name)) for name in double_columns}
    )
    return rounded.withColumn("is_missing", F.isnull(F.coalesce(*_MOVEMENT_COLUMNS)))


def filter_comparable_projects(movements: DataFrame) -> DataFrame:
    """Keep the projects that have a previous week to compare against."""
    return movements.filter(~F.col("is_missing"))
