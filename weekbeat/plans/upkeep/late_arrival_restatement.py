"""Restatement of weekly reports to account for late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_COL, SUBMISSIONS_COL, WEEK_COL
from weekbeat.functions.numbers import relative_change, sum_where
from weekbeat.operators.weeks import (
    loaded_by_report_time,
    with_previous_week,
    with_week,
)
from weekbeat.sources.tables import read_facts


def restate_weeks(facts: DataFrame) -> DataFrame:
    """Compute as-reported and final submissions and movement for each project week.

    A week is reported on the following Monday morning. By then the previous week has had seven more
    days of late arrivals, and the reported movement uses that updated total as its baseline.
    """
    loaded_by_report, loaded_by_next_report = (
        loaded_by_report_time(F.date_add(WEEK_COL, days)) for days in (7, 14)
    )
    weekly = (
        with_week(facts, PROJECT_COL)
        .groupBy(PROJECT_COL, WEEK_COL)
        .agg(
            F.count_if(~loaded_by_report).alias("late_rows"),
            sum_where(loaded_by_report, SUBMISSIONS_COL).alias("reported_submissions"),
            sum_where(loaded_by_next_report, SUBMISSIONS_COL).alias("week_later"),
            F.sum(SUBMISSIONS_COL).alias("final_submissions"),
        )
    )
    return with_previous_week(
        weekly, [PROJECT_COL], ["week_later", "final_submissions"]
    ).select(
        PROJECT_COL,
        WEEK_COL,
        "late_rows",
        "reported_submissions",
        "final_submissions",
        relative_change("reported_submissions", "week_later_prev").alias(
            "reported_movt"
        ),
        relative_change("final_submissions").alias("final_movt"),
    )


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project week's submissions as first reported with their final value."""
    return restate_weeks(read_facts(spark, data_dir))
