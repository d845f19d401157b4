"""Multi-week declines in submissions, which a week-over-week report cannot show."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_COL, WEEK_COL
from weekbeat.operators.weeks import (
    filter_complete_weeks,
    weekly_submissions,
    with_previous_week,
)
from weekbeat.periods import HISTORY_START, REPORT_DATE
from weekbeat.sources.tables import read_facts


def find_decline_streaks(facts: DataFrame, min_declines: int = 3) -> DataFrame:
    """Find each maximal streak of consecutive weeks in which a project's submissions decreased."""
    with_prev = with_previous_week(
        weekly_submissions(facts), [PROJECT_COL], ["num_submissions"]
    )
    row_number = F.row_number().over(Window.partitionBy(PROJECT_COL).orderBy(WEEK_COL))
    # Gaps and islands: subtracting row_number weeks gives the same date for every week of a streak.
    declines = with_prev.filter("num_submissions < num_submissions_prev").withColumn(
        "run", F.date_sub(WEEK_COL, 7 * row_number)
    )
    streaks = declines.groupBy(PROJECT_COL, "run").agg(
        F.min(WEEK_COL).alias("first_week"),
        F.max(WEEK_COL).alias("last_week"),
        F.count("*").cast("int").alias("falls"),
        F.max("num_submissions_prev").alias("total_before"),
        F.min("num_submissions").alias("total_after"),
    )
    return streaks.filter(F.col("falls") >= min_declines).drop("run")


def submission_decline_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = HISTORY_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Find projects whose submissions declined for three or more consecutive complete weeks."""
    return find_decline_streaks(
        filter_complete_weeks(read_facts(spark, data_dir), history_start, report_date)
    )
