"""Submissions by weekday, to reveal movements caused by holidays or short weeks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, PROJECT_COL, SUBMISSIONS_COL, WEEK_COL
from weekbeat.functions.dates import WEEKDAYS, count_weekdays
from weekbeat.functions.numbers import sum_where
from weekbeat.operators.weeks import with_week
from weekbeat.sources.tables import read_facts


def pivot_by_weekday(facts: DataFrame) -> DataFrame:
    """Pivot each project week's submissions by weekday; ``busiest_day`` is the earliest on ties."""
    project_weeks = with_week(facts).groupBy(PROJECT_COL, WEEK_COL)
    pivoted = project_weeks.agg(
        *(
            sum_where(F.weekday(DATE_COL) == day_index, SUBMISSIONS_COL).alias(day)
            for day_index, day in enumerate(WEEKDAYS)
        ),
        count_weekdays(DATE_COL).alias("active_days"),
        (F.sum(SUBMISSIONS_COL) / count_weekdays(DATE_COL)).alias("per_active_day"),
    )
    daily_max = F.greatest(*WEEKDAYS)
    busiest_day = F.coalesce(
        *(F.when(F.col(day) == daily_max, day) for day in WEEKDAYS)
    )
    return pivoted.withColumn("busiest_day", busiest_day)


def weekday_submission_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each project's weekly submissions into seven weekday columns."""
    return pivot_by_weekday(read_facts(spark, data_dir))
