"""Outlier detection on each project's weekly submissions.

Uses the median and median absolute deviation (MAD), because a single earlier outlier or holiday
would distort the mean and standard deviation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_COL, WEEK_COL
from weekbeat.functions.numbers import array_median
from weekbeat.operators.weeks import filter_complete_weeks, weekly_submissions
from weekbeat.periods import HISTORY_START, REPORT_DATE
from weekbeat.sources.tables import read_facts

HISTORY_WEEKS = 8
MIN_HISTORY = 4
OUTLIER_THRESHOLD = 5


def compute_anomaly_scores(facts: DataFrame) -> DataFrame:
    """Score project weeks with enough history by deviation from the trailing median, in MADs."""
    project_window = Window.partitionBy(PROJECT_COL).orderBy(F.unix_date(WEEK_COL))
    history = F.collect_list("num_submissions").over(
        project_window.rangeBetween(-7 * HISTORY_WEEKS, -7)
    )
    median = F.col("usual")
    abs_deviations = F.transform("history", lambda x: F.abs(x - median))
    residual = F.col("num_submissions") - median
    return (
        weekly_submissions(facts)
        .filter(F.isnotnull("num_submissions"))
        .withColumn("history", history)
        .filter(F.size("history") >= MIN_HISTORY)
        .withColumn("usual", array_median(F.col("history")))
        .withColumn("spread", array_median(abs_deviations))
        .withColumn("deviation", F.try_divide(residual, "spread"))
        .withColumn("is_unusual", F.abs(residual) > OUTLIER_THRESHOLD * F.col("spread"))
        .drop("history")
    )


def unusual_project_weeks(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = HISTORY_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Flag outliers in each project's weekly submissions relative to its previous eight weeks."""
    return compute_anomaly_scores(
        filter_complete_weeks(read_facts(spark, data_dir), history_start, report_date)
    )
