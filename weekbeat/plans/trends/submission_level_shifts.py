"""Least-squares change point detection on each project's weekly submissions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_COL, WEEK_COL
from weekbeat.operators.ranking import first_row
from weekbeat.operators.weeks import filter_complete_weeks, weekly_submissions
from weekbeat.periods import HISTORY_START, REPORT_DATE
from weekbeat.sources.tables import read_facts

MIN_SERIES_WEEKS = 8
MIN_RUN_WEEKS = 3


def find_level_shifts(facts: DataFrame) -> DataFrame:
    """Find each project's best split into two segments and the share of variance it explains."""
    project_window = Window.partitionBy(PROJECT_COL)
    preceding_window = project_window.orderBy(WEEK_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = _zero_filled_series(facts).withColumns(
        {
            "weeks": F.count("*").over(project_window),
            "sum": F.sum("total").over(project_window),
            "variance": F.var_pop("total").over(project_window),
            "weeks_before": F.count("*").over(preceding_window),
            "sum_before": F.sum("total").over(preceding_window),
        }
    )
    valid_splits = splits.withColumn(
        "weeks_after", F.expr("weeks - weeks_before")
    ).filter(
        (F.col("weeks") >= MIN_SERIES_WEEKS)
        & (F.least("weeks_before", "weeks_after") >= MIN_RUN_WEEKS)
    )
    # Reduction in the sum of squared errors. Divide only once so equally good splits tie exactly.
    gain = F.expr(
        "pow(weeks * sum_before - weeks_before * sum, 2) / (weeks * weeks_before * weeks_after)"
    )
    scored = valid_splits.withColumn("gain", F.when(F.col("variance") > 0, gain))
    return first_row(scored, [PROJECT_COL], [F.desc("gain"), WEEK_COL]).selectExpr(
        PROJECT_COL,
        f"{WEEK_COL} AS shift_week",
        "sum_before / weeks_before AS mean_before",
        "(sum - sum_before) / weeks_after AS mean_after",
        "try_divide(gain, weeks * variance) AS explained_share",
    )


def _zero_filled_series(facts: DataFrame) -> DataFrame:
    """Return a ``total`` per week from a project's first to last, filling gaps and nulls with 0."""
    days_to_next = F.datediff(
        F.lead(WEEK_COL).over(Window.partitionBy(PROJECT_COL).orderBy(WEEK_COL)),
        WEEK_COL,
    )
    return (
        weekly_submissions(facts)
        .withColumn("span", F.coalesce(days_to_next, F.lit(7)))
        .withColumn("days_on", F.expr("explode(sequence(0, span - 7, 7))"))
        .select(
            PROJECT_COL,
            F.date_add(WEEK_COL, "days_on").alias(WEEK_COL),
            F.expr("if(days_on = 0, zeroifnull(num_submissions), 0)").alias("total"),
        )
    )


def submission_level_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = HISTORY_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Find the strongest level shift in each project's weekly submissions."""
    facts = filter_complete_weeks(
        read_facts(spark, data_dir), history_start, report_date
    )
    return find_level_shifts(facts)
