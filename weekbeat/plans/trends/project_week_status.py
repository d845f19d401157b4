"""Weekly project lifecycle status, which explains why the report flags or drops a project."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_NAME_COL, PROJECT_COL, WEEK_COL
from weekbeat.operators.weeks import (
    filter_complete_weeks,
    with_previous_week,
    with_week,
)
from weekbeat.periods import HISTORY_START, REPORT_DATE, last_complete_week
from weekbeat.sources.tables import read_facts


def classify_weeks(facts: DataFrame) -> DataFrame:
    """Return each project's status for every active week and any inactive week right after one."""
    name_counts = (
        with_week(facts, PROJECT_COL)
        .groupBy(PROJECT_COL, PROJECT_NAME_COL, WEEK_COL)
        .count()
    )
    weekly = (
        with_previous_week(name_counts, [PROJECT_COL, PROJECT_NAME_COL], ["count"])
        .groupBy(PROJECT_COL, WEEK_COL)
        .agg(
            F.sum("count").alias("num_rows"),
            F.bool_or(F.isnotnull(PROJECT_NAME_COL) & F.isnotnull("count_prev")).alias(
                "keeps_name"
            ),
        )
    )
    project_window = Window.partitionBy(PROJECT_COL).orderBy(WEEK_COL)
    with_gaps = weekly.withColumns(
        {
            "idle": (
                F.datediff(WEEK_COL, F.lag(WEEK_COL).over(project_window)) / 7 - 1
            ).cast("int"),
            "goes_on": F.datediff(F.lead(WEEK_COL).over(project_window), WEEK_COL) == 7,
        }
    )
    status = (
        F.when(F.isnull("idle"), "new")
        .when(F.col("idle") > 0, "returned")
        .when(F.col("keeps_name"), "continued")
        .otherwise("renamed")
    )
    active = F.struct(
        WEEK_COL,
        status.alias("status"),
        "num_rows",
        F.zeroifnull("idle").alias("idle_weeks"),
    )
    stopped = F.struct(
        F.date_add(WEEK_COL, 7).alias(WEEK_COL),
        F.lit("stopped").alias("status"),
        F.lit(0).alias("num_rows"),
        F.lit(0).alias("idle_weeks"),
    )
    status_rows = F.when(F.col("goes_on"), F.array(active)).otherwise(
        F.array(active, stopped)
    )
    return with_gaps.select(PROJECT_COL, F.inline(status_rows))


def project_week_status(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = HISTORY_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Label each project in each complete week: new, continued, renamed, returned or stopped."""
    facts = filter_complete_weeks(
        read_facts(spark, data_dir), history_start, report_date
    )
    return classify_weeks(facts).filter(
        F.col(WEEK_COL) <= last_complete_week(report_date)
    )
