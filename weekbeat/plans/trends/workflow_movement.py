"""Workflow contributions to a project's week-over-week change in submissions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_COL, SUBMISSIONS_COL, WEEK_COL, WORKFLOW_COL
from weekbeat.functions.numbers import relative_change
from weekbeat.operators.joins import join_lookup
from weekbeat.operators.weeks import filter_complete_weeks, pair_weeks, with_week
from weekbeat.periods import HISTORY_START, REPORT_DATE, last_complete_week
from weekbeat.sources.tables import read_facts


def decompose_movement_by_workflow(facts: DataFrame) -> DataFrame:
    """Compute each workflow's movement and its ``contribution`` to the project's movement.

    Workflows present in only one of the two weeks are included, so contributions sum to the total.
    """
    weekly = (
        with_week(facts, PROJECT_COL)
        .groupBy(PROJECT_COL, WORKFLOW_COL, WEEK_COL)
        .agg(F.sum(SUBMISSIONS_COL).alias("num_submissions"))
    )
    prev_project_totals = weekly.groupBy(
        PROJECT_COL, F.date_add(WEEK_COL, 7).alias(WEEK_COL)
    ).agg(F.sum("num_submissions").alias("project_prev"))
    week_pairs = pair_weeks(weekly, [PROJECT_COL, WORKFLOW_COL], "num_submissions")
    change = F.zeroifnull("num_submissions") - F.zeroifnull("num_submissions_prev")
    return join_lookup(
        week_pairs, prev_project_totals, [PROJECT_COL, WEEK_COL], "left"
    ).select(
        *week_pairs.columns,
        relative_change("num_submissions").alias("movt"),
        F.try_divide(change, "project_prev").alias("contribution"),
    )


def workflow_movement(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = HISTORY_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Break down each project's movement by workflow for every complete week."""
    facts = filter_complete_weeks(
        read_facts(spark, data_dir), history_start, report_date
    )
    return decompose_movement_by_workflow(facts).filter(
        F.col(WEEK_COL) <= last_complete_week(report_date)
    )
