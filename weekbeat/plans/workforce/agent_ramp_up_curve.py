"""The learning curve of each workflow."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    DATE_COL,
    DURATION_COL,
    REJECTIONS_COL,
    SUBMISSIONS_COL,
    FACT_KEY_COLS,
    WORKFLOW_COL,
)
from weekbeat.operators.joins import join_lookup, materialize_lookup
from weekbeat.operators.weeks import filter_complete_weeks
from weekbeat.periods import HISTORY_START, REPORT_DATE
from weekbeat.sources.tables import read_facts


def compute_ramp_up_curve(facts: DataFrame) -> DataFrame:
    """Compute speed and rejection rate by full weeks since an agent's first day on a workflow."""
    timed_facts = facts.filter((F.col(SUBMISSIONS_COL) > 0) & (F.col(DURATION_COL) > 0))
    valid_facts = timed_facts.dropna(subset=[*FACT_KEY_COLS, REJECTIONS_COL])
    start_dates = materialize_lookup(
        valid_facts.groupBy(WORKFLOW_COL, AGENT_COL).agg(
            F.min(DATE_COL).alias("first_day")
        )
    )
    submissions = F.sum(SUBMISSIONS_COL)
    minutes = F.sum(F.col(SUBMISSIONS_COL) * F.col(DURATION_COL))
    curve = (
        join_lookup(valid_facts, start_dates, [WORKFLOW_COL, AGENT_COL])
        .withColumn(
            "experience_week", (F.datediff(DATE_COL, "first_day") / 7).cast("int")
        )
        .groupBy(WORKFLOW_COL, "experience_week")
        .agg(
            F.count_distinct(AGENT_COL).alias("num_agents"),
            (minutes / submissions).alias("minutes_per_submission"),
            (F.sum(REJECTIONS_COL) / submissions).alias("rejection_rate"),
        )
    )
    experience_window = Window.partitionBy(WORKFLOW_COL).orderBy("experience_week")
    baseline_minutes = F.first("minutes_per_submission").over(experience_window)
    return curve.withColumn(
        "relative_minutes", F.try_divide("minutes_per_submission", baseline_minutes)
    )


def agent_ramp_up_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = HISTORY_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Show how speed and rejections on each workflow change as its agents gain experience."""
    return compute_ramp_up_curve(
        filter_complete_weeks(read_facts(spark, data_dir), history_start, report_date)
    )
