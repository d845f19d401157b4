"""Roll up weekly movement at company, project and workflow level into one table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    PROJECT_COL,
    SUBMISSIONS_COL,
    WEEK_COL,
    WORKFLOW_COL,
)
from weekbeat.functions.numbers import relative_change
from weekbeat.operators.weeks import with_previous_week, with_week
from weekbeat.sources.tables import read_facts

_ROLLUP_METRICS = ("num_agents", "num_submissions")


def roll_up(facts: DataFrame) -> DataFrame:
    """Roll up agents, submissions and movements. ``level`` distinguishes subtotals from null ids."""
    level = (
        F.when(F.grouping(PROJECT_COL) == 1, "total")
        .when(F.grouping(WORKFLOW_COL) == 1, "project")
        .otherwise("workflow")
    )
    weekly_metrics = (
        with_week(facts)
        .groupingSets(
            [
                [WEEK_COL],
                [WEEK_COL, PROJECT_COL],
                [WEEK_COL, PROJECT_COL, WORKFLOW_COL],
            ],
            WEEK_COL,
            PROJECT_COL,
            WORKFLOW_COL,
        )
        .agg(
            level.alias("level"),
            F.count_distinct(AGENT_COL).alias("num_agents"),
            F.sum(SUBMISSIONS_COL).alias("num_submissions"),
        )
    )
    group_cols = ["level", PROJECT_COL, WORKFLOW_COL]
    return with_previous_week(weekly_metrics, group_cols, _ROLLUP_METRICS).select(
        *group_cols,
        WEEK_COL,
        *_ROLLUP_METRICS,
        *(relative_change(name).alias(f"{name}_movt") for name in _ROLLUP_METRICS),
    )


def movement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly agents, submissions and movements at company, project and workflow level."""
    return roll_up(read_facts(spark, data_dir))
