"""Agent moves between projects, showing the origins and destinations behind staffing changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, PROJECT_COL, SUBMISSIONS_COL, WEEK_COL
from weekbeat.functions.numbers import sum_or_zero
from weekbeat.operators.ranking import first_row
from weekbeat.operators.weeks import with_previous_week, with_week
from weekbeat.sources.tables import read_facts


def count_moves(facts: DataFrame) -> DataFrame:
    """Count week-over-week changes in agents' main project (the one with the most submissions)."""
    volumes = (
        with_week(facts, PROJECT_COL, AGENT_COL)
        .groupBy(AGENT_COL, WEEK_COL, PROJECT_COL)
        .agg(sum_or_zero(SUBMISSIONS_COL).alias("volume"))
    )
    main_projects = first_row(
        volumes, [AGENT_COL, WEEK_COL], [F.desc("volume"), PROJECT_COL]
    )
    origin = F.col(f"{PROJECT_COL}_prev")
    destination = F.col(PROJECT_COL)
    moves = with_previous_week(main_projects, [AGENT_COL], [PROJECT_COL]).filter(
        origin != destination
    )
    return moves.groupBy(
        origin.alias("from_project"), destination.alias("to_project")
    ).agg(
        F.count("*").alias("moves"),
        F.count_distinct(AGENT_COL).alias("num_agents"),
        F.max(WEEK_COL).alias("last_week"),
    )


def agent_project_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agent moves by origin and destination project."""
    return count_moves(read_facts(spark, data_dir))
