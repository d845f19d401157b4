"""Top agents per project, ranked by submissions net of rejections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    PROJECT_COL,
    REJECTIONS_COL,
    SUBMISSIONS_COL,
    WEEK_COL,
)
from weekbeat.functions.numbers import sum_or_zero
from weekbeat.operators.ranking import top_rows
from weekbeat.operators.weeks import with_week
from weekbeat.sources.tables import read_facts

ACCEPTED = "accepted_submissions"


def rank_agents(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top agents per project and week, with team size and their share of team output."""
    team_keys = [PROJECT_COL, WEEK_COL]
    agent_totals = (
        with_week(facts, PROJECT_COL, AGENT_COL)
        .groupBy(*team_keys, AGENT_COL)
        .agg(
            (sum_or_zero(SUBMISSIONS_COL) - sum_or_zero(REJECTIONS_COL)).alias(ACCEPTED)
        )
    )
    team_totals = agent_totals.groupBy(*team_keys).agg(
        F.count("*").alias("team_size"), F.sum(ACCEPTED).alias("team_total")
    )
    top_agents = top_rows(agent_totals, team_keys, [F.desc(ACCEPTED), AGENT_COL], top_n)
    share = F.when(F.col("team_total") > 0, F.try_divide(ACCEPTED, "team_total"))
    return top_agents.join(team_totals, team_keys).select(
        *team_keys, "place", AGENT_COL, ACCEPTED, "team_size", share.alias("team_share")
    )


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three agents with the most accepted submissions per project and week."""
    return rank_agents(read_facts(spark, data_dir))
