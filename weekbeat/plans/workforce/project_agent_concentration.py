"""Key-person risk: projects that would become top movers if just one or two agents were absent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, PROJECT_COL, SUBMISSIONS_COL, WEEK_COL
from weekbeat.operators.weeks import with_week
from weekbeat.sources.tables import read_facts


def measure_concentration(facts: DataFrame) -> DataFrame:
    """Compute the top agent's share of attributed submissions per project and week.

    ``effective_agents`` is the size of an evenly loaded team with the same concentration: the
    inverse of the Herfindahl-Hirschman index (the sum of the agents' squared shares).
    """
    volume = F.col("volume")
    return (
        with_week(facts.filter(F.col(SUBMISSIONS_COL) > 0), PROJECT_COL, AGENT_COL)
        .groupBy(PROJECT_COL, WEEK_COL, AGENT_COL)
        .agg(F.sum(SUBMISSIONS_COL).alias("volume"))
        .groupBy(PROJECT_COL, WEEK_COL)
        .agg(
            F.count("*").alias("num_agents"),
            (F.sum(volume) ** 2 / F.sum(volume * volume)).alias("effective_agents"),
            (F.max(volume) / F.sum(volume)).alias("top_agent_share"),
        )
    )


def project_agent_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how evenly each project's weekly submissions are distributed across its agents."""
    return measure_concentration(read_facts(spark, data_dir))
