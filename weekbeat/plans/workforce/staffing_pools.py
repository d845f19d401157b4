"""Staffing pools: groups of projects that share regular agents and can therefore exchange staff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, PROJECT_COL
from weekbeat.operators.calendars import build_day_bitmaps
from weekbeat.operators.components import connected_components
from weekbeat.operators.joins import join_lookup
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize

MIN_DAYS = 3


def assign_project_pools(facts: DataFrame) -> DataFrame:
    """Return each project's pool, keyed by its smallest project id, with project and agent counts.

    An agent belongs to the projects they worked on for at least ``MIN_DAYS`` days. Linking each to
    the one with the smallest id (``home``) connects them without generating all pairs.
    """
    project_facts = facts.filter(F.isnotnull(PROJECT_COL))
    grouped_bitmaps = build_day_bitmaps(
        project_facts.filter(F.isnotnull(AGENT_COL)), [PROJECT_COL, AGENT_COL]
    ).groupBy(PROJECT_COL, AGENT_COL)
    active_days = grouped_bitmaps.agg(F.sum(F.bit_count("days")).alias("days"))
    members = materialize(active_days.filter(F.col("days") >= MIN_DAYS).drop("days"))
    home_projects = members.groupBy(AGENT_COL).agg(F.min(PROJECT_COL).alias("home"))
    components = connected_components(
        join_lookup(members, home_projects, [AGENT_COL]), PROJECT_COL, "home"
    )

    projects = materialize(
        project_facts.select(PROJECT_COL)
        .unionByName(
            home_projects.withColumnRenamed("home", PROJECT_COL),
            allowMissingColumns=True,
        )
        .groupBy(PROJECT_COL)
        .agg(F.count(AGENT_COL).alias("agents_at_home"))
        .join(components.withColumnRenamed("node", PROJECT_COL), PROJECT_COL, "left")
        .withColumn("pool_id", F.coalesce("component", PROJECT_COL))
    )
    pools = projects.groupBy("pool_id").agg(
        F.count("*").alias("pool_projects"),
        F.sum("agents_at_home").alias("pool_agents"),
    )
    return join_lookup(projects.select(PROJECT_COL, "pool_id"), pools, ["pool_id"])


def staffing_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group projects that are linked by shared agents, directly or transitively."""
    return assign_project_pools(read_facts(spark, data_dir))
