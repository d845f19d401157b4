"""Pairs of projects that share agents.

A naive self-join on agent would generate every possible pair if one agent, such as a service
account, appeared on all projects. A pair needs two shared agents, so each project can exclude its
highest-degree agent (the one on the most projects) without losing any pair (prefix filtering).
Candidates come from the remaining agents, and one lookup per candidate then makes its count exact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, PROJECT_COL
from weekbeat.operators.joins import join_lookup
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize

PROJECTS_PER_SALT_BUCKET = 256


def find_overlaps(
    facts: DataFrame, projects_per_slice: int = PROJECTS_PER_SALT_BUCKET
) -> DataFrame:
    """Return project pairs that share at least two agents, with their Jaccard ``overlap``."""
    assignments = facts.select(PROJECT_COL, AGENT_COL).dropna().distinct()
    agent_degrees = assignments.groupBy(AGENT_COL).agg(F.count("*").alias("reach"))
    members = materialize(join_lookup(assignments, agent_degrees, [AGENT_COL]))
    teams = materialize(
        members.groupBy(PROJECT_COL).agg(
            F.count("*").alias("team"),
            F.max(F.struct("reach", AGENT_COL)).alias("aside"),
        )
    )
    shared_members = join_lookup(members.filter("reach > 1"), teams, [PROJECT_COL])
    pairs = _count_common_members(
        shared_members.filter(F.col(AGENT_COL) != F.col("aside")[AGENT_COL]),
        projects_per_slice,
    )
    for side in ("a", "b"):
        side_teams = teams.toDF(f"project_{side}", f"team_{side}", f"aside_{side}")
        pairs = join_lookup(pairs, side_teams, [f"project_{side}"])

    # Of the two excluded agents, only the lower-degree one can also be on the other team.
    probes = pairs.withColumns(
        {
            AGENT_COL: F.least("aside_a", "aside_b")[AGENT_COL],
            PROJECT_COL: F.expr("if(aside_a < aside_b, project_b, project_a)"),
        }
    )
    return (
        join_lookup(probes, members, [PROJECT_COL, AGENT_COL], "left")
        .withColumn("shared_agents", F.expr("common + int(reach IS NOT NULL)"))
        .filter("shared_agents >= 2")
        .select("project_a", "project_b", "team_a", "team_b", "shared_agents")
        .withColumn(
            "overlap", F.expr("shared_agents / (team_a + team_b - shared_agents)")
        )
    )


def _count_common_members(members: DataFrame, projects_per_slice: int) -> DataFrame:
    """Count ``common`` members per project pair, salting high-degree agents to avoid join skew."""
    num_buckets = F.ceil(F.col("reach") / projects_per_slice).cast("int")
    salt = F.pmod(F.hash(PROJECT_COL), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted = members.select(
        F.col(PROJECT_COL).alias("project_a"), AGENT_COL, salt.alias("slice")
    )
    replicated = members.select(
        F.col(PROJECT_COL).alias("project_b"), AGENT_COL, all_salts.alias("slice")
    )
    return (
        salted.join(replicated, [AGENT_COL, "slice"])
        .filter("project_a < project_b")
        .groupBy("project_a", "project_b")
        .agg(F.count("*").alias("common"))
    )


def project_staff_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of projects whose teams share at least two agents."""
    return find_overlaps(read_facts(spark, data_dir))
