"""Stationary distribution of staff across projects, computed as PageRank over weekly flows.

Each week-to-week transition of an agent adds one unit of flow from every project in the first week
to every project in the second. Transitions with few projects are aggregated into direct flows.
Larger ones are routed through a hub node, which is exact and avoids generating project pairs.

The uniform teleportation term only scales the solution, so every project gets a constant inflow
of 1. Self-loops are solved in closed form, and shares are normalized at the end.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, PROJECT_COL, WEEK_COL
from weekbeat.functions.numbers import sum_or_zero
from weekbeat.operators.calendars import build_day_bitmaps, explode_weeks
from weekbeat.operators.flows import solve_steady_state_inflows
from weekbeat.operators.joins import join_lookup
from weekbeat.operators.ranking import top_rows
from weekbeat.operators.weeks import with_previous_week
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize, materialize_with_metrics

DAMPING = 0.85
# Maximum relative error of a share.
TOLERANCE = 0.005
MAX_DIRECT_PROJECTS = 8

_AGENT_WEEK_KEY = [AGENT_COL, WEEK_COL]


def solve_stationary_shares(
    facts: DataFrame, max_direct_projects: int = MAX_DIRECT_PROJECTS
) -> DataFrame:
    """Return each project's ``outflow`` and its ``share`` of the stationary distribution."""
    valid_facts = facts.dropna(subset=[PROJECT_COL, AGENT_COL])
    day_bitmaps = materialize(build_day_bitmaps(valid_facts, [PROJECT_COL, AGENT_COL]))
    assignments = explode_weeks(day_bitmaps).select(*_AGENT_WEEK_KEY, PROJECT_COL)
    flows, hub_out_edges = _weekly_flows(assignments, max_direct_projects)

    is_self_loop = F.col("target").eqNullSafe(F.col(PROJECT_COL))
    projects = materialize(
        flows.unionByName(day_bitmaps.select(PROJECT_COL), allowMissingColumns=True)
        .groupBy(PROJECT_COL)
        .agg(
            sum_or_zero("flow").alias("outflow"),
            sum_or_zero(F.when(is_self_loop, F.col("flow"))).alias("own_flow"),
        )
        .withColumn(
            "dwell",
            1 / (1 - DAMPING * F.zeroifnull(F.try_divide("own_flow", "outflow"))),
        )
    )
    edges = (
        join_lookup(flows.filter(~is_self_loop), projects, [PROJECT_COL])
        .withColumn("rate", DAMPING * F.col("dwell") * F.col("flow") / F.col("outflow"))
        .unionByName(_self_loops(projects, rate=0.0), allowMissingColumns=True)
    )
    # Halve the tolerance because normalizing by the total can double the error.
    inflows = solve_steady_state_inflows(
        _build_transition_hops(projects, edges, hub_out_edges), TOLERANCE / 2
    )

    unnormalized_share = F.col("inflow") * F.col("dwell")
    steady_state = projects.join(
        inflows.withColumnRenamed("node", PROJECT_COL), PROJECT_COL
    )
    total = steady_state.agg(F.sum(unnormalized_share)).first()[0]
    return steady_state.select(
        PROJECT_COL, "outflow", (unnormalized_share / F.lit(total)).alias("share")
    )


def _weekly_flows(
    assignments: DataFrame, max_direct_projects: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return each project's ``flow`` to a ``target`` or ``hub``, and any outgoing hub edges."""
    # One project over the limit is enough to detect a hub; its full project list is joined later.
    agent_weeks = (
        top_rows(assignments, _AGENT_WEEK_KEY, [PROJECT_COL], max_direct_projects + 1)
        .groupBy(*_AGENT_WEEK_KEY)
        .agg(F.collect_list(PROJECT_COL).alias("visited"))
    )
    transitions = with_previous_week(agent_weeks, [AGENT_COL], ["visited"]).filter(
        F.isnotnull("visited_prev")
    )
    is_hub = F.greatest(F.size("visited"), F.size("visited_prev")) > max_direct_projects
    transitions, metrics = materialize_with_metrics(
        transitions, hubs=F.count_if(is_hub)
    )
    direct_flows = (
        transitions.filter(~is_hub)
        .withColumn(PROJECT_COL, F.explode("visited_prev"))
        .withColumn("target", F.explode("visited"))
        .groupBy(PROJECT_COL, "target")
        .agg(F.count("*").alias("flow"))
    )
    if not metrics.hubs:
        return materialize(direct_flows), None

    hubs = materialize(
        join_lookup(
            assignments,
            transitions.filter(is_hub).select(*_AGENT_WEEK_KEY),
            _AGENT_WEEK_KEY,
        )
        .groupBy(*_AGENT_WEEK_KEY)
        .agg(F.count("*").alias("flow"))
        .withColumn("hub", F.monotonically_increasing_id())
    )
    in_edges = join_lookup(
        assignments.withColumn(WEEK_COL, F.date_add(WEEK_COL, 7)), hubs, _AGENT_WEEK_KEY
    )
    out_edges = join_lookup(assignments, hubs, _AGENT_WEEK_KEY).selectExpr(
        "hub", f"{PROJECT_COL} AS target", "1 / flow AS rate"
    )
    return (
        materialize(
            direct_flows.unionByName(
                in_edges.drop(*_AGENT_WEEK_KEY), allowMissingColumns=True
            )
        ),
        out_edges,
    )


def _build_transition_hops(
    projects: DataFrame, edges: DataFrame, hub_out_edges: DataFrame | None
) -> list[DataFrame]:
    """Return the edges per hop: one direct hop, or two via intermediate nodes if there are hubs."""
    if hub_out_edges is None:
        return [edges.selectExpr(f"{PROJECT_COL} AS source", "target", "rate")]
    out_edges = hub_out_edges.unionByName(
        _self_loops(projects, rate=1.0), allowMissingColumns=True
    )
    intermediate_node = "nvl('hub ' || hub, string(target))"
    return [
        edges.selectExpr(
            f"{PROJECT_COL} AS source", f"{intermediate_node} AS target", "rate"
        ),
        out_edges.selectExpr(f"{intermediate_node} AS source", "target", "rate"),
    ]


def _self_loops(projects: DataFrame, rate: float) -> DataFrame:
    return projects.select(
        PROJECT_COL, F.col(PROJECT_COL).alias("target"), F.lit(rate).alias("rate")
    )


def staffing_long_run_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's long-run share of staff."""
    return solve_stationary_shares(read_facts(spark, data_dir))
