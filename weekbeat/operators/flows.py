"""Steady-state flows in a graph where each node propagates a fraction of its inflow."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbeat.operators.joins import join_lookup, materialize_lookup
from weekbeat.workspace import release_materialized, materialize_with_metrics

# Rescaling can double the error; this many iterations reduce it to less than a third.
ITERATIONS_PER_TABLE = 8


def solve_steady_state_inflows(
    hops: Sequence[DataFrame], tolerance: float
) -> DataFrame:
    """Compute the ``inflow`` of each ``node``: an external inflow of 1 plus incoming edge flows.

    Each hop is an edge table of ``source``, ``target`` and propagation ``rate``. Applied in order,
    the hops must map nodes back to nodes and propagate at most 85% of the flow. Each node needs a
    self-loop, whose rate may be 0, so that it appears in the result without other incoming edges.

    Iteration stops once no inflow changes by more than ``tolerance``, which then also bounds the
    relative error.
    """
    edge_tables = [materialize_lookup(hop) for hop in hops]
    state = (
        edge_tables[0]
        .select("source")
        .distinct()
        .selectExpr("*", "1D AS inflow", "1D AS growth")
    )
    checkpoint = state
    while True:
        for _ in range(ITERATIONS_PER_TABLE):
            for edges in edge_tables:
                state = _propagate_inflows(
                    state, edges, outside=int(edges is edge_tables[-1])
                )
        state, growth = materialize_with_metrics(
            state, largest=F.zeroifnull(F.max(F.abs("growth"))), mean=F.avg("growth")
        )
        release_materialized(checkpoint)
        checkpoint = state
        if growth.largest <= tolerance:
            return state.selectExpr("source AS node", "inflow")
        state = _rescale_inflows(state, growth.mean)


def _rescale_inflows(state: DataFrame, mean_growth: float) -> DataFrame:
    """Rescale the state as if the last iteration had started with total flow conserved.

    The proportions converge quickly but the total converges slowly, so this saves most iterations.
    """
    factor = 1 / (1 - mean_growth)
    scaled = {name: 1 + factor * (F.col(name) - 1) for name in ("inflow", "growth")}
    return state.withColumns(scaled)


def _propagate_inflows(state: DataFrame, edges: DataFrame, outside: int) -> DataFrame:
    by_target = join_lookup(edges, state, ["source"]).groupBy(
        F.expr("target AS source")
    )
    return by_target.agg(
        F.expr(f"{outside} + sum(rate * inflow) AS inflow"),
        F.expr("sum(rate * growth) AS growth"),
    )
