"""Ridge regression of a value on one effect per agent and one per workflow.

Given the workflow effects, the optimal agent effects are shrunken means. Substituting them leaves
a linear system in the workflow effects alone, which conjugate gradients solve in about ten
iterations. Alternating least squares would stall when an agent and a workflow share most of
their rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, WORKFLOW_COL
from weekbeat.operators.joins import (
    broadcast_if_small,
    join_lookup,
    materialize_with_size,
)
from weekbeat.operators.linear import conjugate_gradients


@dataclass(frozen=True)
class Effects:
    """An estimated ``value`` per agent and per workflow, with an absolute ``error`` bound."""

    agents: DataFrame
    workflows: DataFrame
    error: float


def refine_effects(cells: DataFrame, penalty: float) -> Iterator[Effects]:
    """Yield successively more accurate effect estimates until the caller stops iterating.

    ``cells`` must be materialized, with one row per (agent, workflow) pair holding its count of
    ``rows`` and their summed ``excess`` over the global mean.
    """
    weight = F.sum("rows") + penalty
    # Every later vector shares its keys with one of these two tables, so they bound its size.
    agents, agent_bytes = materialize_with_size(
        cells.groupBy(AGENT_COL).agg(
            weight.alias("weight"), (F.sum("excess") / weight).alias("alone")
        )
    )
    equations, workflow_bytes = materialize_with_size(
        join_lookup(cells, broadcast_if_small(agents, agent_bytes), [AGENT_COL])
        .groupBy(WORKFLOW_COL)
        .agg(
            (weight - F.expr("sum(rows / weight * rows)")).alias("diagonal"),
            (penalty * F.expr("1 + sum(rows / weight)")).alias("row_sum"),
            F.expr("sum(excess - rows * alone)").alias("right_side"),
        )
    )

    def join_workflow_values(workflows: DataFrame) -> DataFrame:
        return join_lookup(
            cells, broadcast_if_small(workflows, workflow_bytes), [WORKFLOW_COL]
        )

    def compute_shrunken_means(
        df: DataFrame, value_expr: str, output_col: str
    ) -> DataFrame:
        return df.groupBy(AGENT_COL).agg(
            (F.sum(F.expr(value_expr)) / weight).alias(output_col)
        )

    def matvec(workflows: DataFrame) -> DataFrame:
        joined = join_workflow_values(workflows)
        agent_means = broadcast_if_small(
            compute_shrunken_means(joined, "rows * value", "part"), agent_bytes
        )
        terms = join_lookup(joined, agent_means, [AGENT_COL]).selectExpr(
            WORKFLOW_COL, "rows * (value - part)"
        )
        return terms.union(workflows.select(WORKFLOW_COL, penalty * F.col("value")))

    for workflows, error in conjugate_gradients(equations, WORKFLOW_COL, matvec):
        agent_effects = compute_shrunken_means(
            join_workflow_values(workflows), "excess - rows * value", "value"
        )
        yield Effects(agent_effects, workflows, error)
