"""Preconditioned conjugate gradient solver for linear systems whose vectors are DataFrames."""

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbeat.workspace import release_materialized, materialize_with_metrics

MAX_ITERATIONS = 500

# These five scalars control each iteration and are the only values collected to the driver.
_SOLVER_AGGREGATES = {
    "error": "nvl(max(abs(residual) / row_sum), 0)",
    "curvature": "sum(direction * response)",
    "norm": "sum(residual * residual / diagonal)",
    "mixed": "sum(residual * response / diagonal)",
    "response_norm": "sum(response * response / diagonal)",
}

log = logging.getLogger(__name__)


def conjugate_gradients(
    equations: DataFrame, key: str, matvec: Callable[[DataFrame], DataFrame]
) -> Iterator[tuple[DataFrame, float]]:
    """Yield successive approximate solutions, each with a bound on its maximum absolute error.

    The matrix must be symmetric, with positive row sums and non-positive off-diagonal entries.
    Its inverse is then non-negative, so the residuals give a bound on the errors.

    ``equations`` has ``diagonal``, ``row_sum`` and ``right_side`` for each key; vectors have a
    ``value`` for each key. ``matvec`` returns the matrix-vector product as terms to be summed by
    key. Each solution is valid only until the next one is requested.
    """
    state = checkpoint = equations.selectExpr(
        key, "diagonal", "row_sum", "0D AS value", "right_side AS residual"
    ).withColumn("direction", F.expr("residual / diagonal"))
    aggregates = {
        name: F.expr(aggregate) for name, aggregate in _SOLVER_AGGREGATES.items()
    }
    for iteration in range(1, MAX_ITERATIONS + 1):
        terms = matvec(state.selectExpr(key, "direction AS value")).toDF(
            key, "response"
        )
        combined = state.unionByName(terms, allowMissingColumns=True)
        sum_exprs = (
            F.expr(f"sum({name}) AS {name}") for name in combined.columns if name != key
        )
        state, stats = materialize_with_metrics(
            combined.groupBy(key).agg(*sum_exprs), **aggregates
        )
        release_materialized(checkpoint)
        checkpoint = state
        log.info("pass %d: errors are at most %.3g", iteration, stats.error)
        yield state.select(key, "value"), stats.error

        step = stats.norm / stats.curvature
        next_norm = stats.norm - 2 * step * stats.mixed + step**2 * stats.response_norm
        residual = F.col("residual") - step * F.col("response")
        direction = residual / F.col("diagonal") + next_norm / stats.norm * F.col(
            "direction"
        )
        value = F.col("value") + step * F.col("direction")
        updated = state.withColumns(
            {"value": value, "residual": residual, "direction": direction}
        )
        state = updated.drop("response")
    raise ArithmeticError(f"no solution was close enough after {MAX_ITERATIONS} passes")
