"""The eight productivity metrics, defined once in terms of additive totals.

Because the totals are additive, the same definitions serve the report, the streaming job that
maintains it, and the analyses that reweight or swap parts of a project.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    FIRST_GOOD_PCT_COL,
    DURATION_COL,
    REJECTIONS_COL,
    REWORK_DURATION_COL,
    SCORE_COL,
    SUBMISSIONS_COL,
    WORKFLOW_COL,
)

_AVERAGED_MEASURES = {
    "minutes": DURATION_COL,
    "first_good": FIRST_GOOD_PCT_COL,
    "rejection": f"try_divide({REJECTIONS_COL}, {SUBMISSIONS_COL})",
    "score": SCORE_COL,
    "rework": REWORK_DURATION_COL,
}

MEASURE_TOTALS = {
    "submissions": f"sum({SUBMISSIONS_COL})",
    **{f"{name}_sum": f"sum({value})" for name, value in _AVERAGED_MEASURES.items()},
    **{f"{name}_rows": f"count({value})" for name, value in _AVERAGED_MEASURES.items()},
}
TOTALS = ("workflows", "agents", *MEASURE_TOTALS)

# The name of a total, or a (numerator, denominator) pair.
Formula = str | tuple["Formula", "Formula"]


def evaluate(formula: Formula, get_total: Callable, divide: Callable):
    """Evaluate a formula, resolving names with ``get_total`` and ratios with ``divide``."""
    if isinstance(formula, str):
        return get_total(formula)
    return divide(*(evaluate(operand, get_total, divide) for operand in formula))


@dataclass(frozen=True)
class Metric:
    """A metric's column name, report label and formula over ``TOTALS``."""

    name: str
    label: str
    formula: Formula

    def value(self, template: str = "{0}") -> Column:
        """Return the metric expression, substituting each total's name into a SQL ``template``."""
        return F.expr(
            evaluate(self.formula, template.format, "try_divide({}, {})".format)
        )


def _mean_formula(name: str) -> Formula:
    return f"{name}_sum", f"{name}_rows"


# Metrics in report order. Downstream consumers match on the labels, so keep their exact spelling.
METRICS = (
    Metric("num_workflows", "Number of workflows", "workflows"),
    Metric("num_agents", "Number of Agents", "agents"),
    Metric("num_submissions", "Number of Submissions", "submissions"),
    Metric(
        "submission_rate_mins",
        "Submission rate per minute",
        ("submissions", _mean_formula("minutes")),
    ),
    Metric(
        "avg_first_good_submission_rate",
        "Rate of first good submision %",
        _mean_formula("first_good"),
    ),
    Metric("avg_rejection_rate", "Rejection rate %", _mean_formula("rejection")),
    Metric("avg_quality_score", "Average quality score", _mean_formula("score")),
    Metric("avg_rework_time", "Average rework time", _mean_formula("rework")),
)
METRIC_NAMES = tuple(metric.name for metric in METRICS)
METRIC_LABELS = tuple(metric.label for metric in METRICS)


def measure_totals() -> list[Column]:
    """Return the aggregates that compute ``MEASURE_TOTALS`` from fact rows."""
    return [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in MEASURE_TOTALS.items()
    ]


def distinct_count_totals() -> list[Column]:
    """Return a per-workflow or per-agent row's 0/1 contributions to the two distinct counts."""
    return [
        F.expr(f"bigint({WORKFLOW_COL} IS NOT NULL) AS workflows"),
        F.expr(f"bigint({AGENT_COL} IS NOT NULL) AS agents"),
    ]


def sum_totals(names: Sequence[str] = TOTALS) -> list[Column]:
    """Return aggregates that sum each total, preserving its column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def sum_both_weeks(names: Sequence[str] = TOTALS) -> list[Column]:
    """Return sums of each total: ``<name>`` where ``is_current``, ``<name>_prev`` where not."""
    return [
        F.expr(f"sum({name}) FILTER (WHERE {week_filter}) AS {name}{suffix}")
        for name in names
        for week_filter, suffix in (("is_current", ""), ("NOT is_current", "_prev"))
    ]


def compute_metric_partials(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group to a row per workflow (with measures) and a row per agent in one scan.

    The shuffle key includes the workflow or agent, which spreads a skewed project across tasks.
    """
    grouped = facts.groupingSets(
        [[*keys, WORKFLOW_COL], [*keys, AGENT_COL]], *keys, WORKFLOW_COL, AGENT_COL
    )
    return grouped.agg(
        *distinct_count_totals(),
        *(
            F.expr(f"if(grouping({AGENT_COL}) = 1, {aggregate}, NULL) AS {name}")
            for name, aggregate in MEASURE_TOTALS.items()
        ),
    )


def merge_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the partial aggregates of separate inputs into those of their union."""
    grouped = partials.groupBy(*keys, WORKFLOW_COL, AGENT_COL)
    return grouped.agg(*distinct_count_totals(), *sum_totals(list(MEASURE_TOTALS)))


def finalize_metrics(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the eight metrics for each group from its merged partial aggregates."""
    totals = partials.groupBy(*keys).agg(*sum_totals())
    return totals.select(
        *keys, *(metric.value().alias(metric.name) for metric in METRICS)
    )


def compute_metrics(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the eight metrics per group. Nulls are ignored, and division by zero returns null."""
    return finalize_metrics(compute_metric_partials(facts, keys), keys)
