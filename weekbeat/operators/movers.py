"""Unpivot the wide summary to one row per metric and find the largest increases and decreases."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_NAME_COL, PROJECT_COL
from weekbeat.functions.numbers import relative_change, round_hundredths
from weekbeat.operators.metrics import METRIC_LABELS, METRICS

CURRENT = "current_week_value"
PREVIOUS = "previous_week_value"
MOVER_COLUMNS = (PROJECT_COL, PROJECT_NAME_COL, CURRENT, PREVIOUS, "movt")


def unpivot_metrics(
    summary: DataFrame, labels: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the metrics in ``labels`` into rows of current value, previous value and movement."""
    stack_args = ", ".join(
        f"'{label}', double({name}), double({name}_prev)"
        for name, label in labels.items()
    )
    stack_expr = F.expr(
        f"stack({len(labels)}, {stack_args}) AS (metric, {CURRENT}, {PREVIOUS})"
    )
    unpivoted = summary.select(*keys, PROJECT_COL, PROJECT_NAME_COL, stack_expr)
    return unpivoted.withColumn("movt", relative_change(CURRENT, PREVIOUS)).select(
        *keys, "metric", *MOVER_COLUMNS
    )


def build_metric_details(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot all eight metrics of an unrounded summary, labeled and rounded for the report."""
    details = unpivot_metrics(
        summary, {metric.name: metric.label for metric in METRICS}, keys
    )
    return details.withColumns(
        {name: round_hundredths(F.col(name)) for name in (CURRENT, PREVIOUS, "movt")}
    )


def find_top_movers(details: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's highest and lowest movement rows as ``data_max`` and ``data_min``.

    Infinite movements are ranked; null and NaN are ignored. Ties go to the smallest id, then name.
    """
    movement = F.col("movt")
    is_valid = movement.isNotNull() & ~F.isnan(movement)
    mover = F.struct(*MOVER_COLUMNS)
    return details.groupBy(*keys).agg(
        F.min_by(
            mover, F.when(is_valid, F.struct(-movement, PROJECT_COL, PROJECT_NAME_COL))
        ).alias("data_max"),
        F.min_by(
            mover, F.when(is_valid, F.struct(movement, PROJECT_COL, PROJECT_NAME_COL))
        ).alias("data_min"),
    )


def build_report_movers(
    summaries: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Return the top movers per report and metric, with null movers if there are no candidates."""
    dates = list(report_dates)
    details = build_metric_details(
        summaries.filter(F.col("as_of").isin(dates)), ["as_of"]
    )
    placeholders = (
        summaries.sparkSession.range(0, 1, numPartitions=1)
        .select(F.explode(F.lit(dates)).alias("as_of"))
        .withColumn("metric", F.explode(F.lit(list(METRIC_LABELS))))
    )
    candidates = details.unionByName(placeholders, allowMissingColumns=True)
    return find_top_movers(candidates, ["as_of", "metric"])


def flatten_movers(movers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten each record into two rows, with ``extremum`` set to 'max' and 'min'."""
    stack_expr = F.expr(
        "stack(2, 'max', data_max, 'min', data_min) AS (extremum, mover)"
    )
    return movers.select(*keys, stack_expr).select(*keys, "extremum", "mover.*")
