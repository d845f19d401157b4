"""Incrementally maintain the eight metrics per project and week, with exact distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from weekbeat.columns import PROJECT_NAME_COL, PROJECT_COL, WEEK_COL
from weekbeat.operators.metrics import (
    finalize_metrics,
    merge_partials,
    compute_metric_partials,
)
from weekbeat.operators.weeks import with_week
from weekbeat.sources.incremental import IncrementalSummary
from weekbeat.sources.tables import FACTS, FILES_PER_BATCH, stream_table
from weekbeat.streaming.runner import process_available_batches
from weekbeat.workspace import resolve_output_dir

_GROUP_KEYS = (PROJECT_COL, PROJECT_NAME_COL, WEEK_COL)


def _summarize(facts: DataFrame) -> DataFrame:
    return compute_metric_partials(with_week(facts), _GROUP_KEYS)


def _combine(partials: DataFrame) -> DataFrame:
    return merge_partials(partials, _GROUP_KEYS)


def _finish(partials: DataFrame) -> DataFrame:
    return finalize_metrics(partials, _GROUP_KEYS)


def stream_weekly_project_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``weekly_metrics`` from new fact files, rewriting only the affected weeks."""
    path = f"{resolve_output_dir(spark, output_dir)}/weekly_metrics"
    facts = stream_table(spark, data_dir, FACTS, files_per_batch)
    metrics = IncrementalSummary(facts, path, WEEK_COL, _summarize, _combine, _finish)
    process_available_batches(facts, path, metrics.add)
    return metrics.table.read()
