"""Incrementally track the projects with the largest week-over-week rise and fall in submissions."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_NAME_COL, PROJECT_COL, SUBMISSIONS_COL, WEEK_COL
from weekbeat.functions.numbers import relative_change, round_hundredths
from weekbeat.operators.movers import CURRENT, PREVIOUS, find_top_movers, flatten_movers
from weekbeat.operators.weeks import with_previous_week, with_week
from weekbeat.sources.incremental import IncrementalSummary
from weekbeat.sources.tables import FACTS, FILES_PER_BATCH, stream_table
from weekbeat.streaming.runner import process_available_batches
from weekbeat.workspace import cached, resolve_output_dir


def _sum_weekly_submissions(rows: DataFrame) -> DataFrame:
    return rows.groupBy(PROJECT_COL, PROJECT_NAME_COL, WEEK_COL).agg(
        F.sum(SUBMISSIONS_COL).alias(SUBMISSIONS_COL)
    )


def _summarize(facts: DataFrame) -> DataFrame:
    return _sum_weekly_submissions(with_week(facts, PROJECT_COL, PROJECT_NAME_COL))


def _find_top_movers(partials: DataFrame) -> DataFrame:
    weekly_changes = (
        with_previous_week(partials, [PROJECT_COL, PROJECT_NAME_COL], [SUBMISSIONS_COL])
        .withColumnsRenamed(
            {SUBMISSIONS_COL: CURRENT, f"{SUBMISSIONS_COL}_prev": PREVIOUS}
        )
        .withColumn("movt", round_hundredths(relative_change(CURRENT, PREVIOUS)))
    )
    return flatten_movers(
        find_top_movers(weekly_changes, [WEEK_COL]).filter(F.isnotnull("data_max")),
        [WEEK_COL],
    )


def _shift_weeks(weeks: set[str], days: int) -> set[str]:
    # Use NumPy because Python dates would overflow near a sentinel such as 9999-12-31.
    return {str(np.datetime64(week) + days) for week in weeks}


def stream_top_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``weekly_leaders`` from new fact files.

    Each row affects the top movers of its own week and of the next, which uses it as a baseline.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/weekly_leaders"
    facts = stream_table(spark, data_dir, FACTS, files_per_batch)
    summary = IncrementalSummary(
        facts, path, WEEK_COL, _summarize, _sum_weekly_submissions, _find_top_movers
    )

    def update_top_movers(batch: DataFrame, batch_id: int) -> None:
        batch_weeks = summary.record(batch, batch_id)
        affected_weeks = batch_weeks | _shift_weeks(batch_weeks, 7)
        sums = summary.partials.read(affected_weeks | _shift_weeks(batch_weeks, -7))
        with cached(
            _find_top_movers(sums).filter(F.col(WEEK_COL).isin(*affected_weeks))
        ) as movers:
            summary.table.replace(movers, affected_weeks)

    process_available_batches(facts, path, update_top_movers)
    return summary.table.read()
