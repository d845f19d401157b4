"""Incremental refresh of the stored weekly summary from new fact files.

A run reads only unprocessed files, regardless of their rows' ``loaded_at``, and updates only the
affected weeks. Its cutoffs split those rows into numbered refreshes. The schedule is persisted
first, so an interrupted run resumes with its original cutoffs.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    LOADED_AT_COL,
    PROJECT_COL,
    SCORE_COL,
    SUBMISSIONS_COL,
    WEEK_COL,
)
from weekbeat.operators.metrics import sum_totals
from weekbeat.operators.weeks import with_week
from weekbeat.sources import files
from weekbeat.sources.incremental import IncrementalSummary
from weekbeat.sources.tables import FACTS, FILES_PER_BATCH, stream_table
from weekbeat.streaming.runner import process_available_batches
from weekbeat.workspace import resolve_output_dir

CUTOFFS = (datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 3, 3))


@dataclass(frozen=True)
class _RefreshSchedule:
    """A run's refreshes, numbered from ``first``: one per cutoff, plus one for remaining rows."""

    first: int = 0
    cutoffs: list[str] = field(default_factory=list)
    latest_cutoff: str = ""

    def followed_by(self, cutoffs: Sequence[datetime]) -> Self:
        timestamps = {cutoff.isoformat() for cutoff in cutoffs}
        pending = sorted(ts for ts in timestamps if ts > self.latest_cutoff)
        latest = max(pending, default=self.latest_cutoff)
        return type(self)(self.first + len(self.cutoffs) + 1, pending, latest)

    def number(self) -> Column:
        cutoff_flags = (
            F.col(LOADED_AT_COL) >= F.lit(cutoff).cast("timestamp_ntz")
            for cutoff in self.cutoffs
        )
        return sum((flag.cast("int") for flag in cutoff_flags), F.lit(self.first))


def _refresh_range(first_col: str, last_col: str) -> list[Column]:
    return [
        F.min(first_col).alias("first_refresh"),
        F.max(last_col).alias("last_refresh"),
    ]


def _aggregate_agent_weeks(facts: DataFrame) -> DataFrame:
    agent_weeks = with_week(facts).groupBy(PROJECT_COL, WEEK_COL, AGENT_COL)
    return agent_weeks.agg(
        F.count("*").alias("rows"),
        F.sum(SUBMISSIONS_COL).alias("submissions"),
        F.sum(SCORE_COL).alias("score_sum"),
        F.count(SCORE_COL).alias("score_rows"),
        *_refresh_range("refresh", "refresh"),
    )


def _merge_agent_weeks(agent_weeks: DataFrame) -> DataFrame:
    return agent_weeks.groupBy(PROJECT_COL, WEEK_COL, AGENT_COL).agg(
        *sum_totals(["rows", "submissions", "score_sum", "score_rows"]),
        *_refresh_range("first_refresh", "last_refresh"),
    )


def _aggregate_project_weeks(agent_weeks: DataFrame) -> DataFrame:
    return agent_weeks.groupBy(PROJECT_COL, WEEK_COL).agg(
        F.sum("rows").alias("num_rows"),
        F.count(AGENT_COL).alias("num_agents"),
        F.sum("submissions").alias("num_submissions"),
        F.try_divide(F.sum("score_sum"), F.sum("score_rows")).alias(
            "avg_quality_score"
        ),
        *_refresh_range("first_refresh", "last_refresh"),
    )


def _get_pending_refreshes(
    spark: SparkSession, state_dir: str, cutoffs: Sequence[datetime]
) -> _RefreshSchedule:
    """Return an interrupted run's schedule, or else the one following the last finished run."""
    last_run_id = max(
        map(int, files.list_names(spark, f"{state_dir}/begun")), default=None
    )
    if last_run_id is None:
        return _RefreshSchedule().followed_by(cutoffs)
    schedule = _RefreshSchedule(
        **files.read_json_file(spark, f"{state_dir}/begun/{last_run_id}")
    )
    return (
        schedule.followed_by(cutoffs)
        if files.exists(spark, f"{state_dir}/finished/{last_run_id}")
        else schedule
    )


def weekly_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = CUTOFFS,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``weekly_summary`` with one refresh per pending cutoff and one for remaining rows."""
    path = f"{resolve_output_dir(spark, output_dir)}/weekly_summary"
    schedule = _get_pending_refreshes(spark, f"{path}/_refreshes", cutoffs)
    start_marker, finish_marker = (
        f"{path}/_refreshes/{status}/{schedule.first}"
        for status in ("begun", "finished")
    )
    facts = stream_table(spark, data_dir, FACTS, files_per_batch)
    facts = facts.withColumn("refresh", schedule.number())
    summary = IncrementalSummary(
        facts,
        path,
        WEEK_COL,
        _aggregate_agent_weeks,
        _merge_agent_weeks,
        _aggregate_project_weeks,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not files.exists(spark, start_marker):
            files.write_json_file(spark, start_marker, asdict(schedule))
        summary.add(batch_df, batch_id)

    process_available_batches(facts, path, process_batch)
    if files.exists(spark, start_marker):
        files.write_json_file(spark, finish_marker)
    return summary.table.read()
