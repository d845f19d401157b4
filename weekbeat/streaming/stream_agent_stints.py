"""Incrementally sessionize each agent's activity on a project into continuous stints.

Incoming dates form one stint per week, which is then merged with nearby stints, so a late row can
extend a stint or bridge two. Stints are partitioned by the week of their last day and store their
active dates, so duplicate dates are not double-counted. An index of the earliest start date in each
week lets a batch prune partitions it cannot affect.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, DATE_COL, PROJECT_COL, SUBMISSIONS_COL, WEEK_COL
from weekbeat.functions.numbers import sum_or_zero
from weekbeat.operators.weeks import with_week
from weekbeat.sources import files
from weekbeat.sources.partitioned import PartitionedTable
from weekbeat.sources.tables import FACTS, FILES_PER_BATCH, stream_table
from weekbeat.streaming.runner import process_available_batches
from weekbeat.workspace import cached, resolve_output_dir

MAX_GAP_DAYS = 7

_ASSIGNMENT_KEYS = [AGENT_COL, PROJECT_COL]


def build_weekly_stints(facts: DataFrame) -> DataFrame:
    """Build one stint per agent, project and week; no gap within a week can end a stint."""
    dates = (
        F.max(F.when(F.weekday(DATE_COL) == weekday, F.col(DATE_COL)))
        for weekday in range(7)
    )
    by_week = with_week(facts, *_ASSIGNMENT_KEYS).groupBy(*_ASSIGNMENT_KEYS, WEEK_COL)
    return by_week.agg(
        F.min(DATE_COL).alias("first_day"),
        F.max(DATE_COL).alias("last_day"),
        F.array(*dates).alias("days"),
        sum_or_zero(SUBMISSIONS_COL).alias("num_submissions"),
    )


def merge_stints(stints: DataFrame) -> DataFrame:
    """Merge stints that overlap or are at most ``MAX_GAP_DAYS`` apart.

    The size of every group is bounded by the number of calendar days.
    """
    window = Window.partitionBy(*_ASSIGNMENT_KEYS).orderBy("first_day", "last_day")
    max_prev_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stints.withColumn(
            "after_gap", F.datediff("first_day", max_prev_end) > MAX_GAP_DAYS
        )
        .withColumn("stint", F.count_if("after_gap").over(window))
        .groupBy(*_ASSIGNMENT_KEYS, "stint")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.array_compact(F.array_distinct(F.flatten(F.collect_list("days")))).alias(
                "days"
            ),
            F.sum("num_submissions").alias("num_submissions"),
            F.max(WEEK_COL).alias(WEEK_COL),
        )
        .drop("stint")
    )


def _find_mergeable_stints(stints: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stints that overlap or are within ``MAX_GAP_DAYS`` of an incoming stint."""
    bounds = incoming.select(
        *_ASSIGNMENT_KEYS,
        F.date_sub("first_day", MAX_GAP_DAYS).alias("earliest"),
        F.date_add("last_day", MAX_GAP_DAYS).alias("latest"),
    )
    return stints.join(bounds, _ASSIGNMENT_KEYS).filter(
        "first_day <= latest AND last_day >= earliest"
    )


def _find_candidate_weeks(
    earliest_days: dict[str, str], incoming_weeks: set[str]
) -> set[str]:
    """Return the week partitions whose stints might merge with those in ``incoming_weeks``."""
    mondays = np.array(list(incoming_weeks), "datetime64[D]")
    margin = 6 + MAX_GAP_DAYS
    return {
        week
        for week, day in earliest_days.items()
        if any(
            (mondays >= np.datetime64(day) - margin)
            & (mondays <= np.datetime64(week) + margin)
        )
    }


def _earliest_days(stints: DataFrame) -> dict[str, str]:
    by_week = stints.groupBy(F.col(WEEK_COL).cast("string"))
    return dict(by_week.agg(F.min("first_day").cast("string")).collect())


def stream_agent_stints(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``agent_stints`` from new fact files; a gap of over a week ends a stint."""
    path = f"{resolve_output_dir(spark, output_dir)}/agent_stints"
    facts = stream_table(spark, data_dir, FACTS, files_per_batch)
    table = PartitionedTable(spark, path, build_weekly_stints(facts).schema, WEEK_COL)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        prev_index_path, index_path = (
            f"{path}/_earliest_days/{step}.json" for step in (batch_id - 1, batch_id)
        )
        earliest_days = files.read_json_file(spark, prev_index_path) if batch_id else {}
        with cached(build_weekly_stints(batch)) as incoming:
            weeks = table.partitions_of(incoming)
            candidates = table.read(_find_candidate_weeks(earliest_days, weeks) - weeks)
            weeks |= table.partitions_of(_find_mergeable_stints(candidates, incoming))
            weeks = table.merge(
                batch_id,
                weeks,
                lambda existing: merge_stints(existing.unionByName(incoming)),
            )
        if not files.exists(spark, index_path):
            files.write_json_file(
                spark, index_path, earliest_days | _earliest_days(table.read(weeks))
            )

    process_available_batches(
        facts.select(*_ASSIGNMENT_KEYS, DATE_COL, SUBMISSIONS_COL), path, merge_batch
    )
    active_days = F.size("days").alias("active_days")
    return table.read().select(
        *_ASSIGNMENT_KEYS, "first_day", "last_day", active_days, "num_submissions"
    )
