"""Maintain the latest state per fact key from change records that may arrive out of order.

Deletes are kept as tombstones, so a late-arriving older upsert cannot restore the record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, DELIVERY_COLS, WEEK_COL, FACT_KEY_COLS
from weekbeat.functions.dates import week_start
from weekbeat.operators.changes import (
    DELETE,
    get_latest_changes,
    filter_invalid_changes,
    filter_valid_changes,
)
from weekbeat.sources.datasets import append_missing_rows
from weekbeat.sources.partitioned import PartitionedTable
from weekbeat.sources.tables import FILES_PER_BATCH, stream_table
from weekbeat.streaming.runner import process_available_batches
from weekbeat.workspace import resolve_output_dir


def _changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each valid change to a state row, with null value columns for deletes."""
    is_deleted = F.col("change_kind") == DELETE
    value_cols = [name for name in DELIVERY_COLS if name not in FACT_KEY_COLS]
    return filter_valid_changes(changes).select(
        *FACT_KEY_COLS,
        "change_id",
        "changed_at",
        is_deleted.alias("is_deleted"),
        *(F.when(~is_deleted, F.col(name)).alias(name) for name in value_cols),
        week_start(DATE_COL).alias(WEEK_COL),
    )


def stream_change_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge incoming change records into ``work_states``.

    Invalid changes are written to ``work_states_quarantine``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    path = f"{output_root}/work_states"
    changes = stream_table(spark, data_dir, "productivity_changes", files_per_batch)
    table = PartitionedTable(spark, path, _changes_to_states(changes).schema, WEEK_COL)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        append_missing_rows(
            filter_invalid_changes(batch),
            output_root,
            "work_states_quarantine",
            "change_id",
        )
        states = _changes_to_states(batch)
        weeks = table.partitions_of(states)
        table.merge(
            batch_id,
            weeks,
            lambda existing: get_latest_changes(existing.unionByName(states)),
        )

    process_available_batches(changes, path, merge_batch)
    return table.read().drop(WEEK_COL)
