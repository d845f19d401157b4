"""Incrementally maintain the daily headline counts.

Streaming state holds the first-seen time of each project, workflow and agent, which exact distinct
counts require anyway. A batch emits only the values it contains, and only those first seen on one
of its load dates can have changed. First-seen records are partitioned by the week of that date. An
out-of-order file can move a value to an earlier week; only weeks that gain or lose values are
recounted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import LOADED_AT_COL, WEEK_COL
from weekbeat.functions.dates import week_start
from weekbeat.operators.joins import join_lookup, materialize_lookup
from weekbeat.operators.sightings import (
    COUNTED_COLUMNS,
    count_seen_values,
    get_first_seen,
)
from weekbeat.sources.datasets import read_dataset, write_dataset
from weekbeat.sources.partitioned import PartitionedTable
from weekbeat.sources.tables import FACTS, FILES_PER_BATCH, stream_table
from weekbeat.streaming.runner import process_available_batches
from weekbeat.workspace import resolve_output_dir

TABLE = "headline_growth"

_VALUE_COLUMNS = (*COUNTED_COLUMNS.values(), "day")


def _get_first_seen_dates(facts: DataFrame) -> DataFrame:
    # Track the load date as a value too, so that days with no new values are retained.
    first_seen = get_first_seen(
        facts.withColumn("day", F.col(LOADED_AT_COL).cast("date")), "day"
    )
    first_seen_dates = first_seen.select(
        *_VALUE_COLUMNS, F.col("first_seen").cast("date").alias("load_date")
    )
    return first_seen_dates.withColumn(WEEK_COL, week_start("load_date"))


def _upsert_first_seen(
    table: PartitionedTable, batch: DataFrame, batch_id: int
) -> set[str]:
    """Upsert the batch's first-seen records into ``table`` and return the affected weeks."""
    load_dates = batch.filter("day IS NOT NULL").select("load_date")
    updates = batch.join(F.broadcast(load_dates), "load_date", "left_semi")
    weeks = table.partitions_of(updates)
    if not weeks:
        return weeks
    update_keys = materialize_lookup(updates.select(*_VALUE_COLUMNS))
    later_rows = table.read(
        {week for week in table.partitions() - weeks if week > min(weeks)}
    )
    weeks |= table.partitions_of(
        join_lookup(later_rows, update_keys, _VALUE_COLUMNS, "left_semi")
    )

    def upsert(existing: DataFrame) -> DataFrame:
        return join_lookup(
            existing, update_keys, _VALUE_COLUMNS, "left_anti"
        ).unionByName(updates)

    return table.merge(batch_id, weeks, upsert)


def _compute_daily_counts(first_seen: DataFrame) -> DataFrame:
    return first_seen.groupBy(WEEK_COL, "load_date").agg(*count_seen_values())


def _compute_cumulative_counts(daily_counts: DataFrame) -> DataFrame:
    # There is only one row per calendar day, so an unpartitioned window is safe.
    window = Window.orderBy("load_date")
    return daily_counts.select(
        "load_date",
        *(F.col(entity).alias(f"new_{entity}") for entity in COUNTED_COLUMNS),
        *(
            F.sum(entity).over(window).alias(f"num_{entity}")
            for entity in COUNTED_COLUMNS
        ),
    )


def stream_headline_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``headline_growth``: new and total projects, workflows and agents per load date."""
    output_root = resolve_output_dir(spark, output_dir)
    path = f"{output_root}/{TABLE}"
    first_seen = _get_first_seen_dates(
        stream_table(spark, data_dir, FACTS, files_per_batch)
    )
    first_seen_table = PartitionedTable(
        spark, f"{path}_sightings", first_seen.schema, WEEK_COL
    )
    counts_table = PartitionedTable(
        spark, f"{path}_counts", _compute_daily_counts(first_seen).schema, WEEK_COL
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        if weeks := _upsert_first_seen(
            first_seen_table, batch.dropna("all", subset=_VALUE_COLUMNS), batch_id
        ):
            counts_table.replace(_compute_daily_counts(first_seen_table.read(weeks)))
            write_dataset(
                _compute_cumulative_counts(counts_table.read()), output_root, TABLE
            )

    process_available_batches(first_seen, path, update_counts, has_state=True)
    return read_dataset(
        spark,
        output_root,
        TABLE,
        _compute_cumulative_counts(counts_table.read(())).schema,
    )
