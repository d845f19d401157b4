"""Record exactly one report run per parameter set from events with at-least-once delivery.

Events are deduplicated by ID in streaming state, so each batch contains only new events and its
runs can be aggregated directly with the existing ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_COL
from weekbeat.operators.requests import resolve_requests
from weekbeat.sources.datasets import append_missing_rows
from weekbeat.sources.partitioned import PartitionedTable
from weekbeat.sources.tables import FILES_PER_BATCH, stream_table
from weekbeat.streaming.runner import process_available_batches
from weekbeat.workspace import resolve_output_dir

# Partition by report week modulo NUM_BUCKETS, so a batch touches few partitions and the partition
# count stays bounded whichever dates are requested.
BUCKET_COL = "week_bucket"
NUM_BUCKETS = 256

_RUN_KEYS = (PROJECT_COL, "as_of", "window_days")


def _requests_to_runs(requests: DataFrame) -> DataFrame:
    per_event_runs = requests.filter(F.isnull("reason")).selectExpr(
        *_RUN_KEYS,
        f"int(pmod(unix_date(as_of) div 7, {NUM_BUCKETS})) AS {BUCKET_COL}",
        "event_id AS first_event_id",
        "triggered_at AS first_triggered_at",
        "1 AS num_events",
    )
    return _merge_runs(per_event_runs)


def _merge_runs(runs: DataFrame) -> DataFrame:
    sort_key = F.struct("first_triggered_at", "first_event_id")
    return runs.groupBy(BUCKET_COL, *_RUN_KEYS).agg(
        F.min_by("first_event_id", sort_key).alias("first_event_id"),
        F.min("first_triggered_at").alias("first_triggered_at"),
        F.sum("num_events").alias("num_events"),
    )


def stream_report_triggers(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``report_runs`` from incoming events.

    Invalid events are written to ``report_runs_quarantine``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    path = f"{output_root}/report_runs"
    events = stream_table(spark, data_dir, "report_requests", files_per_batch)
    requests = resolve_requests(events.dropDuplicates(["event_id"]))
    table = PartitionedTable(
        spark, path, _requests_to_runs(requests).schema, BUCKET_COL
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        append_missing_rows(
            batch.dropna(subset="reason"),
            output_root,
            "report_runs_quarantine",
            "event_id",
        )
        table.absorb(batch_id, _requests_to_runs(batch), _merge_runs)

    process_available_batches(requests, path, merge_batch, has_state=True)
    return table.read().drop(BUCKET_COL)
