"""Track load batch completeness from the batch and line streams, either of which may lag.

A stream-stream join would keep every line in state indefinitely. Instead, the streams are unioned
and reduced to registrations and line-number bitmaps, which can be merged in any order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.operators.lines import count_lines, build_line_bitmaps, merge_line_bitmaps
from weekbeat.sources.incremental import IncrementalSummary
from weekbeat.sources.tables import FILES_PER_BATCH, stream_table
from weekbeat.streaming.runner import process_available_batches
from weekbeat.workspace import resolve_output_dir

BUCKET_COL = "batch_bucket"
NUM_BUCKETS = 256
# IDs increase monotonically, so concurrently open batches fall into only a few buckets.
BUCKET_SHIFT_BITS = 12


def _bucket_expr() -> Column:
    return (
        F.pmod(F.shiftright("batch_id", BUCKET_SHIFT_BITS), NUM_BUCKETS)
        .cast("int")
        .alias(BUCKET_COL)
    )


def _summarize(arrivals: DataFrame) -> DataFrame:
    is_line = F.isnotnull("line_no")
    registrations = arrivals.filter(~is_line).select("batch_id", "table_id")
    bitmaps = build_line_bitmaps(arrivals.filter(is_line))
    return bitmaps.unionByName(registrations, allowMissingColumns=True).select(
        "*", _bucket_expr()
    )


def _combine(partials: DataFrame) -> DataFrame:
    return merge_line_bitmaps(partials, "table_id", BUCKET_COL)


def _derive_batch_statuses(partials: DataFrame) -> DataFrame:
    is_bitmap = F.isnotnull("block")
    registrations = (
        partials.filter(~is_bitmap).select("batch_id", "table_id").distinct()
    )
    status = (
        F.when(F.isnull("table_id"), "unregistered")
        .when(F.isnull("num_lines"), "no_lines")
        .when(F.expr("first_line_no = 1 AND last_line_no = num_lines"), "complete")
        .otherwise("gaps")
    )
    batches = count_lines(partials.filter(is_bitmap)).join(
        registrations, "batch_id", "full"
    )
    return batches.select(
        "batch_id",
        "table_id",
        status.alias("status"),
        F.zeroifnull("num_lines").alias("num_lines"),
        "last_line_no",
        _bucket_expr(),
    )


def stream_load_batch_status(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``batch_status`` from load requests and lines, which may arrive in any order."""
    path = f"{resolve_output_dir(spark, output_dir)}/batch_status"
    table_id = F.concat_ws(".", "target_dataset", "target_table").alias("table_id")
    batches = stream_table(spark, data_dir, "load_batches", files_per_batch)
    lines = stream_table(spark, data_dir, "load_lines", files_per_batch)
    incoming = batches.select("batch_id", table_id).unionByName(
        lines.select("batch_id", "line_no"), allowMissingColumns=True
    )
    statuses = IncrementalSummary(
        incoming, path, BUCKET_COL, _summarize, _combine, _derive_batch_statuses
    )
    process_available_batches(incoming, path, statuses.add)
    return statuses.table.read().drop(BUCKET_COL)
