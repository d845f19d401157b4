"""Replay a queue of table loads as one set-based operation.

The loads are order-dependent but need not run sequentially. An empty batch is a no-op, so a target
is empty only until its first valid batch, which determines the outcome of every write-if-empty
load. A target's row count is then a running sum that resets at each truncation, and only the
batches since the last truncation need to be written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.operators.joins import join_lookup
from weekbeat.operators.lines import count_lines, build_line_bitmaps
from weekbeat.operators.running import running_sums
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_table
from weekbeat.sources.warehouse import DISPOSITIONS, WRITE_IF_EMPTY, TRUNCATE
from weekbeat.workspace import materialize, resolve_output_dir

TARGET = ("target_dataset", "target_table")
QUEUE_ORDER = ("submitted_at", "batch_id")
ERRORS = ("no_disposition", "bad_disposition", "refused")


def resolve_batch_outcomes(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each batch's ``outcome``, ``rows_written`` and ``era`` (target truncations so far)."""
    disposition = F.col("write_disposition")
    skip_reason = (
        F.when(disposition.isNull() | (disposition == ""), "no_disposition")
        .when(F.isnull("num_lines"), "empty")
        .when(~disposition.isin(*DISPOSITIONS), "bad_disposition")
    )
    is_valid = F.isnull("defect")
    is_write_if_empty = disposition == WRITE_IF_EMPTY
    counters = {
        "sound_batches": is_valid.cast("int"),
        "truncations": (is_valid & (disposition == TRUNCATE)).cast("int"),
        "unguarded_rows": F.when(
            is_valid & ~is_write_if_empty, F.col("num_lines")
        ).otherwise(0),
    }
    with_line_counts = batches.join(
        count_lines(build_line_bitmaps(lines)), "batch_id", "left"
    )
    validated = with_line_counts.withColumn("defect", skip_reason).withColumns(counters)

    is_refused = is_write_if_empty & (F.col("sound_batches_so_far") > 1)
    outcome = F.coalesce("defect", F.when(is_refused, "refused").otherwise("loaded"))
    return (
        running_sums(validated, TARGET, QUEUE_ORDER, list(counters))
        .withColumn("outcome", outcome)
        .withColumn("rows_written", F.expr("if(outcome = 'loaded', num_lines, 0)"))
        .withColumnsRenamed(
            {"truncations_so_far": "era", "truncations_overall": "last_era"}
        )
    )


def get_final_rows(queue: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines in each target after all queued loads are applied."""
    retained_batches = queue.filter("outcome = 'loaded' AND era = last_era").select(
        "batch_id", *TARGET
    )
    return join_lookup(lines, retained_batches, ["batch_id"]).distinct()


def load_log(queue: DataFrame) -> DataFrame:
    """Return each batch's outcome and its target's row count immediately after that batch."""
    # Offset the running sum to exclude rows from before the era's truncation. The first era may
    # instead start with a write-if-empty load, whose rows must be added.
    offset_expr = "sum(rows_written - unguarded_rows) - min(unguarded_rows_so_far - unguarded_rows)"
    era_offsets = queue.groupBy(*TARGET, "era").agg(
        F.expr(offset_expr).alias("opening_balance")
    )
    row_count = F.col("opening_balance") + F.col("unguarded_rows_so_far")
    return join_lookup(queue, era_offsets, [*TARGET, "era"]).select(
        "batch_id",
        F.concat_ws(".", *TARGET).alias("table_id"),
        "outcome",
        "rows_written",
        F.when(F.col("sound_batches_so_far") > 0, row_count)
        .otherwise(0)
        .alias("target_rows"),
        F.col("outcome").isin(*ERRORS).alias("is_error"),
    )


def warehouse_load_replay(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the queued loads to empty targets and return the outcome of each.

    Each target is written as a table under ``targets``, and ``load_log`` flags failed batches.
    Both depend only on the queue and are fully overwritten, so an interrupted run is safe to retry.
    """
    output_path = resolve_output_dir(spark, output_dir)
    lines = read_table(spark, data_dir, "load_lines")
    queue = materialize(
        resolve_batch_outcomes(read_table(spark, data_dir, "load_batches"), lines)
    )
    write_dataset(get_final_rows(queue, lines), output_path, "targets", TARGET)
    return write_dataset(load_log(queue), output_path, "load_log").drop("is_error")
