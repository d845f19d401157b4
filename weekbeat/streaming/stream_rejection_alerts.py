"""Maintain active alerts for workflows with a high rejection rate.

Spark keeps the sums of every sliding window in streaming state and emits those updated by a batch.
The seven windows that start in the same week share a state row, so each fact row updates two rows
instead of seven. Updated sums replace their windows' alerts, or clear those that no longer apply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    DATE_COL,
    REJECTIONS_COL,
    SUBMISSIONS_COL,
    WEEK_COL,
    WORKFLOW_COL,
)
from weekbeat.functions.numbers import sum_where
from weekbeat.operators.weeks import with_week
from weekbeat.sources.partitioned import PartitionedTable
from weekbeat.sources.tables import FACTS, FILES_PER_BATCH, stream_table
from weekbeat.streaming.runner import process_available_batches
from weekbeat.workspace import resolve_output_dir

WINDOW_DAYS = 7
MIN_SUBMISSIONS = 100
# An alert requires a rejection rate above 1 / REJECTION_THRESHOLD_DENOMINATOR.
REJECTION_THRESHOLD_DENOMINATOR = 5


def compute_window_sums(facts: DataFrame) -> DataFrame:
    """Compute the sums of the seven sliding ``windows`` that start in each week, per workflow."""
    df = with_week(
        facts.filter(F.col(SUBMISSIONS_COL) > 0), WORKFLOW_COL, REJECTIONS_COL
    )
    exploded = df.withColumn(
        WEEK_COL, F.explode(F.array(WEEK_COL, F.date_sub(WEEK_COL, 7)))
    )
    return exploded.groupBy(WORKFLOW_COL, WEEK_COL).agg(
        F.array(*map(_window_sums_expr, range(7))).alias("windows")
    )


def _window_sums_expr(weekday: int) -> Column:
    in_window = F.datediff(DATE_COL, WEEK_COL).between(
        weekday, weekday + WINDOW_DAYS - 1
    )
    return F.struct(
        sum_where(in_window, SUBMISSIONS_COL).alias("num_submissions"),
        sum_where(in_window, REJECTIONS_COL).alias("num_rejections"),
    )


def detect_alerts(sums: DataFrame) -> DataFrame:
    """Return the windows with at least ``MIN_SUBMISSIONS`` that exceed the rejection threshold."""
    windows = sums.select(
        WORKFLOW_COL, WEEK_COL, F.posexplode("windows").alias("weekday", "sums")
    )
    submissions = F.col("sums.num_submissions")
    rejections = F.col("sums.num_rejections")
    should_alert = (submissions >= MIN_SUBMISSIONS) & (
        rejections * REJECTION_THRESHOLD_DENOMINATOR > submissions
    )
    window_start = F.date_add(WEEK_COL, "weekday")
    return windows.filter(should_alert).select(
        WORKFLOW_COL,
        window_start.alias("window_start"),
        F.date_add(window_start, WINDOW_DAYS - 1).alias("window_end"),
        "sums.*",
        (rejections / submissions).alias("rejection_rate"),
        WEEK_COL,
    )


def update_alerts(alerts: DataFrame, sums: DataFrame) -> DataFrame:
    """Recompute the alerts for each workflow and week in ``sums``, keeping all other alerts."""
    return alerts.join(sums, [WORKFLOW_COL, WEEK_COL], "left_anti").unionByName(
        detect_alerts(sums)
    )


def stream_rejection_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``rejection_alerts``: 7-day windows where a workflow's rejection rate exceeds 20%."""
    path = f"{resolve_output_dir(spark, output_dir)}/rejection_alerts"
    sums = compute_window_sums(stream_table(spark, data_dir, FACTS, files_per_batch))
    table = PartitionedTable(spark, path, detect_alerts(sums).schema, WEEK_COL)

    def merge_batch(updated_sums: DataFrame, batch_id: int) -> None:
        weeks = table.partitions_of(updated_sums)
        table.merge(batch_id, weeks, lambda alerts: update_alerts(alerts, updated_sums))

    process_available_batches(sums, path, merge_batch, has_state=True)
    return table.read().drop(WEEK_COL)
