"""Ingest fact rows exactly once, regardless of how often or how late duplicates arrive.

Keeping every row in streaming state would duplicate the table. Instead, the table stores a
fingerprint of each row, and each batch is checked against that column in the matching date
partitions. Replaying a batch after an interruption is idempotent, as existing rows are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, DELIVERY_COLS
from weekbeat.operators.joins import join_lookup, materialize_lookup
from weekbeat.sources.partitioned import PartitionedTable
from weekbeat.sources.tables import FACTS, FILES_PER_BATCH, stream_table
from weekbeat.streaming.runner import process_available_batches
from weekbeat.workspace import cached, resolve_output_dir

FINGERPRINT_COL = "fingerprint"


def filter_new_deliveries(
    incoming: DataFrame, table: PartitionedTable, days: set[str]
) -> DataFrame:
    """Return the incoming rows not already in ``table``; they must be distinct and within ``days``.

    Full rows are read only from partitions with a fingerprint match, and only matching rows are
    shuffled. These are then compared in full, so a hash collision cannot drop a delivery.
    """
    if days.isdisjoint(table.partitions()):
        return incoming
    fingerprints = materialize_lookup(incoming.select(FINGERPRINT_COL))

    def find_fingerprint_matches(partitions: set[str]) -> DataFrame:
        return join_lookup(
            table.read(partitions), fingerprints, [FINGERPRINT_COL], "left_semi"
        )

    matched_days = table.partitions_of(find_fingerprint_matches(days))
    return join_lookup(
        incoming, find_fingerprint_matches(matched_days), DELIVERY_COLS, "left_anti"
    )


def stream_deduplicated_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Append incoming rows not already in ``deliveries``, ignoring their load timestamps."""
    path = f"{resolve_output_dir(spark, output_dir)}/deliveries"
    facts = stream_table(spark, data_dir, FACTS, files_per_batch)
    deliveries = facts.select(
        *DELIVERY_COLS, F.xxhash64(*DELIVERY_COLS).alias(FINGERPRINT_COL)
    )
    table = PartitionedTable(spark, path, deliveries.schema, DATE_COL)

    def append_new_deliveries(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as incoming:
            days = table.partitions_of(incoming)
            table.compact(batch_id, days)
            table.append(filter_new_deliveries(incoming, table, days))

    process_available_batches(deliveries, path, append_new_deliveries)
    return table.read().drop(FINGERPRINT_COL)
