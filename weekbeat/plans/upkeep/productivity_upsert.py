"""Upsert of corrections into a fact table partitioned by delivery date."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from weekbeat.columns import DATE_COL
from weekbeat.operators.changes import (
    Corrections,
    filter_invalid_changes,
    filter_valid_changes,
)
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.partitioned import PartitionedTable
from weekbeat.sources.tables import FACTS, read_facts, read_table, table_path
from weekbeat.workspace import resolve_output_dir


def merge_changes(table: PartitionedTable, changes: DataFrame) -> None:
    """Apply the highest-precedence change per fact key, rewriting only the affected partitions."""
    corrections = Corrections.from_changes(changes)
    table.merge(
        uuid.uuid4().hex,
        table.partitions_of(filter_valid_changes(changes)),
        corrections.apply,
    )


def productivity_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections into a stored copy of the fact table and return the full table.

    The first run creates the copy, laid out so ``output_dir`` can be another job's ``data_dir``.
    Each affected partition is written once, and its previous rows are retained in the table's
    ``_replaced`` directory. Invalid changes are written to ``quarantined_changes``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    facts = read_facts(spark, data_dir)
    changes = read_table(spark, data_dir, "productivity_changes")

    path = table_path(output_root, FACTS)
    table = PartitionedTable(spark, path, facts.schema, DATE_COL, keeps_replaced=True)
    table.create(facts)
    write_dataset(filter_invalid_changes(changes), output_root, "quarantined_changes")
    merge_changes(table, changes)
    return table.read()
