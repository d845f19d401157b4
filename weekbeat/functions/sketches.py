"""Expressions for building and merging sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TASKS_PER_MERGE = 1024


def sketch_key(column: str) -> Column:
    """Hash a column, preserving nulls, so that sketches do not skip empty strings."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def merge_group() -> Column:
    """Return a grouping key shared by adjacent partitions, for two-stage sketch merging.

    Every scan task emits a sketch for each large group. Pre-aggregating by this key prevents a
    single reducer from receiving sketches from every task of a very large scan.
    """
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
