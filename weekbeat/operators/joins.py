"""Join helpers that handle key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbeat.workspace import materialize_with_metrics

BROADCAST_BYTES = 64 * 2**20

_WORD_BYTES = 8


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join that is eligible for Spark's skew join optimization.

    Adaptive query execution broadcasts the lookup if it is small at runtime. Otherwise it splits
    skewed partitions of ``rows`` across tasks, but only if both sides come directly from a
    shuffle. A plain join to an aggregate on the same keys reuses the aggregate's partitioning
    and is never split. Null-safe join keys force a new shuffle, which allows the split.
    """
    renames = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in renames.items())
    )
    return rows.join(lookup.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )


def size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of ``rows``.

    Supports numeric, date, string and numeric array columns.
    """
    size_exprs = [str(_WORD_BYTES * (len(rows.columns) + 1))]
    for name, dtype in rows.dtypes:
        if dtype == "string":
            size_exprs.append(f"nvl(octet_length({name}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"{_WORD_BYTES} * nvl(array_size({name}), 0)")
    return F.expr(f"nvl(sum({' + '.join(size_exprs)}), 0)")


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the limit; larger inputs are shuffled."""
    return F.broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its ``size_in_bytes``."""
    materialized, size = materialize_with_metrics(rows, bytes=size_in_bytes(rows))
    return materialized, size.bytes


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and broadcast it if small, to avoid shuffling the other side."""
    return broadcast_if_small(*materialize_with_size(rows))
