"""Running sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekbeat.operators.joins import join_lookup
from weekbeat.workspace import materialize

_BLOCK = "_block"


def running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each group's running sum (``<column>_so_far``) and total (``<column>_overall``).

    ``columns`` must be non-null. Rows that tie on ``order_by`` share the same running sum. Rows
    are range-partitioned into blocks of similar size. Each block is summed independently and offset
    by the preceding blocks' totals, so the only window over a whole group reads one row per block.
    """
    # Range boundaries are sampled; materialize so both consumers below see the same partitions.
    partitioned = df.repartitionByRange(*keys, *order_by)
    blocks = materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = blocks.groupBy(*keys, _BLOCK).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = block_totals.select(
        *keys,
        _BLOCK,
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_earlier")
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in columns),
    )

    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)
    return join_lookup(blocks, offsets, [*keys, _BLOCK]).select(
        *df.columns,
        *(
            (F.zeroifnull(f"{name}_earlier") + F.sum(name).over(block_window)).alias(
                f"{name}_so_far"
            )
            for name in columns
        ),
        *(f"{name}_overall" for name in columns),
    )
