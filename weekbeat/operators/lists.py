"""Ordered string aggregation by group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = ", "
_BLOCK_BITS = 16


def aggregate_ordered_list(
    df: DataFrame, keys: Sequence[str], order_col: str, text: Column
) -> DataFrame:
    """Concatenate each group's ``text`` values into ``list`` and count them as ``size``.

    Values are ordered by ``order_col``, which must be a unique integer. Blocks of up to 65,536
    positions are sorted and concatenated in parallel. A group's final task only concatenates the
    partial results, so it holds no more data than the value it returns.
    """
    block = F.shiftright(order_col, _BLOCK_BITS).alias("block")
    partials = df.groupBy(*keys, block).agg(
        _concat_in_order(order_col, text).alias("piece"), F.count("*").alias("size")
    )
    return partials.groupBy(*keys).agg(
        _concat_in_order("block", F.col("piece")).alias("list"),
        F.sum("size").alias("size"),
    )


def _concat_in_order(order_col: str, text: Column) -> Column:
    entries = F.sort_array(F.collect_list(F.struct(order_col, text.alias("text"))))
    return F.array_join(entries["text"], SEPARATOR)
