"""Day bitmaps that pack eight weeks of an agent's activity into one integer to shrink shuffles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, WEEK_COL

BLOCK = "block_start"
BLOCK_DAYS = 56

_EPOCH_MONDAY = date(2024, 1, 1)


def build_day_bitmaps(
    df: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Build a ``days`` bitmap per group and block of eight calendar weeks; bit n is day n.

    Each named condition adds a bitmap of the days on which at least one row satisfies it.
    """
    with_offset = df.filter(F.isnotnull(DATE_COL)).withColumn(
        "place", F.pmod(F.datediff(DATE_COL, F.lit(_EPOCH_MONDAY)), BLOCK_DAYS)
    )
    bit = F.expr("shiftleft(1L, place)")
    return with_offset.groupBy(*keys, F.date_sub(DATE_COL, "place").alias(BLOCK)).agg(
        F.bit_or(bit).alias("days"),
        *(
            F.bit_or(F.when(cond, bit).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
    )


def merge_day_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the ``days`` bitmaps of each group and block with bitwise OR."""
    return bitmaps.groupBy(*keys, BLOCK).agg(F.bit_or("days").alias("days"))


def lowest_set_bit(days: Column) -> Column:
    """Return the index of the lowest set bit, or null if no bit is set."""
    return F.when(days != 0, F.bit_count(days.bitwiseAND(-days) - 1))


def explode_days(bitmaps: DataFrame) -> DataFrame:
    """Explode each bitmap into one row per active ``delivery_date``."""
    return _explode_periods(bitmaps, DATE_COL, days=1)


def explode_weeks(bitmaps: DataFrame) -> DataFrame:
    """Explode each bitmap into one row per ``week_start`` with at least one active day."""
    return _explode_periods(bitmaps, WEEK_COL, days=7)


def _explode_periods(bitmaps: DataFrame, start_col: str, days: int) -> DataFrame:
    return (
        bitmaps.withColumn(
            "place", F.expr(f"explode(sequence(0, {BLOCK_DAYS - 1}, {days}))")
        )
        .filter(f"shiftright(days, place) & {2**days - 1} != 0")
        .withColumn(start_col, F.date_add(BLOCK, "place"))
        .drop("place")
    )
