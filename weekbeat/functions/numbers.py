"""Numeric expressions for reports. They never raise, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_change(current_col: str, previous_col: str | None = None) -> Column:
    """Return the relative change from ``previous_col`` to ``current_col``.

    ``previous_col`` defaults to ``<current_col>_prev``. The result is null if either value is null.
    A zero baseline follows IEEE division: NaN if the current value is also zero, otherwise infinity
    with the sign of the current value.
    """
    current = F.col(current_col)
    previous = F.col(previous_col or f"{current_col}_prev")
    return F.when(previous == 0, current * math.inf).otherwise(
        F.try_divide(current - previous, previous)
    )


def round_hundredths(value: Column) -> Column:
    """Round to two decimal places by scaling and applying half-even rounding.

    ``round`` and ``bround`` use a double's decimal representation and give different results for
    values such as 1.005 or 2.675. Adding zero normalises -0.0 to 0.0.
    """
    return F.rint(value * 100) / 100 + 0.0


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over rows matching a condition; return null if there are no values to sum."""
    return F.sum(F.when(condition, F.col(column)))


def array_median(values: Column) -> Column:
    """Return the exact median of a small array that contains no nulls."""
    ordered = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2
