"""Exact distinct agent counts over arbitrary windows, without duplicating rows per window.

An active day is an agent's last in a window if and only if the gap to their next active day
extends past the window's end. Counting those days gives the distinct agent count for any window,
from a table whose size is independent of the number of agents on a project.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, DATE_COL, PROJECT_COL
from weekbeat.functions.numbers import sum_or_zero
from weekbeat.operators.calendars import BLOCK, lowest_set_bit, explode_days


def daily_attendance(bitmaps: DataFrame, max_window_days: int) -> DataFrame:
    """Count ``agents`` by project, day and ``gap`` to their next active day on the project."""
    agent_window = Window.partitionBy(PROJECT_COL, AGENT_COL).orderBy(BLOCK)
    first_day = F.date_add(BLOCK, lowest_set_bit(F.col("days")))
    with_next_day = bitmaps.withColumn(
        "day_in_later_block", F.lead(first_day).over(agent_window)
    )
    gap = F.least(
        lowest_set_bit(F.expr(f"shiftright(days, datediff({DATE_COL}, {BLOCK}) + 1)"))
        + 1,
        F.datediff("day_in_later_block", DATE_COL),
        F.lit(max_window_days),
    )
    by_gap = explode_days(with_next_day).groupBy(
        PROJECT_COL, DATE_COL, gap.alias("gap")
    )
    return by_gap.agg(F.count("*").alias("agents"))


def count_agents_between(start: Column, end: Column) -> Column:
    """Return an aggregate over attendance rows that counts distinct agents in ``[start, end)``."""
    is_last_day = (F.col(DATE_COL) >= start) & F.datediff(end, DATE_COL).between(
        1, F.col("gap")
    )
    return sum_or_zero(F.when(is_last_day, F.col("agents")))
