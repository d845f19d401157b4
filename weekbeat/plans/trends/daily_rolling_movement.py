"""Rolling week-over-week movements, computed for every day.

To avoid exploding each row into its fourteen windows, each agent's activity bitmap is shifted and
ORed to mark the report dates that include them, and the bits are summed to count distinct agents.
Submissions are aggregated per day before the sliding window, so its size is bounded by the number
of days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, DATE_COL, PROJECT_COL, SUBMISSIONS_COL
from weekbeat.functions.numbers import relative_change
from weekbeat.operators.calendars import (
    BLOCK,
    BLOCK_DAYS,
    build_day_bitmaps,
    merge_day_bitmaps,
)
from weekbeat.sources.tables import read_facts


def compute_rolling_movement(facts: DataFrame) -> DataFrame:
    """Compute week-over-week movement for each project and date with rows in the prior 7 days."""
    valid_facts = facts.filter(F.isnotnull(PROJECT_COL) & F.isnotnull(DATE_COL))
    prev_day_totals = valid_facts.groupBy(
        PROJECT_COL, F.date_add(DATE_COL, 1).alias("as_of")
    ).agg(F.sum(SUBMISSIONS_COL).alias("submissions"))
    by_date = Window.partitionBy(PROJECT_COL).orderBy(F.unix_date("as_of"))
    daily_metrics = _rolling_agent_counts(valid_facts).unionByName(
        prev_day_totals, allowMissingColumns=True
    )
    rolling_metrics = daily_metrics.select(
        PROJECT_COL,
        "as_of",
        "num_agents",
        F.max("num_agents").over(by_date.rangeBetween(-7, -7)).alias("num_agents_prev"),
        F.sum("submissions").over(by_date.rangeBetween(-6, 0)).alias("num_submissions"),
        F.sum("submissions")
        .over(by_date.rangeBetween(-13, -7))
        .alias("num_submissions_prev"),
    )
    return rolling_metrics.filter(F.isnotnull("num_agents")).withColumns(
        {
            f"{name}_movt": relative_change(name)
            for name in ("num_agents", "num_submissions")
        }
    )


def _rolling_agent_counts(facts: DataFrame) -> DataFrame:
    """Count distinct agents per project in the 7 days before each date, omitting empty windows."""
    next_week_bitmap_sql = " | ".join(
        f"shiftleft(days, {offset})" for offset in range(1, 8)
    )
    # Carry bits shifted past the end of a block into the next block.
    split_blocks_sql = (
        f"stack(2, {BLOCK}, reached & {2**BLOCK_DAYS - 1}, "
        f"{BLOCK} + {BLOCK_DAYS}, shiftright(reached, {BLOCK_DAYS})) AS ({BLOCK}, days)"
    )
    report_date_bitmaps = (
        build_day_bitmaps(facts, [PROJECT_COL, AGENT_COL])
        .withColumn("reached", F.expr(next_week_bitmap_sql))
        .selectExpr(PROJECT_COL, AGENT_COL, split_blocks_sql)
        .filter("days != 0")
    )
    agent_counts_sql = ", ".join(
        f"sum(bit_get(agent_days, {bit_index}))" for bit_index in range(BLOCK_DAYS)
    )
    return (
        merge_day_bitmaps(report_date_bitmaps, [PROJECT_COL, AGENT_COL])
        .withColumn(
            "agent_days", F.when(F.isnotnull(AGENT_COL), F.col("days")).otherwise(0)
        )
        .groupBy(PROJECT_COL, BLOCK)
        .agg(
            F.bit_or("days").alias("days"),
            F.expr(f"array({agent_counts_sql})").alias("sizes"),
        )
        .select(
            PROJECT_COL,
            BLOCK,
            "days",
            F.posexplode("sizes").alias("place", "num_agents"),
        )
        .filter("bit_get(days, place) = 1")
        .select(PROJECT_COL, F.date_add(BLOCK, "place").alias("as_of"), "num_agents")
    )


def daily_rolling_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's trailing seven days with the previous seven, for every date."""
    return compute_rolling_movement(read_facts(spark, data_dir))
