"""Agent retention per project, by weekly starting cohort."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, PROJECT_COL, WEEK_COL
from weekbeat.functions.dates import week_start
from weekbeat.operators.calendars import (
    BLOCK,
    build_day_bitmaps,
    lowest_set_bit,
    explode_weeks,
)
from weekbeat.operators.weeks import filter_complete_weeks
from weekbeat.periods import HISTORY_START, REPORT_DATE, last_complete_week
from weekbeat.sources.tables import read_facts

_COHORT_KEYS = (PROJECT_COL, "cohort_week")


def compute_cohort_retention(facts: DataFrame, last_week: date) -> DataFrame:
    """Compute weekly cohort retention through ``last_week``, including weeks with no activity."""
    assignment_keys = [PROJECT_COL, AGENT_COL]
    first_day = F.date_add(BLOCK, lowest_set_bit(F.col("days")))
    day_bitmaps = build_day_bitmaps(
        facts.dropna(subset=assignment_keys), assignment_keys
    ).withColumn(
        "cohort_week",
        week_start(F.min(first_day).over(Window.partitionBy(*assignment_keys))),
    )
    # The map has one entry per week, regardless of cohort size.
    cohorts = (
        explode_weeks(day_bitmaps)
        .groupBy(
            *_COHORT_KEYS, _weeks_since_start(F.col(WEEK_COL)).alias("weeks_since")
        )
        .count()
        .groupBy(*_COHORT_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weeks_since", "count"))).alias(
                "by_week"
            )
        )
    )
    week_offsets = F.sequence(F.lit(0), _weeks_since_start(F.lit(last_week)))
    cohort_size = F.try_element_at("by_week", F.lit(0))
    active_agents = F.zeroifnull(F.try_element_at("by_week", "weeks_since"))
    return cohorts.withColumn("weeks_since", F.explode(week_offsets)).select(
        *_COHORT_KEYS,
        "weeks_since",
        cohort_size.alias("cohort_size"),
        active_agents.alias("active_agents"),
        (active_agents / cohort_size).alias("retention"),
    )


def _weeks_since_start(week: Column) -> Column:
    return (F.datediff(week, "cohort_week") / 7).cast("int")


def agent_retention_cohorts(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = HISTORY_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Track the weekly retention of agents who started on a project in the same week."""
    facts = filter_complete_weeks(
        read_facts(spark, data_dir), history_start, report_date
    )
    return compute_cohort_retention(facts, last_complete_week(report_date))
