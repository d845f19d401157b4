"""Distinct agents over any range of weeks, from one stored HyperLogLog sketch per project week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, PROJECT_COL, WEEK_COL
from weekbeat.functions.sketches import merge_group, sketch_key
from weekbeat.operators.weeks import with_week
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import resolve_output_dir

# 2**14 registers: about 16 KB at most, with a standard error of 0.8%.
SKETCH_BITS = 14


def build_agent_sketches(facts: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of the agents for each project and week with data."""
    return (
        with_week(facts, PROJECT_COL)
        .select(PROJECT_COL, WEEK_COL, AGENT_COL)
        .withColumn("merge_group", merge_group())
        .groupBy(PROJECT_COL, WEEK_COL, "merge_group")
        .agg(F.hll_sketch_agg(sketch_key(AGENT_COL), SKETCH_BITS).alias("sketch"))
        .groupBy(PROJECT_COL, WEEK_COL)
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_trailing_agents(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, trailing four-week and cumulative distinct agents from sketches alone."""
    cumulative_window = Window.partitionBy(PROJECT_COL).orderBy(F.unix_date(WEEK_COL))
    return sketches.select(
        PROJECT_COL,
        WEEK_COL,
        F.hll_sketch_estimate("sketch").alias("agents_week"),
        _estimate_agents_over(cumulative_window.rangeBetween(-21, 0)).alias(
            "agents_4_weeks"
        ),
        _estimate_agents_over(cumulative_window).alias("agents_to_date"),
    )


def _estimate_agents_over(window: WindowSpec) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))


def approx_trailing_agents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the weekly sketches to ``agent_sketches`` and estimate team sizes from them."""
    sketches = build_agent_sketches(read_facts(spark, data_dir))
    stored_sketches = write_dataset(
        sketches, resolve_output_dir(spark, output_dir), "agent_sketches"
    )
    return estimate_trailing_agents(stored_sketches)
