"""Reproducible stratified random sampling of unscored work items for quality review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    DATE_COL,
    PROJECT_COL,
    SCORE_COL,
    WEEK_COL,
    FACT_KEY_COLS,
    WORKFLOW_COL,
)
from weekbeat.functions.dates import week_start
from weekbeat.operators.calendars import build_day_bitmaps, explode_days
from weekbeat.operators.ranking import top_rows
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import resolve_output_dir

_ASSIGNMENT_KEY = [PROJECT_COL, WORKFLOW_COL, AGENT_COL]
_SAMPLE_KEY = (PROJECT_COL, *FACT_KEY_COLS)


def draw_sample(facts: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` unscored work items per project week, with inverse probability weights.

    Items are ranked by a hash of their key, so duplicates and row order do not affect selection.
    """
    stratum_keys = [PROJECT_COL, WEEK_COL]
    day_bitmaps = build_day_bitmaps(
        facts.dropna(subset=_ASSIGNMENT_KEY),
        _ASSIGNMENT_KEY,
        scored=F.isnotnull(SCORE_COL),
    )
    unscored = day_bitmaps.withColumn("days", F.expr("days & ~scored"))
    candidates = explode_days(unscored).withColumn(WEEK_COL, week_start(DATE_COL))
    stratum_sizes = candidates.groupBy(*stratum_keys).agg(
        F.count("*").alias("num_candidates")
    )
    sample = top_rows(
        candidates,
        stratum_keys,
        [F.xxhash64(F.lit(seed), *_SAMPLE_KEY), *FACT_KEY_COLS],
        size,
    )
    weight = F.col("num_candidates") / F.least("num_candidates", F.lit(size))
    return sample.join(stratum_sizes, stratum_keys).select(
        *_SAMPLE_KEY, WEEK_COL, "num_candidates", weight.alias("sample_weight")
    )


def quality_review_sample(
    spark: SparkSession, data_dir: str, *, seed: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Write a sample of up to five unscored work items per project and week to ``review_list``."""
    sample = draw_sample(read_facts(spark, data_dir), seed=seed)
    return write_dataset(sample, resolve_output_dir(spark, output_dir), "review_list")
