"""Comparison of the report's unweighted averages with volume-weighted ones.

The report gives a day with two submissions the same weight as one with two hundred. Weighting each
row by its submissions shows how much this biases a project's rates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    DURATION_COL,
    PROJECT_COL,
    REJECTIONS_COL,
    SCORE_COL,
    SUBMISSIONS_COL,
    WEEK_COL,
)
from weekbeat.functions.numbers import sum_where
from weekbeat.operators.weeks import with_week
from weekbeat.sources.tables import read_facts


def compare_weightings(facts: DataFrame) -> DataFrame:
    """Compute throughput and unweighted and weighted rejection rate and score per project week."""
    weight = F.col(SUBMISSIONS_COL)
    has_duration = F.col(DURATION_COL) > 0
    minutes_worked = F.sum(F.when(has_duration, weight * F.col(DURATION_COL)))
    project_weeks = with_week(facts.filter(weight > 0)).groupBy(PROJECT_COL, WEEK_COL)
    return project_weeks.agg(
        F.avg(F.col(REJECTIONS_COL) / weight).alias("plain_rejection_rate"),
        _per_submission(F.col(REJECTIONS_COL)).alias("pooled_rejection_rate"),
        F.avg(SCORE_COL).alias("plain_score"),
        _per_submission(F.col(SCORE_COL) * weight).alias("weighted_score"),
        F.try_divide(sum_where(has_duration, SUBMISSIONS_COL), minutes_worked).alias(
            "submissions_per_minute"
        ),
    )


def _per_submission(value: Column) -> Column:
    return F.sum(value) / sum_where(value.isNotNull(), SUBMISSIONS_COL)


def weighted_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unweighted and volume-weighted averages for each project week."""
    return compare_weightings(read_facts(spark, data_dir))
