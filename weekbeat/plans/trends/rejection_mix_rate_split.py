"""Rate/mix decomposition of rejection rate changes: workflow quality versus workflow volume mix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    PROJECT_COL,
    REJECTIONS_COL,
    SUBMISSIONS_COL,
    WEEK_COL,
    WORKFLOW_COL,
)
from weekbeat.operators.weeks import with_previous_week, with_week
from weekbeat.sources.tables import read_facts


def decompose_rejection_change(facts: DataFrame) -> DataFrame:
    """Decompose the change in pooled rejection rate into a rate effect and a mix effect.

    Only workflows present in both weeks are included. Each effect weights the change in one factor
    by the two-week mean of the other, so the effects sum to the total change with no residual.
    """
    weekly = (
        with_week(
            facts.filter(F.col(SUBMISSIONS_COL) > 0),
            PROJECT_COL,
            WORKFLOW_COL,
            REJECTIONS_COL,
        )
        .groupBy(PROJECT_COL, WORKFLOW_COL, WEEK_COL)
        .agg(
            F.sum(SUBMISSIONS_COL).alias("volume"),
            (F.sum(REJECTIONS_COL) / F.sum(SUBMISSIONS_COL)).alias("rate"),
        )
    )
    with_prev = with_previous_week(
        weekly, [PROJECT_COL, WORKFLOW_COL], ["volume", "rate"]
    )
    rate = F.col("rate")
    rate_prev = F.col("rate_prev")
    change = rate - rate_prev
    mean_rate = (rate + rate_prev) / 2
    rate_effect = (
        _volume_weighted_mean(change, "volume")
        + _volume_weighted_mean(change, "volume_prev")
    ) / 2
    mix_effect = _volume_weighted_mean(mean_rate, "volume") - _volume_weighted_mean(
        mean_rate, "volume_prev"
    )
    common_workflows = with_prev.filter(F.isnotnull("volume_prev"))
    return common_workflows.groupBy(PROJECT_COL, WEEK_COL).agg(
        F.count("*").alias("common_workflows"),
        _volume_weighted_mean(rate, "volume").alias("pooled_rate"),
        _volume_weighted_mean(rate_prev, "volume_prev").alias("pooled_rate_prev"),
        rate_effect.alias("rate_effect"),
        mix_effect.alias("mix_effect"),
    )


def _volume_weighted_mean(value: Column, volume_col: str) -> Column:
    """Return the mean of ``value`` weighted by each workflow's volume."""
    return F.sum(value * F.col(volume_col)) / F.sum(volume_col)


def rejection_mix_rate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each project's weekly change in rejection rate into rate and mix effects."""
    return decompose_rejection_change(read_facts(spark, data_dir))
