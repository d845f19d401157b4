"""Significance of each project's week-over-week quality score change, using Welch's t statistic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_COL, SCORE_COL, WEEK_COL
from weekbeat.operators.weeks import with_previous_week, with_week
from weekbeat.sources.tables import read_facts


def compute_score_significance(facts: DataFrame) -> DataFrame:
    """Compute Welch's t statistic for consecutive weeks with at least two scores each."""
    # Merging partial variances introduces floating-point error even when all scores are equal.
    variance = F.when(
        F.min(SCORE_COL) < F.max(SCORE_COL), F.var_samp(SCORE_COL)
    ).otherwise(0.0)
    weekly = (
        with_week(facts, PROJECT_COL, SCORE_COL)
        .groupBy(PROJECT_COL, WEEK_COL)
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg(SCORE_COL).alias("avg_quality_score"),
            (variance / F.count("*")).alias("squared_error"),
        )
        .filter("scored_rows >= 2")
    )
    stat_cols = ["scored_rows", "avg_quality_score", "squared_error"]
    with_prev = with_previous_week(weekly, [PROJECT_COL], stat_cols).filter(
        F.isnotnull("scored_rows_prev")
    )
    change = F.col("avg_quality_score") - F.col("avg_quality_score_prev")
    standard_error = F.sqrt(F.col("squared_error") + F.col("squared_error_prev"))
    return with_prev.select(
        PROJECT_COL,
        WEEK_COL,
        "scored_rows",
        "scored_rows_prev",
        "avg_quality_score",
        "avg_quality_score_prev",
        standard_error.alias("standard_error"),
        F.try_divide(change, standard_error).alias("t_value"),
    )


def score_movement_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's weekly change in quality score with its standard error."""
    return compute_score_significance(read_facts(spark, data_dir))
