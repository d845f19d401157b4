"""Model how newcomer status, weekend work and task duration affect a submission's rejection odds.

The regression does not iterate over the fact rows. They are pre-aggregated by flags and narrow
duration bins into a table of bounded size, which gives nearly the same maximum-likelihood fit.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    DATE_COL,
    DURATION_COL,
    REJECTIONS_COL,
    SUBMISSIONS_COL,
)
from weekbeat.operators.joins import broadcast_if_small, join_lookup, size_in_bytes
from weekbeat.operators.weeks import filter_complete_weeks
from weekbeat.periods import HISTORY_START, REPORT_DATE
from weekbeat.plans.models.rows import filter_plausible_rows
from weekbeat.sources.datasets import create_literal_df, write_dataset
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize_with_metrics, resolve_output_dir

FEATURES = ["newcomer", "weekend", "log_minutes"]
NEWCOMER_DAYS = 14
# Number of equal-width bins across the log-duration range.
DURATION_STEPS = 2**15


def aggregate_rejections_by_features(facts: DataFrame) -> DataFrame:
    """Count ``accepted`` and ``rejected`` submissions for each combination of binned features."""
    valid_facts = filter_plausible_rows(facts).dropna(subset=[AGENT_COL, DATE_COL])
    agent_stats = valid_facts.groupBy(AGENT_COL).agg(
        F.min(DATE_COL).alias("first_day"),
        F.min(DURATION_COL).alias("least"),
        F.max(DURATION_COL).alias("most"),
    )
    agent_stats, metrics = materialize_with_metrics(
        agent_stats,
        span=F.ln(F.max("most")) - F.ln(F.min("least")),
        bytes=size_in_bytes(agent_stats),
    )
    bin_width = (metrics.span or math.inf) / DURATION_STEPS
    start_dates = broadcast_if_small(
        agent_stats.select(AGENT_COL, "first_day"), metrics.bytes
    )
    by_features = join_lookup(valid_facts, start_dates, [AGENT_COL]).groupBy(
        (F.datediff(DATE_COL, "first_day") < NEWCOMER_DAYS).alias("newcomer"),
        (F.weekday(DATE_COL) >= 5).alias("weekend"),
        F.rint(F.ln(DURATION_COL) / bin_width).alias("duration_step"),
    )
    return by_features.agg(
        (
            F.sum(F.ln(DURATION_COL) * F.col(SUBMISSIONS_COL)) / F.sum(SUBMISSIONS_COL)
        ).alias("log_minutes"),
        F.sum(F.col(SUBMISSIONS_COL) - F.col(REJECTIONS_COL)).alias("accepted"),
        F.sum(REJECTIONS_COL).alias("rejected"),
    )


def fit_log_odds(binned_counts: DataFrame) -> dict[str, float]:
    """Return each term's unregularized maximum-likelihood coefficient; all 0 for empty input."""
    terms = ["intercept", *FEATURES]
    binned_counts, metrics = materialize_with_metrics(binned_counts, cells=F.count("*"))
    if not metrics.cells:
        return dict.fromkeys(terms, 0.0)
    outcomes = binned_counts.selectExpr(
        *FEATURES, "stack(2, 0, accepted, 1, rejected) AS (label, count)"
    )
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        outcomes
    )
    model = LogisticRegression(weightCol="count", tol=1e-12, maxIter=500).fit(examples)
    return dict(zip(terms, [model.intercept, *map(float, model.coefficients)]))


def rejection_odds_model(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = HISTORY_START,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a binomial regression to the complete weeks and store ``rejection_coefficients``."""
    facts = filter_complete_weeks(
        read_facts(spark, data_dir), history_start, report_date
    )
    coefficients = fit_log_odds(aggregate_rejections_by_features(facts))
    records = [
        {"term": term, "coefficient": value} for term, value in coefficients.items()
    ]
    odds_ratios = create_literal_df(spark, records).withColumn(
        "odds_ratio", F.exp("coefficient")
    )
    stored = write_dataset(
        odds_ratios, resolve_output_dir(spark, output_dir), "rejection_coefficients"
    )
    return stored.drop("coefficient")
