"""Impute quality scores for recent work, much of which is unscored.

The model is fitted in three stages, each on the residuals of the previous one: a linear regression
on the rejection rate, a shrunken mean per workflow, and a shrunken mean per agent. Workflows and
agents unseen in training have zero effect, so every fact key gets a prediction.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    DATE_COL,
    REJECTIONS_COL,
    SCORE_COL,
    SUBMISSIONS_COL,
    FACT_KEY_COLS,
    WORKFLOW_COL,
)
from weekbeat.operators.joins import join_lookup
from weekbeat.periods import ONE_WEEK, REPORT_DATE
from weekbeat.sources.datasets import write_dataset, write_record
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize, resolve_output_dir

# Number of zero-effect pseudo-observations added to each group mean.
SHRINKAGE = 2
DEFAULT_SCORE = 50.0


@dataclass(frozen=True)
class ScoreModel:
    """A linear fit of score on rejection rate (``line``), plus workflow and agent effects."""

    line: dict[str, float]
    workflows: DataFrame
    agents: DataFrame

    @classmethod
    def fit(cls, facts: DataFrame) -> Self:
        """Fit the model on rows with a valid score."""
        scored = facts.withColumn("score", _valid_score()).filter(F.isnotnull("score"))
        training_data = scored.withColumn("rate", _rejection_rate())
        linear_fit = training_data.agg(
            F.coalesce(F.avg("score"), F.lit(DEFAULT_SCORE)).alias("mean_score"),
            F.zeroifnull(F.avg("rate")).alias("mean_rate"),
            F.zeroifnull(F.regr_slope("score", "rate")).alias("slope"),
        )
        linear_params = linear_fit.first().asDict()
        residuals = materialize(
            training_data.dropna(subset=[WORKFLOW_COL, AGENT_COL])
            .groupBy(WORKFLOW_COL, AGENT_COL)
            .agg(
                F.count("*").alias("rows"),
                F.sum(F.col("score") - _linear_prediction(linear_params)).alias(
                    "excess"
                ),
            )
        )
        smoothed_count = F.sum("rows") + SHRINKAGE
        workflow_effects = residuals.groupBy(WORKFLOW_COL).agg(
            (F.sum("excess") / smoothed_count).alias("workflow_effect")
        )
        residual_sum = F.expr("sum(excess - rows * workflow_effect)")
        agent_effects = (
            join_lookup(residuals, workflow_effects, [WORKFLOW_COL])
            .groupBy(AGENT_COL)
            .agg((residual_sum / smoothed_count).alias("agent_effect"))
        )
        return cls(linear_params, workflow_effects, agent_effects)

    def store(self, model_dir: str) -> Self:
        """Write the model's three components and return a model backed by the saved datasets."""
        write_record(self.agents.sparkSession, self.line, model_dir, "line")
        workflow_effects = write_dataset(self.workflows, model_dir, "workflows")
        return type(self)(
            self.line, workflow_effects, write_dataset(self.agents, model_dir, "agents")
        )

    def predict(self, facts: DataFrame) -> DataFrame:
        """Return the predicted score and the mean actual score, if any, for each fact key."""
        by_key = facts.dropna(subset=list(FACT_KEY_COLS)).groupBy(*FACT_KEY_COLS)
        features = by_key.agg(
            F.avg(_valid_score()).alias("actual_score"),
            F.avg(_rejection_rate()).alias("rate"),
        )
        features = join_lookup(features, self.workflows, [WORKFLOW_COL], "left")
        features = join_lookup(features, self.agents, [AGENT_COL], "left")
        score = (
            _linear_prediction(self.line)
            + F.zeroifnull("workflow_effect")
            + F.zeroifnull("agent_effect")
        )
        clipped_score = F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0))
        return features.select(
            *FACT_KEY_COLS, "actual_score", clipped_score.alias("predicted_score")
        )


def _valid_score() -> Column:
    return F.when(F.col(SCORE_COL).between(0, 100), F.col(SCORE_COL))


def _rejection_rate() -> Column:
    rate = F.try_divide(REJECTIONS_COL, SUBMISSIONS_COL)
    return F.when(rate.between(0, 1), rate)


def _linear_prediction(params: dict[str, float]) -> Column:
    return params["mean_score"] + params["slope"] * F.zeroifnull(
        F.col("rate") - params["mean_rate"]
    )


def quality_score_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict scores for all work from the report week onwards, training on earlier scores.

    Writes ``score_model``, ``predicted_scores``, and ``score_error`` (RMSE on held-out scores).
    """
    output_path = resolve_output_dir(spark, output_dir)
    facts = read_facts(spark, data_dir)
    is_recent = F.col(DATE_COL) >= report_date - ONE_WEEK
    model = ScoreModel.fit(facts.filter(~is_recent)).store(f"{output_path}/score_model")
    scores = write_dataset(
        model.predict(facts.filter(is_recent)), output_path, "predicted_scores"
    )

    actual = F.col("actual_score")
    error_metrics = scores.agg(
        F.count(actual).alias("held_out_scores"),
        F.sqrt(F.avg((actual - F.col("predicted_score")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((actual - model.line["mean_score"]) ** 2)).alias(
            "mean_score_rmse"
        ),
    )
    write_dataset(error_metrics, output_path, "score_error")
    return scores
