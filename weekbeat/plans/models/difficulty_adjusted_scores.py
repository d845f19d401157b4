"""Estimate agent quality while controlling for workflow difficulty.

A score is modeled as the global mean plus an agent effect plus a workflow effect, so an agent is
not penalized for working on hard workflows. A ridge penalty shrinks effects with few scores
towards zero.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, SCORE_COL, WORKFLOW_COL
from weekbeat.operators.effects import Effects, refine_effects
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize_with_metrics

PENALTY = 10.0
# Maximum error of an adjusted score, as a fraction of that score and in points.
RELATIVE_TOLERANCE = 5e-4
ABSOLUTE_TOLERANCE = 1e-7


def adjust_scores(facts: DataFrame) -> DataFrame:
    """Compute the raw and adjusted score of every agent and workflow with valid scores."""
    scored = facts.filter(F.col(SCORE_COL).between(0, 100)).dropna(
        subset=[AGENT_COL, WORKFLOW_COL]
    )
    by_pair = scored.groupBy(AGENT_COL, WORKFLOW_COL)
    pair_stats, global_metrics = materialize_with_metrics(
        by_pair.agg(F.count("*").alias("rows"), F.sum(SCORE_COL).alias("total")),
        mean=F.zeroifnull(F.try_divide(F.sum("total"), F.sum("rows"))),
    )
    centered = pair_stats.withColumn(
        "excess", F.col("total") - global_metrics.mean * F.col("rows")
    )
    solutions = refine_effects(centered, PENALTY)

    # The lowest score needs the tightest tolerance. Start with an estimate, then verify it.
    min_score = global_metrics.mean / 4
    while True:
        effects = next(
            solution
            for solution in solutions
            if _is_within_tolerance(solution, min_score)
        )
        scores, score_metrics = materialize_with_metrics(
            _compute_scores(pair_stats, effects, global_metrics.mean),
            lowest=F.zeroifnull(F.min(F.abs("adjusted_score"))),
        )
        min_score = score_metrics.lowest
        if _is_within_tolerance(effects, min_score):
            return scores


def _is_within_tolerance(effects: Effects, score: float) -> bool:
    return effects.error <= max(
        RELATIVE_TOLERANCE * (score - effects.error), ABSOLUTE_TOLERANCE
    )


def _compute_scores(
    pair_stats: DataFrame, effects: Effects, global_mean: float
) -> DataFrame:
    def score_entities(
        entity_type: str, key_col: str, entity_effects: DataFrame
    ) -> DataFrame:
        totals = pair_stats.groupBy(key_col).agg(
            F.sum("rows").alias("rows"), F.sum("total").alias("total")
        )
        return totals.join(entity_effects, key_col).select(
            F.lit(entity_type).alias("kind"),
            F.col(key_col).cast("string").alias("member"),
            F.col("rows").alias("scored_rows"),
            (F.col("total") / F.col("rows")).alias("raw_score"),
            (global_mean + F.col("value")).alias("adjusted_score"),
        )

    agent_scores = score_entities("agent", AGENT_COL, effects.agents)
    return agent_scores.unionByName(
        score_entities("workflow", WORKFLOW_COL, effects.workflows)
    )


def difficulty_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agents adjusted for workflow difficulty, and workflows adjusted for agent quality."""
    return adjust_scores(read_facts(spark, data_dir))
