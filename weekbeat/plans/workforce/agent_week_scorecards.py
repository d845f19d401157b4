"""Weekly agent scorecards, with each agent's volume percentile among all agents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, DATE_COL, SCORE_COL, SUBMISSIONS_COL, WEEK_COL
from weekbeat.functions.dates import count_weekdays
from weekbeat.functions.numbers import relative_change, sum_or_zero
from weekbeat.operators.joins import join_lookup
from weekbeat.operators.running import running_sums
from weekbeat.operators.weeks import with_previous_week, with_week
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize


def build_scorecards(facts: DataFrame) -> DataFrame:
    """Compute volume, quality, week-over-week change and volume percentile per active agent-week.

    Percentiles come from a running count over each week's distinct volumes, so no task has to sort
    all agents in a week.
    """
    agent_weeks = with_week(facts, AGENT_COL).groupBy(AGENT_COL, WEEK_COL)
    # Volumes are join keys below, so materialize them to give both sides identical sums.
    scorecards = materialize(
        agent_weeks.agg(
            count_weekdays(DATE_COL).alias("active_days"),
            sum_or_zero(SUBMISSIONS_COL).alias("num_submissions"),
            F.avg(SCORE_COL).alias("avg_quality_score"),
        )
    )
    volume_counts = scorecards.groupBy(WEEK_COL, "num_submissions").count()
    cumulative_counts = running_sums(
        volume_counts, [WEEK_COL], ["num_submissions"], ["count"]
    )
    scorecards_with_prev = with_previous_week(
        scorecards, [AGENT_COL], ["num_submissions"]
    )
    return join_lookup(
        scorecards_with_prev, cumulative_counts, [WEEK_COL, "num_submissions"]
    ).select(
        *scorecards.columns,
        relative_change("num_submissions").alias("movt"),
        (F.col("count_so_far") / F.col("count_overall")).alias("volume_percentile"),
    )


def agent_week_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard per agent for each week they worked."""
    return build_scorecards(read_facts(spark, data_dir))
