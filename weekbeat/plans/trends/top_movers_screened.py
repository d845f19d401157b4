"""Top movers ranking with uninformative movements filtered out.

The standard report is dominated by infinite changes from a zero baseline and by exact doublings,
such as from one agent or workflow to two. This ranking excludes both.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_NAME_COL, PROJECT_COL, WEEK_COL
from weekbeat.operators.metrics import compute_metrics
from weekbeat.operators.movers import CURRENT, MOVER_COLUMNS, PREVIOUS, unpivot_metrics
from weekbeat.operators.ranking import top_rows
from weekbeat.operators.weeks import (
    filter_complete_weeks,
    with_previous_week,
    with_week,
)
from weekbeat.periods import HISTORY_START, REPORT_DATE
from weekbeat.sources.tables import read_facts

VOLUME_METRICS = ("num_workflows", "num_agents", "num_submissions")


def rank_movers(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` largest movers per week, volume metric and direction."""
    weekly = compute_metrics(
        with_week(facts, PROJECT_COL, PROJECT_NAME_COL),
        [PROJECT_COL, PROJECT_NAME_COL, WEEK_COL],
    )
    with_prev = with_previous_week(
        weekly, [PROJECT_COL, PROJECT_NAME_COL], VOLUME_METRICS
    )
    movement = F.col("movt")
    candidates = (
        unpivot_metrics(with_prev, {name: name for name in VOLUME_METRICS}, [WEEK_COL])
        .filter((F.col(CURRENT) > 0) & (F.col(PREVIOUS) > 0) & ~movement.isin(0, 1))
        .withColumn("direction", F.when(movement > 0, "up").otherwise("down"))
    )
    partition_cols = [WEEK_COL, "metric", "direction"]
    ranked = top_rows(
        candidates,
        partition_cols,
        [F.abs(movement).desc(), PROJECT_COL, PROJECT_NAME_COL],
        top_n,
    )
    return ranked.select(*partition_cols, "place", *MOVER_COLUMNS)


def top_movers_screened(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = HISTORY_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Rank the five largest increases and decreases per volume metric in every complete week."""
    return rank_movers(
        filter_complete_weeks(read_facts(spark, data_dir), history_start, report_date)
    )
