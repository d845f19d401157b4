"""Attribution of submission changes to agent turnover or to the output of retained agents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, PROJECT_COL, SUBMISSIONS_COL, WEEK_COL
from weekbeat.functions.numbers import sum_or_zero
from weekbeat.operators.weeks import filter_complete_weeks, pair_weeks, with_week
from weekbeat.periods import HISTORY_START, REPORT_DATE
from weekbeat.sources.tables import read_facts

_AGENT_KINDS = ("joiners", "leavers", "stayers")


def decompose_change_by_staffing(facts: DataFrame) -> DataFrame:
    """Break down a project's submission change between consecutive weeks by agent category."""
    agent_weeks = (
        with_week(facts, PROJECT_COL)
        .groupBy(PROJECT_COL, AGENT_COL, WEEK_COL)
        .agg(sum_or_zero(SUBMISSIONS_COL).alias("delivered"))
    )
    week_pairs = pair_weeks(
        agent_weeks, [PROJECT_COL, AGENT_COL], "delivered"
    ).withColumns(
        {
            "change": F.zeroifnull("delivered") - F.zeroifnull("delivered_prev"),
            "kind": F.when(F.isnull(AGENT_COL), "unattributed")
            .when(F.isnull("delivered_prev"), "joiners")
            .when(F.isnull("delivered"), "leavers")
            .otherwise("stayers"),
        }
    )
    kind, change = F.col("kind"), F.col("change")
    breakdown = week_pairs.groupBy(PROJECT_COL, WEEK_COL).agg(
        *(F.count_if(kind == name).alias(name) for name in _AGENT_KINDS),
        *(
            sum_or_zero(F.when(kind == name, change)).alias(f"from_{name}")
            for name in (*_AGENT_KINDS, "unattributed")
        ),
        F.sum(change).alias("total_change"),
        F.expr("count(delivered) > 0 AND count(delivered_prev) > 0").alias(
            "has_both_weeks"
        ),
    )
    return breakdown.filter("has_both_weeks").drop("has_both_weeks")


def submission_change_by_staffing(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = HISTORY_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Split each project's weekly change among joiners, leavers, stayers and unattributed work."""
    facts = filter_complete_weeks(
        read_facts(spark, data_dir), history_start, report_date
    )
    return decompose_change_by_staffing(facts)
