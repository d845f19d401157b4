"""Estimate the report week's final submissions, adjusting for late-arriving data.

At report time, the current week is less complete than the previous one, so submission movements
are biased low. Historical weeks give the share of submissions loaded after a given number of days.
Dividing each day's submissions by the share for its age removes that bias.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, PROJECT_COL, SUBMISSIONS_COL
from weekbeat.functions.numbers import relative_change, sum_where
from weekbeat.operators.weeks import (
    delivered_between,
    report_rows,
    loaded_by_report_time,
)
from weekbeat.periods import FIRST_REAL_DAY, ONE_WEEK, REPORT_DATE
from weekbeat.sources.tables import read_facts

# All days older than this many weeks are treated as complete and used to estimate arrival shares.
SETTLING_WEEKS = 4


def compute_arrival_shares(
    facts: DataFrame, report_date: date, settling_weeks: int
) -> DataFrame:
    """Compute the historical ``share`` of submissions loaded by report time per ``age`` (1-14 days)."""
    cutoff_date = report_date - settling_weeks * ONE_WEEK
    first_report_age = 7 - F.pmod(F.datediff(DATE_COL, F.lit(report_date)), 7)
    loaded_submissions = sum_where(
        loaded_by_report_time(F.date_add(DATE_COL, "age")), SUBMISSIONS_COL
    )
    return (
        facts.filter(delivered_between(FIRST_REAL_DAY, cutoff_date))
        .filter(F.col(SUBMISSIONS_COL) > 0)
        .withColumn("age", F.explode(F.array(first_report_age, first_report_age + 7)))
        .groupBy("age")
        .agg((loaded_submissions / F.sum(SUBMISSIONS_COL)).alias("share"))
    )


def nowcast_submissions(
    facts: DataFrame, report_date: date, settling_weeks: int
) -> DataFrame:
    """Return each project's observed and expected submissions and movement as of report time."""
    loaded_facts = facts.filter(loaded_by_report_time(F.lit(report_date)))
    report_facts = report_rows(loaded_facts, report_date).filter(
        F.isnotnull(PROJECT_COL)
    )
    is_current = F.col("is_current")
    project_totals = (
        report_facts.withColumn("age", F.datediff(F.lit(report_date), DATE_COL))
        .join(
            F.broadcast(
                compute_arrival_shares(loaded_facts, report_date, settling_weeks)
            ),
            "age",
            "left",
        )
        .withColumn(
            "expected",
            F.col(SUBMISSIONS_COL) / F.coalesce(F.nullifzero("share"), F.lit(1)),
        )
        .groupBy(PROJECT_COL)
        .agg(
            sum_where(is_current, SUBMISSIONS_COL).alias("seen_submissions"),
            sum_where(~is_current, SUBMISSIONS_COL).alias("seen_submissions_prev"),
            sum_where(is_current, "expected").alias("expected_submissions"),
            sum_where(~is_current, "expected").alias("expected_submissions_prev"),
        )
    )
    return project_totals.filter(F.isnotnull("seen_submissions")).select(
        PROJECT_COL,
        "seen_submissions",
        "expected_submissions",
        relative_change("seen_submissions").alias("seen_movt"),
        relative_change("expected_submissions").alias("expected_movt"),
    )


def submission_nowcast(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    settling_weeks: int = SETTLING_WEEKS,
) -> DataFrame:
    """Adjust each project's submissions in the report week for late-arriving rows."""
    return nowcast_submissions(read_facts(spark, data_dir), report_date, settling_weeks)
