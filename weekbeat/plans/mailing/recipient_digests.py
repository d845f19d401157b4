"""Build the personalized section of each report email."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_COL, SUBMISSIONS_COL, WORKFLOW_COL
from weekbeat.functions.numbers import relative_change, sum_where
from weekbeat.functions.text import greeting
from weekbeat.operators.joins import join_lookup
from weekbeat.operators.weeks import report_rows
from weekbeat.periods import REPORT_DATE
from weekbeat.sources.tables import read_facts, read_table


def build_digests(
    recipients: DataFrame, facts: DataFrame, report_date: date
) -> DataFrame:
    """Build one digest per subscription. The join key is the project id, so renames are safe."""
    digests = join_lookup(
        recipients, _summarize_projects(facts, report_date), [PROJECT_COL], "left"
    )
    return digests.select(
        "recipient_id",
        greeting(F.col("display_name")).alias("greeting"),
        "num_submissions",
        "num_submissions_prev",
        relative_change("num_submissions").alias("movt"),
        "top_workflow_id",
    )


def _summarize_projects(facts: DataFrame, report_date: date) -> DataFrame:
    is_current = F.col("is_current")
    workflow_totals = (
        report_rows(facts, report_date)
        .filter(F.isnotnull(PROJECT_COL))
        .groupBy(PROJECT_COL, WORKFLOW_COL)
        .agg(
            sum_where(is_current, SUBMISSIONS_COL).alias("current"),
            sum_where(~is_current, SUBMISSIONS_COL).alias("previous"),
        )
    )
    abs_change = F.abs(F.zeroifnull("current") - F.zeroifnull("previous"))
    sort_key = F.when(F.isnotnull(WORKFLOW_COL), F.struct(-abs_change, WORKFLOW_COL))
    return workflow_totals.groupBy(PROJECT_COL).agg(
        F.sum("current").alias("num_submissions"),
        F.sum("previous").alias("num_submissions_prev"),
        F.min_by(WORKFLOW_COL, sort_key).alias("top_workflow_id"),
    )


def recipient_digests(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the change in submissions and top-moving workflow for each subscriber's project."""
    recipients = read_table(spark, data_dir, "report_recipients")
    return build_digests(recipients, read_facts(spark, data_dir), report_date)
