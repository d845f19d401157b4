"""Unrounded per-project metrics for a report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekbeat.operators.summary import summarize_report
from weekbeat.periods import REPORT_DATE
from weekbeat.sources.tables import read_facts


def project_week_summary(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each project's eight metrics for each of the two weeks before the report date."""
    return summarize_report(read_facts(spark, data_dir), report_date)
