"""Compute a report's top movers without writing any report files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekbeat.operators.movers import build_report_movers
from weekbeat.operators.summary import summarize_reports
from weekbeat.periods import REPORT_DATE
from weekbeat.sources.tables import read_facts


def top_movers(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the projects with the highest and lowest movement per metric, as structs."""
    summary = summarize_reports(read_facts(spark, data_dir), report_date, report_date)
    return build_report_movers(summary, [report_date]).drop("as_of")
