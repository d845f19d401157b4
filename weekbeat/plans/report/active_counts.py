"""Current and previous week equivalents of the all-time headline counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekbeat.periods import REPORT_DATE
from weekbeat.sources.catalogue import run_stored_query


def active_counts(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count the active projects, workflows and agents in each of a report's two weeks."""
    return run_stored_query(spark, data_dir, "active_counts", report_date=report_date)
