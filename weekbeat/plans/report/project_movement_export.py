"""CSV export of the full movement summary."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekbeat.operators.summary import summarize_report, with_movements
from weekbeat.periods import REPORT_DATE
from weekbeat.plans.report.layout import SUMMARY, dated_name
from weekbeat.sources.datasets import write_csv
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import resolve_output_dir


def project_movement_export(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export every project's rounded metrics and movements to ``summary_<date>``."""
    movements = with_movements(
        summarize_report(read_facts(spark, data_dir), report_date)
    )
    return write_csv(
        movements,
        resolve_output_dir(spark, output_dir),
        dated_name(SUMMARY, report_date),
    )
