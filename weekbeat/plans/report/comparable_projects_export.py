"""CSV export of the movement summary, excluding new, renamed and unidentified projects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekbeat.operators.summary import (
    filter_comparable_projects,
    summarize_report,
    with_movements,
)
from weekbeat.periods import REPORT_DATE
from weekbeat.plans.report.layout import COMPARABLE, dated_name
from weekbeat.sources.datasets import write_csv
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import resolve_output_dir


def comparable_projects_export(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the projects with rows in both weeks to ``comparable_projects_<date>``."""
    movements = with_movements(
        summarize_report(read_facts(spark, data_dir), report_date)
    )
    output_path = resolve_output_dir(spark, output_dir)
    return write_csv(
        filter_comparable_projects(movements),
        output_path,
        dated_name(COMPARABLE, report_date),
    )
