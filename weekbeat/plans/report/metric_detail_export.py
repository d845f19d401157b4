"""Export the report attachment: one dataset per metric, listing every project."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekbeat.operators.movers import build_metric_details
from weekbeat.operators.summary import summarize_report
from weekbeat.periods import REPORT_DATE
from weekbeat.plans.report.layout import DETAILS, dated_name
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import resolve_output_dir


def write_details(summary: DataFrame, output_dir: str, report_date: date) -> DataFrame:
    """Write a summary's metric details as independently readable ``metric=<label>`` partitions."""
    return write_dataset(
        build_metric_details(summary),
        output_dir,
        dated_name(DETAILS, report_date),
        ["metric"],
    )


def metric_detail_export(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write per-metric values and movements for all projects to ``detailed_output_<date>``."""
    summary = summarize_report(read_facts(spark, data_dir), report_date)
    return write_details(summary, resolve_output_dir(spark, output_dir), report_date)
