"""End-to-end weekly report pipeline.

Writes five outputs, each suffixed with the report date: ``summary``, ``comparable_projects``,
``header`` and ``top_movers`` as CSV, and ``detailed_output`` partitioned by metric. The fact
table is scanned twice: fourteen days for the summary, and three columns for the all-time counts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.operators.metrics import METRIC_LABELS
from weekbeat.operators.movers import flatten_movers, build_report_movers
from weekbeat.operators.summary import (
    filter_comparable_projects,
    summarize_reports,
    with_movements,
)
from weekbeat.periods import REPORT_DATE, today
from weekbeat.plans.report.headline_counts import headline_counts
from weekbeat.plans.report.layout import COMPARABLE, SUMMARY, dated_name, header_columns
from weekbeat.plans.report.metric_detail_export import write_details
from weekbeat.sources.datasets import write_csv
from weekbeat.sources.tables import fact_table_data_dir, read_facts
from weekbeat.workspace import materialize, resolve_output_dir


def report_header(spark: SparkSession, data_dir: str, report_date: date) -> DataFrame:
    """Return one row with the subject, attachment name, week bounds and all-time counts."""
    return headline_counts(spark, data_dir).select(
        *header_columns(F.lit(report_date)), "*"
    )


def build_report_table(summary: DataFrame, report_date: date) -> DataFrame:
    """Build the 16-row top movers table in metric order, highest movement before lowest."""
    movers = flatten_movers(build_report_movers(summary, [report_date]), ["metric"])
    metric_order = F.array_position(F.lit(list(METRIC_LABELS)), F.col("metric"))
    return movers.coalesce(1).sortWithinPartitions(metric_order, "extremum")


def weekly_management_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all report outputs for a date and return the top movers table.

    The top movers table is written last. Rerunning a date overwrites only that date's outputs.
    """
    output_path = resolve_output_dir(spark, output_dir)
    summary = materialize(
        summarize_reports(read_facts(spark, data_dir), report_date, report_date)
    )
    movements = with_movements(summary.drop("as_of"))

    write_csv(movements, output_path, dated_name(SUMMARY, report_date))
    write_csv(
        filter_comparable_projects(movements),
        output_path,
        dated_name(COMPARABLE, report_date),
    )
    write_details(summary, output_path, report_date)
    write_csv(
        report_header(spark, data_dir, report_date),
        output_path,
        dated_name("header", report_date),
    )
    return write_csv(
        build_report_table(summary, report_date),
        output_path,
        dated_name("top_movers", report_date),
    )


def report_on_table(
    spark: SparkSession,
    table: str,
    report_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the weekly report on a catalog fact table. ``report_date`` defaults to today."""
    return weekly_management_report(
        spark,
        fact_table_data_dir(table),
        report_date=report_date or today(),
        output_dir=output_dir,
    )
