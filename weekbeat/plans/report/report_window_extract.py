"""Extract a report's fact rows so that its metrics can be traced to the source data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DELIVERY_COLS, REJECTIONS_COL, SUBMISSIONS_COL
from weekbeat.operators.weeks import report_rows
from weekbeat.periods import REPORT_DATE
from weekbeat.plans.report.layout import dated_name
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import resolve_output_dir


def tag_report_rows(facts: DataFrame, report_date: date) -> DataFrame:
    """Return the report's raw rows with a week label and the rejection rate that it averages."""
    return report_rows(facts, report_date).select(
        F.when(F.col("is_current"), "current")
        .otherwise("previous")
        .alias("report_week"),
        *DELIVERY_COLS,
        F.try_divide(REJECTIONS_COL, SUBMISSIONS_COL).alias("rejection_rate"),
    )


def report_window_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the fact rows for a report's two weeks to ``report_rows_<date>``."""
    report_facts = tag_report_rows(read_facts(spark, data_dir), report_date)
    return write_dataset(
        report_facts,
        resolve_output_dir(spark, output_dir),
        dated_name("report_rows", report_date),
    )
