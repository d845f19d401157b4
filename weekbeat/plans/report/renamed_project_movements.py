"""Week-over-week movements for renamed projects, matched by id only.

The main report matches on id and name, so a renamed project appears as new or split across names.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, PROJECT_NAME_COL, PROJECT_COL
from weekbeat.operators.joins import join_lookup, materialize_lookup
from weekbeat.operators.summary import (
    filter_comparable_projects,
    summarize_report,
    with_movements,
)
from weekbeat.operators.weeks import report_rows
from weekbeat.periods import REPORT_DATE
from weekbeat.sources.tables import read_facts


def compare_across_names(facts: DataFrame, report_date: date) -> DataFrame:
    """Summarize movements of projects with multiple names in the two weeks, using the latest name."""
    report_facts = report_rows(facts, report_date)
    renamed_projects = materialize_lookup(
        report_facts.dropna(subset=[PROJECT_COL, PROJECT_NAME_COL])
        .groupBy(PROJECT_COL, PROJECT_NAME_COL)
        .agg(F.max(DATE_COL).alias("last_day"), F.min(DATE_COL).alias("first_day"))
        .groupBy(PROJECT_COL)
        .agg(_latest_name().alias(PROJECT_NAME_COL), F.count("*").alias("names"))
        .filter("names > 1")
    )
    facts_with_latest_name = join_lookup(
        report_facts.drop(PROJECT_NAME_COL), renamed_projects, [PROJECT_COL]
    )
    return filter_comparable_projects(
        with_movements(summarize_report(facts_with_latest_name, report_date))
    )


def _latest_name() -> Column:
    return F.max_by(
        PROJECT_NAME_COL, F.struct("last_day", "first_day", PROJECT_NAME_COL)
    )


def renamed_project_movements(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the eight metric movements for projects renamed during a report's two weeks."""
    return compare_across_names(read_facts(spark, data_dir), report_date)
