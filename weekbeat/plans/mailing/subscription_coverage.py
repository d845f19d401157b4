"""Find active projects without valid subscribers, and subscriptions to inactive projects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, PROJECT_COL
from weekbeat.functions.text import is_valid_address
from weekbeat.periods import ONE_WEEK, REPORT_DATE
from weekbeat.sources.tables import read_facts, read_table


def check_coverage(
    recipients: DataFrame, facts: DataFrame, report_date: date
) -> DataFrame:
    """Assign a ``status`` to each project with a subscriber or a delivery before the report date.

    The status is 'unknown' with no deliveries and 'idle' with none in the report week. An active
    project is 'covered' if any subscription has a valid address, and 'unwatched' otherwise.
    """
    last_deliveries = (
        facts.filter(F.isnotnull(PROJECT_COL) & (F.col(DATE_COL) < report_date))
        .groupBy(PROJECT_COL)
        .agg(F.max(DATE_COL).alias("last_delivery"))
    )
    subscription_counts = (
        recipients.filter(F.isnotnull(PROJECT_COL))
        .groupBy(PROJECT_COL)
        .agg(
            F.count("*").alias("subscriptions"),
            F.count_if(is_valid_address(F.col("address"))).alias("reachable"),
        )
    )
    status = (
        F.when(F.isnull("last_delivery"), "unknown")
        .when(F.col("last_delivery") < report_date - ONE_WEEK, "idle")
        .when(F.col("reachable") > 0, "covered")
        .otherwise("unwatched")
    )
    projects = last_deliveries.join(subscription_counts, PROJECT_COL, "full")
    return projects.fillna(0, ["subscriptions", "reachable"]).withColumn(
        "status", status
    )


def subscription_coverage(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Check whether each project has both activity in the report week and a valid subscriber."""
    recipients = read_table(spark, data_dir, "report_recipients")
    return check_coverage(recipients, read_facts(spark, data_dir), report_date)
