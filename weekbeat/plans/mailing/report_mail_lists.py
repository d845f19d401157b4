"""Build the To and Cc headers of each project's report email. Nothing is validated or sent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_COL
from weekbeat.functions.text import ascii_lower
from weekbeat.operators.lists import aggregate_ordered_list
from weekbeat.sources.tables import read_table

HEADER_FIELDS = ("to", "cc")


def build_mail_lists(recipients: DataFrame) -> DataFrame:
    """List the distinct addresses per project and header field, ordered by first subscription."""
    addresses = (
        recipients.withColumn("field", ascii_lower("header_field"))
        .filter(F.col("field").isin(*HEADER_FIELDS) & (F.col("address") != ""))
        .groupBy(PROJECT_COL, "field", "address")
        .agg(F.min("recipient_id").alias("first_id"))
    )
    address_lists = aggregate_ordered_list(
        addresses, [PROJECT_COL, "field"], "first_id", F.col("address")
    )
    return address_lists.groupBy(PROJECT_COL).agg(
        *(
            _header_field_value(field, "list", "").alias(f"{field}_line")
            for field in HEADER_FIELDS
        ),
        *(
            _header_field_value(field, "size", 0).alias(f"{field}_count")
            for field in HEADER_FIELDS
        ),
    )


def _header_field_value(field: str, column: str, default: str | int) -> Column:
    return F.coalesce(
        F.max(F.when(F.col("field") == field, F.col(column))), F.lit(default)
    )


def report_mail_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the To and Cc headers for every project with subscribers."""
    return build_mail_lists(read_table(spark, data_dir, "report_recipients"))
