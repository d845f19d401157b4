"""Detect malformed recipient email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.functions.text import is_valid_address
from weekbeat.sources.tables import read_table


def check_addresses(recipients: DataFrame) -> DataFrame:
    """Return each subscription's raw address and whether it is well formed."""
    is_valid = is_valid_address(F.col("address"))
    return recipients.select("recipient_id", "address", is_valid.alias("is_valid"))


def recipient_address_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of every subscriber's email address."""
    return check_addresses(read_table(spark, data_dir, "report_recipients"))
