"""Fetch and failure statistics per spreadsheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.functions.text import sheet_document_id
from weekbeat.plans.sheets.responses import is_successful
from weekbeat.sources.tables import read_table


def build_document_register(responses: DataFrame) -> DataFrame:
    """Aggregate attempts, fetches, fetches that never succeeded and last success per document."""
    document_id = sheet_document_id("sheet_url").alias("document_id")
    fetches = responses.groupBy(document_id, "fetch_id").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.max(F.when(is_successful(), F.col("fetched_at"))).alias("success_at"),
    )
    return fetches.groupBy("document_id").agg(
        F.sum("attempts").alias("attempts"),
        F.count("*").alias("fetches"),
        F.count_if(F.isnull("success_at")).alias("failed_fetches"),
        F.max("success_at").alias("last_success_at"),
    )


def sheet_document_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents referenced by fetched URLs with their attempt and failure counts."""
    return build_document_register(read_table(spark, data_dir, "sheet_responses"))
