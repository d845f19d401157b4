"""All-time counts shown in the report header."""

from pyspark.sql import DataFrame, SparkSession

from weekbeat.sources.catalogue import run_stored_query


def headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of projects, workflows and agents in the full fact table."""
    return run_stored_query(spark, data_dir, "headline_counts")
