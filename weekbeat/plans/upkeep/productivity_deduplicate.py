"""Deduplication of copied, resent or restated fact rows to one row per fact key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DELIVERY_COLS, LOADED_AT_COL, FACT_KEY_COLS
from weekbeat.operators.repeats import split_duplicate_candidates
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import resolve_output_dir


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each fact key, with its number of ``versions``.

    Ties on load time are broken by the remaining columns, so the result is deterministic. Rows with
    a null key column cannot be matched and are all retained.
    """
    unique_rows, duplicate_candidates = split_duplicate_candidates(facts, FACT_KEY_COLS)
    version = F.struct(
        LOADED_AT_COL, *(name for name in DELIVERY_COLS if name not in FACT_KEY_COLS)
    )
    latest = (
        duplicate_candidates.groupBy(*FACT_KEY_COLS)
        .agg(F.max(version).alias("latest"), F.count("*").alias("versions"))
        .select(*FACT_KEY_COLS, "latest.*", "versions")
    )
    return unique_rows.withColumn("versions", F.lit(1)).unionByName(latest)


def productivity_deduplicate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each fact row to ``latest_deliveries``."""
    deduplicated = deduplicate_facts(read_facts(spark, data_dir))
    return write_dataset(
        deduplicated, resolve_output_dir(spark, output_dir), "latest_deliveries"
    )
