"""Agent code variants. The report matches codes exactly, so each counts as a separate agent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, DATE_COL
from weekbeat.functions.text import name_key
from weekbeat.operators.joins import join_lookup
from weekbeat.operators.ranking import first_row
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize


def find_variants(facts: DataFrame) -> DataFrame:
    """Find codes that differ only in case or spacing from the most common form, ``usual_code``."""
    by_code = facts.filter(F.isnotnull(AGENT_COL)).groupBy(AGENT_COL)
    code_stats = materialize(
        by_code.agg(F.count("*").alias("num_rows"), F.max(DATE_COL).alias("last_day"))
    )
    codes = code_stats.withColumn("code_key", name_key(AGENT_COL))
    canonical_codes = first_row(
        codes, ["code_key"], [F.desc("num_rows"), AGENT_COL]
    ).selectExpr("code_key", f"{AGENT_COL} AS usual_code", "num_rows AS usual_rows")
    return (
        join_lookup(codes, canonical_codes, ["code_key"])
        .filter(f"{AGENT_COL} != usual_code")
        .drop("code_key")
    )


def agent_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List variant spellings of agent codes, each with its most likely canonical code."""
    return find_variants(read_facts(spark, data_dir))
