"""Reconcile delivery files against the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    DATE_COL,
    DELIVERY_COLS,
    SUBMISSIONS_COL,
    FACT_KEY_COLS,
    WORKFLOW_COL,
)
from weekbeat.functions.csv_records import parse_bigint, parse_double, parse_string
from weekbeat.functions.dates import parse_iso_date
from weekbeat.operators.joins import join_lookup
from weekbeat.operators.lines import split_lines
from weekbeat.sources.tables import read_facts, read_table
from weekbeat.workspace import materialize

VERDICTS = ("matched", "different", "absent", "unusable")
_RECONCILED_COLUMNS = (*FACT_KEY_COLS, SUBMISSIONS_COL)


def reconcile(lines: DataFrame, batches: DataFrame, facts: DataFrame) -> DataFrame:
    """Count each batch's lines by verdict and flag whether the batch is registered.

    A line is 'matched' if a fact row has the same key and submission count, 'different' if only
    the key matches, 'absent' if no key matches, and 'unusable' if its key or count is unparseable.
    """
    parsed = materialize(_parse_reconciled_columns(lines))
    is_usable = (
        F.isnotnull(WORKFLOW_COL) & F.isnotnull(DATE_COL) & F.isnotnull(SUBMISSIONS_COL)
    )
    source_keys = parsed.filter(is_usable).select(*FACT_KEY_COLS).distinct()
    target_rows = materialize(
        join_lookup(
            facts.select(*_RECONCILED_COLUMNS), source_keys, FACT_KEY_COLS, "left_semi"
        ).distinct()
    )
    target_keys = target_rows.select(*FACT_KEY_COLS).distinct()
    joined = join_lookup(
        parsed,
        target_rows.withColumn("same_count", F.lit(True)),
        _RECONCILED_COLUMNS,
        "left",
    )
    joined = join_lookup(
        joined, target_keys.withColumn("same_key", F.lit(True)), FACT_KEY_COLS, "left"
    )
    verdict = (
        F.when(~is_usable, "unusable")
        .when(F.col("same_count"), "matched")
        .when(F.col("same_key"), "different")
        .otherwise("absent")
    )
    entries = joined.select("batch_id", verdict.alias("entry")).unionByName(
        batches.select("batch_id", F.lit("registered").alias("entry"))
    )
    entry = F.col("entry")
    return entries.groupBy("batch_id").agg(
        F.bool_or(entry == "registered").alias("is_registered"),
        *(F.count_if(entry == name).alias(f"{name}_lines") for name in VERDICTS),
    )


def _parse_reconciled_columns(lines: DataFrame) -> DataFrame:
    """Parse the fact key and submission count from each line; unparseable values become null."""
    raw_fields = {
        name: F.get("fields", DELIVERY_COLS.index(name)) for name in _RECONCILED_COLUMNS
    }
    has_expected_field_count = F.size("fields") == len(DELIVERY_COLS)
    return split_lines(lines).select(
        "batch_id",
        F.when(has_expected_field_count, parse_bigint(raw_fields[WORKFLOW_COL])).alias(
            WORKFLOW_COL
        ),
        parse_string(raw_fields[AGENT_COL]).alias(AGENT_COL),
        parse_iso_date(raw_fields[DATE_COL]).alias(DATE_COL),
        parse_double(raw_fields[SUBMISSIONS_COL], exponent=False).alias(
            SUBMISSIONS_COL
        ),
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's lines that match, differ from or are missing from the fact table."""
    lines = read_table(spark, data_dir, "load_lines")
    batches = read_table(spark, data_dir, "load_batches")
    return reconcile(lines, batches, read_facts(spark, data_dir))
