"""Load raw delivery lines into a typed table.

A single partitioned write appends valid lines to ``loaded_lines/verdict=accepted`` and invalid
lines, with their raw text and a reason, to ``loaded_lines/verdict=quarantined``. The load is
idempotent: lines are keyed by batch and line number, and those already in either partition are
skipped, so a batch can be resubmitted and an interrupted run is completed by the next.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.functions.csv_records import PARSERS
from weekbeat.operators.lines import split_lines
from weekbeat.sources.datasets import read_dataset
from weekbeat.sources.schemas import DELIVERY_TYPES, to_ddl
from weekbeat.sources.tables import read_table
from weekbeat.workspace import resolve_output_dir

TABLE = "loaded_lines"

_LINE_KEY = {"batch_id": "bigint", "line_no": "bigint"}
_STORED_TYPES = {
    **_LINE_KEY,
    **DELIVERY_TYPES,
    "line_text": "string",
    "reason": "string",
    "verdict": "string",
}


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns; invalid lines keep their raw text and get a ``reason``."""
    fields = F.col("fields")
    raw_fields = {
        name: F.get(fields, index) for index, name in enumerate(DELIVERY_TYPES)
    }
    parsed = split_lines(lines).withColumns(
        {
            name: PARSERS[dtype](raw_fields[name])
            for name, dtype in DELIVERY_TYPES.items()
        }
    )
    reason = (
        F.when(F.isnull("line_text"), "no_text")
        .when(fields.isNull(), "malformed_quotes")
        .when(F.size(fields) != len(DELIVERY_TYPES), "wrong_field_count")
    )
    for name, raw_value in raw_fields.items():
        reason = reason.when(F.isnull(name) & (raw_value != ""), f"bad_{name}")
    is_valid = F.isnull("reason")
    return parsed.withColumn("reason", reason).select(
        *_LINE_KEY,
        *(F.when(is_valid, F.col(name)).alias(name) for name in DELIVERY_TYPES),
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        "reason",
        F.when(is_valid, "accepted").otherwise("quarantined").alias("verdict"),
    )


def load_deliveries(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append new lines and return all lines loaded so far with their ``accepted`` flag."""
    spark = lines.sparkSession
    if not lines.isEmpty():
        new_lines = lines.join(
            _read_loaded_lines(spark, output_dir), list(_LINE_KEY), "left_anti"
        )
        writer = parse_deliveries(new_lines).write.partitionBy("verdict")
        writer.parquet(f"{output_dir}/{TABLE}", mode="append")
    return _read_loaded_lines(spark, output_dir)


def _read_loaded_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    loaded_lines = read_dataset(spark, output_dir, TABLE, to_ddl(_STORED_TYPES))
    return loaded_lines.selectExpr(
        *_LINE_KEY, "verdict = 'accepted' AS accepted", *DELIVERY_TYPES
    )


def productivity_file_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load delivery file lines using the fact schema and quarantine those that do not conform."""
    lines = read_table(spark, data_dir, "load_lines")
    return load_deliveries(lines, resolve_output_dir(spark, output_dir))
