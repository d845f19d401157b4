"""Validation that quarantines fact rows that would cause division by zero or distort a metric."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    DATE_COL,
    FIRST_GOOD_PCT_COL,
    LOADED_AT_COL,
    MEASURE_COLS,
    DURATION_COL,
    PROJECT_NAME_COL,
    PROJECT_COL,
    REJECTIONS_COL,
    SCORE_COL,
    SUBMISSIONS_COL,
    WORKFLOW_COL,
)
from weekbeat.periods import FIRST_REAL_DAY
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import FACTS, read_validated_table
from weekbeat.workspace import resolve_output_dir

# Maps each rule name to its violation predicate. A null result does not count as a violation.
RULES = {
    "missing_key": " OR ".join(
        f"{name} IS NULL"
        for name in (PROJECT_COL, PROJECT_NAME_COL, WORKFLOW_COL, DATE_COL)
    ),
    "bad_date": f"{DATE_COL} < DATE '{FIRST_REAL_DAY}' OR {DATE_COL} > date({LOADED_AT_COL})",
    "zero_divisor": f"{SUBMISSIONS_COL} = 0 OR {DURATION_COL} = 0",
    "negative": " OR ".join(f"{name} < 0" for name in MEASURE_COLS),
    "excess_rejections": f"{REJECTIONS_COL} > {SUBMISSIONS_COL}",
    "over_100": f"{FIRST_GOOD_PCT_COL} > 100 OR {SCORE_COL} > 100",
}


def broken_rules() -> list[Column]:
    """Return one column per rule: the rule name if the row violates it, otherwise null."""
    return [F.when(F.expr(predicate), rule) for rule, predicate in RULES.items()]


def split_by_rules(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split facts into valid rows and invalid rows with comma-separated ``broken_rules``."""
    is_invalid = F.expr(f"({' OR '.join(RULES.values())}) IS TRUE")
    rule_names = F.concat_ws(",", *broken_rules())
    return facts.filter(~is_invalid), facts.filter(is_invalid).withColumn(
        "broken_rules", rule_names
    )


def count_violations(invalid_rows: DataFrame) -> DataFrame:
    """Count ``violations`` per ``rule``, including rules with none."""
    rule_names = F.split("broken_rules", ",")
    counts = invalid_rows.agg(
        *(F.count_if(F.array_contains(rule_names, rule)).alias(rule) for rule in RULES)
    )
    return counts.unpivot([], list(RULES), "rule", "violations")


def productivity_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the fact table's schema and rows, and return the rows that violate a rule.

    Writes ``clean_deliveries``, ``quarantined_deliveries`` and ``rule_violations``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    valid_rows, invalid_rows = split_by_rules(
        read_validated_table(spark, data_dir, FACTS)
    )
    write_dataset(valid_rows, output_root, "clean_deliveries")
    quarantined = write_dataset(invalid_rows, output_root, "quarantined_deliveries")
    write_dataset(count_violations(quarantined), output_root, "rule_violations")
    return quarantined
