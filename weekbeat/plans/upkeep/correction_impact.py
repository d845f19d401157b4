"""Dry run of pending corrections, showing which reported totals they would change."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    PROJECT_COL,
    REJECTIONS_COL,
    SUBMISSIONS_COL,
    WEEK_COL,
    FACT_KEY_COLS,
)
from weekbeat.functions.numbers import sum_or_zero
from weekbeat.operators.changes import Corrections
from weekbeat.operators.joins import join_lookup
from weekbeat.operators.weeks import with_week
from weekbeat.sources.tables import read_facts, read_table

_ROW_STATUSES = ("kept", "removed", "added")
_MEASURES = {"rows": "1", "submissions": SUBMISSIONS_COL, "rejections": REJECTIONS_COL}


def measure_impact(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return before and after row, submission and rejection totals for changed project weeks."""
    corrections = Corrections.from_changes(changes)
    changed_keys = corrections.keys.withColumn("fate", F.lit("removed"))
    existing_rows = join_lookup(facts, changed_keys, FACT_KEY_COLS, "left").fillna(
        {"fate": "kept"}
    )
    added_rows = corrections.rows.withColumn("fate", F.lit("added"))
    totals = (
        with_week(existing_rows.unionByName(added_rows))
        .groupBy(PROJECT_COL, WEEK_COL)
        .agg(
            *(
                _sum_by_status(measure, status)
                for measure in _MEASURES
                for status in _ROW_STATUSES
            )
        )
    )
    # Compare only removed and added totals to avoid floating-point error from the unchanged rows.
    has_changes_sql = " OR ".join(
        f"{measure}_removed != {measure}_added" for measure in _MEASURES
    )
    return totals.filter(has_changes_sql).selectExpr(
        PROJECT_COL,
        WEEK_COL,
        *(
            f"{measure}_kept + {measure}_{status} AS {measure}_{suffix}"
            for measure in _MEASURES
            for status, suffix in (("removed", "before"), ("added", "after"))
        ),
    )


def _sum_by_status(measure: str, status: str) -> Column:
    value = F.when(F.col("fate") == status, F.expr(_MEASURES[measure]))
    return sum_or_zero(value).alias(f"{measure}_{status}")


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the pending corrections would change each project week, without applying them."""
    changes = read_table(spark, data_dir, "productivity_changes")
    return measure_impact(read_facts(spark, data_dir), changes)
