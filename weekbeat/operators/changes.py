"""Validate, deduplicate and apply change records to the fact table."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    DATE_COL,
    DELIVERY_COLS,
    LOADED_AT_COL,
    FACT_KEY_COLS,
    WORKFLOW_COL,
)
from weekbeat.operators.joins import broadcast_if_small, join_lookup, size_in_bytes
from weekbeat.operators.ranking import first_row
from weekbeat.workspace import materialize_with_metrics

UPSERT = "upsert"
DELETE = "delete"


def _invalid_reason() -> Column:
    is_known_kind = F.coalesce(F.col("change_kind").isin(UPSERT, DELETE), F.lit(False))
    has_null_key = F.isnull(WORKFLOW_COL) | F.isnull(AGENT_COL) | F.isnull(DATE_COL)
    return F.when(~is_known_kind, "unknown_kind").when(has_null_key, "null_key")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the upserts and deletes whose fact key columns are all non-null."""
    return changes.filter(_invalid_reason().isNull())


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes, each with a rejection ``reason``."""
    return (
        changes.withColumn("reason", _invalid_reason())
        .filter(F.isnotnull("reason"))
        .distinct()
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each fact key, breaking ties by highest ``change_id``."""
    return first_row(
        changes, FACT_KEY_COLS, [F.desc("changed_at"), F.desc("change_id")]
    )


@dataclass(frozen=True)
class Corrections:
    """The net effect of a set of changes: delete all rows matching ``keys``, insert ``rows``."""

    keys: DataFrame
    rows: DataFrame

    @classmethod
    def from_changes(cls, changes: DataFrame) -> Self:
        """Build corrections from the latest valid change for each fact key."""
        latest_changes, size = materialize_with_metrics(
            get_latest_changes(filter_valid_changes(changes)),
            keys=size_in_bytes(changes.select(*FACT_KEY_COLS)),
        )
        upserts = latest_changes.filter(F.col("change_kind") == UPSERT)
        return cls(
            broadcast_if_small(latest_changes.select(*FACT_KEY_COLS), size.keys),
            upserts.select(*DELIVERY_COLS, F.col("changed_at").alias(LOADED_AT_COL)),
        )

    def apply(self, facts: DataFrame) -> DataFrame:
        """Apply the corrections to ``facts``. This operation is idempotent."""
        return join_lookup(facts, self.keys, FACT_KEY_COLS, "left_anti").unionByName(
            self.rows
        )
