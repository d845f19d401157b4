"""First-seen load timestamps for projects, workflows and agents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, LOADED_AT_COL, PROJECT_COL, WORKFLOW_COL

COUNTED_COLUMNS = {
    "projects": PROJECT_COL,
    "workflows": WORKFLOW_COL,
    "agents": AGENT_COL,
}


def get_first_seen(facts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the earliest ``loaded_at`` per value of ``COUNTED_COLUMNS`` and ``extra_columns``.

    Each row holds a value for one column and is null in the others.
    """
    columns = [*COUNTED_COLUMNS.values(), *extra_columns]
    grouped = facts.groupingSets([[name] for name in columns], *columns)
    return grouped.agg(F.min(LOADED_AT_COL).alias("first_seen"))


def count_seen_values() -> list[Column]:
    """Return aggregates counting ``projects``, ``workflows`` and ``agents`` in first-seen rows."""
    return [F.count(column).alias(entity) for entity, column in COUNTED_COLUMNS.items()]
