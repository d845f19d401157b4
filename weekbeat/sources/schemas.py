"""Declared schemas of the input tables, as mappings from column name to Spark type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

DELIVERY_TYPES = {
    "project_group_id": "bigint",
    "project_group_name": "string",
    "project_id": "bigint",
    "user_employee_code": "string",
    "delivery_date": "date",
    "total_submission_count": "double",
    "total_rejection_count": "double",
    "avg_submission_duration_minutes": "double",
    "first_good_submission_percentage": "double",
    "avg_score": "double",
    "avg_rework_submission_duration_minutes": "double",
}

TABLES = {
    "agent_productivity": {**DELIVERY_TYPES, "loaded_at": "timestamp_ntz"},
    "productivity_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_kind": "string",
        **DELIVERY_TYPES,
    },
    "load_batches": {
        "batch_id": "bigint",
        "target_dataset": "string",
        "target_table": "string",
        "write_disposition": "string",
        "submitted_at": "timestamp_ntz",
    },
    "load_lines": {"batch_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "sheet_responses": {
        "fetch_id": "bigint",
        "attempt": "int",
        "sheet_url": "string",
        "fetched_at": "timestamp_ntz",
        "status_code": "int",
        "value_ranges": "array<struct<range_name:string,cell_rows:array<array<string>>>>",
    },
    "report_recipients": {
        "recipient_id": "bigint",
        "project_group_id": "bigint",
        "display_name": "string",
        "address": "string",
        "header_field": "string",
    },
    "report_requests": {
        "event_id": "bigint",
        "triggered_at": "timestamp_ntz",
        "project_group_id": "bigint",
        "as_of_text": "string",
        "window_days": "int",
    },
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert column types to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def to_struct_type(column_types: Mapping[str, str]) -> StructType:
    """Convert column types to a ``StructType``."""
    return StructType.fromDDL(to_ddl(column_types))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast to ``schema``; raise ``SchemaMismatchError`` for missing columns."""
    if missing_cols := [name for name in schema.names if name not in df.columns]:
        raise SchemaMismatchError(f"the rows lack {', '.join(missing_cols)}")
    return df.to(schema)


def validate_columns(
    df: DataFrame, expected_types: Mapping[str, str], source: str
) -> None:
    """Raise ``SchemaMismatchError`` listing any declared columns missing or of the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"in {source}, {'; '.join(mismatches)}")
