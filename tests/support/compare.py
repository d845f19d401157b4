"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from weekbeat.jobs import load_reference_sql
from weekbeat.sources.schemas import TABLES
from weekbeat.sources.tables import table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = table_path(data_dir, table)
        file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the job's reference SQL."""
    with connect(data_dir) as connection:
        expected = connection.sql(load_reference_sql(job_name))
        assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
        assert_rows(df, expected.fetchall())


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match as multisets, with a float tolerance and NaN equal to NaN."""
    actual_rows, expected_rows = (
        sorted(map(_flatten, rows), key=_sort_key) for rows in (df.collect(), expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _flatten(value) -> tuple:
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, tuple):
        return tuple(leaf for item in value for leaf in _flatten(item))
    return (value,)


def _sort_key(row: tuple) -> list[str]:
    def format_value(value) -> str:
        if not isinstance(value, int | float):
            return repr(value)
        return f"{round(value, 5) + 0.0:.5f}"

    return [format_value(value) for value in row]


def _values_match(value, other) -> bool:
    if not isinstance(value, float) or other is None:
        return value == other
    both_nan = math.isnan(value) and math.isnan(other)
    return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]
