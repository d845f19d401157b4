"""Row factories with default values, and helpers for writing Parquet input tables."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import cache
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from weekbeat.columns import DELIVERY_COLS, LOADED_AT_COL
from weekbeat.sources.schemas import TABLES, to_struct_type

THIS_WEEK = date(2025, 2, 24)
LAST_WEEK = date(2025, 2, 17)
REPORT_TIMESTAMP = datetime(2025, 3, 3, 5)


def make_fact(
    project=1,
    name="Alpha",
    workflow=10,
    agent="ann",
    day=THIS_WEEK,
    submissions=8,
    rejections=1,
    minutes=2,
    first_good=90,
    score=80,
    rework=1,
    loaded_at=REPORT_TIMESTAMP,
) -> dict:
    """Build an ``agent_productivity`` row."""
    measures = (submissions, rejections, minutes, first_good, score, rework)
    values = (project, name, workflow, agent, day, *measures)
    return {**dict(zip(DELIVERY_COLS, values)), LOADED_AT_COL: loaded_at}


def change(change_id, kind="upsert", changed_at=REPORT_TIMESTAMP, **overrides) -> dict:
    """Build a ``productivity_changes`` row."""
    return {
        "change_id": change_id,
        "change_kind": kind,
        "changed_at": changed_at,
        **make_fact(**overrides),
    }


def make_row(table: str, *values) -> dict:
    """Build a row for any input table from values in schema order."""
    return dict(zip(TABLES[table], values, strict=True))


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(to_struct_type(TABLES[table]))


class InputTables:
    """A directory containing all input tables, each initially empty."""

    def __init__(self, data_dir: Path) -> None:
        self.path = str(data_dir)
        for table in TABLES:
            self._folder(table).mkdir(parents=True)
            self.add(table, [])

    def add(self, table: str, rows: Iterable[dict], files: int = 1) -> Self:
        """Append rows to a table, distributing them round-robin across new Parquet files."""
        rows, table_dir = list(rows), self._folder(table)
        for file_index in range(files):
            arrow_table = pa.Table.from_pylist(
                rows[file_index::files], _arrow_schema(table)
            )
            pq.write_table(
                arrow_table,
                table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
            )
        return self

    def _folder(self, table: str) -> Path:
        return Path(self.path, f"{table}.parquet")


def list_parquet_files(directory: str) -> set[Path]:
    """List Parquet files recursively. Spark never reuses file names, so rewrites are detectable."""
    return {file for file in Path(directory).rglob("*.parquet") if file.is_file()}
