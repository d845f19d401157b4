"""Load the movement summary into a catalog table for dashboards and ad-hoc SQL."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekbeat.operators.summary import summarize_reports, with_movements
from weekbeat.periods import REPORT_DATE
from weekbeat.sources.tables import read_facts
from weekbeat.sources.warehouse import WRITE_IF_EMPTY, load_table, quote_table_name
from weekbeat.workspace import materialize, resolve_output_dir


def summary_table_load(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    table: str | None = None,
    disposition: str = WRITE_IF_EMPTY,
    schema: str | None = None,
) -> DataFrame:
    """Load a report's movement summary into a catalog table and return that table.

    If ``table`` is omitted, a new table is created in the shared directory. A DDL ``schema`` such as
    "as_of date, num_agents int" selects and casts columns. An empty summary is returned unchanged
    and nothing is loaded.
    """
    summary = summarize_reports(read_facts(spark, data_dir), report_date, report_date)
    movements = materialize(with_movements(summary))
    location = None if table else resolve_output_dir(spark, None)
    table = table or quote_table_name(f"project_movements_{uuid.uuid4().hex}")
    target_schema = StructType.fromDDL(schema) if schema else None
    loaded = load_table(movements, table, disposition, target_schema, location)
    return spark.table(table) if loaded else movements
