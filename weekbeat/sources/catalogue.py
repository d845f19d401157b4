"""Run Spark SQL on the input tables, from a query string or a named query file.

Queries reference tables as ``{table}`` and parameters as ``:name``. Parameters are bound as
typed values and never interpolated into the SQL. All other braces are treated as literals.
"""

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from weekbeat.sources.schemas import TABLES
from weekbeat.sources.tables import read_table

_QUERY_DIR = resources.files(__package__) / "stored_queries"


def stored_queries() -> list[str]:
    """Return the sorted names of the stored queries."""
    names = (entry.name for entry in _QUERY_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def run_query(
    spark: SparkSession, data_dir: str, text: str, /, **parameters
) -> DataFrame:
    """Run a query on the tables in ``data_dir``, reading each with its declared schema."""
    referenced_tables = [table for table in TABLES if f"{{{table}}}" in text]
    tables = {table: read_table(spark, data_dir, table) for table in referenced_tables}
    if tables:
        # Spark treats the SQL as a format string when tables are passed, so escape other braces.
        text = text.replace("{", "{{").replace("}", "}}")
        text = re.sub(
            r"\{(\{(?:" + "|".join(referenced_tables) + r")\})\}", r"\1", text
        )
    return spark.sql(text, args=parameters, **tables)


def run_stored_query(
    spark: SparkSession, data_dir: str, name: str, /, **parameters
) -> DataFrame:
    """Run a stored query on the tables in ``data_dir``."""
    if name not in stored_queries():
        raise KeyError(f"no stored query {name!r}; there are {stored_queries()}")
    text = (_QUERY_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return run_query(spark, data_dir, text, **parameters)
