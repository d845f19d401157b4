"""Readers for the input tables. A job's ``data_dir`` takes one of three forms:

- A directory containing each table as ``<table>.parquet``, either a file or a directory of files.
- ``catalog:<database>``: a database containing a catalog table of the same name for each input.
- ``table:<name>``: a catalog fact table with any name, for jobs that read only facts.
"""

from pyspark.sql import DataFrame, SparkSession

from weekbeat.sources import files
from weekbeat.sources.footers import sample_file_per_schema
from weekbeat.sources.partitioned import PartitionedTable, find_pending_merge
from weekbeat.sources.schemas import (
    TABLES,
    conform_to_schema,
    to_ddl,
    validate_columns,
    to_struct_type,
)

FACTS = "agent_productivity"
FILES_PER_BATCH = 10_000

# By default, a file stream ignores files over a week older than the newest file it has seen.
_MAX_FILE_AGE = "100000d"


def table_path(data_dir: str, table: str) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def fact_table_data_dir(name: str) -> str:
    """Return the ``data_dir`` value that refers to a catalog fact table."""
    return f"table:{name}"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, including staged data from an interrupted merge."""
    if catalog_table := _resolve_catalog_table(data_dir, table):
        return conform_to_schema(
            spark.table(catalog_table), to_struct_type(TABLES[table])
        )
    path = table_path(data_dir, table)
    if not files.is_file(spark, path) and (merge := find_pending_merge(spark, path)):
        return PartitionedTable(
            spark, path, to_struct_type(TABLES[table]), merge.partition_by
        ).read()
    return spark.read.schema(to_ddl(TABLES[table])).parquet(path)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table of deliveries by agent, workflow and day."""
    return read_table(spark, data_dir, FACTS)


def read_validated_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table after validating that every file has the declared columns.

    ``read_table`` would fill missing columns with nulls. For a catalog table, the catalog schema is
    validated instead.
    """
    path = table_path(data_dir, table)
    if catalog_table := _resolve_catalog_table(data_dir, table):
        validate_columns(spark.table(catalog_table), TABLES[table], catalog_table)
    elif files.is_file(spark, path):
        validate_columns(spark.read.parquet(path), TABLES[table], path)
    else:
        for file in sample_file_per_schema(spark, path):
            validate_columns(
                spark.read.option("basePath", path).parquet(file), TABLES[table], file
            )
    return read_table(spark, data_dir, table)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    if catalog_table := _resolve_catalog_table(data_dir, table):
        return conform_to_schema(
            reader.table(catalog_table), to_struct_type(TABLES[table])
        )
    path = table_path(data_dir, table)
    if files.is_file(spark, path):
        # A file stream requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{table}}}")
    return reader.schema(to_ddl(TABLES[table])).parquet(path)


def _resolve_catalog_table(data_dir: str, table: str) -> str | None:
    scheme, _, name = str(data_dir).partition(":")
    if scheme == "table" and table != FACTS:
        raise ValueError(f"{data_dir} holds facts only, but this job reads {table} too")
    return {"catalog": f"{name}.{table}", "table": name}.get(scheme)
