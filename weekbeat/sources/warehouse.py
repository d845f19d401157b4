"""Load a DataFrame into a catalog table with an explicit write disposition."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weekbeat.session import changed_settings
from weekbeat.sources import files
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.schemas import (
    SchemaMismatchError,
    conform_to_schema,
    validate_columns,
)
from weekbeat.workspace import materialize, scratch_scope, get_checkpoint_dir

APPEND = "WRITE_APPEND"
TRUNCATE = "WRITE_TRUNCATE"
WRITE_IF_EMPTY = "WRITE_EMPTY"
DISPOSITIONS = (APPEND, TRUNCATE, WRITE_IF_EMPTY)

log = logging.getLogger(__name__)


class TableNotEmptyError(RuntimeError):
    """Raised when a ``WRITE_EMPTY`` load targets a non-empty table."""


def quote_table_name(*parts: str) -> str:
    """Build a quoted identifier from catalog, dataset and table; leading parts are optional."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def validate_disposition(disposition: str | None) -> None:
    """Raise ``ValueError`` unless ``disposition`` is one of ``DISPOSITIONS``."""
    if disposition not in DISPOSITIONS:
        raise ValueError(
            f"write disposition must be one of {DISPOSITIONS}, not {disposition!r}"
        )


def load_table(
    df: DataFrame,
    table: str,
    disposition: str | None,
    schema: StructType | None = None,
    location: str | None = None,
) -> bool:
    """Load ``df`` into ``table`` and return whether any rows were written.

    Empty input is a no-op, so it never truncates a table. If ``schema`` is given, columns are
    selected, ordered and cast to match it; otherwise they are written as is. ``location`` stores a
    new table's files outside the warehouse directory.

    An existing table is never dropped, so it keeps its partitioning, and its rows survive a failed
    load. It must have the same columns as the input and, if ``schema`` is given, the same types.
    """
    validate_disposition(disposition)
    spark = df.sparkSession
    df = conform_to_schema(df, schema) if schema else df
    if df.isEmpty():
        return False
    if not spark.catalog.tableExists(table):
        writer = df.write.option("path", location) if location else df.write
        writer.saveAsTable(table, format="parquet")
        return True

    target = spark.table(table)
    if schema:
        validate_columns(target, dict(df.dtypes), table)
    if extra_cols := [name for name in df.columns if name not in target.columns]:
        raise SchemaMismatchError(f"{table} has no column {', '.join(extra_cols)}")
    df = conform_to_schema(df, target.schema)
    if disposition == APPEND or target.isEmpty():
        df.write.insertInto(table)
    elif disposition == TRUNCATE:
        _overwrite_table(df, table)
    else:
        raise TableNotEmptyError(f"{table} already holds rows")
    return True


def _overwrite_table(df: DataFrame, table: str) -> None:
    """Overwrite ``table``, rolling back on failure.

    Spark truncates a file-based table before overwriting it, so the new rows are staged and the
    existing rows are backed up first.
    """
    spark = df.sparkSession
    static_overwrite_conf = {"spark.sql.sources.partitionOverwriteMode": "static"}
    with scratch_scope(), changed_settings(spark, static_overwrite_conf):
        staged = materialize(df)
        with files.staging_folder(spark, get_checkpoint_dir(spark)) as backup_dir:
            backup = write_dataset(spark.table(table), backup_dir, "earlier_rows")
            log.info(
                "until %s is loaded, its earlier rows are kept in %s", table, backup_dir
            )
            try:
                staged.write.insertInto(table, overwrite=True)
            except BaseException:
                backup.write.insertInto(table, overwrite=True)
                raise
