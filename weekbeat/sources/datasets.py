"""Output datasets that are written in full and overwritten on rerun. A failed write raises.

Each output has its own path under the job's directory, so nothing else there is modified.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekbeat.sources import files

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals; ``createDataFrame`` would need Python workers."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def write_dataset(
    df: DataFrame, base_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet dataset ``base_dir/name`` with ``df`` and read it back."""
    path = f"{base_dir}/{name}"
    # Rebalancing gives small partitions one file each and splits large ones across many tasks.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_dataset(
    spark: SparkSession, base_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet dataset ``base_dir/name``, or return an empty DataFrame if it is missing."""
    path = f"{base_dir}/{name}"
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def append_missing_rows(df: DataFrame, base_dir: str, name: str, key_col: str) -> None:
    """Append rows whose ``key_col`` value is not yet in the dataset, so retries are idempotent."""
    if files.exists(df.sparkSession, f"{base_dir}/{name}") and df.isEmpty():
        return
    existing_df = read_dataset(df.sparkSession, base_dir, name, df.schema)
    df.join(existing_df, key_col, "left_anti").write.parquet(
        f"{base_dir}/{name}", mode="append"
    )


def write_record(
    spark: SparkSession, record: Mapping[str, object], base_dir: str, name: str
) -> None:
    """Write a record, such as a model's parameters, as a single-row dataset."""
    write_dataset(create_literal_df(spark, [record]), base_dir, name)


def write_csv(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write ``df`` to ``base_dir/name`` as CSV files with headers and read it back."""
    path = f"{base_dir}/{name}"
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv``, failing on a malformed record or header mismatch."""
    # By default a quoted empty string is read as null. With a random null sentinel that matches no
    # value, only unquoted empty fields become null.
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
    )
