"""Schema discovery from all Parquet footers in a directory, since Spark infers from only one."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def sample_file_per_schema(spark: SparkSession, directory: str) -> Iterator[str]:
    """Return one file path per distinct schema. Executors read every footer but no row data.

    A file that Arrow cannot open, such as one in storage only Spark can access, is always returned.
    """

    @F.arrow_udf("string")
    def read_signatures(paths: pa.Array) -> pa.Array:
        return pa.array(map(_read_schema_signature, paths.to_pylist()), pa.string())

    file_paths = spark.read.format("binaryFile").load(directory).select("path")
    file_paths = file_paths.coalesce(spark.sparkContext.defaultParallelism)
    samples = file_paths.groupBy(read_signatures("path").alias("schema")).agg(
        F.min("path").alias("path")
    )
    return (row.path for row in samples.select("path").collect())


def _read_schema_signature(path: str) -> str:
    try:
        schema = pq.read_metadata(path).schema
    except (OSError, pa.ArrowException):
        return path
    columns = map(schema.column, range(len(schema)))
    return repr(
        [
            (column.path, column.physical_type, str(column.logical_type))
            for column in columns
        ]
    )
