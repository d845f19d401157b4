"""Infer column types for loads without a schema, using a full scan rather than a sample."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.functions.csv_records import infer_field_type
from weekbeat.operators.lines import split_lines
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_table
from weekbeat.workspace import resolve_output_dir

# Types narrower than string, in order of precedence, mapped to the value types each can hold.
_COMPATIBLE_TYPES = {
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "date": ["date"],
}


def detect_schemas(lines: DataFrame) -> DataFrame:
    """Infer nullability and the narrowest type that fits all values, per batch and field."""
    text = F.col("text")
    field_values = split_lines(lines.filter(F.col("line_text") != "")).select(
        "batch_id", F.posexplode("fields").alias("place", "text")
    )
    field_stats = (
        field_values.withColumn("kind", infer_field_type(text))
        .groupBy("batch_id", "place")
        .agg(
            F.count("*").alias("lines"),
            F.count("kind").alias("values"),
            *(
                F.count_if(F.col("kind").isin(*compatible)).alias(dtype)
                for dtype, compatible in _COMPATIBLE_TYPES.items()
            ),
        )
    )
    value_count = F.col("values")
    candidate_types = (
        F.when((value_count > 0) & (F.col(dtype) == value_count), dtype)
        for dtype in _COMPATIBLE_TYPES
    )
    batch_line_count = F.max("lines").over(Window.partitionBy("batch_id"))
    return field_stats.select(
        "batch_id",
        (F.col("place") + 1).alias("field_no"),
        F.coalesce(*candidate_types, F.lit("string")).alias("detected_type"),
        (value_count < batch_line_count).alias("is_nullable"),
        value_count.alias("value_count"),
    )


def load_schema_detection(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Detect the column types of every load batch and write them to ``detected_schemas``."""
    schemas = detect_schemas(read_table(spark, data_dir, "load_lines"))
    return write_dataset(
        schemas, resolve_output_dir(spark, output_dir), "detected_schemas"
    )
