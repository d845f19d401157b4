"""Parse and count the raw lines of delivery files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbeat.functions.csv_records import split_record


def split_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and parse them into ``fields`` (null for missing or malformed lines)."""
    # Rows with the same batch and line number are exact duplicates, so distinct() is sufficient.
    return lines.distinct().withColumn("fields", split_record(F.col("line_text")))


def build_line_bitmaps(lines: DataFrame) -> DataFrame:
    """Encode each batch's line numbers as 64-bit ``bits`` bitmaps, an exact but compact set."""
    return lines.groupBy("batch_id", F.shiftright("line_no", 6).alias("block")).agg(
        F.expr("bit_or(shiftleft(1L, int(line_no & 63)))").alias("bits"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def merge_line_bitmaps(bitmaps: DataFrame, *keys: str) -> DataFrame:
    """Merge bitmaps into one row per batch, block and any additional grouping ``keys``."""
    by_block = bitmaps.groupBy("batch_id", "block", *keys)
    return by_block.agg(F.bit_or("bits").alias("bits"), *_line_range())


def count_lines(bitmaps: DataFrame) -> DataFrame:
    """Return each batch's distinct line count and line number range. Bitmaps may overlap."""
    num_lines = F.sum(F.bit_count("bits")).alias("num_lines")
    return (
        merge_line_bitmaps(bitmaps).groupBy("batch_id").agg(num_lines, *_line_range())
    )


def _line_range() -> list[Column]:
    return [
        F.min("first_line_no").alias("first_line_no"),
        F.max("last_line_no").alias("last_line_no"),
    ]
