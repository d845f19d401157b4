"""Helper for evaluating a column expression on sample strings."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def apply_to_texts(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Return a mapping from each input string to the expression's result."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression(F.col("text"))).collect())
