"""Approximate percentiles of the measures that the report averages, from KLL quantile sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DURATION_COL, PROJECT_COL, REWORK_DURATION_COL, SCORE_COL
from weekbeat.functions.sketches import merge_group
from weekbeat.sources.tables import read_facts

PROFILED_COLUMNS = (DURATION_COL, SCORE_COL, REWORK_DURATION_COL)
QUANTILES = {"p10": 0.10, "p50": 0.50, "p95": 0.95}
# A sketch is exact up to this many values. Above that, ranks have a standard error of about 0.1%.
SKETCH_SIZE = 1000


def estimate_percentiles(facts: DataFrame) -> DataFrame:
    """Return the exact value count and approximate p10, p50 and p95 per project and measure."""
    quantile_columns = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return (
        facts.select(PROJECT_COL, *PROFILED_COLUMNS)
        .withColumn("merge_group", merge_group())
        .groupBy(PROJECT_COL, "merge_group")
        .agg(
            *(
                F.kll_sketch_agg_double(name, SKETCH_SIZE).alias(name)
                for name in PROFILED_COLUMNS
            )
        )
        .groupBy(PROJECT_COL)
        .agg(F.array(*map(_merged, PROFILED_COLUMNS)).alias("measures"))
        .select(PROJECT_COL, F.inline("measures"))
        .withColumn("num_values", F.kll_sketch_get_n_double("sketch"))
        .filter("num_values > 0")
        .withColumns(quantile_columns)
        .drop("sketch")
    )


def _merged(measure: str) -> Column:
    sketch = F.kll_merge_agg_double(measure, SKETCH_SIZE)
    return F.struct(F.lit(measure).alias("measure"), sketch.alias("sketch"))


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p95 of each project's durations, scores and rework durations."""
    return estimate_percentiles(read_facts(spark, data_dir))
