"""Exact percentiles of minutes per submission, robust to outliers such as a timer left running.

Sorting every workflow's rows would shuffle the whole table. Instead, a histogram locates the narrow
duration bin that contains each percentile, and only the rows in those bins are sorted.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import DURATION_COL, SUBMISSIONS_COL, WORKFLOW_COL
from weekbeat.operators.joins import join_lookup, materialize_lookup
from weekbeat.operators.ranking import first_row
from weekbeat.operators.running import running_sums
from weekbeat.sources.tables import read_facts

PERCENTILES = {"median_minutes": 50, "p90_minutes": 90}
BINS_PER_DOUBLING = 16


def weighted_percentiles(facts: DataFrame) -> DataFrame:
    """Return each workflow's nearest-rank p50 and p90 durations, weighted by submissions."""
    is_valid = (
        F.isnotnull(WORKFLOW_COL)
        & (F.col(SUBMISSIONS_COL) > 0)
        & (F.col(DURATION_COL) > 0)
    )
    bin_id = F.floor(F.log2(DURATION_COL) * BINS_PER_DOUBLING).alias("band")
    binned = facts.filter(is_valid).select(
        WORKFLOW_COL, bin_id, DURATION_COL, SUBMISSIONS_COL
    )

    target_bins = materialize_lookup(_find_percentile_bins(binned))
    durations = (
        join_lookup(binned, target_bins, [WORKFLOW_COL, "band"])
        .groupBy(*target_bins.columns, DURATION_COL)
        .agg(F.sum(SUBMISSIONS_COL).alias("weight"))
    )
    cumulative_weights = running_sums(
        durations, [WORKFLOW_COL, "percent"], [DURATION_COL], ["weight"]
    )
    # Fall back to the bin's maximum if floating-point error leaves the running sum below target.
    reaches_target = _reaches_percentile(F.col("weight_below") + F.col("weight_so_far"))
    candidate = F.when(reaches_target, F.col(DURATION_COL)).otherwise(F.col("band_max"))
    return cumulative_weights.groupBy(WORKFLOW_COL).agg(
        F.max("num_submissions").alias("num_submissions"),
        *(
            F.min(F.when(F.col("percent") == percent, candidate)).alias(name)
            for name, percent in PERCENTILES.items()
        ),
        F.max("max_minutes").alias("max_minutes"),
    )


def _find_percentile_bins(binned: DataFrame) -> DataFrame:
    """Find the bin for each workflow and percentile. The range of a double bounds the bin count."""
    workflow_window = Window.partitionBy(WORKFLOW_COL)
    preceding_window = workflow_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bins = (
        binned.groupBy(WORKFLOW_COL, "band")
        .agg(
            F.sum(SUBMISSIONS_COL).alias("weight"),
            F.max(DURATION_COL).alias("band_max"),
        )
        .withColumns(
            {
                "weight_below": F.zeroifnull(F.sum("weight").over(preceding_window)),
                "num_submissions": F.sum("weight").over(workflow_window),
                "max_minutes": F.max("band_max").over(workflow_window),
            }
        )
        .withColumn("percent", F.explode(F.lit(list(PERCENTILES.values()))))
        .filter(_reaches_percentile(F.col("weight_below") + F.col("weight")))
    )
    return first_row(bins, [WORKFLOW_COL, "percent"], ["band"]).drop("weight")


def _reaches_percentile(cumulative_weight: Column) -> Column:
    return cumulative_weight * 100 >= F.col("num_submissions") * F.col("percent")


def workflow_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each workflow's exact median, 90th percentile and maximum minutes per submission."""
    return weighted_percentiles(read_facts(spark, data_dir))
