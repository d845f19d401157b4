"""Baseline minutes per submission for each workflow, computed by sigma clipping.

Durations more than three standard deviations from the mean are removed until convergence. Workflows
with a small row count are collected into a single array and clipped in memory.

A large workflow would need dozens of passes over its rows, so it is aggregated into a fine-grained
histogram and whole bins are clipped. This is exact unless a clipping threshold falls inside a bin,
so bins near the thresholds are subdivided until none does, which takes about three passes.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DURATION_COL, WORKFLOW_COL
from weekbeat.operators.joins import broadcast_if_small, join_lookup, size_in_bytes
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize_with_metrics

# The tolerance stops rounding error from clipping a value at exactly three standard deviations.
MAX_DEVIATIONS = 3 + 1e-10
MAX_SMALL_WORKFLOW_ROWS = 250_000

# Number of bins per doubling of the duration, and of sub-bins per split. Bins on the last level
# split into individual values.
BINS_PER_SPLIT = 1024
BIN_LEVELS = 4
# Splitting a bin shifts later thresholds slightly, so bins within this many widths are split too.
NEARBY_BINS = 4

_BASELINE_SCHEMA = "kept bigint, mean double, deviation double"


def clip_durations(
    facts: DataFrame, max_small_rows: int = MAX_SMALL_WORKFLOW_ROWS
) -> DataFrame:
    """Return each workflow's kept and removed row counts and its clipped mean and stddev."""
    durations = facts.where(
        F.isnotnull(WORKFLOW_COL) & (F.col(DURATION_COL) > 0)
    ).select(WORKFLOW_COL, DURATION_COL)
    row_counts = durations.groupBy(WORKFLOW_COL).agg(F.count("*").alias("rows"))
    large_workflows, stats = materialize_with_metrics(
        row_counts.where(F.col("rows") > max_small_rows),
        workflows=F.count("*"),
        bytes=size_in_bytes(row_counts),
    )
    large_workflows = broadcast_if_small(large_workflows, stats.bytes)

    results = [
        _clip_small_workflows(
            join_lookup(durations, large_workflows, [WORKFLOW_COL], "left_anti")
        )
    ]
    if stats.workflows:
        results += _clip_large_workflows(durations, large_workflows)
    return reduce(DataFrame.unionByName, results).selectExpr(
        WORKFLOW_COL,
        "kept AS kept_rows",
        "rows - kept AS removed_rows",
        "mean AS baseline_minutes",
        "deviation AS deviation_minutes",
    )


def _clip_small_workflows(durations: DataFrame) -> DataFrame:
    @F.pandas_udf(_BASELINE_SCHEMA)
    def clip_values_udf(duration_arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_clip_values, duration_arrays))

    baselines = durations.groupBy(WORKFLOW_COL).agg(
        F.count("*").alias("rows"),
        clip_values_udf(F.collect_list(DURATION_COL)).alias("clipped"),
    )
    return baselines.select(WORKFLOW_COL, "rows", "clipped.*")


def _clip_values(kept: np.ndarray) -> tuple[int, float, float]:
    while True:
        # Shift by the first value so identical values have a standard deviation of exactly 0.
        offsets = kept - kept[0]
        mean_offset = offsets.mean()
        stddev = offsets.std()
        is_outlier = np.abs(offsets - mean_offset) > MAX_DEVIATIONS * stddev
        if not is_outlier.any():
            return len(kept), kept[0] + mean_offset, stddev
        kept = kept[~is_outlier]


def _clip_large_workflows(
    durations: DataFrame, workflows: DataFrame
) -> list[DataFrame]:
    """Clip and refine histograms, returning one DataFrame of newly exact results per pass."""

    @F.pandas_udf(f"{_BASELINE_SCHEMA}, to_split array<bigint>")
    def clip_bins_udf(histograms: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_clip_bins(pd.DataFrame(list(bins))) for bins in histograms)

    results = []
    pending = workflows.select(
        WORKFLOW_COL, F.array().cast("array<bigint>").alias("split")
    )
    while True:
        histograms = _build_histograms(
            join_lookup(durations, pending, [WORKFLOW_COL])
        ).join(pending, WORKFLOW_COL)
        clipped = histograms.withColumn("clipped", clip_bins_udf("bands"))
        clipped = clipped.select(WORKFLOW_COL, "rows", "split", "clipped.*")
        is_exact = F.size("to_split") == 0
        clipped, stats = materialize_with_metrics(
            clipped, inexact=F.count_if(~is_exact), bytes=size_in_bytes(clipped)
        )
        results.append(clipped.where(is_exact).drop("split", "to_split"))
        if not stats.inexact:
            return results
        pending = clipped.where(~is_exact).selectExpr(
            WORKFLOW_COL, "split || to_split AS split"
        )
        pending = broadcast_if_small(pending, stats.bytes)


def _build_histograms(durations: DataFrame) -> DataFrame:
    """Collect each workflow's bins into ``bands``. The range of a double bounds the bin count."""
    bin_min = F.min(DURATION_COL)
    bin_max = F.max(DURATION_COL)
    bins = (
        durations.withColumn("band", _leaf_bin())
        .groupBy(WORKFLOW_COL, "band", F.when(F.isnull("band"), F.col(DURATION_COL)))
        .agg(
            F.count("*").alias("rows"),
            bin_min.alias("least"),
            bin_max.alias("most"),
            F.when(bin_min < bin_max, F.avg(DURATION_COL))
            .otherwise(bin_min)
            .alias("centre"),
            F.when(bin_min < bin_max, F.var_pop(DURATION_COL))
            .otherwise(0.0)
            .alias("variance"),
        )
    )
    # Single-value bins are never split, so use id 0; a null would coerce the ids to floats.
    bin_struct = F.expr(
        "struct(nvl(band, 0) AS number, rows, least, most, centre, variance)"
    )
    by_workflow = bins.groupBy(WORKFLOW_COL)
    return by_workflow.agg(
        F.sum("rows").alias("rows"), F.collect_list(bin_struct).alias("bands")
    )


def _leaf_bin() -> Column:
    """Return the id of a duration's coarsest bin not in ``split``, or null if all are split."""
    bin_ids = (
        F.floor(F.log2(DURATION_COL) * BINS_PER_SPLIT ** (level + 1)) * BIN_LEVELS
        + level
        for level in range(BIN_LEVELS)
    )
    return F.coalesce(
        *(F.when(~F.array_contains("split", bin_id), bin_id) for bin_id in bin_ids)
    )


def _clip_bins(kept: pd.DataFrame) -> tuple[int, float, float, list[int]]:
    """Like ``_clip_values``, but also return the bins to split if a threshold fell inside a bin."""
    is_exact, nearby_bin_ids = True, set()
    while True:
        origin = kept.centre.iloc[0]
        mean = origin + np.average(kept.centre - origin, weights=kept.rows)
        stddev = (
            np.average(kept.variance + (kept.centre - mean) ** 2, weights=kept.rows)
            ** 0.5
        )
        max_distance = MAX_DEVIATIONS * stddev
        splittable = kept[kept.least < kept.most]
        for threshold in (mean - max_distance, mean + max_distance):
            relative_distance = np.maximum(
                splittable.least - threshold, threshold - splittable.most
            ) / (splittable.most - splittable.least)
            is_exact &= not (relative_distance <= 0).any()
            nearby_bin_ids.update(splittable.number[relative_distance <= NEARBY_BINS])
        is_outlier = (kept.centre - mean).abs() > max_distance
        if not is_outlier.any():
            return (
                kept.rows.sum(),
                mean,
                stddev,
                [] if is_exact else sorted(nearby_bin_ids),
            )
        kept = kept[~is_outlier]


def clipped_duration_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each workflow's baseline minutes per submission after removing outliers."""
    return clip_durations(read_facts(spark, data_dir))
