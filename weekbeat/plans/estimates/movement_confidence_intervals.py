"""Bootstrap confidence intervals for movements, to separate real change from small-team noise.

Sums and means use work items as the resampling unit. The two distinct counts resample the workflows
and agents themselves, so only those present in just one of the two weeks add uncertainty.

A Poisson bootstrap gives each unit an independent random weight in each resample. Weighted totals
are additive, so a project of any size can be resampled in buckets. See Chamandy et al., "Estimating
Uncertainty for Massive Data Streams" (2012). Resampling few units underestimates the variance, so
each week's deviations are scaled by the ratio of the Student's t interval to the normal interval.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import batched
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    DATE_COL,
    MEASURE_COLS,
    PROJECT_NAME_COL,
    PROJECT_COL,
    WORKFLOW_COL,
)
from weekbeat.functions.numbers import relative_change
from weekbeat.operators.joins import join_lookup
from weekbeat.operators.metrics import (
    MEASURE_TOTALS,
    METRICS,
    TOTALS,
    Formula,
    evaluate,
    distinct_count_totals,
    sum_both_weeks,
    sum_totals,
)
from weekbeat.operators.weeks import report_rows
from weekbeat.periods import REPORT_DATE
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize

UNITS_PER_BUCKET = 8192

_UNIT_BATCH_SIZE = 256
_GROUP_KEYS = [PROJECT_COL, PROJECT_NAME_COL]
_WEEKLY_SUMS = ("pieces", *TOTALS)
_SUM_COLUMNS = [f"{name}{suffix}" for name in _WEEKLY_SUMS for suffix in ("", "_prev")]
_FORMULAS = [metric.formula for metric in METRICS]
_INTERVALS_SCHEMA = "low array<double>, high array<double>, resamples array<bigint>"
# Inverse CDF lookup table that maps 16 random bits to a Poisson(1) sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum(2**16 / np.e / np.cumprod([1, *range(1, 12)])), range(2**16)
)


@dataclass(frozen=True)
class _Bootstrap:
    resamples: int
    confidence: float

    def totals(self, seeds: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return each ``_SUM_COLUMNS`` total as observed, followed by its resampled values."""
        unit_matrix = units.reshape(len(seeds), -1)
        sums = np.zeros((len(_WEEKLY_SUMS), 2, 1 + self.resamples))
        for week_index, is_current in enumerate((1, 0)):
            unit_indices = np.flatnonzero(unit_matrix[:, 0] == is_current)
            for batch in map(list, batched(unit_indices, _UNIT_BATCH_SIZE)):
                sums[:, week_index] += unit_matrix[batch, 1:].T @ self._weights(
                    seeds[batch]
                )
        return sums.ravel()

    def intervals(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one project's lower bounds, upper bounds and resample counts, in metric order."""
        totals = dict(zip(_WEEKLY_SUMS, sums.reshape(len(_WEEKLY_SUMS), 2, -1)))
        sample_sizes = np.stack(
            [_metric_sample_size(formula, totals) for formula in _FORMULAS], axis=1
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            values = np.stack(
                [evaluate(formula, totals.get, _safe_divide) for formula in _FORMULAS],
                axis=1,
            )
            observed = values[..., :1]
            resampled = values[..., 1:]
            correction = np.interp(1 / np.maximum(sample_sizes, 2), *self._stretches)
            current, previous = observed + correction * (resampled - observed)
            change = current - previous
            movements = np.where(
                change == 0, 0, change / np.copysign(previous, observed[1])
            )
        replicates = np.sort(
            np.where(totals["pieces"][:, 1:].all(axis=0), movements, np.nan)
        )
        num_valid = np.count_nonzero(~np.isnan(replicates), axis=1)
        tail_index = (num_valid * (1 - self.confidence) / 2).astype(int)
        metric_index = np.arange(len(replicates))
        # Variance cannot be estimated from a single unit, so the t interval is unbounded.
        is_unbounded = sample_sizes.min(axis=0)[:, 0] < 2
        low = np.where(is_unbounded, -np.inf, replicates[metric_index, tail_index])
        return (
            low,
            np.where(
                is_unbounded,
                np.inf,
                replicates[metric_index, num_valid - 1 - tail_index],
            ),
            num_valid,
        )

    def _weights(self, seeds: np.ndarray) -> np.ndarray:
        num_words = self.resamples // 4 + 1
        random_bits = np.stack(
            [
                np.random.SFC64(seed).random_raw(num_words)
                for seed in seeds.view(np.uint64)
            ]
        )
        weights = _POISSON_LOOKUP.astype(float)[
            random_bits.view(np.uint16)[:, : 1 + self.resamples]
        ]
        weights[:, 0] = 1
        return weights

    @cached_property
    def _stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Interpolation table of small-sample correction factors, by ascending 1 / sample size."""
        sample_sizes = np.array([10**9, 1000, 200, 100, 50, *range(30, 1, -1)])
        t_critical = np.array(
            [student_quantile(n - 1, self.confidence) for n in sample_sizes]
        )
        z_critical = NormalDist().inv_cdf((1 + self.confidence) / 2)
        return 1 / sample_sizes, t_critical / z_critical * np.sqrt(
            sample_sizes / (sample_sizes - 1)
        )


def student_quantile(dof: int, confidence: float) -> float:
    """Return the two-sided Student's t critical value for ``dof`` degrees of freedom."""
    # With t = sqrt(dof) * tan(angle), the density of the angle is a power of its cosine.
    edges = np.linspace(0, min(np.pi / 2, 12 / dof**0.5), 10_001)
    cumulative_mass = np.cumsum(np.cos((edges[:-1] + edges[1:]) / 2) ** (dof - 1))
    return dof**0.5 * np.tan(
        np.interp(confidence * cumulative_mass[-1], cumulative_mass, edges[1:])
    )


def bootstrap_movements(
    facts: DataFrame,
    report_date: date,
    resamples: int,
    confidence: float,
    seed: int,
    units_per_bucket: int = UNITS_PER_BUCKET,
) -> DataFrame:
    """Return the unrounded ``movt`` and its confidence interval per comparable project and metric.

    The ``resamples`` column counts resamples with a defined movement. ``units_per_bucket`` bounds
    the work done per bucket and does not affect the result.
    """
    if resamples < 1 or not 0 < confidence < 1:
        raise ValueError(
            "an interval needs a resample and a confidence between 0 and 1"
        )
    bootstrap = _Bootstrap(resamples, confidence)

    def compute_intervals(sums: Iterable[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame(
            map(bootstrap.intervals, sums), columns=["low", "high", "resamples"]
        )

    @F.pandas_udf(_INTERVALS_SCHEMA)
    def intervals_from_units_udf(seeds: pd.Series, units: pd.Series) -> pd.DataFrame:
        return compute_intervals(map(bootstrap.totals, seeds, units))

    @F.pandas_udf("array<double>")
    def totals_from_units_udf(seeds: pd.Series, units: pd.Series) -> pd.Series:
        return pd.Series(map(bootstrap.totals, seeds, units))

    @F.pandas_udf(_INTERVALS_SCHEMA)
    def intervals_from_totals_udf(sums: pd.Series) -> pd.DataFrame:
        return compute_intervals(sums)

    buckets = materialize(
        _bucket_units(
            _build_resampling_units(facts, report_date, seed), units_per_bucket
        )
    )
    single_bucket = buckets.where("parts = 1").withColumn(
        "intervals", intervals_from_units_udf("seeds", "units")
    )
    multi_bucket = buckets.where("parts > 1").withColumn(
        "totals", totals_from_units_udf("seeds", "units")
    )
    multi_bucket = _sum_bucket_totals(multi_bucket).withColumn(
        "intervals", intervals_from_totals_udf("totals")
    )
    columns = [*_GROUP_KEYS, *_SUM_COLUMNS, "intervals"]
    return _explode_metric_intervals(
        single_bucket.select(*columns).union(multi_bucket.select(*columns))
    )


def _build_resampling_units(
    facts: DataFrame, report_date: date, seed: int
) -> DataFrame:
    """Return each unit's contribution to weekly totals and its weight ``seed`` for both weeks."""
    # Rows with a null workflow or agent count as one work item only if they are duplicates.
    unattributed_hash = F.when(
        F.isnull(WORKFLOW_COL) | F.isnull(AGENT_COL), F.xxhash64(*MEASURE_COLS)
    )
    week_keys = [*_GROUP_KEYS, "is_current"]
    unit_columns = ["piece", WORKFLOW_COL, AGENT_COL]
    return (
        report_rows(facts, report_date)
        .dropna(subset=_GROUP_KEYS)
        .withColumn(
            "piece", F.xxhash64(WORKFLOW_COL, AGENT_COL, DATE_COL, unattributed_hash)
        )
        .groupingSets(
            [[*week_keys, column] for column in unit_columns], *week_keys, *unit_columns
        )
        .agg(
            *distinct_count_totals(),
            *(
                F.expr(f"if(piece IS NULL, NULL, {aggregate}) AS {name}")
                for name, aggregate in {"pieces": "1", **MEASURE_TOTALS}.items()
            ),
        )
        .withColumn("seed", F.xxhash64(F.lit(seed), PROJECT_COL, *unit_columns))
    )


def _bucket_units(units: DataFrame, units_per_bucket: int) -> DataFrame:
    """Hash each comparable project's units into ``parts`` buckets, based on its unit count."""
    units = materialize(units)
    bucket_counts = units.groupBy(*_GROUP_KEYS).agg(
        F.ceil(F.count("*") / units_per_bucket).alias("parts"),
        F.expr("min(is_current) != max(is_current) AS is_comparable"),
    )
    values = F.array(
        F.col("is_current").cast("double"), *map(F.zeroifnull, _WEEKLY_SUMS)
    )
    sorted_units = F.sort_array(
        F.collect_list(F.struct("seed", values.alias("values")))
    ).alias("listed")
    return (
        join_lookup(units, bucket_counts.where("is_comparable"), _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, "parts", F.pmod("seed", "parts"))
        .agg(sorted_units, *sum_both_weeks(_WEEKLY_SUMS))
        .withColumns(
            {"seeds": F.col("listed.seed"), "units": F.flatten("listed.values")}
        )
        .select(*_GROUP_KEYS, "parts", *_SUM_COLUMNS, "seeds", "units")
    )


def _sum_bucket_totals(buckets: DataFrame) -> DataFrame:
    """Sum each project's ``totals`` element-wise, with partial aggregation before the shuffle."""
    elements = buckets.select(
        *_GROUP_KEYS, F.posexplode_outer("totals").alias("place", "total")
    )
    elements = elements.groupBy(*_GROUP_KEYS, "place").agg(*sum_totals(["total"]))
    totals = F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias(
        "totals"
    )
    observed_totals = buckets.groupBy(*_GROUP_KEYS).agg(*sum_totals(_SUM_COLUMNS))
    return elements.groupBy(*_GROUP_KEYS).agg(totals).join(observed_totals, _GROUP_KEYS)


def _metric_sample_size(formula: Formula, totals: dict[str, np.ndarray]) -> np.ndarray:
    """Return the number of units that contribute to a metric in each week."""
    last_operand = evaluate(formula, str, lambda _, divisor: divisor)
    if last_operand in ("workflows", "agents"):
        return totals[last_operand][:, :1]
    item_counts = totals["pieces"][:, :1]
    return (
        np.minimum(item_counts, totals[last_operand][:, :1])
        if last_operand.endswith("_rows")
        else item_counts
    )


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return np.where(divisor == 0, np.nan, dividend / divisor)


def _explode_metric_intervals(projects: DataFrame) -> DataFrame:
    observed_values = (
        F.struct(
            F.lit(metric.name).alias("metric"),
            metric.value().cast("double").alias("value"),
            metric.value("{0}_prev").cast("double").alias("value_prev"),
        )
        for metric in METRICS
    )
    metrics = projects.select(
        "*", F.posexplode(F.array(*observed_values)).alias("place", "actual")
    )
    resamples = F.get("intervals.resamples", "place")
    movement = relative_change("actual.value")
    # Round so floating-point error around a movement of exactly 0 is not flagged as significant.
    low, high = (
        F.when(
            movement.isNotNull() & (resamples > 0), F.round(F.get(bounds, "place"), 12)
        )
        for bounds in ("intervals.low", "intervals.high")
    )
    return metrics.select(
        *_GROUP_KEYS,
        "actual.metric",
        movement.alias("movt"),
        low.alias("movt_low"),
        high.alias("movt_high"),
        resamples.alias("resamples"),
        F.coalesce((low > 0) | (high < 0), F.lit(False)).alias("is_significant"),
    )


def movement_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    resamples: int = 4000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute confidence intervals for the eight movements of every comparable project."""
    facts = read_facts(spark, data_dir)
    return bootstrap_movements(facts, report_date, resamples, confidence, seed)
