"""Forecast each project's submissions for the report week.

The forecast is an exponentially weighted mean of the last four weeks times a growth factor. Decay
and growth are shared by all projects and fitted to minimize absolute error on earlier weeks, which
is far more robust to holidays and discontinued projects than squared error.
"""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, PROJECT_COL, SUBMISSIONS_COL
from weekbeat.functions.numbers import sum_or_zero
from weekbeat.operators.weeks import delivered_between
from weekbeat.periods import FIRST_REAL_DAY, REPORT_DATE
from weekbeat.sources.datasets import write_dataset, write_record
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize, resolve_output_dir

LAGS = 4
DECAYS = [step / 20 for step in range(1, 21)]
GROWTH_STEP = 0.001


@dataclass(frozen=True)
class SmoothingModel:
    """Fitted forecast parameters. The defaults apply when there is no training data."""

    decay: float = 0.25
    growth: float = 1.0


def build_weekly_examples(facts: DataFrame, report_date: date) -> DataFrame:
    """Build lag features for each project and week with data in the preceding ``LAGS`` weeks.

    ``lag_0`` is the week's own submission total. ``weeks_ago`` is 0 for the report week.
    """
    weeks_ago = F.floor((F.datediff(F.lit(report_date), DATE_COL) - 1) / 7)
    lag = F.col("lag")
    return (
        facts.filter(
            delivered_between(FIRST_REAL_DAY, report_date) & F.isnotnull(PROJECT_COL)
        )
        .groupBy(PROJECT_COL, weeks_ago.alias("age"))
        .agg(F.sum(SUBMISSIONS_COL).alias("total"))
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(LAGS))))
        .groupBy(PROJECT_COL, (F.col("age") - lag).alias("weeks_ago"))
        .agg(
            F.bool_or(lag > 0).alias("has_past"),
            *(
                sum_or_zero(F.when(lag == weeks, F.col("total"))).alias(f"lag_{weeks}")
                for weeks in range(LAGS + 1)
            ),
        )
        .filter("has_past AND weeks_ago >= 0")
    )


def fit_smoothing(examples: DataFrame) -> SmoothingModel:
    """Grid search the decay on all weeks before the report week, fitting growth for each value.

    The growth that minimizes absolute error is the median ratio of actual total to smoothed level,
    weighted by that level. Ratios are bucketed on a fine log scale to keep window partitions small.
    """
    ratio = F.try_divide("lag_0", "level")
    bucketed_ratio = F.exp(F.rint(F.ln(ratio) / GROWTH_STEP) * GROWTH_STEP)
    ratios = (
        examples.filter("weeks_ago > 0")
        .withColumn("decay", F.explode(F.lit(DECAYS)))
        .withColumn("level", _smoothed_level(F.col("decay")))
        .groupBy("decay", F.zeroifnull(bucketed_ratio).alias("ratio"))
        .agg(F.sum("level").alias("level"), F.sum("lag_0").alias("actual"))
    )
    by_decay = Window.partitionBy("decay")
    reaches_median = 2 * F.sum("level").over(by_decay.orderBy("ratio")) > F.sum(
        "level"
    ).over(by_decay)
    growth = F.min(F.when(F.col("past_half"), F.col("ratio"))).over(by_decay)
    candidates = (
        ratios.withColumn("past_half", reaches_median)
        .withColumn("growth", F.coalesce(growth, F.lit(SmoothingModel.growth)))
        .groupBy("decay", "growth")
        .agg(F.expr("sum(abs(actual - growth * level)) AS error"))
    )
    best = candidates.orderBy("error", "decay").first()
    return SmoothingModel(best.decay, best.growth) if best else SmoothingModel()


def forecast(examples: DataFrame, model: SmoothingModel) -> DataFrame:
    """Return each project's report week forecast with its previous week and actual totals."""
    return examples.filter("weeks_ago = 0").select(
        PROJECT_COL,
        F.col("lag_1").alias("last_week_submissions"),
        F.col("lag_0").alias("actual_submissions"),
        (model.growth * _smoothed_level(F.lit(model.decay))).alias(
            "forecast_submissions"
        ),
    )


def _smoothed_level(decay: Column) -> Column:
    weights = {f"lag_{weeks}": F.pow(decay, weeks) for weeks in range(1, LAGS + 1)}
    mean = sum(F.col(lag) * weight for lag, weight in weights.items()) / sum(
        weights.values()
    )
    return F.greatest(mean, F.lit(0.0))


def submission_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each project's submissions in the report week from earlier weeks only.

    Writes ``forecast_model`` and ``forecast_error``. The latter includes the error of a naive
    baseline that repeats the previous week's total.
    """
    output_path = resolve_output_dir(spark, output_dir)
    examples = materialize(
        build_weekly_examples(read_facts(spark, data_dir), report_date)
    )
    model = fit_smoothing(examples)
    write_record(spark, asdict(model), output_path, "forecast_model")

    forecasts = forecast(examples, model)
    errors = forecasts.selectExpr(
        "count(*) AS projects",
        "sum(abs(actual_submissions - forecast_submissions)) AS forecast_error",
        "sum(abs(actual_submissions - last_week_submissions)) AS last_week_error",
    )
    write_dataset(errors, output_path, "forecast_error")
    return forecasts
