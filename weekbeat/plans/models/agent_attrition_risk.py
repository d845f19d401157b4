"""Predict attrition risk for active agents.

A logistic regression uses an agent's attendance in one fortnight to predict whether they will have
no deliveries in the next. The fortnight before the report date is held out for evaluation, and the
training labels come from all earlier weeks.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, DATE_COL
from weekbeat.operators.weeks import delivered_between
from weekbeat.periods import FIRST_REAL_DAY, REPORT_DATE
from weekbeat.sources.datasets import create_literal_df, write_dataset, write_record
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize, resolve_output_dir

FEATURES = ["active_days", "last_week_days", "idle_days"]
FORTNIGHT_DAYS = 14
BITMAP_STEP_DAYS = 28

# Two pseudo-observations keep the fit well defined when a class is missing from the training data.
_PRIOR_EXAMPLES = [
    {"active_days": 1, "last_week_days": 0, "idle_days": 13, "label": 1.0},
    {"active_days": 14, "last_week_days": 7, "idle_days": 0, "label": 0.0},
]


def build_attendance_bitmaps(facts: DataFrame, report_date: date) -> DataFrame:
    """Encode agents' active days as bitmaps: bit n is ``start`` + n + 1 days before the report.

    A bitmap starts every four weeks and spans eight, so any two consecutive fortnights fit in one.
    """
    activity = facts.filter(delivered_between(FIRST_REAL_DAY, report_date)).dropna(
        subset=[AGENT_COL]
    )
    start = F.col("age") - F.col("age") % BITMAP_STEP_DAYS
    return (
        activity.withColumn("age", F.datediff(F.lit(report_date), DATE_COL) - 1)
        .withColumn("start", F.explode(F.array(start, start - BITMAP_STEP_DAYS)))
        .filter("start >= 0")
        .groupBy(AGENT_COL, "start")
        .agg(F.expr("bit_or(shiftleft(1L, age - start))").alias("calendar"))
    )


def build_weekly_examples(bitmaps: DataFrame) -> DataFrame:
    """Build labeled examples for agents active in the fortnight before each cutoff.

    The label is 1 if the agent was inactive in the next fortnight. There is one ``cutoff`` per
    week of history, expressed in days before the report date.
    """
    fortnight_mask = 2**FORTNIGHT_DAYS - 1
    week_mask = 2**7 - 1
    return (
        bitmaps.withColumn(
            "shift", F.explode(F.lit(list(range(0, BITMAP_STEP_DAYS, 7))))
        )
        .withColumn(
            "days",
            F.expr(
                f"shiftright(calendar, shift + {FORTNIGHT_DAYS}) & {fortnight_mask}"
            ),
        )
        .filter("days != 0")
        .selectExpr(
            AGENT_COL,
            f"start + shift + {FORTNIGHT_DAYS} AS cutoff",
            "bit_count(days) AS active_days",
            f"bit_count(days & {week_mask}) AS last_week_days",
            "bit_count((days & -days) - 1) AS idle_days",
            f"(shiftright(calendar, shift) & {fortnight_mask}) = 0 AS has_left",
        )
        .withColumn("label", F.col("has_left").cast("double"))
    )


def fit_attrition(examples: DataFrame) -> PipelineModel:
    """Fit on count-weighted attendance patterns: under 2,000 rows for any number of agents."""
    labeled = examples.select(*FEATURES, "label")
    labeled = labeled.unionByName(
        create_literal_df(examples.sparkSession, _PRIOR_EXAMPLES)
    )
    pattern_counts = labeled.groupBy(*labeled.columns).count()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # Unlike GeneralizedLinearRegression, this solver does not diverge when the counts are large.
    regression = LogisticRegression(family="binomial", weightCol="count", regParam=1e-3)
    # A deterministic row order makes the fit exactly reproducible.
    training_data = materialize(
        pattern_counts.coalesce(1).sortWithinPartitions(*labeled.columns)
    )
    return Pipeline(stages=[assembler, regression]).fit(training_data)


def agent_attrition_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual attrition for agents active a fortnight before the report date.

    Writes ``attrition_model``, ``attrition_risks`` and ``attrition_quality``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    bitmaps = materialize(
        build_attendance_bitmaps(read_facts(spark, data_dir), report_date)
    )
    examples = build_weekly_examples(bitmaps)
    model = fit_attrition(examples.filter(F.col("cutoff") >= 2 * FORTNIGHT_DAYS))
    model.write().overwrite().save(f"{output_path}/attrition_model")

    predictions = model.transform(examples.filter(F.col("cutoff") == FORTNIGHT_DAYS))
    risk = vector_to_array(F.col("probability"))[1]
    risks = predictions.select(AGENT_COL, "active_days", "has_left", risk.alias("risk"))
    risks = write_dataset(risks, output_path, "attrition_risks")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(
        risks.withColumn("label", F.col("has_left").cast("double"))
    )
    write_record(spark, {"area_under_roc": auc}, output_path, "attrition_quality")
    return risks
