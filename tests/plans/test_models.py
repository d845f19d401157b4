"""Tests for the models, validated against reference solutions and held-out weeks."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, sql_rows
from tests.support.tables import LAST_WEEK, THIS_WEEK, make_fact
from weekbeat.columns import DATE_COL, SCORE_COL, SUBMISSIONS_COL
from weekbeat.plans.models.agent_attrition_risk import (
    agent_attrition_risk,
    fit_attrition,
)
from weekbeat.plans.models.difficulty_adjusted_scores import difficulty_adjusted_scores
from weekbeat.plans.models.project_peer_clusters import FEATURES, project_peer_clusters
from weekbeat.plans.models.quality_score_imputation import quality_score_imputation
from weekbeat.plans.models.rejection_odds_model import rejection_odds_model
from weekbeat.plans.models.submission_forecast import submission_forecast
from weekbeat.plans.models.submission_nowcast import submission_nowcast
from weekbeat.sources.tables import FACTS, read_facts, table_path

VALID_ROW_PREDICATE = """total_submission_count > 0 AND avg_submission_duration_minutes > 0
    AND total_rejection_count BETWEEN 0 AND total_submission_count"""


@pytest.fixture
def altered_sample(spark, sample_dir, tmp_path):
    """Provide a function that writes a transformed copy of the sample facts and returns its data directory."""

    def write_facts(transform) -> str:
        transform(read_facts(spark, sample_dir)).write.parquet(
            table_path(str(tmp_path), FACTS)
        )
        return str(tmp_path)

    return write_facts


def compute_reference_scores(data_dir: str) -> dict:
    rows = sql_rows(
        data_dir,
        """SELECT user_employee_code AS agent, project_id::TEXT AS workflow, avg_score
           FROM agent_productivity
           WHERE agent IS NOT NULL AND workflow IS NOT NULL AND avg_score BETWEEN 0 AND 100""",
    )
    entities = sorted(
        {pair for row in rows for pair in zip(("agent", "workflow"), row)}
    )
    column_index = {entity: i for i, entity in enumerate(entities)}
    design = np.zeros((len(rows), len(entities)))
    for i, (agent, workflow, _) in enumerate(rows):
        design[
            i, [column_index["agent", agent], column_index["workflow", workflow]]
        ] = 1
    scores = np.array([row[2] for row in rows])
    counts = design.sum(axis=0)
    regularized_gram = design.T @ design + 10 * np.eye(len(entities))
    adjusted = scores.mean() + np.linalg.solve(
        regularized_gram, design.T @ (scores - scores.mean())
    )
    return {
        entity: (count, pytest.approx(total / count), pytest.approx(score, rel=5e-4))
        for entity, count, total, score in zip(
            entities, counts, design.T @ scores, adjusted
        )
    }


def test_adjusted_scores_match_closed_form_ridge_regression(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in difficulty_adjusted_scores(spark, data_dir).collect()
    }

    assert actual == compute_reference_scores(data_dir)


def test_adjusted_score_near_zero_is_within_relative_tolerance(spark, tables):
    rng = random.Random(0)
    rows = [make_fact(agent="lost", workflow=i % 40, score=0) for i in range(3000)]
    rows += [
        make_fact(
            agent=str(rng.randrange(60)),
            workflow=rng.randrange(40),
            score=rng.randint(70, 99),
        )
        for _ in range(9000)
    ]

    scores = difficulty_adjusted_scores(spark, tables.add(FACTS, rows).path).collect()

    assert min(abs(row.adjusted_score) for row in scores) < 25
    assert {row[:2]: row[2:] for row in scores} == compute_reference_scores(tables.path)


def test_odds_ratios_match_newtons_method_on_all_rows(spark, data_dir, output_dir):
    rows = sql_rows(
        data_dir,
        f"""SELECT total_submission_count, total_rejection_count, 1,
                delivery_date - min(delivery_date) OVER (PARTITION BY user_employee_code) < 14,
                isodow(delivery_date) > 5, ln(avg_submission_duration_minutes)
            FROM agent_productivity
            WHERE {VALID_ROW_PREDICATE} AND user_employee_code IS NOT NULL
                AND delivery_date BETWEEN '2024-10-14' AND '2025-03-02'""",
    )
    data = np.array(rows, dtype=float)
    trials = data[:, 0]
    rejections = data[:, 1]
    design = data[:, 2:]
    coefficients = np.zeros(4)
    for _ in range(25):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        hessian = (design.T * trials * probability * (1 - probability)) @ design
        coefficients += np.linalg.solve(
            hessian, design.T @ (rejections - trials * probability)
        )

    odds_ratios = dict(
        rejection_odds_model(spark, data_dir, output_dir=output_dir).collect()
    )

    expected = dict(
        zip(["intercept", "newcomer", "weekend", "log_minutes"], np.exp(coefficients))
    )
    assert odds_ratios == pytest.approx(expected, rel=1e-5)
    assert spark.read.parquet(f"{output_dir}/rejection_coefficients").count() == 4


def test_odds_model_handles_degenerate_input(spark, tables):
    tables.add(FACTS, [make_fact(rejections=0)] * 3)

    assert rejection_odds_model(spark, tables.path).count() == 4


def test_attrition_risk_returns_active_agents_with_labels(spark, data_dir):
    expected = sql_rows(
        data_dir,
        """SELECT user_employee_code,
               count(DISTINCT delivery_date) FILTER (delivery_date <= '2025-02-16') AS days,
               max(delivery_date) <= '2025-02-16', true
           FROM agent_productivity
           WHERE user_employee_code IS NOT NULL
               AND delivery_date BETWEEN '2025-02-03' AND '2025-03-02'
           GROUP BY 1 HAVING days > 0""",
    )

    risks = agent_attrition_risk(spark, data_dir)

    assert_rows(risks.withColumn("risk", F.col("risk").between(0, 1)), expected)


def test_attrition_risk_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, altered_sample, output_dir
):
    risks = agent_attrition_risk(spark, sample_dir, output_dir=output_dir).collect()

    churned_risks, retained_risks = (
        [row.risk for row in risks if row.has_left == label] for label in (1, 0)
    )
    auc = (np.sign(np.subtract.outer(churned_risks, retained_risks)).mean() + 1) / 2
    assert auc >= 0.8
    stored_metrics = spark.read.parquet(f"{output_dir}/attrition_quality").first()
    assert stored_metrics.area_under_roc == pytest.approx(auc)
    assert PipelineModel.load(f"{output_dir}/attrition_model").stages

    no_holdout_risks = agent_attrition_risk(
        spark, altered_sample(lambda df: df.where(F.col(DATE_COL) < LAST_WEEK))
    )
    assert {row[0]: row.risk for row in no_holdout_risks.collect()} == {
        row[0]: row.risk for row in risks
    }


def test_attrition_model_recovers_coefficients_with_millions_of_agents(spark):
    training_data = spark.range(3_000_000).selectExpr(
        "1 + id % 5 AS active_days",
        "id % 2 AS last_week_days",
        "id % 13 AS idle_days",
        "double(pmod(hash(id), 1000) < 1000 / (1 + exp(4 - 0.5 * (id % 13)))) AS label",
    )

    regression = fit_attrition(training_data).stages[-1]

    assert list(regression.coefficients) == pytest.approx([0, 0, 0.5], abs=0.02)


def test_imputation_covers_all_recent_work_items(spark, data_dir):
    expected = sql_rows(
        data_dir,
        """SELECT project_id, user_employee_code, delivery_date,
               avg(avg_score) FILTER (avg_score BETWEEN 0 AND 100), true
           FROM agent_productivity
           WHERE project_id IS NOT NULL AND user_employee_code IS NOT NULL
               AND delivery_date >= '2025-02-24'
           GROUP BY 1, 2, 3""",
    )

    scores = quality_score_imputation(spark, data_dir)

    in_range = F.col("predicted_score").between(0, 100)
    assert_rows(scores.withColumn("predicted_score", in_range), expected)


def test_imputed_scores_beat_mean_baseline_without_label_leakage(
    spark, sample_dir, altered_sample, output_dir
):
    ((mean,),) = sql_rows(
        sample_dir,
        """SELECT avg(avg_score) FROM agent_productivity
           WHERE avg_score BETWEEN 0 AND 100 AND delivery_date < '2025-02-24'""",
    )

    scores = quality_score_imputation(spark, sample_dir, output_dir=output_dir)

    holdout = scores.select("actual_score", "predicted_score").dropna()
    actual, predicted = np.array(holdout.collect()).T
    errors = [
        np.sqrt(np.mean((actual - estimate) ** 2)) for estimate in (predicted, mean)
    ]
    assert errors[0] <= 0.8 * errors[1]
    assert_rows(
        spark.read.parquet(f"{output_dir}/score_error"), [(len(actual), *errors)]
    )

    training_scores = F.when(F.col(DATE_COL) < THIS_WEEK, F.col(SCORE_COL))
    masked_dir = altered_sample(lambda df: df.withColumn(SCORE_COL, training_scores))
    expected = scores.drop("actual_score").collect()
    assert_rows(
        quality_score_imputation(spark, masked_dir).drop("actual_score"), expected
    )


def test_forecast_covers_projects_active_in_previous_four_weeks(spark, data_dir):
    expected = sql_rows(
        data_dir,
        """SELECT project_group_id,
               coalesce(sum(submissions) FILTER (days_back BETWEEN 8 AND 14), 0),
               coalesce(sum(submissions) FILTER (days_back BETWEEN 1 AND 7), 0), true
           FROM (
               SELECT project_group_id, total_submission_count AS submissions,
                   DATE '2025-03-03' - delivery_date AS days_back
               FROM agent_productivity WHERE project_group_id IS NOT NULL
           )
           GROUP BY 1 HAVING bool_or(days_back BETWEEN 8 AND 35)""",
    )

    forecasts = submission_forecast(spark, data_dir)

    in_range = F.col("forecast_submissions").between(0, 1e12)
    assert_rows(forecasts.withColumn("forecast_submissions", in_range), expected)


def test_forecast_is_comparable_to_naive_baseline_without_label_leakage(
    spark, sample_dir, altered_sample, output_dir
):
    forecasts = submission_forecast(spark, sample_dir, output_dir=output_dir)

    _, last_week, actual, forecast = np.array(forecasts.collect()).T
    errors = [np.abs(actual - estimate).sum() for estimate in (forecast, last_week)]
    assert errors[0] <= 1.1 * errors[1]
    assert_rows(
        spark.read.parquet(f"{output_dir}/forecast_error"), [(len(actual), *errors)]
    )

    perturbed_submissions = F.when(F.col(DATE_COL) >= THIS_WEEK, 3).otherwise(
        1
    ) * F.col(SUBMISSIONS_COL)
    perturbed_dir = altered_sample(
        lambda df: df.withColumn(SUBMISSIONS_COL, perturbed_submissions)
    )
    expected = forecasts.drop("actual_submissions").collect()
    assert_rows(
        submission_forecast(spark, perturbed_dir).drop("actual_submissions"), expected
    )


@pytest.mark.parametrize("growth", [0.75, 1.06, 1.3])
def test_forecast_learns_constant_growth_rate(spark, tables, growth):
    rows = [
        make_fact(
            day=THIS_WEEK - timedelta(weeks=weeks_ago),
            submissions=1000 / growth**weeks_ago,
        )
        for weeks_ago in range(1, 20)
    ]

    (project,) = submission_forecast(spark, tables.add(FACTS, rows).path).collect()

    assert project.forecast_submissions == pytest.approx(1000, rel=0.01)


@pytest.mark.parametrize(
    "job, column",
    [
        (submission_forecast, "forecast_submissions"),
        (agent_attrition_risk, "risk"),
        (submission_nowcast, "expected_submissions"),
    ],
)
def test_training_includes_oldest_weeks_of_sixty_week_history(
    spark, tables, job, column
):
    def make_weekly_fact(weeks_ago: int, days_late: int, **overrides) -> dict:
        day = THIS_WEEK - timedelta(weeks=weeks_ago)
        return make_fact(
            day=day,
            loaded_at=datetime.fromordinal(day.toordinal() + days_late),
            **overrides,
        )

    recent_result = job(
        spark, tables.add(FACTS, [make_weekly_fact(n, 1) for n in range(50)]).path
    ).first()
    oldest_rows = [
        make_weekly_fact(n, 20, project=2, agent="bo", submissions=1e9 / 1.2**n)
        for n in range(50, 60)
    ]

    full_history_result = job(spark, tables.add(FACTS, oldest_rows).path).first()

    assert full_history_result[column] != pytest.approx(recent_result[column], rel=0.05)


def test_nowcast_is_closer_to_final_total_than_observed_count(spark, sample_dir):
    ((final_total,),) = sql_rows(
        sample_dir,
        """SELECT sum(total_submission_count) FROM agent_productivity
           WHERE project_group_id IS NOT NULL
               AND delivery_date BETWEEN '2025-01-27' AND '2025-02-02'""",
    )

    projects = submission_nowcast(spark, sample_dir, report_date=date(2025, 2, 3))

    observed, nowcast = projects.agg(
        F.sum("seen_submissions"), F.sum("expected_submissions")
    ).first()
    assert abs(nowcast - final_total) < abs(observed - final_total) / 2


def test_project_features_are_computed_from_valid_rows(spark, data_dir):
    expected = sql_rows(
        data_dir,
        f"""SELECT project_group_id, ln(sum(total_submission_count)),
                ln(avg(avg_submission_duration_minutes)),
                sum(total_rejection_count) / sum(total_submission_count), true
            FROM agent_productivity
            WHERE {VALID_ROW_PREDICATE} AND project_group_id IS NOT NULL GROUP BY 1""",
    )

    projects = project_peer_clusters(spark, data_dir)

    assert_rows(
        projects.withColumn("cluster", F.col("cluster").between(0, 4)), expected
    )


def test_peer_clusters_have_low_within_cluster_variance(spark, sample_dir, output_dir):
    projects = project_peer_clusters(
        spark, sample_dir, output_dir=output_dir
    ).toPandas()

    features = projects[list(FEATURES)].to_numpy()
    labels = projects.cluster.to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    stored_sizes = spark.read.parquet(f"{output_dir}/cluster_centres").select(
        "cluster", "projects"
    )
    assert_rows(stored_sizes, Counter(labels.tolist()).items())


def test_identical_projects_share_one_cluster(spark, tables):
    tables.add(FACTS, [make_fact(project=project) for project in range(3)])

    assert (
        project_peer_clusters(spark, tables.path).select("cluster").distinct().count()
        == 1
    )
