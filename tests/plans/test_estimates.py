"""Tests for the approximate jobs, compared with exact brute-force results."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, sql_rows
from tests.support.tables import LAST_WEEK, THIS_WEEK, make_fact
from weekbeat.functions.numbers import relative_change
from weekbeat.jobs import load_reference_sql
from weekbeat.operators.metrics import METRIC_NAMES
from weekbeat.operators.movers import CURRENT, PREVIOUS, unpivot_metrics
from weekbeat.operators.summary import summarize_report
from weekbeat.periods import REPORT_DATE
from weekbeat.plans.estimates.approx_busiest_workflows import (
    approx_busiest_workflows,
    find_busy_workflows,
)
from weekbeat.plans.estimates.approx_headline_counts import (
    approx_headline_counts,
    estimate_counts,
)
from weekbeat.plans.estimates.approx_metric_percentiles import (
    PROFILED_COLUMNS,
    approx_metric_percentiles,
    estimate_percentiles,
)
from weekbeat.plans.estimates.approx_trailing_agents import (
    approx_trailing_agents,
    estimate_trailing_agents,
    build_agent_sketches,
)
from weekbeat.plans.estimates.clipped_duration_baselines import clip_durations
from weekbeat.plans.estimates.movement_confidence_intervals import (
    bootstrap_movements,
    movement_confidence_intervals,
    student_quantile,
)
from weekbeat.plans.estimates.quality_review_sample import (
    draw_sample,
    quality_review_sample,
)
from weekbeat.plans.estimates.workflow_duration_percentiles import weighted_percentiles
from weekbeat.sources.tables import read_facts

DATED_FACTS_SQL = f"({load_reference_sql('dated_facts')})"


def test_approx_counts_are_within_tolerance(spark, data_dir):
    (exact,) = sql_rows(data_dir, load_reference_sql("headline_counts"))

    assert approx_headline_counts(spark, data_dir).first() == pytest.approx(
        exact, rel=0.03
    )


def test_high_cardinality_approx_counts_do_not_depend_on_partitioning(spark):
    df = spark.range(400_000).selectExpr(
        "bigint(NULL) AS project_group_id",
        "id AS project_id",
        "hex(id div 2) AS user_employee_code",
    )

    estimates = estimate_counts(df).first()

    assert estimates == pytest.approx((0, 400_000, 200_000), rel=0.03)
    assert estimate_counts(df.repartition(7)).first() == estimates


def test_busiest_workflows_include_all_heavy_hitters_and_exclude_rare_workflows(
    spark, data_dir
):
    exact = sql_rows(
        data_dir,
        f"""SELECT week_start, project_id, count(*) AS n, sum(n) OVER (PARTITION BY week_start)
            FROM {DATED_FACTS_SQL} WHERE project_id IS NOT NULL GROUP BY 1, 2""",
    )

    actual = {
        row[:2]: row[2:] for row in approx_busiest_workflows(spark, data_dir).collect()
    }

    for week, workflow, row_count, week_row_count in exact:
        if estimate := actual.pop((week, workflow), None):
            assert row_count * 1000 >= week_row_count == estimate[1]
            assert abs(estimate[0] - row_count) <= math.ceil(week_row_count / 1000)
        else:
            assert row_count * 500 < week_row_count
    assert not actual


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(1, 200_001).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 2000 = 1 THEN -2 ELSE id END AS project_id",
        "DATE '2025-02-24' AS delivery_date",
    )

    (heavy_hitter,) = find_busy_workflows(df).collect()

    assert heavy_hitter.project_id == -1
    assert heavy_hitter.estimated_rows == pytest.approx(400, abs=200)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT project_group_id, measure, list(value ORDER BY value)
           FROM (UNPIVOT agent_productivity ON COLUMNS('^avg_') INTO NAME measure VALUE value)
           GROUP BY 1, 2""",
    )

    actual = {
        row[:2]: row[2:] for row in approx_metric_percentiles(spark, data_dir).collect()
    }

    assert len(actual) == len(exact)
    for project, measure, values in exact:
        count, *estimates = actual[project, measure]
        assert count == len(values)
        for quantile, estimate in zip((0.10, 0.50, 0.95), estimates, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_approx_percentiles_are_within_tolerance_for_large_project(spark):
    df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(
        "1L AS project_group_id",
        *(f"double(id * 7919 % 1000000) AS {name}" for name in PROFILED_COLUMNS),
    )

    for row in estimate_percentiles(df).collect():
        assert row[2:] == pytest.approx(
            (1_000_000, 100_000, 500_000, 950_000), abs=10_000
        )


def test_trailing_agent_estimates_match_exact_counts_and_stored_sketches(
    spark, data_dir, output_dir
):
    exact = sql_rows(
        data_dir,
        f"""WITH visits AS (
                SELECT DISTINCT project_group_id AS id, week_start, user_employee_code AS agent
                FROM {DATED_FACTS_SQL}
            )
            SELECT id, week,
                count(DISTINCT agent) FILTER (week_start = week),
                count(DISTINCT agent) FILTER (week - week_start <= 21),
                count(DISTINCT agent)
            FROM (SELECT DISTINCT id, week_start AS week FROM visits) JOIN visits USING (id)
            WHERE week_start <= week GROUP BY 1, 2""",
    )

    result = approx_trailing_agents(spark, data_dir, output_dir=output_dir).collect()

    actual = {row[:2]: row[2:] for row in result}
    assert actual == {row[:2]: pytest.approx(row[2:], rel=0.05) for row in exact}
    assert_rows(
        estimate_trailing_agents(spark.read.parquet(f"{output_dir}/agent_sketches")),
        result,
    )


def test_agent_sketch_size_is_bounded_for_large_team(spark):
    df = spark.range(300_000).selectExpr(
        "1L AS project_group_id",
        "hex(id % 200000) AS user_employee_code",
        "date_add(DATE '2025-02-17', int(id div 150000) * 7) AS delivery_date",
    )

    sketches = build_agent_sketches(df)

    assert all(len(row.sketch) < 20_000 for row in sketches.collect())
    latest = (
        estimate_trailing_agents(sketches).where(f"week_start = '{THIS_WEEK}'").first()
    )
    assert latest[2:] == pytest.approx((150_000, 200_000, 200_000), rel=0.05)


def reference_sigma_clip(durations: list[float]) -> tuple:
    values = [Fraction(minutes) for minutes in durations]
    while True:
        mean, variance = statistics.mean(values), statistics.pvariance(values)
        inliers = [
            minutes for minutes in values if (minutes - mean) ** 2 <= 9 * variance
        ]
        if inliers == values:
            return (
                len(values),
                len(durations) - len(values),
                float(mean),
                math.sqrt(variance),
            )
        values = inliers


def test_sigma_clipping_matches_exact_arithmetic(spark, data_dir):
    workflows = sql_rows(
        data_dir,
        """SELECT project_id, list(avg_submission_duration_minutes) FROM agent_productivity
           WHERE project_id IS NOT NULL AND avg_submission_duration_minutes > 0 GROUP BY 1""",
    )

    assert_rows(
        clip_durations(read_facts(spark, data_dir)),
        [
            (workflow, *reference_sigma_clip(durations))
            for workflow, durations in workflows
        ],
    )


@pytest.mark.parametrize("small_rows", [0, 15, 10_000])
def test_sigma_clipping_does_not_depend_on_small_workflow_threshold(
    facts_of, small_rows
):
    rng = random.Random(0)
    workflows = {
        "constant": [0.1] * 30,
        "single": [7.0],
        "exactly three deviations": [5.1] * 9 + [5.3],
        "one outlier hides the next": [1.0] * 20
        + [10.0**power for power in range(1, 6)],
        "outliers on both sides": [100.0, 101.0] * 20 + [1.0, 230.0],
        "all in one band": [5 + rng.lognormvariate(0, 1) / 1e5 for _ in range(300)],
        "all in one part of it": [
            1 + rng.lognormvariate(0, 1) / 1e8 for _ in range(300)
        ],
        "long tail": [rng.lognormvariate(0, 0.7) for _ in range(3000)],
    }
    rows = [
        make_fact(workflow=workflow, minutes=minutes)
        for workflow, durations in enumerate(workflows.values())
        for minutes in [*durations, 0, -1, None]
    ]

    assert_rows(
        clip_durations(facts_of(rows), small_rows),
        [
            (workflow, *reference_sigma_clip(values))
            for workflow, values in enumerate(workflows.values())
        ],
    )


def test_weighted_percentile_is_first_duration_to_reach_cumulative_weight(facts_of):
    weights = {1.0: 5, 1.001: 4, 400.0: 1}
    rows = [
        make_fact(minutes=minutes, submissions=weight)
        for minutes, weight in weights.items()
    ]

    assert_rows(weighted_percentiles(facts_of(rows)), [(10, 10, 1.0, 1.001, 400.0)])


def test_sample_has_up_to_five_unscored_work_items_per_project_week(
    spark, data_dir, output_dir
):
    candidates = set(
        sql_rows(
            data_dir,
            f"""SELECT project_group_id, project_id, user_employee_code, delivery_date, week_start
                FROM {DATED_FACTS_SQL} GROUP BY ALL HAVING count(avg_score) = 0""",
        )
    )
    candidates = {work_item for work_item in candidates if None not in work_item}
    stratum_sizes = Counter((work_item[0], work_item[4]) for work_item in candidates)

    sample = quality_review_sample(spark, data_dir, output_dir=output_dir).collect()

    assert len(candidates & {row[:5] for row in sample}) == len(sample)
    assert Counter((row[0], *row[4:]) for row in sample) == {
        (*stratum, size, size / min(size, 5)): min(size, 5)
        for stratum, size in stratum_sizes.items()
    }
    assert_rows(spark.read.parquet(f"{output_dir}/review_list"), sample)


def test_sample_is_uniform_and_ignores_duplicates_and_row_order(facts_of):
    rows = [
        make_fact(project=project, day=THIS_WEEK + timedelta(days=weekday), score=None)
        for project in range(700)
        for weekday in range(7)
    ]

    sample = draw_sample(facts_of(rows), size=1).collect()

    weekday_counts = Counter(row.delivery_date for row in sample)
    assert list(weekday_counts.values()) == pytest.approx([100] * 7, abs=35)
    assert_rows(draw_sample(facts_of(rows[::-1] + rows[::7] * 9), size=1), sample)


def test_confidence_intervals_contain_reported_movements(spark, data_dir):
    summary = summarize_report(read_facts(spark, data_dir), REPORT_DATE)
    comparable = summary.where("num_workflows_prev IS NOT NULL")
    reported = unpivot_metrics(comparable, {name: name for name in METRIC_NAMES})
    key_cols = ["project_group_id", "project_group_name", "metric"]

    intervals = movement_confidence_intervals(spark, data_dir)

    expected = reported.select(*key_cols, relative_change(CURRENT, PREVIOUS)).collect()
    assert_rows(intervals.select(*key_cols, "movt"), expected)
    bounded_rows = intervals.where("movt_low IS NOT NULL AND NOT isnan(movt)").collect()
    assert all(row.movt_low <= row.movt_high for row in bounded_rows)
    within_bounds = [
        row.movt_low - 1e-9 <= row.movt <= row.movt_high + 1e-9 for row in bounded_rows
    ]
    assert statistics.mean(within_bounds) > 0.99


def test_confidence_intervals_cover_true_change_and_narrow_with_team_size(facts_of):
    rng = random.Random(0)
    team_sizes = {project: 20 if project < 150 else 300 for project in range(200)}
    rows = [
        make_fact(project=project, agent=f"a{agent}", day=day, score=rng.gauss(mean, 8))
        for project, size in team_sizes.items()
        for agent in range(size)
        for day, mean in ((LAST_WEEK, 60), (THIS_WEEK, 63))
    ]

    intervals = bootstrap_movements(
        facts_of(rows), REPORT_DATE, 500, 0.9, seed=1
    ).toPandas()

    scores = intervals[intervals.metric == "avg_quality_score"]
    assert 0.82 < ((scores.movt_low <= 0.05) & (scores.movt_high >= 0.05)).mean() < 0.96
    by_size = scores.assign(width=scores.movt_high - scores.movt_low).groupby(
        scores.project_group_id.map(team_sizes)
    )
    assert by_size.width.mean()[20] > 3 * by_size.width.mean()[300]
    assert (
        by_size.is_significant.mean()[20]
        < 0.5
        < 0.95
        < by_size.is_significant.mean()[300]
    )
    unchanged = intervals[intervals.metric.isin(["num_agents", "avg_rework_time"])]
    assert not unchanged.is_significant.any()


def test_false_positive_rate_is_low_for_small_teams(facts_of):
    rng = random.Random(0)
    team_sizes = [(2, 2), (3, 3), (5, 5), (7, 7), (10, 10), (2, 10)]
    rows = [
        make_fact(
            project, str(counts), agent=f"a{agent}", day=day, score=rng.gauss(60, 8)
        )
        for counts in team_sizes
        for project in range(500)
        for day, count in zip((LAST_WEEK, THIS_WEEK), counts)
        for agent in range(count)
    ]

    intervals = bootstrap_movements(facts_of(rows), REPORT_DATE, 1000, 0.95, seed=0)

    scores = intervals.where("metric = 'avg_quality_score'").groupBy(
        "project_group_name"
    )
    false_positive_rates = dict(
        scores.agg(F.expr("avg(int(is_significant))")).collect()
    )
    assert (
        max(false_positive_rates.values()) <= 0.06
        and false_positive_rates["(10, 10)"] > 0.015
    )


def test_large_project_interval_matches_analytic_width_across_seeds_and_partition_sizes(
    facts_of,
):
    rng = random.Random(0)
    weekly_scores = {
        day: [rng.gauss(60, 8) for _ in range(5000)] for day in (LAST_WEEK, THIS_WEEK)
    }
    facts = facts_of(
        make_fact(agent=f"a{agent}", day=day, score=score)
        for day, scores in weekly_scores.items()
        for agent, score in enumerate(scores)
    )

    def compute_width(seed: int, units_per_partition: int = 30_000) -> float:
        intervals = bootstrap_movements(
            facts, REPORT_DATE, 4000, 0.95, seed, units_per_partition
        )
        row = intervals.where("metric = 'avg_quality_score'").first()
        return row.movt_high - row.movt_low

    widths = [compute_width(seed) for seed in range(3)]

    std_error = (
        math.hypot(
            *(statistics.stdev(scores) / 60 for scores in weekly_scores.values())
        )
        / 5000**0.5
    )
    assert widths == pytest.approx([2 * 1.96 * std_error] * 3, rel=0.05)
    assert compute_width(0, units_per_partition=6000) == pytest.approx(widths[0])


def test_student_quantiles_match_t_table():
    actual = [student_quantile(dof, 0.95) for dof in (1, 2, 9, 10**9)]

    assert actual == pytest.approx([12.706, 4.303, 2.262, 1.960], abs=1e-3)
