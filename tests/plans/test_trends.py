"""Tests for trend analyses on synthetic series with known results."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations, groupby

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import LAST_WEEK, THIS_WEEK, make_fact
from weekbeat.functions.dates import WEEKDAYS
from weekbeat.operators.metrics import METRIC_LABELS, compute_metrics
from weekbeat.operators.weeks import report_rows
from weekbeat.periods import HISTORY_START, REPORT_DATE
from weekbeat.plans.trends.daily_rolling_movement import compute_rolling_movement
from weekbeat.plans.trends.movement_root_cause_search import (
    explain_movers,
    movement_root_cause_search,
)
from weekbeat.plans.trends.project_week_status import classify_weeks
from weekbeat.plans.trends.rejection_mix_rate_split import decompose_rejection_change
from weekbeat.plans.trends.score_movement_significance import compute_score_significance
from weekbeat.plans.trends.submission_change_by_staffing import (
    decompose_change_by_staffing,
)
from weekbeat.plans.trends.submission_decline_streaks import find_decline_streaks
from weekbeat.plans.trends.submission_level_shifts import find_level_shifts
from weekbeat.plans.trends.unusual_project_weeks import compute_anomaly_scores
from weekbeat.sources.tables import read_facts


def week(offset: int):
    return HISTORY_START + timedelta(weeks=offset)


def make_weekly_facts(project: int, *totals) -> list[dict]:
    return [
        make_fact(project, day=week(n), submissions=total)
        for n, total in enumerate(totals)
    ]


def test_root_cause_search_finds_changed_slices(facts_of):
    def make_slice_fact(week_start, workflow, agent, weekday) -> dict:
        is_current = week_start == THIS_WEEK
        spike = 400 * (workflow == 2 and weekday == 4) + 300 * (
            workflow == 0 and agent == "bo"
        )
        return make_fact(
            workflow=workflow,
            agent=agent,
            day=week_start + timedelta(days=weekday),
            submissions=10 + is_current * spike,
            score=20 if is_current and agent is None else 80,
        )

    rows = [
        make_slice_fact(week_start, workflow, agent, weekday)
        for week_start in (LAST_WEEK, THIS_WEEK)
        for workflow in range(4)
        for agent in ("ann", "bo", "cy", "di", None)
        for weekday in range(5)
    ]

    causes_df = explain_movers(facts_of(rows), REPORT_DATE).filter(
        "extremum = 'max' AND metric IN ('Number of Submissions', 'Average quality score')"
    )

    assert_rows(
        causes_df.selectExpr(
            "metric", "place", "workflow", "agent", "weekday", "explained_share"
        ),
        [
            ("Number of Submissions", 1, "2", None, "fri", 4 / 7),
            ("Number of Submissions", 2, "0", "bo", None, 3 / 7),
            ("Average quality score", 1, None, "(none)", None, 1.0),
        ],
    )


def test_root_causes_are_disjoint_and_sum_to_cumulative_share(spark, data_dir):
    causes_df = movement_root_cause_search(spark, data_dir).orderBy(
        "metric", "extremum", "place"
    )

    movers = [
        list(slices)
        for _, slices in groupby(causes_df.collect(), key=lambda row: row[:2])
    ]

    assert len(movers) >= 12
    for slices in movers:
        assert [row.place for row in slices] == [1, 2, 3][: len(slices)]
        assert slices[-1].cumulative_share <= 1
        assert slices[-1].cumulative_share == pytest.approx(
            sum(s.explained_share for s in slices)
        )
        for left, right in combinations(slices, 2):
            values = [
                {left[name], right[name]} for name in ("workflow", "agent", "weekday")
            ]
            assert any(len(pair - {None}) == 2 for pair in values)


def test_agent_count_increase_is_attributed_to_new_agent_not_weekday(facts_of):
    rows = [make_fact(agent=agent, day=LAST_WEEK) for agent in ("ann", "bo")]
    for agent, weekdays in {"ann": (0, 1), "bo": (0, 1), "new": (2, 3, 4)}.items():
        rows += [
            make_fact(agent=agent, day=THIS_WEEK + timedelta(days=day))
            for day in weekdays
        ]

    causes_df = explain_movers(facts_of(rows), REPORT_DATE)

    agent_causes_df = causes_df.filter(
        "metric = 'Number of Agents' AND extremum = 'max'"
    )
    assert_rows(
        agent_causes_df.select("agent", "weekday", "explained_share"),
        [("new", None, 1.0)],
    )


def test_explained_shares_match_recomputation_with_slices_reverted(spark, data_dir):
    def matches_slice(row, cause) -> bool:
        dimensions = (
            row.project_id,
            row.user_employee_code,
            WEEKDAYS[row.delivery_date.weekday()],
        )
        labels = ("(none)" if value is None else str(value) for value in dimensions)
        filters = (cause.workflow, cause.agent, cause.weekday)
        return all(
            expected in (None, value) for expected, value in zip(filters, labels)
        )

    causes = sorted(
        movement_root_cause_search(spark, data_dir).collect(), key=lambda row: row[:6]
    )
    report_df = report_rows(read_facts(spark, data_dir), REPORT_DATE)
    rows, variants = report_df.collect(), []
    for index, cause in enumerate(causes):
        selected_slices = causes[index + 1 - cause.place : index + 1]
        for row in (row for row in rows if row[:2] == cause[2:4]):
            variants.append((*row, index, "current" if row.is_current else "previous"))
            if row.is_current != any(matches_slice(row, s) for s in selected_slices):
                variants.append((*row, index, "undone"))
    schema = report_df.selectExpr("*", "0 AS number", "'' AS variant").schema
    recomputed_df = compute_metrics(
        spark.createDataFrame(variants, schema), ["number", "variant"]
    )
    # The search treats a group with only null submission counts as having zero submissions.
    recomputed_df = recomputed_df.fillna(0, ["num_submissions", "submission_rate_mins"])
    values = defaultdict(lambda: dict.fromkeys(METRIC_LABELS[:3], 0))
    values |= {
        row[:2]: dict(zip(METRIC_LABELS, row[2:])) for row in recomputed_df.collect()
    }

    assert {cause.metric for cause in causes} >= set(METRIC_LABELS[1:])
    for index, cause in enumerate(causes):
        current, previous, reverted = (
            values[index, variant][cause.metric]
            for variant in ("current", "previous", "undone")
        )
        expected_share = 1 - abs(reverted - previous) / abs(current - previous)
        assert cause.cumulative_share == pytest.approx(expected_share, abs=1e-6), cause


def test_agent_is_counted_once_in_each_seven_day_rolling_window(facts_of):
    days = [HISTORY_START + timedelta(days=project) for project in range(60)]
    rows = [make_fact(project, day=day) for project, day in enumerate(days)] * 2

    assert_rows(
        compute_rolling_movement(facts_of(rows)),
        [
            (project, day + timedelta(days=offset), 1, None, 16, None, None, None)
            for project, day in enumerate(days)
            for offset in range(1, 8)
        ],
    )


def test_decline_streak_ends_at_unchanged_or_null_total(facts_of):
    rows = make_weekly_facts(1, 9, 8, 7, 6, 6, 5, 4, None, 3, 2, 1) + make_weekly_facts(
        2, 5, 9, 4, 3, 2, -1
    )

    assert_rows(
        find_decline_streaks(facts_of(rows)),
        [(1, week(1), week(3), 3, 9, 6), (2, week(2), week(5), 4, 9, -1)],
    )


def test_detects_level_shift_and_uses_first_split_for_constant_series(facts_of):
    rows = (
        make_weekly_facts(1, *[10] * 5, *[30] * 4)
        + make_weekly_facts(2, *[7] * 8)
        + make_weekly_facts(3, *range(7))
    )

    assert_rows(
        find_level_shifts(facts_of(rows)),
        [(1, week(5), 10, 30, 1.0), (2, week(3), 7, 7, None)],
    )


def test_volume_shift_between_constant_rate_workflows_is_pure_mix_effect(facts_of):
    rows = [
        make_fact(workflow=1, day=LAST_WEEK, submissions=90, rejections=0),
        make_fact(workflow=2, day=LAST_WEEK, submissions=10, rejections=5),
        make_fact(workflow=1, submissions=20, rejections=0),
        make_fact(workflow=2, submissions=80, rejections=40),
        make_fact(workflow=3, submissions=50, rejections=50),
    ]

    assert_rows(
        decompose_rejection_change(facts_of(rows)),
        [(1, THIS_WEEK, 2, 0.4, 0.05, 0, 0.35)],
    )


def test_t_value_is_null_for_zero_variance_scores(facts_of):
    rows = [make_fact(day=LAST_WEEK, score=0.1), make_fact(score=0.7)] * 7

    (change,) = compute_score_significance(facts_of(rows).repartition(3)).collect()

    assert (change.standard_error, change.t_value) == (0, None)


def test_classifies_every_project_lifecycle_status(facts_of):
    names = {0: "A", 1: "A", 2: "a", 5: "a"}

    statuses_df = classify_weeks(
        facts_of(make_fact(name=names[n], day=week(n)) for n in names)
    )

    assert_rows(
        statuses_df.select("week_start", "status", "idle_weeks"),
        [
            (week(0), "new", 0),
            (week(1), "continued", 0),
            (week(2), "renamed", 0),
            (week(3), "stopped", 0),
            (week(5), "returned", 2),
            (week(6), "stopped", 0),
        ],
    )


def test_decomposes_weekly_change_by_new_departed_and_retained_agents(facts_of):
    before = {"gone": 1, "stays": 20, None: 300}
    after = {"new": 4000, "stays": 50}
    rows = [
        make_fact(agent=agent, day=LAST_WEEK, submissions=total)
        for agent, total in before.items()
    ]
    rows += [
        make_fact(agent=agent, submissions=total) for agent, total in after.items()
    ]

    assert_rows(
        decompose_change_by_staffing(facts_of(rows)),
        [(1, THIS_WEEK, 1, 1, 1, 4000, -1, 30, -300, 3729)],
    )


def test_earlier_outlier_does_not_mask_later_anomaly(facts_of):
    scores_df = compute_anomaly_scores(
        facts_of(make_weekly_facts(1, 10, 12, 900, 14, 24))
    )

    assert_rows(scores_df, [(1, week(4), 24, 13, 2, 5.5, True)])
