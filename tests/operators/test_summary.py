"""Test the report summary and top movers against hand-calculated results."""

from datetime import date
from math import inf, nan

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import LAST_WEEK, make_fact
from weekbeat.operators.metrics import METRIC_LABELS, METRIC_NAMES
from weekbeat.operators.movers import build_metric_details, build_report_movers
from weekbeat.operators.summary import (
    filter_comparable_projects,
    summarize_report,
    summarize_reports,
    with_movements,
)
from weekbeat.periods import REPORT_DATE

AS_OF = date(2024, 1, 15)
MOVEMENT_COLUMNS = [f"{name}_movt" for name in METRIC_NAMES]


def january(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture
def facts(facts_of):
    boundary_rows = [
        make_fact(1, "alpha", 101, "e1", january(8), 10, 1, 2, 100, 90, 0.5),
        make_fact(1, "alpha", 102, "e2", january(14), 30, 3, 4, 80, 80, 1.5),
        make_fact(1, "alpha", 101, "e1", january(1), 20, 4, 2, 90, 80, 2),
        make_fact(1, "alpha", 101, None, january(7), 5, 0, 8, 70, None, 2),
    ]
    out_of_range = [
        make_fact(1, "alpha", day=day) for day in (AS_OF, date(2023, 12, 31), None)
    ]
    new = [make_fact(2, "beta ", day=january(10))]
    inactive = [make_fact(3, "gamma", day=january(3))]
    renamed = [
        make_fact(4, "delta", day=january(5)),
        make_fact(4, "delta2", day=january(12)),
    ]
    null_name = [
        make_fact(5, None, day=january(5)),
        make_fact(5, None, day=january(12)),
    ]
    zero_baseline = [
        make_fact(6, "zeta", 601, None, january(6), 4, 0, 2, 0, 40, 0),
        make_fact(6, "zeta", 601, None, january(13), 2, 0, 4, 25, 50, 0.5),
    ]
    return facts_of(
        boundary_rows
        + out_of_range
        + new
        + inactive
        + renamed
        + null_name
        + zero_baseline
    )


def test_both_weeks_include_their_first_and_last_day(facts):
    expected_metrics = (2, 1, 2, 1, 40, 25, 40 / 3, 5, 90, 80, 0.1, 0.1, 85, 80, 1, 2)

    alpha = summarize_report(facts, AS_OF).filter("project_group_id = 1")

    assert_rows(alpha, [(1, "alpha", *expected_metrics)])


def test_report_date_can_be_any_day_of_week(facts):
    alpha = summarize_report(facts, january(9)).filter("project_group_id = 1")

    assert_rows(alpha.select("num_submissions", "num_submissions_prev"), [(15, 28)])


def test_flags_new_renamed_and_null_name_projects_as_missing_and_excludes_inactive(
    facts,
):
    movements = with_movements(summarize_report(facts, AS_OF))

    assert_rows(
        movements.select("project_group_name", *MOVEMENT_COLUMNS, "is_missing"),
        [
            ("alpha", 1, 1, 0.6, 1.67, 0.12, 0, 0.06, -0.5, False),
            ("zeta", 0, nan, -0.5, -0.75, inf, nan, 0.25, inf, False),
            *((name, *[None] * 8, True) for name in ("beta ", "delta2", None)),
        ],
    )
    assert_rows(
        filter_comparable_projects(movements).select("project_group_id"), [(1,), (6,)]
    )


def test_division_by_zero_returns_null(facts_of):
    summary = summarize_report(
        facts_of([make_fact(submissions=0, minutes=0)]), REPORT_DATE
    )

    assert_rows(
        summary.select("submission_rate_mins", "avg_rejection_rate"), [(None, None)]
    )


def test_metric_details_retain_rows_with_null_movement(facts):
    metric_counts = (
        build_metric_details(summarize_report(facts, AS_OF)).groupBy("metric").count()
    )

    assert_rows(metric_counts, [(label, 5) for label in METRIC_LABELS])


def test_mover_ranking_includes_infinity_and_excludes_nan_and_null(facts):
    movers = build_report_movers(summarize_reports(facts, AS_OF, AS_OF), [AS_OF])

    assert_rows(
        movers.select(
            "metric", "data_max.project_group_id", "data_min.project_group_id"
        ),
        zip(METRIC_LABELS, [1, 1, 1, 1, 6, 1, 6, 6], [6, 1, 6, 6, 1, 1, 1, 1]),
    )


def test_breaks_rounded_movement_ties_by_smallest_id_then_name(facts_of):
    totals = {(7, "a"): 1504, (3, "b"): 1499, (3, "B"): 1500}
    rows = [
        make_fact(*group, submissions=total, score=None)
        for group, total in totals.items()
    ]
    rows += [make_fact(*group, day=LAST_WEEK, submissions=1000) for group in totals]
    summary = summarize_reports(facts_of(rows), REPORT_DATE, REPORT_DATE)

    movers = {
        row.metric: row[2:]
        for row in build_report_movers(summary, [REPORT_DATE]).collect()
    }

    assert movers["Number of Submissions"] == ((3, "B", 1500, 1000, 0.5),) * 2
    assert movers["Average quality score"] == (None, None)
