"""Tests for jobs against hand-computed results on small inputs with nulls, ties and gaps."""

from datetime import date, datetime, timedelta
from math import inf, nan

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import LAST_WEEK, THIS_WEEK, change, make_fact, make_row
from weekbeat.columns import DATE_COL, PROJECT_NAME_COL, PROJECT_COL, SCORE_COL
from weekbeat.jobs import all_jobs
from weekbeat.periods import ONE_DAY, ONE_WEEK, REPORT_DATE
from weekbeat.sources.tables import FACTS

EARLIER_WEEK = LAST_WEEK - ONE_WEEK


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a named job on the given fact rows."""
    return lambda job, rows: all_jobs()[job](spark, tables.add(FACTS, rows).path)


@pytest.fixture
def subscribe(tables):
    """Return a function that adds subscriptions from (project, name, dummy address) tuples."""

    def add_subscriptions(*entries: tuple) -> None:
        table = "report_recipients"
        tables.add(
            table, [make_row(table, n, *entry, "to") for n, entry in enumerate(entries)]
        )

    return add_subscriptions


def test_extract_includes_week_boundaries_and_returns_null_for_undefined_rates(run):
    dates = {
        days_ago: REPORT_DATE - days_ago * ONE_DAY for days_ago in (0, 1, 7, 8, 14, 15)
    }
    rows = [
        make_fact(day=day)
        for day in (None, dates[0], dates[1], dates[1], dates[14], dates[15])
    ]
    rows += [
        make_fact(day=dates[7], submissions=0),
        make_fact(day=dates[8], rejections=None),
    ]

    assert_rows(
        run("report_window_extract", rows).select(
            "report_week", DATE_COL, "rejection_rate"
        ),
        [
            *[("current", dates[1], 0.125)] * 2,
            ("current", dates[7], None),
            ("previous", dates[8], None),
            ("previous", dates[14], 0.125),
        ],
    )


def test_renamed_project_uses_latest_name_and_includes_null_name_rows(run):
    rows = [
        make_fact(name="Old", day=LAST_WEEK),
        make_fact(name="Old"),
        make_fact(name=None),
    ]
    rows += [
        make_fact(name="New", day=THIS_WEEK + ONE_DAY),
        make_fact(2),
        make_fact(2, day=LAST_WEEK),
    ]
    rows += [make_fact(3, "Without"), make_fact(3, "a past")]

    movements_df = run("renamed_project_movements", rows)

    assert_rows(
        movements_df.select(PROJECT_COL, PROJECT_NAME_COL, "num_submissions_movt"),
        [(1, "New", 2.0)],
    )


def test_digest_breaks_movement_ties_by_lowest_workflow_id(run, subscribe):
    subscribe((1, "Ann", None), (2, "", None), (None, " ", None))
    rows = [make_fact(workflow=12), make_fact(workflow=11, day=LAST_WEEK)]
    rows += [make_fact(workflow=None, submissions=12), make_fact(None)]
    rows += [
        make_fact(2, workflow=None),
        make_fact(2, workflow=None, day=LAST_WEEK, submissions=0),
    ]

    assert_rows(
        run("recipient_digests", rows),
        [
            (0, "Hello Ann,", 20, 8, 1.5, 11),
            (1, "Hello there,", 8, 0, inf, None),
            (2, "Hello  ,", None, None, None, None),
        ],
    )


def test_coverage_requires_valid_address_and_delivery_in_report_week(run, subscribe):
    addresses = [
        (1, "a@x.test"),
        (1, None),
        (2, "a@x"),
        (4, "a@x.test"),
        (None, "a@x.test"),
    ]
    subscribe(*((project, None, address) for project, address in addresses))
    rows = [make_fact(1), make_fact(2), make_fact(None)]
    rows += [make_fact(3, day=THIS_WEEK - ONE_DAY), make_fact(4, day=REPORT_DATE)]

    assert_rows(
        run("subscription_coverage", rows).drop("last_delivery"),
        [
            (1, 2, 1, "covered"),
            (2, 1, 0, "unwatched"),
            (3, 0, 0, "idle"),
            (4, 1, 1, "unknown"),
        ],
    )


def test_correction_impact_reports_both_sides_of_reassignment_and_omits_unchanged_totals(
    run, tables
):
    changes = [change(1, "delete"), change(2, project=None, submissions=None)]
    tables.add("productivity_changes", [*changes, change(3, day=LAST_WEEK, score=1)])

    assert_rows(
        run("correction_impact", [make_fact(), make_fact(), make_fact(day=LAST_WEEK)]),
        [(1, THIS_WEEK, 2, 0, 16, 0, 2, 0), (None, THIS_WEEK, 0, 1, 0, 0, 0, 1)],
    )


def test_column_profile_compares_null_rates_only_between_consecutive_weeks(run):
    loads = [(3, 60), (9, 90), (10, None), (16, 70), (24, None)]
    rows = [
        make_fact(loaded_at=datetime(2025, 2, day), score=score) for day, score in loads
    ]

    assert_rows(
        run("fact_column_profile", rows)
        .filter(f"column_name = '{SCORE_COL}'")
        .drop("column_name"),
        [
            (date(2025, 2, 3), 2, 0.0, None, 60, 75, 90),
            (date(2025, 2, 10), 2, 0.5, 0.5, 70, 70, 70),
            (date(2025, 2, 24), 1, 1.0, None, None, None, None),
        ],
    )


def test_project_is_complete_only_after_last_row_is_loaded(run):
    loads = [(1, 23), (2, 25), (None, 25), (1, 27)]
    rows = [
        make_fact(project, loaded_at=datetime(2025, 2, day, 23))
        for project, day in loads
    ]

    assert_rows(
        run("load_lag_profile", [*rows, make_fact(day=None)]),
        [
            (THIS_WEEK, -1, 1, 0.25, 0),
            (THIS_WEEK, 1, 2, 0.75, 1),
            (THIS_WEEK, 3, 1, 1.0, 2),
        ],
    )


def test_name_matching_normalizes_only_ascii_case_and_whitespace(run):
    names = [
        (10, "Big  Job"),
        (9, " big\tJOB\n"),
        (9, "Big  Job"),
        (9, ""),
        (2, " "),
        (None, "É"),
    ]
    names += [(3, "É"), (4, "é"), (5, None), (6, None)]

    assert_rows(
        run("shared_project_names", [make_fact(*entry) for entry in names]),
        [("big job", 2, 2, "9, 10"), ("", 2, 2, "2, 9")],
    )


def test_rollup_distinguishes_null_ids_from_subtotals_and_counts_distinct_agents(run):
    rows = [
        make_fact(None, workflow=None, day=LAST_WEEK, submissions=0),
        make_fact(submissions=4),
    ]
    rows += [make_fact(None, workflow=None, submissions=0)]

    rollup_df = (
        run("movement_rollup", rows)
        .filter(f"week_start = '{THIS_WEEK}'")
        .drop("week_start")
    )

    assert_rows(
        rollup_df,
        [
            ("total", None, None, 1, 4, 0.0, inf),
            ("project", None, None, 1, 0, 0.0, nan),
            ("project", 1, None, 1, 4, None, None),
            ("workflow", None, None, 1, 0, 0.0, nan),
            ("workflow", 1, 10, 1, 4, None, None),
        ],
    )


def test_screening_excludes_doubled_and_zero_totals_and_limits_ties_to_top_five(run):
    weekly_counts = {
        1: (8, 16),
        2: (0, 8),
        3: (8, 0),
        4: (8, 2),
        **dict.fromkeys(range(5, 11), (8, 12)),
    }
    rows = [
        make_fact(project, day=day, submissions=count)
        for project, counts in weekly_counts.items()
        for day, count in zip((LAST_WEEK, THIS_WEEK), counts)
    ]

    assert_rows(
        run("top_movers_screened", rows).select(
            "direction", "place", PROJECT_COL, "movt"
        ),
        [("down", 1, 4, -0.75), *(("up", rank, 4 + rank, 0.5) for rank in range(1, 6))],
    )


def test_weekday_matrix_counts_null_submission_days_as_active_and_picks_earliest_peak(
    run,
):
    counts = [(1, 3), (1, 3), (2, None), (6, 6)]
    rows = [
        make_fact(day=THIS_WEEK + days * ONE_DAY, submissions=count)
        for days, count in counts
    ]

    assert_rows(
        run("weekday_submission_matrix", [*rows, make_fact(None, submissions=None)]),
        [
            (1, THIS_WEEK, None, 6, None, None, None, None, 6, 3, 4.0, "tue"),
            (None, THIS_WEEK, *[None] * 7, 1, None, None),
        ],
    )


def test_weighted_metrics_use_only_weights_of_contributing_rows(run):
    rows = [
        make_fact(submissions=10, rejections=5, score=50, minutes=3),
        make_fact(submissions=30, rejections=3, score=90, minutes=1),
        make_fact(submissions=60, rejections=None, score=None, minutes=0),
        make_fact(submissions=0),
        make_fact(2, rejections=None, score=None, minutes=None),
    ]

    assert_rows(
        run("weighted_rate_comparison", rows),
        [(1, THIS_WEEK, 0.3, 0.2, 70.0, 80.0, 40 / 60), (2, THIS_WEEK, *[None] * 5)],
    )


def test_contributions_sum_to_project_change_with_new_and_stopped_workflows(run):
    rows = [
        make_fact(workflow=None, day=LAST_WEEK),
        make_fact(day=LAST_WEEK, submissions=2),
    ]
    rows += [
        make_fact(workflow=None, submissions=12),
        make_fact(workflow=11, submissions=3),
    ]

    assert_rows(
        run("workflow_movement", rows),
        [
            (1, None, LAST_WEEK, 8, None, None, None),
            (1, 10, LAST_WEEK, 2, None, None, None),
            (1, None, THIS_WEEK, 12, 8, 0.5, 0.4),
            (1, 10, THIS_WEEK, None, 2, None, -0.2),
            (1, 11, THIS_WEEK, 3, None, None, 0.3),
        ],
    )


def test_agent_moves_break_ties_by_lowest_project_id_and_require_consecutive_weeks(run):
    rows = [
        make_fact(1, day=EARLIER_WEEK),
        make_fact(2, day=EARLIER_WEEK),
        make_fact(2, day=LAST_WEEK),
        make_fact(2),
    ]
    rows += [
        make_fact(1, agent="bo", day=LAST_WEEK),
        make_fact(2, agent="bo", submissions=None),
    ]
    rows += [make_fact(1, agent="bo", submissions=-1)]
    rows += [make_fact(2, agent="cy", day=EARLIER_WEEK), make_fact(1, agent="cy")]

    assert_rows(run("agent_project_moves", rows), [(1, 2, 2, 2, THIS_WEEK)])


def test_ramp_up_tenure_starts_at_first_valid_row_per_agent(run):
    def day(offset: int) -> date:
        return date(2025, 1, 1) + timedelta(days=offset)

    rows = [
        make_fact(day=day(-9), rejections=None),
        make_fact(day=day(0), minutes=7),
        make_fact(day=day(6)),
    ]
    rows += [
        make_fact(day=day(14), rejections=0),
        make_fact(agent="bo", day=day(14), minutes=3),
    ]

    assert_rows(
        run("agent_ramp_up_curve", rows),
        [(10, 0, 2, 4.0, 0.125, 1.0), (10, 2, 1, 2.0, 0.0, 0.5)],
    )


def test_tied_agents_share_percentile_and_movement_is_null_after_gap(run):
    rows = [make_fact(day=LAST_WEEK, submissions=None)]
    rows += [make_fact(submissions=4), make_fact(submissions=4, score=60)]
    rows += [make_fact(agent="bo", day=EARLIER_WEEK), make_fact(agent="bo", score=None)]
    rows += [make_fact(agent="cy", submissions=None), make_fact(agent=None)]

    scorecards_df = run("agent_week_scorecards", rows).filter(
        f"week_start = '{THIS_WEEK}'"
    )

    assert_rows(
        scorecards_df.drop("week_start"),
        [
            ("ann", 1, 8, 70, inf, 1.0),
            ("bo", 1, 8, None, None, 1.0),
            ("cy", 1, 0, 80, None, 1 / 3),
        ],
    )


def test_concentration_counts_only_attributed_positive_submissions(run):
    counts = [("ann", 2), ("ann", 4), ("bo", 2), ("bo", -5), ("cy", None), (None, 90)]
    rows = [make_fact(agent=agent, submissions=count) for agent, count in counts]

    assert_rows(
        run("project_agent_concentration", rows), [(1, THIS_WEEK, 2, 1.6, 0.75)]
    )
