"""Tests for staffing graph edge cases: hubs, chains and agents assigned to every project."""

from datetime import timedelta

import numpy as np
import pytest

from tests.support.compare import assert_matches_sql, assert_rows, sql_rows
from tests.support.tables import LAST_WEEK, THIS_WEEK, make_fact
from weekbeat.jobs import load_reference_sql
from weekbeat.plans.workforce.agent_leaderboard import rank_agents
from weekbeat.plans.workforce.agent_retention_cohorts import compute_cohort_retention
from weekbeat.plans.workforce.project_staff_overlap import find_overlaps
from weekbeat.plans.workforce.staffing_long_run_shares import solve_stationary_shares
from weekbeat.plans.workforce.staffing_pools import assign_project_pools
from weekbeat.sources.tables import read_facts

AGENT_PROJECT_WEEKS_SQL = f"""(
    SELECT DISTINCT project_group_id AS project, user_employee_code AS agent, week_start
    FROM ({load_reference_sql("staffed_facts")})
)"""


def compute_reference_shares(data_dir: str) -> dict:
    projects = [
        row[0]
        for row in sql_rows(
            data_dir, f"SELECT DISTINCT project FROM {AGENT_PROJECT_WEEKS_SQL}"
        )
    ]
    transitions_sql = f"""SELECT a.project, b.project, count(*) FROM {AGENT_PROJECT_WEEKS_SQL} AS a
        JOIN {AGENT_PROJECT_WEEKS_SQL} AS b ON a.agent = b.agent AND b.week_start = a.week_start + 7 GROUP BY ALL"""
    size = len(projects)
    flows = np.zeros((size, size))
    for origin, destination, flow in sql_rows(data_dir, transitions_sql):
        flows[projects.index(destination), projects.index(origin)] = flow
    outflows = flows.sum(axis=0)
    transition_matrix = np.where(
        outflows > 0, flows / np.maximum(outflows, 1), 1 / size
    )
    shares = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
    )
    return {
        project: (outflow, pytest.approx(share, rel=0.005))
        for project, outflow, share in zip(projects, outflows, shares)
    }


@pytest.mark.parametrize(
    ("folder", "max_direct_projects"), [("sample_dir", 8), ("awkward_dir", 3)]
)
def test_stationary_shares_satisfy_balance_equations(
    spark, request, folder, max_direct_projects
):
    data_dir = request.getfixturevalue(folder)

    shares = solve_stationary_shares(
        read_facts(spark, data_dir), max_direct_projects
    ).collect()

    assert {row[0]: row[1:] for row in shares} == compute_reference_shares(data_dir)
    assert sum(row.share for row in shares) == pytest.approx(1, abs=1e-9)


def test_stationary_shares_are_uniform_without_transitions(facts_of):
    rows = [
        make_fact(project=1),
        make_fact(project=2, agent="bo"),
        make_fact(project=3, agent=None),
    ]

    assert_rows(solve_stationary_shares(facts_of(rows)), [(1, 0, 0.5), (2, 0, 0.5)])


def test_overlaps_are_exact_with_salted_agent_keys(spark, awkward_dir):
    overlaps_df = find_overlaps(read_facts(spark, awkward_dir), projects_per_slice=2)

    assert_matches_sql(overlaps_df, "project_staff_overlap", awkward_dir)


def test_agent_on_every_project_does_not_cause_pair_explosion(facts_of):
    rows = [make_fact(project=project, agent="service") for project in range(50_000)]
    rows += [make_fact(project=project, agent="ann") for project in (7, 9)]

    assert_rows(find_overlaps(facts_of(rows)), [(7, 9, 2, 2, 2, 1.0)])


def test_agent_project_edge_requires_three_distinct_days(facts_of):
    def make_facts(agent: str, project: int, *days_ago: int) -> list[dict]:
        return [
            make_fact(project, agent=agent, day=THIS_WEEK - timedelta(offset))
            for offset in days_ago
        ]

    rows = (
        make_facts("ann", 1, 0, 100, 200)
        + make_facts("ann", 2, 0, 1, 2)
        + make_facts("ann", 3, 0, 0, 0, 1)
    )
    rows += (
        make_facts("bo", 2, 0, 1, 2)
        + make_facts("bo", 4, 3, 4, 5)
        + [make_fact(5, agent=None, day=None)]
    )

    assert_rows(
        assign_project_pools(facts_of(rows)),
        [(1, 1, 3, 2), (2, 1, 3, 2), (4, 1, 3, 2), (3, 3, 1, 0), (5, 5, 1, 0)],
    )


def test_cohort_retention_includes_weeks_with_no_active_agents(facts_of):
    start = LAST_WEEK - timedelta(weeks=1)
    rows = [
        make_fact(agent="ann", day=start),
        make_fact(agent="bo", day=start),
        make_fact(agent="bo"),
    ]

    assert_rows(
        compute_cohort_retention(facts_of(rows), THIS_WEEK),
        [(1, start, 0, 2, 2, 1.0), (1, start, 1, 2, 0, 0.0), (1, start, 2, 2, 1, 0.5)],
    )


def test_leaderboard_breaks_ties_by_agent_code_and_includes_all_agents_in_totals(
    facts_of,
):
    rows = [
        make_fact(agent=agent, submissions=5, rejections=None)
        for agent in ("b", "a", "B", "c")
    ]

    assert_rows(
        rank_agents(facts_of(rows)),
        [
            (1, THIS_WEEK, rank, agent, 5, 4, 0.25)
            for rank, agent in enumerate("Bab", start=1)
        ],
    )
