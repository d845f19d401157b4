"""Tests for the weekly report's output files and rerun behavior."""

import csv
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql, assert_rows, executed_plan
from tests.support.stops import Stopped, stop_after_write
from tests.support.tables import (
    LAST_WEEK,
    REPORT_TIMESTAMP,
    THIS_WEEK,
    list_parquet_files,
    make_fact,
    make_row,
)
from weekbeat.operators.metrics import METRIC_LABELS
from weekbeat.periods import REPORT_DATE
from weekbeat.plans.report.project_week_summary import project_week_summary
from weekbeat.plans.report.report_headers import report_headers
from weekbeat.plans.report.requested_project_reports import requested_project_reports
from weekbeat.plans.report.top_movers_backfill import FIRST_REPORT, top_movers_backfill
from weekbeat.plans.report.weekly_management_report import weekly_management_report
from weekbeat.sources.tables import FACTS


def read_csv_records(output_dir: str, name: str) -> list[dict]:
    files = sorted(Path(output_dir, name).glob("*.csv"))
    return [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]


@pytest.fixture
def two_projects(tables):
    rows = [
        make_fact(day=LAST_WEEK, submissions=8),
        make_fact(submissions=9),
        make_fact(2, " Beta ", 20, "bo"),
    ]
    return tables.add(FACTS, rows)


def test_weekly_report_writes_all_outputs(spark, two_projects, output_dir):
    weekly_management_report(spark, two_projects.path, output_dir=output_dir)

    summary = read_csv_records(output_dir, "summary_2025_03_03")
    missing_flags = {
        record["project_group_name"]: record["is_missing"] for record in summary
    }
    assert missing_flags == {"Alpha": "false", " Beta ": "true"}
    (comparable,) = read_csv_records(output_dir, "comparable_projects_2025_03_03")
    assert comparable["num_submissions_movt"] == "0.12"
    assert read_csv_records(output_dir, "header_2025_03_03") == [
        {
            "subject": "Project Level Summary as at 03 Mar 2025",
            "attachment_name": "detailed_output_2025_03_03.xlsx",
            "start_current_week": "24 Feb 2025",
            "end_current_week": "02 Mar 2025",
            "start_previous_week": "17 Feb 2025",
            "end_previous_week": "23 Feb 2025",
            "num_projects": "2",
            "num_workflows": "2",
            "num_agents": "2",
        }
    ]
    top_movers = read_csv_records(output_dir, "top_movers_2025_03_03")
    expected_order = [
        (label, extremum) for label in METRIC_LABELS for extremum in ("max", "min")
    ]
    assert [
        (record["metric"], record["extremum"]) for record in top_movers
    ] == expected_order

    details_dir = Path(output_dir, "detailed_output_2025_03_03")
    assert len(list(details_dir.glob("metric=*"))) == len(METRIC_LABELS)
    assert_rows(
        spark.read.parquet(str(details_dir / "metric=Number of Submissions")),
        [(1, "Alpha", 9, 8, 0.12), (2, " Beta ", 8, None, None)],
    )


def test_rerun_overwrites_only_outputs_for_its_report_date(
    spark, two_projects, output_dir
):
    weekly_management_report(
        spark, two_projects.path, report_date=THIS_WEEK, output_dir=output_dir
    )
    weekly_management_report(spark, two_projects.path, output_dir=output_dir)
    two_projects.add(FACTS, [make_fact(3), make_fact(3, day=LAST_WEEK)])

    weekly_management_report(spark, two_projects.path, output_dir=output_dir)

    assert len(read_csv_records(output_dir, "summary_2025_03_03")) == 3
    assert (
        spark.read.parquet(f"{output_dir}/detailed_output_2025_03_03").count() == 3 * 8
    )
    assert len(read_csv_records(output_dir, "summary_2025_02_24")) == 1


def test_write_failure_is_propagated(spark, two_projects, output_dir):
    Path(output_dir).write_text("a file where the folder should be")

    with pytest.raises(Exception, match="not a directory"):
        weekly_management_report(spark, two_projects.path, output_dir=output_dir)


def test_summary_scans_once_with_date_pushdown_and_column_pruning(
    spark, configure, two_projects
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    plan = executed_plan(project_week_summary(spark, two_projects.path))

    assert plan.count("FileScan") == 1
    assert "GreaterThanOrEqual(delivery_date,2025-02-17)" in plan
    assert "LessThanOrEqual(delivery_date,2025-03-02)" in plan
    assert "loaded_at" not in plan


def test_resumed_backfill_skips_completed_dates(spark, awkward_dir, output_dir):
    with pytest.raises(Stopped), stop_after_write(2):
        top_movers_backfill(
            spark, awkward_dir, reports_per_pass=5, output_dir=output_dir
        )
    first_partition_path = f"{output_dir}/top_movers_history/as_of={FIRST_REPORT}"
    files_before = list_parquet_files(first_partition_path)

    history = top_movers_backfill(spark, awkward_dir, output_dir=output_dir)

    assert_matches_sql(history, "top_movers_backfill", awkward_dir)
    assert list_parquet_files(first_partition_path) == files_before


def test_reprocessing_one_report_overwrites_only_its_partition(
    spark, awkward_dir, output_dir
):
    top_movers_backfill(spark, awkward_dir, output_dir=output_dir)
    files_before = list_parquet_files(output_dir)

    date_range = {"first_report": LAST_WEEK, "last_report": LAST_WEEK}
    top_movers_backfill(
        spark, awkward_dir, **date_range, redo=True, output_dir=output_dir
    )

    assert {
        file.parent.name for file in files_before ^ list_parquet_files(output_dir)
    } == {f"as_of={LAST_WEEK}"}


def test_header_counts_only_rows_loaded_at_or_before_trigger_time(spark, two_projects):
    trigger_times = [REPORT_TIMESTAMP - timedelta(microseconds=1), REPORT_TIMESTAMP]
    events = [
        make_row("report_requests", *event, None, None, None)
        for event in enumerate(trigger_times)
    ]

    headers = report_headers(
        spark, two_projects.add("report_requests", events * 2).path
    )

    assert_rows(headers.select("event_id", "num_projects"), [(0, 0), (1, 2)])


def test_each_request_is_processed_with_its_own_parameters(spark, two_projects):
    cases = {
        (1, None, None): ("ok", REPORT_DATE, 1, 1, 9, 8, 0.125),
        (None, None, 14): ("ok", REPORT_DATE, 2, 0, 25, None, None),
        (99, "2025-02-24", 366): ("ok", THIS_WEEK, 0, 0, None, None, None),
        (1, "2025-02-30", 7): ("rejected", *[None] * 6),
        (1, None, 367): ("rejected", *[None] * 6),
    }
    events = [
        make_row("report_requests", i, REPORT_TIMESTAMP, *params)
        for i, params in enumerate(cases)
    ]

    responses = requested_project_reports(
        spark, two_projects.add("report_requests", events).path
    )

    assert_rows(
        responses, [(i, *expected) for i, expected in enumerate(cases.values())]
    )
