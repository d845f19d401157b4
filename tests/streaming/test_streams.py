"""Tests for streaming jobs across micro-batches, restarts and late-arriving files."""

from datetime import date, datetime, timedelta

import pytest

from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.stops import run_with_injected_failures
from tests.support.tables import (
    LAST_WEEK,
    REPORT_TIMESTAMP,
    THIS_WEEK,
    change,
    list_parquet_files,
    make_fact,
    make_row,
)
from weekbeat.jobs import all_jobs
from weekbeat.sources.tables import FACTS
from weekbeat.streaming.stream_report_triggers import NUM_BUCKETS
from weekbeat.workspace import get_checkpoint_dir

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}


@pytest.fixture
def deliver(spark, tables, output_dir):
    """Return a helper that appends a file to a table and runs a streaming job to process it."""

    def append_and_run(stream: str, rows: list[dict], table: str = FACTS):
        return STREAMING_JOBS[stream](
            spark, tables.add(table, rows).path, output_dir=output_dir
        )

    return append_and_run


@pytest.mark.parametrize("stream", STREAMING_JOBS)
def test_micro_batching_and_restarts_do_not_change_result(
    spark, awkward_dir, output_dir, stream
):
    result_df = run_with_injected_failures(
        STREAMING_JOBS[stream],
        spark,
        awkward_dir,
        files_per_batch=1,
        output_dir=output_dir,
    )

    assert_matches_sql(result_df, stream, awkward_dir)


@pytest.mark.parametrize("stream", ["stream_agent_stints", "stream_top_movers"])
def test_handles_min_and_max_dates(deliver, tables, stream):
    rows = [
        make_fact(day=day)
        for day in (date.min, date(1, 1, 8), date.max, LAST_WEEK, THIS_WEEK)
    ]
    deliver(stream, rows)

    assert_matches_sql(deliver(stream, rows), stream, tables.path)


def test_late_row_merges_two_stints(deliver):
    first, middle, last = (
        date(2025, 1, 1) + timedelta(weeks=weeks) for weeks in range(3)
    )
    assert (
        deliver(
            "stream_agent_stints", [make_fact(day=first), make_fact(day=last)]
        ).count()
        == 2
    )

    stints_df = deliver("stream_agent_stints", [make_fact(day=middle)])

    assert_rows(stints_df, [("ann", 1, first, last, 3, 24)])


def test_late_accepted_submissions_retract_alerts_in_affected_windows(deliver):
    assert (
        deliver(
            "stream_rejection_alerts", [make_fact(submissions=100, rejections=21)]
        ).count()
        == 7
    )

    day_before = THIS_WEEK - timedelta(days=1)
    alerts_df = deliver(
        "stream_rejection_alerts",
        [make_fact(day=day_before, submissions=5, rejections=0)],
    )

    assert_rows(alerts_df, [(10, THIS_WEEK, date(2025, 3, 2), 100, 21, 0.21)])


def test_late_row_updates_top_movers_of_following_week(deliver):
    deliver(
        "stream_top_movers",
        [make_fact(1), make_fact(1, day=LAST_WEEK), make_fact(2, submissions=30)],
    )

    top_movers_df = deliver(
        "stream_top_movers", [make_fact(2, day=LAST_WEEK, submissions=10)]
    )

    assert_rows(
        top_movers_df.select("extremum", "project_group_id"), [("max", 2), ("min", 1)]
    )


def test_weekly_partitions_without_new_rows_are_not_rewritten(deliver, output_dir):
    deliver("stream_weekly_project_metrics", [make_fact(), make_fact(day=LAST_WEEK)])
    last_week_dir = f"{output_dir}/weekly_metrics/week_start={LAST_WEEK}"
    files_before = list_parquet_files(last_week_dir)

    metrics_df = deliver(
        "stream_weekly_project_metrics", [make_fact(), make_fact(agent="bo")]
    )

    assert_rows(metrics_df.select("num_agents", "num_submissions"), [(1, 8), (2, 24)])
    assert files_before and list_parquet_files(last_week_dir) == files_before


def test_ingest_drops_duplicates_and_keeps_restated_rows(deliver):
    deliver("stream_deduplicated_ingest", [make_fact(), make_fact(day=None)])
    resent_at = datetime(2031, 1, 1)

    rows = [
        make_fact(loaded_at=resent_at),
        make_fact(day=None, loaded_at=resent_at),
        make_fact(submissions=9),
    ]

    assert deliver("stream_deduplicated_ingest", rows).count() == 3


def test_out_of_order_row_backdates_agent_first_seen_date(deliver):
    deliver("stream_headline_growth", [make_fact()])

    growth_df = deliver(
        "stream_headline_growth", [make_fact(2, loaded_at=datetime(2025, 3, 1))]
    )

    assert_rows(
        growth_df, [(date(2025, 3, 1), *[1] * 6), (date(2025, 3, 3), 1, 0, 0, 2, 1, 1)]
    )


def test_stale_upsert_does_not_restore_deleted_record(spark, deliver, output_dir):
    deliver("stream_change_merge", [change(1, "delete")], "productivity_changes")
    late_changes = [change(2, changed_at=datetime(2025, 3, 1)), change(3, "touch")]

    states_df = deliver("stream_change_merge", late_changes, "productivity_changes")

    assert_rows(
        states_df.select("change_id", "is_deleted", "project_group_id"),
        [(1, True, None)],
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/work_states_quarantine")
    assert_rows(quarantine_df.select("change_id", "reason"), [(3, "unknown_kind")])


def test_redelivered_events_are_deduplicated_in_output_and_quarantine(
    spark, deliver, output_dir
):
    events = [
        make_row("report_requests", event_id, REPORT_TIMESTAMP, None, as_of, days)
        for event_id, (as_of, days) in enumerate(
            [(None, None), ("2025-03-03", 7), (None, 0)]
        )
    ]
    deliver("stream_report_triggers", events, "report_requests")

    runs_df = deliver("stream_report_triggers", events, "report_requests")

    assert_rows(runs_df, [(None, date(2025, 3, 3), 7, 0, REPORT_TIMESTAMP, 2)])
    quarantine_df = spark.read.parquet(f"{output_dir}/report_runs_quarantine")
    assert_rows(quarantine_df.select("event_id", "reason"), [(2, "bad_window")])


def test_load_batch_completes_when_parts_arrive_out_of_order(deliver):
    def ingest_and_get_status(table: str, *values) -> str:
        status_df = deliver(
            "stream_load_batch_status", [make_row(table, 5, *values)], table
        )
        return status_df.first().status

    assert ingest_and_get_status("load_lines", 2, "second") == "unregistered"
    assert (
        ingest_and_get_status("load_batches", "ops", "daily", None, REPORT_TIMESTAMP)
        == "gaps"
    )
    assert ingest_and_get_status("load_lines", 1, "first") == "complete"


@pytest.mark.parametrize(
    "stream, partition",
    [
        ("stream_agent_stints", "agent_stints/week_start=2025-01-06"),
        ("stream_deduplicated_ingest", "deliveries/delivery_date=2025-01-06"),
        ("stream_headline_growth", "headline_growth_sightings/week_start=2025-01-06"),
        (
            "stream_weekly_project_metrics",
            "weekly_metrics_partials/week_start=2025-01-06",
        ),
    ],
)
def test_batch_with_placeholder_date_prunes_partitions_and_cleans_up_scratch_files(
    spark, deliver, output_dir, stream, partition
):
    scratch_files = list_parquet_files(get_checkpoint_dir(spark))
    deliver(
        stream,
        [make_fact(), make_fact(day=date(2025, 1, 6), loaded_at=datetime(2025, 1, 7))],
    )
    (file,) = list_parquet_files(f"{output_dir}/{partition}")
    file.write_text("spoiled by the test, so that opening it would fail")

    deliver(
        stream, [make_fact(), make_fact(agent="bo"), make_fact(day=date(1970, 1, 1))]
    )

    assert (
        file.exists() and list_parquet_files(get_checkpoint_dir(spark)) == scratch_files
    )


def test_late_row_extends_long_stint_stored_in_later_partition(deliver):
    days = [date(2025, 1, 1) + timedelta(weeks=weeks) for weeks in range(8)]
    deliver("stream_agent_stints", [make_fact(day=day) for day in days[1:]])

    stints_df = deliver("stream_agent_stints", [make_fact(day=days[0])])

    assert_rows(stints_df, [("ann", 1, days[0], days[-1], 8, 64)])


def test_partition_count_is_bounded_for_many_requested_dates(deliver, output_dir):
    dates = {year: f"{year}-06-01" for year in range(1000, 2000)}
    events = [
        make_row("report_requests", n, REPORT_TIMESTAMP, 1, as_of, 7)
        for n, as_of in dates.items()
    ]

    assert deliver("stream_report_triggers", events, "report_requests").count() == 1000
    assert len(list_parquet_files(f"{output_dir}/report_runs")) <= NUM_BUCKETS
