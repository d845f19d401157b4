from datetime import UTC, datetime

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import LAST_WEEK, make_fact
from weekbeat.cli import build_parser, main
from weekbeat.jobs import all_jobs
from weekbeat.sources.tables import FACTS


def test_help_lists_every_job():
    help_text = build_parser().format_help()

    assert all(job in help_text for job in all_jobs())


def test_runs_job_with_typed_options_and_saves_result(spark, tables, output_dir):
    tables.add(
        FACTS, [make_fact(day=LAST_WEEK, submissions=3), make_fact(submissions=5)]
    )

    main(
        [
            "project_week_summary",
            tables.path,
            "--report-date",
            "2025-02-24",
            "--save",
            output_dir,
        ]
    )

    assert_rows(spark.read.parquet(output_dir).select("num_submissions"), [(3,)])


def test_rejects_invalid_report_date(capsys):
    with pytest.raises(SystemExit):
        main(["project_week_summary", "tables", "--report-date", "2025-02-30"])

    assert "--report-date" in capsys.readouterr().err


def test_report_date_defaults_to_today():
    date_before = datetime.now(UTC).date()

    options = build_parser().parse_args(["weekly_management_report", "tables"])

    assert date_before <= options.report_date <= datetime.now(UTC).date()
