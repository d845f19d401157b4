"""Backfill the top movers of past reports into a history table partitioned by report date."""

import uuid
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from weekbeat.operators.movers import build_report_movers
from weekbeat.operators.summary import summarize_reports
from weekbeat.periods import HISTORY_START, ONE_WEEK, REPORT_DATE, weekly_dates
from weekbeat.sources import files
from weekbeat.sources.partitioned import PartitionedTable
from weekbeat.sources.schemas import to_struct_type
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import resolve_output_dir

_MOVER_TYPE = (
    "struct<project_group_id:bigint,project_group_name:string,"
    "current_week_value:double,previous_week_value:double,movt:double>"
)
HISTORY_TYPES = {
    "as_of": "date",
    "metric": "string",
    "data_max": _MOVER_TYPE,
    "data_min": _MOVER_TYPE,
}
FIRST_REPORT = HISTORY_START + 2 * ONE_WEEK


def _rebuild_history(
    history: PartitionedTable, facts: DataFrame, dates: Sequence[date]
) -> None:
    # Use a merge so that an interrupted rerun cannot lose the records of a completed date.
    movers = build_report_movers(summarize_reports(facts, dates[0], dates[-1]), dates)
    history.merge(uuid.uuid4().hex, set(map(str, dates)), lambda _: movers)


def top_movers_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_report: date = FIRST_REPORT,
    last_report: date = REPORT_DATE,
    redo: bool = False,
    reports_per_pass: int = 26,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill ``top_movers_history`` for the weekly dates in a range and return those records.

    Each batch of reports shares one scan of the facts, after which its dates are marked complete.
    Later runs skip completed dates unless ``redo`` is set. Dates outside the range are untouched.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/top_movers_history"
    history = PartitionedTable(spark, path, to_struct_type(HISTORY_TYPES), "as_of")
    facts = read_facts(spark, data_dir)

    report_dates = weekly_dates(first_report, last_report)
    completed_dates = set(
        map(date.fromisoformat, files.list_names(spark, f"{path}/_finished"))
    )
    pending_dates = [day for day in report_dates if redo or day not in completed_dates]
    for batch_dates in batched(pending_dates, reports_per_pass):
        _rebuild_history(history, facts, batch_dates)
        for day in set(batch_dates) - completed_dates:
            files.write_json_file(spark, f"{path}/_finished/{day}")
    return history.read(set(map(str, report_dates)))
