"""On-demand reports, each parameterized by project, report date and window length.

Requests are never joined directly to fact rows. The facts are pre-aggregated to daily metrics once,
then joined by project and week to the two windows of each distinct parameter set. A null project
means company-wide.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import AGENT_COL, DATE_COL, PROJECT_COL, SUBMISSIONS_COL, WEEK_COL
from weekbeat.functions.dates import week_start
from weekbeat.functions.numbers import relative_change, sum_where
from weekbeat.operators.attendance import count_agents_between, daily_attendance
from weekbeat.operators.calendars import build_day_bitmaps, merge_day_bitmaps
from weekbeat.operators.joins import join_lookup, materialize_lookup
from weekbeat.operators.requests import resolve_requests
from weekbeat.sources.tables import read_facts, read_table
from weekbeat.workspace import materialize_with_metrics

_PARAMETERS = (PROJECT_COL, "as_of", "window_days")


def build_requested_reports(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per event with its metrics, or status 'rejected' for invalid parameters."""
    is_valid = F.isnull("reason")
    events = resolve_requests(requests).select(
        "event_id",
        F.when(is_valid, "ok").otherwise("rejected").alias("status"),
        F.when(is_valid, F.col("as_of")).alias("as_of"),
        PROJECT_COL,
        "window_days",
    )
    metrics = _compute_window_metrics(
        events.filter("status = 'ok'").select(*_PARAMETERS).distinct(), facts
    )
    is_accepted = F.col("status") == "ok"
    return join_lookup(events.distinct(), metrics, _PARAMETERS, "left").select(
        "event_id",
        "status",
        "as_of",
        F.when(is_accepted, F.zeroifnull("num_agents")).alias("num_agents"),
        F.when(is_accepted, F.zeroifnull("num_agents_prev")).alias("num_agents_prev"),
        "num_submissions",
        "num_submissions_prev",
        relative_change("num_submissions").alias("num_submissions_movt"),
    )


def _compute_window_metrics(windows: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate agents and submissions per parameter set, pruning unneeded fact rows first."""
    prev_start, current_start, end = (
        F.date_sub("as_of", offset * F.col("window_days")) for offset in (2, 1, 0)
    )
    windows, stats = materialize_with_metrics(
        windows,
        first_day=F.min(F.unix_date(prev_start)),
        last_day=F.max(F.unix_date(end) - 1),
        longest=F.max("window_days"),
        company=F.bool_or(F.isnull(PROJECT_COL)),
    )
    date_bounds = (
        F.date_from_unix_date(F.lit(day)) for day in (stats.first_day, stats.last_day)
    )
    filtered_facts = facts.filter(F.col(DATE_COL).between(*date_bounds))
    if not stats.company:
        projects = materialize_lookup(windows.select(PROJECT_COL).distinct())
        filtered_facts = join_lookup(
            filtered_facts, projects, [PROJECT_COL], "left_semi"
        )

    week_starts = F.sequence(
        week_start(prev_start), F.date_sub(end, 1), F.expr("INTERVAL 7 DAYS")
    )
    window_weeks = windows.withColumn(WEEK_COL, F.explode(week_starts))
    daily_metrics = _compute_daily_metrics(filtered_facts, stats.longest).withColumn(
        WEEK_COL, week_start(DATE_COL)
    )
    by_window = join_lookup(
        daily_metrics, window_weeks, [PROJECT_COL, WEEK_COL]
    ).groupBy(*_PARAMETERS)
    return by_window.agg(
        count_agents_between(current_start, end).alias("num_agents"),
        count_agents_between(prev_start, current_start).alias("num_agents_prev"),
        _submissions_between(current_start, end).alias("num_submissions"),
        _submissions_between(prev_start, current_start).alias("num_submissions_prev"),
    )


def _compute_daily_metrics(facts: DataFrame, max_window_days: int) -> DataFrame:
    """Return the union of daily attendance and submission rows, per project and company-wide."""
    group_cols = [PROJECT_COL, AGENT_COL]
    bitmaps = _with_company_rows(
        build_day_bitmaps(facts.filter(F.isnotnull(AGENT_COL)), group_cols)
    )
    attendance = daily_attendance(
        merge_day_bitmaps(bitmaps, group_cols), max_window_days
    )
    submissions = _daily_submissions(_with_company_rows(_daily_submissions(facts)))
    return attendance.unionByName(submissions, allowMissingColumns=True)


def _with_company_rows(df: DataFrame) -> DataFrame:
    """Add a company-wide (null project) copy of each row that has a project."""
    return df.withColumn(
        PROJECT_COL, F.explode(F.array_distinct(F.array(PROJECT_COL, F.lit(None))))
    )


def _daily_submissions(df: DataFrame) -> DataFrame:
    return df.groupBy(PROJECT_COL, DATE_COL).agg(
        F.sum(SUBMISSIONS_COL).alias(SUBMISSIONS_COL)
    )


def _submissions_between(start: Column, end: Column) -> Column:
    return sum_where(
        (F.col(DATE_COL) >= start) & (F.col(DATE_COL) < end), SUBMISSIONS_COL
    )


def requested_project_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agent and submission counts for each request's current and previous windows."""
    requests = read_table(spark, data_dir, "report_requests")
    return build_requested_reports(requests, read_facts(spark, data_dir))
