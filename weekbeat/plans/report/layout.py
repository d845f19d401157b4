"""Output naming and date formatting for reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBJECT = "Project Level Summary as at "
SUMMARY = "summary"
COMPARABLE = "comparable_projects"
DETAILS = "detailed_output"

# Current and previous week bounds, in days before the report date.
WEEK_BOUNDS = {
    "start_current_week": 7,
    "end_current_week": 1,
    "start_previous_week": 14,
    "end_previous_week": 8,
}


def dated_name(name: str, report_date: date) -> str:
    """Append the report date to an output name so that multiple reports can share a directory."""
    return f"{name}_{report_date:%Y_%m_%d}"


def header_columns(report_date: Column) -> list[Column]:
    """Return the subject, attachment name and week bound columns for a report date."""
    date_suffix = F.date_format(report_date, "yyyy_MM_dd")
    return [
        F.concat(F.lit(SUBJECT), _format_date(report_date)).alias("subject"),
        F.format_string(f"{DETAILS}_%s.xlsx", date_suffix).alias("attachment_name"),
        *(
            _format_date(report_date - days).alias(name)
            for name, days in WEEK_BOUNDS.items()
        ),
    ]


def _format_date(date_col: Column) -> Column:
    return F.date_format(date_col, "dd MMM yyyy")
