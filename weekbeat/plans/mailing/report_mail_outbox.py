"""Render the weekly report as emails that any mail relay can pick up and send.

The shared part of the body is rendered once from the report's one header row and sixteen table
rows. Only the greeting differs between emails.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_NAME_COL, PROJECT_COL
from weekbeat.functions.html import html_element, escape, table_row
from weekbeat.functions.text import ascii_lower, greeting, is_valid_address
from weekbeat.operators.movers import CURRENT, PREVIOUS
from weekbeat.operators.summary import summarize_reports
from weekbeat.periods import REPORT_DATE
from weekbeat.plans.report.layout import DETAILS, dated_name
from weekbeat.plans.report.metric_detail_export import write_details
from weekbeat.plans.report.weekly_management_report import (
    report_header,
    build_report_table,
)
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_facts, read_table
from weekbeat.workspace import materialize, resolve_output_dir

_SHARED_FIELDS = ("subject", "attachment_name", "attachment_path")
_COLUMN_HEADINGS = {
    "metric": "Metric",
    "extremum": "Extreme",
    PROJECT_COL: "Project",
    PROJECT_NAME_COL: "Name",
    CURRENT: "This week",
    PREVIOUS: "Week before",
    "movt": "Relative change",
}
_REPORT_TEMPLATE = """
<p>These projects moved most in the week from {start_current_week} to {end_current_week},
compared with the week from {start_previous_week} to {end_previous_week}.</p>
<table border="1" cellpadding="4"><tr>{headings}</tr>{rows}</table>
<p>The figures of all projects are in {attachment_name}. So far, {num_agents} agents have
delivered work on {num_workflows} workflows of {num_projects} projects.</p>
"""


def render_report(header: dict, table: DataFrame) -> str:
    """Render the HTML shared by all emails for a report."""
    rows = table.select(table_row(*_COLUMN_HEADINGS)).collect()
    headings = "".join(f"<th>{heading}</th>" for heading in _COLUMN_HEADINGS.values())
    return _REPORT_TEMPLATE.format(
        **header, headings=headings, rows="".join(row[0] for row in rows)
    )


def build_recipient_mails(
    recipients: DataFrame, header: dict, report_html: str
) -> DataFrame:
    """Build one email per valid address, deduplicated case-insensitively.

    The address and display name come from the first subscription. ``header_field`` is 'cc' if
    all subscriptions for the address are 'cc', and 'to' otherwise.
    """
    valid_recipients = recipients.filter(is_valid_address(F.col("address")))
    unique_recipients = valid_recipients.groupBy(ascii_lower("address")).agg(
        F.min_by(F.struct("address", "display_name"), "recipient_id").alias("first"),
        F.every(ascii_lower("header_field").eqNullSafe("cc")).alias("is_copy"),
    )
    greeting_html = html_element("p", escape(greeting(F.col("first.display_name"))))
    return unique_recipients.select(
        "first.address",
        F.expr("if(is_copy, 'cc', 'to') AS header_field"),
        *(F.lit(header[name]).alias(name) for name in _SHARED_FIELDS),
        html_element(
            "html", html_element("body", greeting_html, F.lit(report_html))
        ).alias("html_body"),
    )


def report_mail_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report as one HTML email per subscriber to ``outbox_<date>``. Nothing is sent.

    The detail datasets that the emails reference as their attachment are written first.
    """
    output_path = resolve_output_dir(spark, output_dir)
    details_name = dated_name(DETAILS, report_date)
    summary = materialize(
        summarize_reports(read_facts(spark, data_dir), report_date, report_date)
    )
    write_details(summary, output_path, report_date)
    header = report_header(spark, data_dir, report_date).first().asDict()
    header |= {
        "attachment_name": details_name,
        "attachment_path": f"{output_path}/{details_name}",
    }
    report_html = render_report(header, build_report_table(summary, report_date))
    emails = build_recipient_mails(
        read_table(spark, data_dir, "report_recipients"), header, report_html
    )
    return write_dataset(emails, output_path, dated_name("outbox", report_date))
