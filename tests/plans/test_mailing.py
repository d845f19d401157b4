"""Tests for the report emails. All names and addresses are fictitious."""

from math import inf
from xml.etree import ElementTree

from tests.support.compare import assert_rows, sql_rows
from tests.support.tables import LAST_WEEK, make_fact, make_row
from weekbeat.jobs import load_reference_sql
from weekbeat.operators.metrics import METRIC_LABELS
from weekbeat.plans.mailing.report_mail_lists import report_mail_lists
from weekbeat.plans.mailing.report_mail_outbox import report_mail_outbox
from weekbeat.sources.tables import FACTS


def subscriptions(*entries: tuple) -> list[dict]:
    return [
        make_row("report_recipients", index, 1, *entry)
        for index, entry in enumerate(entries)
    ]


def parse_email_table(email) -> list[tuple]:
    column_types = (str, str, int, str, float, float, float)
    _, *rows = ElementTree.fromstring(email.html_body).iter("tr")
    return [
        tuple(cell.text and cast(cell.text) for cast, cell in zip(column_types, row))
        for row in rows
    ]


def test_each_valid_address_gets_one_email(spark, data_dir):
    addresses_sql = f"({load_reference_sql('recipient_address_check')})"
    expected = sql_rows(
        data_dir, f"SELECT DISTINCT lower(address) FROM {addresses_sql} WHERE is_valid"
    )

    assert_rows(
        report_mail_outbox(spark, data_dir).selectExpr("lower(address)"), expected
    )


def test_email_html_table_matches_report(spark, sample_dir):
    report = sql_rows(sample_dir, load_reference_sql("weekly_management_report"))

    table = parse_email_table(report_mail_outbox(spark, sample_dir).first())

    assert table == sorted(
        report, key=lambda row: (METRIC_LABELS.index(row[0]), row[1])
    )


def test_html_in_names_is_escaped(spark, tables):
    name = "<script>'R&D'</script>"
    tables.add(
        FACTS,
        [
            make_fact(name=name, score=None),
            make_fact(name=name, day=LAST_WEEK, rework=0),
        ],
    )
    tables.add("report_recipients", subscriptions((name, "ann@example.test", "to")))

    (email,) = report_mail_outbox(spark, tables.path).collect()

    assert email.subject == "Project Level Summary as at 03 Mar 2025"
    assert (
        ElementTree.fromstring(email.html_body).findtext("body/p") == f"Hello {name},"
    )
    assert ("Average rework time", "max", 1, name, 1, 0, inf) in parse_email_table(
        email
    )
    assert ("Average quality score", "max", *[None] * 5) in parse_email_table(email)


def test_mail_lists_deduplicate_addresses_in_first_occurrence_order(spark, tables):
    entries = [("b@x.test", "to"), ("a@x.test", "TO"), ("b@x.test", "to"), ("", "cc")]
    tables.add(
        "report_recipients", subscriptions(*((None, *entry) for entry in entries))
    )

    assert_rows(
        report_mail_lists(spark, tables.path), [(1, "b@x.test, a@x.test", "", 2, 0)]
    )


def test_emails_have_header_field_and_readable_attachment(spark, tables):
    entries = [
        ("a@x.test", "cc"),
        ("A@x.test", "to"),
        ("b@x.test", "CC"),
        ("c@x.test", None),
    ]
    tables.add(
        "report_recipients", subscriptions(*((None, *entry) for entry in entries))
    )

    emails = report_mail_outbox(spark, tables.add(FACTS, [make_fact()]).path)

    expected = [("a@x.test", "to"), ("b@x.test", "cc"), ("c@x.test", "to")]
    assert_rows(emails.select("address", "header_field"), expected)
    email = emails.first()
    assert spark.read.parquet(email.attachment_path).count() == len(METRIC_LABELS)
    assert f"in {email.attachment_path.rpartition('/')[2]}. " in email.html_body
