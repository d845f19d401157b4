"""Tests for jobs that write to or read from catalog tables."""

import uuid
from datetime import datetime

import pytest

from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import LAST_WEEK, change, list_parquet_files, make_fact
from weekbeat.columns import AGENT_COL, DATE_COL, SUBMISSIONS_COL
from weekbeat.jobs import all_jobs
from weekbeat.periods import ONE_DAY, ONE_WEEK, REPORT_DATE, today
from weekbeat.plans.loading.certified_fact_publish import (
    LOAD_SCHEMA,
    certified_fact_publish,
)
from weekbeat.plans.report.summary_table_load import summary_table_load
from weekbeat.plans.report.weekly_management_report import report_on_table
from weekbeat.sources.schemas import SchemaMismatchError, to_ddl
from weekbeat.sources.tables import FACTS, read_facts, read_table
from weekbeat.sources.warehouse import (
    APPEND,
    WRITE_IF_EMPTY,
    TRUNCATE,
    TableNotEmptyError,
)


@pytest.fixture
def target() -> str:
    return f"target_{uuid.uuid4().hex}"


@pytest.fixture
def publish(spark, tables, target, output_dir):
    """Provide a function that publishes the test's input tables to its target table."""
    return lambda disposition, **options: certified_fact_publish(
        spark,
        tables.path,
        table=target,
        disposition=disposition,
        output_dir=output_dir,
        **options,
    )


def test_publish_chains_stages_and_records_rejection_reasons(
    spark, tables, publish, target, output_dir
):
    counts = {"ann": 8, "bo": 0, "cy": 2.5, "di": 2.0**63, "ed": None, "flo": 1}
    tables.add(
        FACTS,
        [make_fact(agent=agent, submissions=count) for agent, count in counts.items()],
    )
    tables.add(FACTS, [make_fact(agent="bo", loaded_at=datetime(2025, 3, 1))])
    changes = [
        change(1, submissions=9),
        change(2, "delete", agent="flo"),
        change(3, "touch"),
    ]
    tables.add("productivity_changes", changes)

    totals = publish(WRITE_IF_EMPTY)

    expected_stage_counts = [
        ("raw", 7),
        ("deduplicated", 6),
        ("corrected", 5),
        ("published", 2),
    ]
    assert_rows(totals.select("stage", "num_rows"), expected_stage_counts)
    assert_rows(
        spark.table(target).select(AGENT_COL, SUBMISSIONS_COL),
        [("ann", 9), ("ed", None)],
    )
    assert to_ddl(dict(spark.table(target).dtypes)) == LOAD_SCHEMA
    rejected = spark.read.parquet(f"{output_dir}/rejected_deliveries").select(
        AGENT_COL, "reason"
    )
    cast_error = f"unfit_{SUBMISSIONS_COL}"
    assert_rows(
        rejected,
        [
            ("bo", "zero_divisor,excess_rejections"),
            ("cy", cast_error),
            ("di", cast_error),
        ],
    )
    assert (
        spark.read.parquet(f"{output_dir}/quarantined_changes").first().change_id == 3
    )


def test_publish_writes_nothing_when_disposition_or_column_is_missing(
    spark, publish, target, output_dir
):
    with pytest.raises(ValueError, match="disposition"):
        publish(None)
    with pytest.raises(SchemaMismatchError, match="lack region"):
        publish(APPEND, schema=f"{LOAD_SCHEMA}, region string")

    assert not list_parquet_files(output_dir) and not spark.catalog.tableExists(target)


def test_current_report_runs_on_partitioned_table_published_from_catalog_source(
    spark, tables, publish, facts_of, target
):
    counts = {today() - 2 * ONE_DAY: 12, today() - 2 * ONE_DAY - ONE_WEEK: 8}
    raw_facts = facts_of(
        make_fact(day=day, submissions=counts[day], loaded_at=datetime.now())
        for day in counts
    )
    raw_facts.write.saveAsTable(f"raw_{target}")
    spark.sql(
        f"CREATE TABLE {target} ({LOAD_SCHEMA}) USING parquet PARTITIONED BY ({DATE_COL})"
    )

    publish(APPEND, facts_table=f"raw_{target}")
    empty_load_totals = publish(TRUNCATE)

    assert_rows(empty_load_totals.select("stage", "num_rows"), [("published", 1)] * 2)
    assert spark.sql(f"SHOW PARTITIONS {target}").count() == 2
    report = report_on_table(spark, target).filter("metric = 'Number of Submissions'")
    assert_rows(report.select("movt"), [(0.5,), (0.5,)])


def test_summary_load_resolves_columns_by_name_for_each_disposition(
    spark, tables, target
):
    def load_summary(disposition: str):
        schema = "as_of date, num_agents int"
        return summary_table_load(
            spark, tables.path, table=target, disposition=disposition, schema=schema
        )

    tables.add(FACTS, [make_fact(), make_fact(day=LAST_WEEK)])
    assert load_summary(WRITE_IF_EMPTY).dtypes == [
        ("as_of", "date"),
        ("num_agents", "int"),
    ]
    tables.add(FACTS, [make_fact(agent="bo")])

    with pytest.raises(TableNotEmptyError):
        load_summary(WRITE_IF_EMPTY)
    assert_rows(load_summary(APPEND), [(REPORT_DATE, 1), (REPORT_DATE, 2)])
    assert_rows(load_summary(TRUNCATE), [(REPORT_DATE, 2)])


@pytest.mark.parametrize(
    "job",
    ["subscription_coverage", "productivity_validation", "weekly_summary_refresh"],
)
def test_jobs_read_tables_from_catalog_database(spark, awkward_dir, target, job):
    spark.sql(f"CREATE DATABASE {target}")
    for table in (FACTS, "report_recipients"):
        read_table(spark, awkward_dir, table).write.saveAsTable(f"{target}.{table}")

    assert_matches_sql(all_jobs()[job](spark, f"catalog:{target}"), job, awkward_dir)


def test_catalog_table_with_missing_column_raises_schema_mismatch(
    spark, facts_of, target
):
    facts_of([make_fact()]).drop(AGENT_COL).write.saveAsTable(target)

    with pytest.raises(SchemaMismatchError, match=AGENT_COL):
        read_facts(spark, f"table:{target}")
