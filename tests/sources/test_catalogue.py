import pytest
from pyspark.errors import DateTimeException

from tests.support.compare import assert_rows
from tests.support.tables import LAST_WEEK, THIS_WEEK, make_fact
from weekbeat.sources.catalogue import run_query, run_stored_query
from weekbeat.sources.tables import FACTS


def test_stored_query_runs_by_name_with_typed_parameters(spark, tables):
    tables.add(
        FACTS,
        [make_fact(day=LAST_WEEK), make_fact(day=LAST_WEEK, agent="Ann"), make_fact()],
    )

    counts_df = run_stored_query(
        spark, tables.path, "active_counts", report_date=THIS_WEEK
    )

    assert_rows(counts_df, [("current", 1, 1, 2, 2)])


def test_query_resolves_table_placeholders(spark, tables):
    tables.add(FACTS, [make_fact(name="O'Neil"), make_fact(2)])
    query = "SELECT project_group_id FROM {agent_productivity} WHERE project_group_name = :wanted"

    assert_rows(run_query(spark, tables.path, query, wanted="O'Neil"), [(1,)])


def test_parameter_binding_prevents_sql_injection(spark, tables):
    tables.add(FACTS, [make_fact()])

    with pytest.raises(DateTimeException):
        run_stored_query(
            spark, tables.path, "active_counts", report_date="now()) --"
        ).collect()


def test_rejects_query_names_outside_catalogue(spark, tables):
    with pytest.raises(KeyError, match="headline_counts"):
        run_stored_query(spark, tables.path, "../../plans/dated_facts")


def test_preserves_braces_outside_table_placeholders(spark, tables):
    tables.add(FACTS, [make_fact(agent="ann"), make_fact(agent="a")])
    query = "SELECT '{}{{x}}' FROM {agent_productivity} WHERE user_employee_code RLIKE '[a-z]{2,}'"

    assert_rows(run_query(spark, tables.path, query), [("{}{{x}}",)])
    assert_rows(run_query(spark, tables.path, "SELECT '{x}'"), [("{x}",)])
