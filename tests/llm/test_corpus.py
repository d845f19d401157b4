import pytest

from tests.support.compare import executed_plan
from weekbeat.llm.corpus import located_rows, located_texts, locator, read_documents
from weekbeat.workspace import materialize


@pytest.mark.parametrize("fetch", [located_texts, located_rows])
def test_locator_join_shuffles_each_side_once(spark, sample_dir, configure, fetch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents = read_documents(spark, sample_dir)

    plan = executed_plan(fetch(documents, materialize(documents.select(locator()))))

    assert plan.count("Exchange hashpartitioning(locator") == 2
    assert "Exchange hashpartitioning(cast" not in plan
