import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from tests.support.compare import assert_rows
from weekbeat.sources.schemas import SchemaMismatchError
from weekbeat.sources.warehouse import (
    APPEND,
    WRITE_IF_EMPTY,
    TRUNCATE,
    TableNotEmptyError,
    load_table,
    quote_table_name,
)


@pytest.fixture
def table() -> str:
    return quote_table_name("spark_catalog", "default", f"target_{uuid.uuid4().hex}")


@pytest.mark.parametrize("disposition", [None, "", "append"])
def test_load_rejects_unknown_disposition(spark, table, disposition):
    with pytest.raises(ValueError, match="disposition"):
        load_table(spark.range(1), table, disposition)

    assert not spark.catalog.tableExists(table)


def test_write_dispositions_append_overwrite_or_raise(spark, table):
    load_table(spark.range(1), table, WRITE_IF_EMPTY)
    load_table(spark.range(2), table, APPEND)
    with pytest.raises(TableNotEmptyError):
        load_table(spark.range(9), table, WRITE_IF_EMPTY)
    assert_rows(spark.table(table), [(0,), (0,), (1,)])

    load_table(spark.range(5, 6), table, TRUNCATE)
    assert_rows(spark.table(table), [(5,)])


def test_empty_input_does_not_truncate_target(spark, table):
    assert load_table(spark.range(1), table, APPEND)
    assert not load_table(spark.range(0), table, TRUNCATE)

    assert spark.table(table).count() == 1


def test_explicit_schema_selects_reorders_and_casts_columns(spark, table):
    df = spark.createDataFrame([("a", 1, 2)], "name string, first int, second int")

    load_table(df, table, APPEND, StructType.fromDDL("second double, name string"))

    assert spark.table(table).dtypes == [("second", "double"), ("name", "string")]
    assert_rows(spark.table(table), [(2.0, "a")])


@pytest.fixture
def partitioned(spark, table) -> str:
    df = spark.sql("FROM VALUES (1, 'a'), (2, 'b') AS (id, part)")
    df.write.saveAsTable(table, partitionBy="part")
    return table


def failing_rows(spark):
    return spark.range(4).selectExpr(
        "int(if(id < 3, id, raise_error('lost'))) id", "'a' part"
    )


def test_load_preserves_partitioning_and_resolves_columns_by_name(
    spark, partitioned, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})

    load_table(spark.sql("SELECT 'c' AS part, 3 AS id"), partitioned, APPEND)
    assert_rows(spark.table(partitioned), [(1, "a"), (2, "b"), (3, "c")])

    load_table(spark.table(partitioned).filter("id = 2"), partitioned, TRUNCATE)
    assert_rows(spark.table(partitioned), [(2, "b")])
    assert_rows(spark.sql(f"SHOW PARTITIONS {partitioned}"), [("part=b",)])


@pytest.mark.parametrize("disposition", [APPEND, TRUNCATE])
def test_source_failure_leaves_target_unchanged(spark, partitioned, disposition):
    with pytest.raises(Exception, match="lost"):
        load_table(failing_rows(spark), partitioned, disposition)

    assert_rows(spark.table(partitioned), [(1, "a"), (2, "b")])


def test_failed_overwrite_is_rolled_back(spark, partitioned, monkeypatch):
    def fail_once(_, *args, **kwargs) -> None:
        monkeypatch.undo()
        failing_rows(spark).write.insertInto(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", fail_once)
    with pytest.raises(Exception, match="lost"):
        load_table(spark.sql("SELECT 3 AS id, 'c' AS part"), partitioned, TRUNCATE)

    assert_rows(spark.table(partitioned), [(1, "a"), (2, "b")])


@pytest.mark.parametrize(
    "columns, schema, complaint",
    [
        ("1 id", None, "lack part"),
        ("1 id", "id int, part string", "lack part"),
        ("1 id, 'a' part, 0 more", None, "no column more"),
        ("1 id, 'a' part", "id double, part string", "id should be double"),
    ],
)
def test_load_rejects_schema_mismatch(spark, partitioned, columns, schema, complaint):
    df = spark.sql(f"SELECT {columns}")

    with pytest.raises(SchemaMismatchError, match=complaint):
        load_table(df, partitioned, TRUNCATE, schema and StructType.fromDDL(schema))

    assert spark.table(partitioned).count() == 2
