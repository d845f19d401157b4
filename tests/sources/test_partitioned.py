from dataclasses import replace
from itertools import count

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from tests.support.stops import Stopped, stop_after_write
from tests.support.tables import list_parquet_files
from weekbeat.sources import files
from weekbeat.sources.incremental import IncrementalSummary
from weekbeat.sources.partitioned import (
    NULL_PARTITION,
    MAX_EXTRA_FILES,
    PartitionedTable,
)

SCHEMA = "bucket int, amount long"
ROWS = [(1, 10), (2, 20), (None, 30)]


@pytest.fixture
def table(spark, output_dir) -> PartitionedTable:
    df = spark.createDataFrame(ROWS, SCHEMA)
    partitioned_table = PartitionedTable(spark, output_dir, df.schema, "bucket")
    partitioned_table.create(df)
    return partitioned_table


def doubled(rows: DataFrame) -> DataFrame:
    return rows.withColumn("amount", F.col("amount") * 2)


def test_merge_rewrites_only_target_partitions(table):
    files_before = list_parquet_files(f"{table.path}/bucket=2")

    table.merge("first", {"1", NULL_PARTITION}, doubled)

    assert_rows(table.read(), [(1, 20), (2, 20), (None, 60)])
    assert list_parquet_files(f"{table.path}/bucket=2") == files_before


def test_partition_emptied_by_merge_is_empty_in_direct_parquet_read(spark, table):
    table.merge("first", {"1", "2"}, lambda rows: rows.filter("bucket = 2"))

    assert_rows(spark.read.parquet(table.path).select("bucket", "amount"), ROWS[1:])


def test_create_is_noop_for_populated_table(spark, table):
    table.create(spark.createDataFrame([(1, 99)], SCHEMA))

    assert_rows(table.read(), ROWS)


@pytest.mark.parametrize("writes", [1, 2])
def test_retrying_interrupted_merge_is_idempotent(table, writes):
    with pytest.raises(Stopped), stop_after_write(writes):
        table.merge(7, {"1", "2"}, doubled)

    table.merge(7, {"1", "2"}, doubled)
    table.merge(7, {"1", "2"}, doubled)

    assert_rows(table.read(), [(1, 20), (2, 40), (None, 30)])


def test_recovers_partition_lost_during_overwrite(table):
    with pytest.raises(Stopped), stop_after_write(2):
        table.merge("first", {"1", "2"}, doubled)
    for file in list_parquet_files(f"{table.path}/bucket=1"):
        file.unlink()

    assert_rows(table.read(), [(1, 20), (2, 40), (None, 30)])
    table.merge("second", {"2"}, doubled)
    assert_rows(table.read(), [(1, 20), (2, 80), (None, 30)])


@pytest.mark.parametrize("renames", range(5))
def test_merge_interrupted_between_renames_reads_consistently_and_completes_on_retry(
    spark, table, monkeypatch, renames
):
    def move_or_fail(*args) -> None:
        if next(move_counter) == renames:
            raise Stopped
        original_move(*args)

    def filter_and_double(rows: DataFrame) -> DataFrame:
        return doubled(rows.filter("amount != 20"))

    table = replace(table, keeps_replaced=True)
    original_move = files.move
    move_counter = count()
    monkeypatch.setattr(files, "move", move_or_fail)
    with pytest.raises(Stopped):
        table.merge("first", table.partitions(), filter_and_double)

    assert_rows(table.read(), [(1, 20), (None, 60)])
    assert table.merge("first", set(), filter_and_double) == {"1", "2", NULL_PARTITION}
    assert_rows(spark.read.parquet(table.path).select("amount"), [(20,), (60,)])
    replaced_df = spark.read.parquet(f"{table.path}/_replaced/first")
    assert_rows(replaced_df.select("bucket", "amount"), ROWS)


def test_compacts_only_partitions_with_too_many_small_files(spark, table):
    files_before = list_parquet_files(f"{table.path}/bucket=2")
    for step in range(MAX_EXTRA_FILES + 2):
        table.compact(step, {"1", "2"})
        table.append(spark.sql("SELECT 1 AS bucket, 1L AS amount"))
        assert len(list_parquet_files(f"{table.path}/bucket=1")) <= MAX_EXTRA_FILES

    assert_rows(table.read(), ROWS + [(1, 1)] * (MAX_EXTRA_FILES + 2))
    assert list_parquet_files(f"{table.path}/bucket=2") == files_before


def totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket").agg(F.sum("amount").alias("amount"))


def test_partial_aggregates_do_not_grow_with_batch_count(spark, output_dir):
    df = spark.sql("SELECT 1 AS bucket, 1L AS amount")
    summary = IncrementalSummary(df, output_dir, "bucket", totals, totals, totals)

    for batch_id in range(30):
        summary.record(df, batch_id)

    assert_rows(summary.partials.read(), [(1, 30)])
    assert len(list_parquet_files(summary.partials.path)) == 1


def test_summary_counts_replayed_batch_once(spark, output_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    summary = IncrementalSummary(df, output_dir, "bucket", totals, totals, totals)
    summary.add(df, 0)
    files_before = list_parquet_files(f"{output_dir}/bucket=1")

    summary.add(df.filter("amount > 10"), 1)
    summary.add(df.filter("amount > 10"), 1)

    assert_rows(summary.table.read(), [(1, 10), (2, 40), (None, 60)])
    assert list_parquet_files(f"{output_dir}/bucket=1") == files_before
