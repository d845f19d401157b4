"""Test operators that process a large group without shuffling it into a single task."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, executed_plan
from weekbeat.operators.lines import count_lines, build_line_bitmaps
from weekbeat.operators.lists import aggregate_ordered_list
from weekbeat.operators.ranking import top_rows
from weekbeat.operators.running import running_sums


def test_running_sums_match_window_function(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN 'small' ELSE 'hot' END AS key",
        "hash(id) % 400 AS moment",
        "id % 7 - 2 AS amount",
    )
    window = Window.partitionBy("key")
    total = F.sum("amount")

    sums = running_sums(df, ["key"], ["moment"], ["amount"])

    expected = df.select("*", total.over(window.orderBy("moment")), total.over(window))
    assert_rows(sums, expected.collect())


def test_list_aggregation_preserves_order_across_blocks(spark):
    positions = random.Random(0).sample(range(-300_000, 300_000), 500) + [2**62]
    df = spark.createDataFrame(
        [(None, pos) for pos in positions], "key long, place long"
    )

    lists = aggregate_ordered_list(df, ["key"], "place", F.col("place").cast("string"))

    assert_rows(lists, [(None, ", ".join(map(str, sorted(positions))), 501)])


def test_top_rows_are_limited_before_the_shuffle(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)

    top = top_rows(df, ["key"], [F.desc("id")], 2)

    assert_rows(top, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "2, Partial" in executed_plan(top)


def test_counts_distinct_line_numbers_across_overlapping_bitmaps(spark):
    line_numbers = [-65, -1, 0, 1, 63, 63, 64, 2**62]
    lines = spark.createDataFrame(
        [(1, n) for n in line_numbers], "batch_id long, line_no long"
    )

    counts = count_lines(
        build_line_bitmaps(lines).union(build_line_bitmaps(lines.filter("line_no > 0")))
    )

    assert_rows(counts, [(1, 7, -65, 2**62)])
