from pyspark.sql import functions as F

from tests.support.compare import assert_rows, executed_plan
from weekbeat.operators import joins
from weekbeat.operators.joins import join_lookup, materialize_lookup

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_lookup_join_is_null_safe(spark):
    df = spark.createDataFrame([(None,), (0,), (1,)], "key long")
    lookup = spark.createDataFrame(
        [(None, "none"), (1, "one")], "key long, word string"
    )

    joined = join_lookup(df, lookup, ["key"], "left")

    assert_rows(joined, [(None, "none"), (0, None), (1, "one")])


def test_splits_skewed_partition_when_joining_to_own_aggregate(spark, configure):
    configure(
        {
            **NO_AUTOMATIC_BROADCAST,
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(90_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))

    joined = join_lookup(df, df.groupBy("key").count(), ["key"])

    assert "skew=true" in executed_plan(joined)


def test_broadcasts_lookup_only_below_size_threshold(spark, configure, monkeypatch):
    configure(NO_AUTOMATIC_BROADCAST)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    df = spark.range(10)

    def get_join_plan(text: str) -> str:
        lookup = materialize_lookup(df.withColumn("text", F.lit(text)))
        return executed_plan(join_lookup(df, lookup, ["id"]))

    assert "BroadcastHashJoin" in get_join_plan("short")
    assert "BroadcastHashJoin" not in get_join_plan("long" * 100)
