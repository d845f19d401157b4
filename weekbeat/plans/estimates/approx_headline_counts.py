"""Approximate headline counts from fixed-size sketches, for when exact counts are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.functions.sketches import merge_group, sketch_key
from weekbeat.operators.sightings import COUNTED_COLUMNS
from weekbeat.sources.tables import read_facts

# 2**15 entries: exact up to that many distinct values, with a standard error of 0.55% above it.
SKETCH_BITS = 15


def estimate_counts(facts: DataFrame) -> DataFrame:
    """Estimate the distinct counts of projects, workflows and agents.

    A theta sketch keeps the smallest hashes, so its estimate does not depend on row order.
    """
    sketches = (
        facts.select(*COUNTED_COLUMNS.values())
        .withColumn("merge_group", merge_group())
        .groupBy("merge_group")
        .agg(
            *(
                F.theta_sketch_agg(sketch_key(column), SKETCH_BITS).alias(entity)
                for entity, column in COUNTED_COLUMNS.items()
            )
        )
    )
    return sketches.agg(
        *(
            F.theta_sketch_estimate(F.theta_union_agg(entity, SKETCH_BITS)).alias(
                f"num_{entity}"
            )
            for entity in COUNTED_COLUMNS
        )
    )


def approx_headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the all-time distinct counts of projects, workflows and agents."""
    return estimate_counts(read_facts(spark, data_dir))
