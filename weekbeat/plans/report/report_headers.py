"""Point-in-time report headers for each trigger event.

A distinct count as of a timestamp is the number of values first seen by then. The facts are reduced
to first-seen timestamps once, and a single running sum gives the counts for all events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.operators.joins import join_lookup
from weekbeat.operators.running import running_sums
from weekbeat.operators.sightings import (
    COUNTED_COLUMNS,
    count_seen_values,
    get_first_seen,
)
from weekbeat.plans.report.layout import header_columns
from weekbeat.sources.tables import read_facts, read_table


def build_headers(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Build one header per event from the fact rows loaded at or before its trigger time."""
    events = requests.select("event_id", F.col("triggered_at").alias("moment"))
    first_seen_counts = (
        get_first_seen(facts)
        .withColumnRenamed("first_seen", "moment")
        .unionByName(events.select("moment"), allowMissingColumns=True)
        .groupBy("moment")
        .agg(*count_seen_values())
    )
    cumulative_counts = running_sums(
        first_seen_counts, [], ["moment"], list(COUNTED_COLUMNS)
    )
    return join_lookup(events.distinct(), cumulative_counts, ["moment"]).select(
        "event_id",
        *header_columns(F.col("moment").cast("date")),
        *(
            F.col(f"{entity}_so_far").alias(f"num_{entity}")
            for entity in COUNTED_COLUMNS
        ),
    )


def report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject, attachment name, week bounds and counts to date per trigger event."""
    requests = read_table(spark, data_dir, "report_requests")
    return build_headers(requests, read_facts(spark, data_dir))
