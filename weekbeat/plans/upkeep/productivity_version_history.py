"""SCD Type 2 history of the fact table, for point-in-time queries.

Loaded rows and corrections form a single event timeline per fact key. Once a key has been
corrected, any rows loaded for it later are ignored.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import DELIVERY_COLS, LOADED_AT_COL, FACT_KEY_COLS
from weekbeat.operators.changes import DELETE, filter_valid_changes
from weekbeat.operators.ranking import first_row
from weekbeat.operators.repeats import split_duplicate_candidates
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_facts, read_table
from weekbeat.workspace import resolve_output_dir

HISTORY = "delivery_versions"

_VALUE_COLUMNS = [name for name in DELIVERY_COLS if name not in FACT_KEY_COLS]


def build_version_history(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per fact key and period of unchanged values, numbered by ``version``.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    Rows with a null in any key column are dropped.
    """
    loaded = facts.dropna(subset=FACT_KEY_COLS).withColumnRenamed(
        LOADED_AT_COL, "valid_from"
    )
    corrections = filter_valid_changes(changes).withColumnRenamed(
        "changed_at", "valid_from"
    )
    events = loaded.unionByName(corrections, allowMissingColumns=True)
    events = events.withColumn("is_present", ~F.col("change_kind").eqNullSafe(DELETE))

    unique_events, duplicate_candidates = split_duplicate_candidates(
        events, FACT_KEY_COLS
    )
    single_versions = unique_events.filter("is_present").withColumn("version", F.lit(1))
    versions = _build_validity_periods(duplicate_candidates).unionByName(
        single_versions, allowMissingColumns=True
    )
    return versions.select(*DELIVERY_COLS, "version", "valid_from", "valid_to")


def _build_validity_periods(events: DataFrame) -> DataFrame:
    precedence = [F.desc(name) for name in ("change_id", *_VALUE_COLUMNS)]
    key_window = Window.partitionBy(*FACT_KEY_COLS).orderBy("valid_from")
    state = F.when(F.col("is_present"), F.struct(*_VALUE_COLUMNS))
    return (
        first_row(events, [*FACT_KEY_COLS, "valid_from"], precedence)
        .withColumn("corrections", F.count("change_id").over(key_window))
        .filter("change_id IS NOT NULL OR corrections = 0")
        .withColumn("is_unchanged", state.eqNullSafe(F.lag(state).over(key_window)))
        .filter("NOT is_unchanged")
        .withColumn("valid_to", F.lead("valid_from").over(key_window))
        .filter("is_present")
        .withColumn("version", F.row_number().over(key_window))
    )


def facts_as_of(spark: SparkSession, history_dir: str, as_of: datetime) -> DataFrame:
    """Return the corrected facts as of a UTC timestamp, from the history in ``history_dir``.

    ``loaded_at`` is set to the version's ``valid_from``, so any job on facts can use the result.
    """
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    is_open = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
    versions = spark.read.parquet(f"{history_dir}/{HISTORY}")
    snapshot = versions.filter((F.col("valid_from") <= as_of_ts) & is_open)
    return snapshot.select(*DELIVERY_COLS, F.col("valid_from").alias(LOADED_AT_COL))


def productivity_version_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each fact, with its validity period, to ``delivery_versions``."""
    changes = read_table(spark, data_dir, "productivity_changes")
    versions = build_version_history(read_facts(spark, data_dir), changes)
    return write_dataset(versions, resolve_output_dir(spark, output_dir), HISTORY)
