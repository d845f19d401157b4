"""End-to-end pipeline from raw facts and corrections to a certified catalog table for reporting.

Rows are deduplicated, corrected, validated and loaded, in that order, so rejecting a row never
restores an older version of it. Weekly totals after each stage show the effect of that stage.
"""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from weekbeat.columns import (
    AGENT_COL,
    DATE_COL,
    PROJECT_COL,
    REJECTIONS_COL,
    SUBMISSIONS_COL,
    WEEK_COL,
    FACT_KEY_COLS,
)
from weekbeat.functions.dates import week_start
from weekbeat.operators.changes import Corrections, filter_invalid_changes
from weekbeat.operators.joins import join_lookup
from weekbeat.plans.upkeep.productivity_deduplicate import deduplicate_facts
from weekbeat.plans.upkeep.productivity_validation import broken_rules
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.schemas import TABLES, conform_to_schema, to_ddl
from weekbeat.sources.tables import FACTS, fact_table_data_dir, read_facts, read_table
from weekbeat.sources.warehouse import (
    WRITE_IF_EMPTY,
    load_table,
    validate_disposition,
    quote_table_name,
)
from weekbeat.workspace import materialize, resolve_output_dir

LOAD_SCHEMA = to_ddl(
    {**TABLES[FACTS], SUBMISSIONS_COL: "bigint", REJECTIONS_COL: "bigint"}
)


def publish_facts(
    facts: DataFrame,
    changes: DataFrame,
    table: str,
    schema: StructType,
    disposition: str | None,
    output_dir: str,
    location: str | None = None,
) -> DataFrame:
    """Load the certified rows into ``table`` and return the weekly totals of all four stages.

    Rejected rows are written to ``rejected_deliveries`` in ``output_dir`` and invalid changes to
    ``quarantined_changes``, each with a ``reason``. Loading is delegated to ``load_table``, and
    the 'published' totals cover the whole table after the load.
    """
    validate_disposition(disposition)
    conform_to_schema(facts, schema)
    staged = materialize(
        _with_corrections(deduplicate_facts(facts), Corrections.from_changes(changes))
    )
    corrected = staged.filter("is_superseded IS NULL").select(*facts.columns)

    validated = corrected.withColumn("reason", _rejection_reason(facts.schema, schema))
    write_dataset(validated.filter("reason != ''"), output_dir, "rejected_deliveries")
    write_dataset(filter_invalid_changes(changes), output_dir, "quarantined_changes")
    load_table(validated.filter("reason = ''"), table, disposition, schema, location)

    spark = facts.sparkSession
    stages = {
        "raw": facts,
        "deduplicated": staged.filter("versions > 0"),
        "corrected": corrected,
    }
    if spark.catalog.tableExists(table):
        stages["published"] = spark.table(table).to(facts.schema)
    return reduce(DataFrame.union, (_weekly_totals(*stage) for stage in stages.items()))


def _with_corrections(deduplicated: DataFrame, corrections: Corrections) -> DataFrame:
    """Flag superseded rows and append corrections, so one materialization serves both stages."""
    superseded_keys = corrections.keys.withColumn("is_superseded", F.lit(True))
    flagged = join_lookup(deduplicated, superseded_keys, FACT_KEY_COLS, "left")
    return flagged.unionByName(corrections.rows, allowMissingColumns=True)


def _rejection_reason(source_schema: StructType, target_schema: StructType) -> Column:
    """List a row's failed validation rules and the columns that cannot be cast losslessly."""
    cast_errors = []
    for field in target_schema:
        value = F.col(field.name)
        source_type = source_schema[field.name].dataType
        if source_type != field.dataType:
            cast_value = value.try_cast(field.dataType)
            is_lossless = cast_value.try_cast(source_type).eqNullSafe(value)
            if field.dataType == LongType():
                # 2**63 is clamped to the maximum bigint, yet still passes the round-trip check.
                is_lossless &= ~cast_value.eqNullSafe(2**63 - 1)
            cast_errors.append(F.when(~is_lossless, f"unfit_{field.name}"))
    return F.concat_ws(",", *broken_rules(), *cast_errors)


def _weekly_totals(stage: str, facts: DataFrame) -> DataFrame:
    by_week = facts.groupBy(
        F.lit(stage).alias("stage"), PROJECT_COL, week_start(DATE_COL).alias(WEEK_COL)
    )
    return by_week.agg(
        F.count("*").alias("num_rows"),
        F.count_distinct(AGENT_COL).alias("num_agents"),
        F.sum(SUBMISSIONS_COL).alias("num_submissions"),
        F.sum(REJECTIONS_COL).alias("num_rejections"),
    )


def certified_fact_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_table: str | None = None,
    table: str | None = None,
    schema: str = LOAD_SCHEMA,
    disposition: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate, correct, validate and load the facts, and return each stage's weekly totals.

    Facts are read from the catalog if ``facts_table`` is given. A target ``table`` requires a
    ``disposition``; without a target, a new table is created in the shared directory.
    """
    facts = read_facts(
        spark, fact_table_data_dir(facts_table) if facts_table else data_dir
    )
    changes = read_table(spark, data_dir, "productivity_changes")
    location = None
    if not table:
        table = quote_table_name(f"certified_facts_{uuid.uuid4().hex}")
        disposition = WRITE_IF_EMPTY
        location = resolve_output_dir(spark, None)
    output_path = resolve_output_dir(spark, output_dir)
    target_schema = StructType.fromDDL(schema)
    return publish_facts(
        facts, changes, table, target_schema, disposition, output_path, location
    )
