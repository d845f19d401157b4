"""Weekly completeness profile of the fact table's columns.

Metrics ignore nulls, so a feed that stops populating a column raises no error and silently shifts
the averages. This profile exposes it as a jump in the column's null rate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DELIVERY_COLS, LOADED_AT_COL, MEASURE_COLS, WEEK_COL
from weekbeat.functions.dates import week_start
from weekbeat.operators.weeks import with_previous_week
from weekbeat.sources.tables import read_facts

_STATISTICS = {"lowest": "min", "mean": "avg", "highest": "max"}


def profile_columns(facts: DataFrame) -> DataFrame:
    """Compute each column's null rate and its change by load week, plus measures' min/mean/max."""
    profiles = (
        facts.groupBy(week_start(F.col(LOADED_AT_COL).cast("date")).alias(WEEK_COL))
        .agg(
            F.count("*").alias("num_rows"),
            F.array(*map(_column_profile, DELIVERY_COLS)).alias("columns"),
        )
        .select(WEEK_COL, "num_rows", F.inline("columns"))
    )
    return with_previous_week(profiles, ["column_name"], ["null_share"]).selectExpr(
        WEEK_COL,
        "column_name",
        "num_rows",
        "null_share",
        "null_share - null_share_prev AS null_share_change",
        *_STATISTICS,
    )


def _column_profile(column: str) -> Column:
    value_sql = column if column in MEASURE_COLS else "double(NULL)"
    return F.struct(
        F.lit(column).alias("column_name"),
        F.expr(f"count_if({column} IS NULL) / count(*) AS null_share"),
        *(
            F.expr(f"{agg_func}({value_sql}) AS {name}")
            for name, agg_func in _STATISTICS.items()
        ),
    )


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact table's columns by load week."""
    return profile_columns(read_facts(spark, data_dir))
