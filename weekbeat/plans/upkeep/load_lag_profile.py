"""Distribution of warehouse load lag, used to decide how long a report should wait for data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, LOADED_AT_COL, PROJECT_COL
from weekbeat.sources.tables import read_facts


def profile_lags(facts: DataFrame) -> DataFrame:
    """Compute cumulative row share and fully loaded projects by delivery date and lag in days."""
    lag_days = F.datediff(F.col(LOADED_AT_COL).cast("date"), DATE_COL).alias("lag_days")
    arrivals = (
        facts.filter(F.isnotnull(DATE_COL))
        .groupBy(DATE_COL, PROJECT_COL, lag_days)
        .count()
    )
    max_lag = F.max("lag_days").over(Window.partitionBy(DATE_COL, PROJECT_COL))
    lag_counts = (
        arrivals.withColumn(
            "completed", F.when(F.col("lag_days") == max_lag, F.col(PROJECT_COL))
        )
        .groupBy(DATE_COL, "lag_days")
        .agg(F.sum("count").alias("num_rows"), F.count("completed").alias("completed"))
    )
    date_window = Window.partitionBy(DATE_COL)
    cumulative_window = date_window.orderBy("lag_days")
    row_count = F.sum("num_rows")
    return lag_counts.select(
        DATE_COL,
        "lag_days",
        "num_rows",
        (row_count.over(cumulative_window) / row_count.over(date_window)).alias(
            "cumulative_share"
        ),
        F.sum("completed").over(cumulative_window).alias("projects_complete"),
    )


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the load lag of each delivery date's rows."""
    return profile_lags(read_facts(spark, data_dir))
