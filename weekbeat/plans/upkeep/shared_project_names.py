"""Project name collisions, which make projects indistinguishable in the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import PROJECT_NAME_COL, PROJECT_COL
from weekbeat.functions.text import name_key
from weekbeat.operators.lists import aggregate_ordered_list
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import materialize


def find_shared_names(facts: DataFrame) -> DataFrame:
    """Return names used by multiple projects, ignoring case and spacing, with the project ids."""
    # Materialize the distinct names so that Spark does not normalize the name of every fact row.
    names = materialize(facts.select(PROJECT_COL, PROJECT_NAME_COL).dropna().distinct())
    names = names.withColumn("name_key", name_key(PROJECT_NAME_COL))
    spelling_counts = names.groupBy("name_key").agg(
        F.count_distinct(PROJECT_NAME_COL).alias("spellings")
    )
    name_projects = names.select("name_key", PROJECT_COL).distinct()
    project_ids = aggregate_ordered_list(
        name_projects, ["name_key"], PROJECT_COL, F.col(PROJECT_COL).cast("string")
    )
    shared_names = project_ids.filter(F.col("size") > 1).join(
        spelling_counts, "name_key"
    )
    return shared_names.selectExpr(
        "name_key", "size AS num_projects", "spellings", "list AS project_ids"
    )


def shared_project_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names shared by multiple projects."""
    return find_shared_names(read_facts(spark, data_dir))
