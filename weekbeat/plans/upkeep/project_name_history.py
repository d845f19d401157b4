"""SCD Type 2 history of project names, for tracking projects across renames."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, PROJECT_NAME_COL, PROJECT_COL
from weekbeat.operators.ranking import first_row
from weekbeat.sources.datasets import write_dataset
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import resolve_output_dir


def build_name_history(facts: DataFrame) -> DataFrame:
    """Return one row per version of a project's name, valid until the next version starts.

    Each day uses its most frequent name, so a few inconsistent rows do not create a new version.
    """
    valid_facts = facts.filter(
        F.isnotnull(PROJECT_COL) & F.isnotnull(PROJECT_NAME_COL) & F.isnotnull(DATE_COL)
    )
    name_counts = valid_facts.groupBy(PROJECT_COL, DATE_COL, PROJECT_NAME_COL).count()
    daily_names = first_row(
        name_counts, [PROJECT_COL, DATE_COL], [F.desc("count"), PROJECT_NAME_COL]
    )

    project_window = Window.partitionBy(PROJECT_COL).orderBy(DATE_COL)
    is_new = ~F.col(PROJECT_NAME_COL).eqNullSafe(
        F.lag(PROJECT_NAME_COL).over(project_window)
    )
    next_start = F.lead(DATE_COL).over(project_window)
    version_starts = daily_names.withColumn("is_new", is_new).filter("is_new")
    return version_starts.select(
        PROJECT_COL,
        F.row_number().over(project_window).alias("version"),
        PROJECT_NAME_COL,
        F.col(DATE_COL).alias("valid_from"),
        next_start.alias("valid_to"),
        next_start.isNull().alias("is_current"),
    )


def project_name_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each project's name history, with validity periods, to ``project_names``."""
    versions = build_name_history(read_facts(spark, data_dir))
    return write_dataset(
        versions, resolve_output_dir(spark, output_dir), "project_names"
    )
