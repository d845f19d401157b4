"""Weekly heavy-hitter workflows by row count, found with a frequent-items sketch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import DATE_COL, WEEK_COL, WORKFLOW_COL
from weekbeat.functions.sketches import merge_group
from weekbeat.operators.weeks import with_week
from weekbeat.sources.tables import read_facts

# A workflow is busy if it accounts for at least one in this many of the week's rows.
BUSY_SHARE_DENOMINATOR = 500
# At this size the sketch never undercounts, and overcounts by under 0.04% of the week's rows.
MAX_TRACKED_WORKFLOWS = 10_000


def find_busy_workflows(facts: DataFrame) -> DataFrame:
    """Return all busy workflows per week; may include false positives just below the threshold."""
    sketch = F.expr(f"approx_top_k_accumulate({WORKFLOW_COL}, {MAX_TRACKED_WORKFLOWS})")
    merge_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_WORKFLOWS})"
    frequent_items = F.expr(
        f"approx_top_k_estimate({merge_sql}, {2 * BUSY_SHARE_DENOMINATOR})"
    )
    return (
        with_week(facts.select(WORKFLOW_COL, DATE_COL), WORKFLOW_COL)
        .withColumn("merge_group", merge_group())
        .groupBy(WEEK_COL, "merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(WEEK_COL)
        .agg(frequent_items.alias("frequent"), F.sum("rows").alias("week_rows"))
        .select(
            WEEK_COL,
            F.inline("frequent").alias(WORKFLOW_COL, "estimated_rows"),
            "week_rows",
        )
        .filter(F.col("estimated_rows") * BUSY_SHARE_DENOMINATOR >= F.col("week_rows"))
    )


def approx_busiest_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the workflows with at least 0.2% of a week's rows, using bounded memory."""
    return find_busy_workflows(read_facts(spark, data_dir))
