"""Resolve and validate report request parameters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbeat.functions.dates import parse_iso_date

DEFAULT_WINDOW_DAYS = 7
LONGEST_WINDOW_DAYS = 366


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and parse the report date into ``as_of``; invalid requests get a ``reason``.

    Request values are only handled as data and are never interpolated into a query.
    """
    as_of_text = F.col("as_of_text")
    trigger_date = F.col("triggered_at").cast("date")
    resolved = requests.withColumns(
        {
            "as_of": F.when(as_of_text.isNull(), trigger_date).otherwise(
                parse_iso_date(as_of_text)
            ),
            "window_days": F.coalesce("window_days", F.lit(DEFAULT_WINDOW_DAYS)),
        }
    )
    is_invalid_window = ~F.col("window_days").between(1, LONGEST_WINDOW_DAYS)
    reason = F.when(F.isnull("as_of"), "bad_date").when(is_invalid_window, "bad_window")
    return resolved.withColumn("reason", reason)
