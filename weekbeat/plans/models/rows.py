"""Select the fact rows suitable for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekbeat.columns import DURATION_COL, REJECTIONS_COL, SUBMISSIONS_COL


def filter_plausible_rows(facts: DataFrame) -> DataFrame:
    """Keep rows with positive submissions and duration, and 0 <= rejections <= submissions."""
    submissions = F.col(SUBMISSIONS_COL)
    return facts.filter(
        (submissions > 0)
        & (F.col(DURATION_COL) > 0)
        & F.col(REJECTIONS_COL).between(0, submissions)
    )
