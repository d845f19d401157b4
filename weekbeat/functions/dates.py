"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def weekday_name(date_col: Column | str) -> Column:
    """Return the abbreviated weekday name, from 'mon' to 'sun'."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date_col))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date; return null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def count_weekdays(date_col: Column | str) -> Column:
    """Count the distinct days of the week in a group, using a 7-bit mask to avoid a shuffle."""
    return F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.weekday(date_col)))
    )
