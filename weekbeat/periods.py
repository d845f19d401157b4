"""Default job dates and calendar arithmetic.

Jobs never read the system clock: a run depends only on its input tables and date arguments. The
CLI supplies the current date.
"""

from datetime import UTC, date, datetime, timedelta

REPORT_DATE = date(2025, 3, 3)
HISTORY_START = date(2024, 10, 14)
# Earlier dates are sentinel values for an unknown date.
FIRST_REAL_DAY = date(2000, 1, 1)
# Reports are generated at this hour on the report date.
REPORT_HOUR = 6

ONE_DAY = timedelta(days=1)
ONE_WEEK = timedelta(days=7)


def today() -> date:
    """Return the current date in UTC, the time zone of all stored timestamps."""
    return datetime.now(UTC).date()


def monday_of(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


def last_complete_week(report_date: date) -> date:
    """Return the Monday of the last calendar week that ended before ``report_date``."""
    return monday_of(report_date) - ONE_WEEK


def weekly_dates(start_date: date, end_date: date) -> list[date]:
    """Return dates at seven-day intervals from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + week * ONE_WEEK
        for week in range((end_date - start_date).days // 7 + 1)
    ]
