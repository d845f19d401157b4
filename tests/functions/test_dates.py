from datetime import date

from tests.support.columns import apply_to_texts
from weekbeat.functions.dates import parse_iso_date, week_start
from weekbeat.periods import last_complete_week, weekly_dates


def test_parse_iso_date_requires_valid_date_and_exact_format(spark):
    invalid = [
        "2025-02-29",
        "2025-3-03",
        " 2025-03-03",
        "2025-03-03\n",
        "2025-03-03T00",
        "",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}

    assert apply_to_texts(spark, parse_iso_date, expected) == expected


def test_weeks_start_on_monday_in_any_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    expected = {
        "2025-03-03": date(2025, 3, 3),
        "2025-03-02": date(2025, 2, 24),
        "1970-01-01": date(1969, 12, 29),
    }

    assert (
        apply_to_texts(spark, lambda text: week_start(text.cast("date")), expected)
        == expected
    )


def test_last_complete_week_advances_on_monday():
    assert last_complete_week(date(2025, 3, 2)) == date(2025, 2, 17)
    assert last_complete_week(date(2025, 3, 3)) == date(2025, 2, 24)


def test_weekly_dates_stay_within_range():
    start_date = date(2025, 3, 4)

    assert weekly_dates(start_date, date(2025, 3, 17)) == [
        start_date,
        date(2025, 3, 11),
    ]
    assert weekly_dates(start_date, date(2025, 3, 3)) == []
