import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from tests.support.tables import make_fact
from weekbeat.columns import AGENT_COL, PROJECT_COL, WEEK_COL
from weekbeat.operators.attendance import count_agents_between, daily_attendance
from weekbeat.operators.calendars import build_day_bitmaps, explode_weeks
from weekbeat.periods import monday_of


def day(offset: int) -> date:
    return date(1969, 10, 1) + timedelta(days=offset)


@pytest.fixture
def visits() -> list[tuple[str, date]]:
    rng = random.Random(0)
    return [
        (f"a{n}", day(rng.randrange(250)))
        for n in range(60)
        for _ in range(n * n // 20 + 1)
    ]


@pytest.fixture
def calendars(facts_of, visits):
    rows = [
        make_fact(agent=agent, day=dt) for agent, dt in [*visits, ("undated", None)]
    ]
    return build_day_bitmaps(facts_of(rows), [PROJECT_COL, AGENT_COL])


def test_explode_weeks_returns_each_active_week(calendars, visits):
    weeks = explode_weeks(calendars).select(AGENT_COL, WEEK_COL)

    assert_rows(weeks, {(agent, monday_of(dt)) for agent, dt in visits})


def test_attendance_counts_distinct_agents_in_any_window(calendars, visits):
    windows = [
        (day(n), day(n + days))
        for n in range(-20, 260, 23)
        for days in (1, 2, 7, 57, 120)
    ]

    counts = daily_attendance(calendars, 120).agg(
        *(count_agents_between(F.lit(start), F.lit(end)) for start, end in windows)
    )

    assert list(counts.first()) == [
        len({agent for agent, dt in visits if start <= dt < end})
        for start, end in windows
    ]
