"""The run time and the reporting periods derived from it.

Jobs never read the system clock. The run time is a UTC parameter, so any date can be replayed.
"""

from datetime import date, datetime, timedelta
from typing import NamedTuple

DEFAULT_RUN_TIME = datetime(2024, 7, 1, 12, 0)


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date


def lookback_period(day: date, start_days_ago: int, end_days_ago: int) -> Period:
    """Return the period from ``start_days_ago`` to ``end_days_ago`` days before ``day``."""
    return Period(
        day - timedelta(days=start_days_ago), day - timedelta(days=end_days_ago)
    )


def previous_month(day: date) -> Period:
    month_end = day.replace(day=1) - timedelta(days=1)
    return Period(month_end.replace(day=1), month_end)


def days_since_sunday(day: date) -> int:
    return day.isoweekday() % 7


def is_first_working_day(day: date) -> bool:
    """Return whether ``day`` is the first weekday (Mon-Fri) of its month, ignoring holidays."""
    is_monday = day.weekday() == 0
    return day.weekday() < 5 and day.day <= (3 if is_monday else 1)


def credit_periods(day: date) -> dict[str, Period]:
    """Return the week, four-week and half-year-to-date periods ending the Sunday before ``day``."""
    sunday = day - timedelta(days=day.isoweekday())
    return {
        "prior_week": lookback_period(sunday, 6, 0),
        "trailing_4_weeks": lookback_period(sunday, 27, 0),
        "half_year": Period(
            date(sunday.year, 1 if sunday.month <= 6 else 7, 1), sunday
        ),
    }
