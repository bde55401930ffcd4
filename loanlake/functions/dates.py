"""Date parsing and report date formatting. Unparseable strings return null."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_sub,
    dayofmonth,
    get,
    lit,
    lower,
    next_day,
    trunc,
    try_to_date,
    weekday,
    when,
)

from loanlake.functions.expressions import ColumnOrName, column, typed_literal, let
from loanlake.functions.paths import regexp_extract_or_null

_MONTHS = (
    "january february march april may june july august september october november december"
).split()


def parse_date(text: ColumnOrName, date_format: str) -> Column:
    """Parse the entire string with ``date_format``. Two-digit years are 20yy; year 0 is null."""
    parsed = try_to_date(text, date_format)
    return when(F.year(parsed) > 0, parsed)


def extract_date(text: ColumnOrName, pattern: str, date_format: str) -> Column:
    """Parse a date from capture group 1 of the first regex match."""
    return parse_date(regexp_extract_or_null(text, pattern), date_format)


def find_spelled_date(text: ColumnOrName) -> Column:
    """Extract the first date of the form ``28 June 2024``, accepting any month name prefix."""
    day, month, year = (
        regexp_extract_or_null(text, r"([0-9]{2}) *([A-Za-z]+) *([0-9]{4})", group)
        for group in (1, 2, 3)
    )
    months = typed_literal(_MONTHS, "array<string>")
    matches = let(
        lower(month), lambda prefix: F.filter(months, lambda m: m.startswith(prefix))
    )
    return parse_date(concat(day, get(matches, 0), year), "ddMMMMyyyy")


def to_utc_instant(naive_utc: ColumnOrName | datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp``, regardless of the session time zone."""
    if isinstance(naive_utc, datetime):
        return lit(naive_utc.replace(tzinfo=timezone.utc))
    return concat(column(naive_utc).cast("string"), lit("Z")).cast("timestamp")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal for comparison with timestamps in the stored tables."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def week_start(day: ColumnOrName, first_weekday: str = "Monday") -> Column:
    """Return the latest ``first_weekday`` on or before ``day``."""
    return date_sub(next_day(day, first_weekday), 7)


def format_week_range(start_date: ColumnOrName) -> Column:
    """Format the week beginning on ``start_date``, e.g. ``06/24 - 06/30``."""
    end_date = date_add(start_date, 6)
    return concat_ws(
        " - ", F.date_format(start_date, "MM/dd"), F.date_format(end_date, "MM/dd")
    )


def date_index(day: ColumnOrName) -> Column:
    """Format a date as the year and unpadded day of year: 2024-01-07 becomes ``20247``."""
    return F.date_format(day, "yyyyD")


def format_date_path(day: ColumnOrName) -> Column:
    """Format a date as ``year/month/day`` without zero padding."""
    return F.date_format(day, "y/M/d")


def format_title_date(day: ColumnOrName) -> Column:
    """Format a date for report titles, e.g. ``July 1st, 2024``."""
    day_of_month = dayofmonth(day)
    suffix = (
        when(day_of_month.isin(1, 21, 31), "st")
        .when(day_of_month.isin(2, 22), "nd")
        .when(day_of_month.isin(3, 23), "rd")
        .otherwise("th")
    )
    return concat(F.date_format(day, "MMMM d"), suffix, F.date_format(day, ", yyyy"))


def is_first_working_day(day: ColumnOrName) -> Column:
    """Return whether ``day`` is the first weekday (Mon-Fri) of its month."""
    first = trunc(day, "month")
    return column(day) == when(weekday(first) < 5, first).otherwise(
        next_day(first, "Monday")
    )
