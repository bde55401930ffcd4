"""The payment-status tracker: one row per loan in each file delivered for a tracker day."""

from collections.abc import Collection, Iterable
from datetime import date
from itertools import groupby, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from loanlake.operators.columns import computed_once

# Delinquency buckets in days past due, from best to worst. REO is repossessed property.
BUCKETS = ("Current", "1-29", "30-59", "60-89", "90-119", "120+", "REO")
SIXTY_PLUS_BUCKETS = ("60-89", "90-119", "120+")
SERIOUS_DELINQUENCY_BUCKETS = (*SIXTY_PLUS_BUCKETS, "REO")

# Maps each summary group to its product. The Total group covers all rows.
PRODUCT_GROUPS = {"DSCR": "DSCR", "BRIDGE": "Bridge"}

_STANDARD_FOLDER = "payment-status-tracker/daily-extracts/"
_IS_STANDARD_PATH = (
    f"startswith(file_name, '{_STANDARD_FOLDER}') AND endswith(file_name, '.xlsx')"
)
# The third to fifth segments of a workbook's path. In the standard folder their offset is fixed.
_DAY_TEXT = f"""CASE
    WHEN {_IS_STANDARD_PATH}
        THEN substring_index(string(substring(binary(file_name), {len(_STANDARD_FOLDER) + 1})), '/', 3)
    WHEN contains(file_name, '.xlsx') AND file_name LIKE '%/%/%/%/%'
        THEN substring_index(substring_index(file_name, '/', 5), '/', -3)
    END"""
_PARSE_DATE_SQL = "try_cast(replace(day_text, '/', '-') AS date)"
_MATCHES_DATE_FORMAT = r"day_text RLIKE r'\A(?!0000)[0-9]{4}/[0-9][0-9]?/[0-9][0-9]?\z'"


def extract_day_text() -> Column:
    """Extract the raw date string from ``file_name``. It may be unpadded or not a valid date.

    This is far cheaper than parsing, so aggregations group by it before :func:`filter_dated_rows`.
    """
    return expr(f"{_DAY_TEXT} AS day_text")


def with_tracker_day(rows: DataFrame) -> DataFrame:
    """Add ``file_date``, parsed from ``day_text`` if present or ``file_name``; null if invalid."""
    with_day_text = (
        rows if "day_text" in rows.columns else rows.select("*", extract_day_text())
    )
    day = expr(f"if({_MATCHES_DATE_FORMAT}, {_PARSE_DATE_SQL}, NULL)")
    return computed_once(with_day_text, file_date=day).drop("day_text")


def unpaid_balance() -> Column:
    """Return the unpaid balance, treating null and NaN as 0."""
    return expr("coalesce(nanvl(upb_actual_ending, 0D), 0D)")


def is_seriously_delinquent() -> Column:
    return expr(f"coalesce(mba IN {SERIOUS_DELINQUENCY_BUCKETS}, false)")


def product_group() -> Column:
    """Map ``product`` to its summary group (excluding Total), or null if it has none."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{group}'" for group, name in PRODUCT_GROUPS.items()
    )
    return expr(f"CASE product {cases} END")


def filter_dated_rows(rows: DataFrame) -> DataFrame:
    """Keep the rows with a valid tracker day, adding it as ``file_date``."""
    return with_tracker_day(rows).filter("file_date IS NOT NULL")


def tracker_days(rows: DataFrame) -> list[date]:
    """Return all tracker days, sorted. Safe to collect, as there is only one row per date."""
    days = (
        filter_dated_rows(rows.select("file_name").distinct())
        .select("file_date")
        .distinct()
    )
    return sorted(row.file_date for row in days.collect())


def get_month_closings(days: Iterable[date]) -> list[date]:
    """Return the latest of ``days`` in each month."""
    return list({(day.year, day.month): day for day in sorted(days)}.values())


def get_prior_month_closings(rows: DataFrame, run_date: date) -> list[date]:
    """Return the last tracker day of each month before the month of ``run_date``."""
    return [
        day
        for day in get_month_closings(tracker_days(rows))
        if day < run_date.replace(day=1)
    ]


def prefilter_by_days(rows: DataFrame, days: Collection[date]) -> DataFrame:
    """Return a superset of the rows for ``days``, using Parquet predicate pushdown.

    In the standard folder each day is a path prefix. Grouping them by year limits checks per row.
    """

    def build_predicate(prefix: str) -> str:
        return f"startswith(file_name, '{_STANDARD_FOLDER}{prefix}/')"

    year_predicates = (
        f"{build_predicate(year)} AND ({' OR '.join(map(build_predicate, date_paths))})"
        for year, date_paths in groupby(
            _date_path_variants(days), lambda path: path[:4]
        )
    )
    return rows.filter(" OR ".join([*year_predicates, f"NOT ({_IS_STANDARD_PATH})"]))


def filter_by_days(rows: DataFrame, days: Collection[date]) -> DataFrame:
    """Like :func:`filter_dated_rows`, limited to ``days``. Only matching rows' dates are parsed."""
    date_paths_sql = ", ".join(f"'{path}'" for path in _date_path_variants(days))
    return (
        computed_once(prefilter_by_days(rows, days), day_text=expr(_DAY_TEXT))
        .filter(f"day_text IN ({date_paths_sql})" if days else "false")
        .selectExpr("* EXCEPT (day_text)", f"{_PARSE_DATE_SQL} AS file_date")
    )


def _date_path_variants(days: Iterable[date]) -> list[str]:
    return sorted(
        {
            f"{day.year:04d}/{day.month:{month_format}}/{day.day:{day_format}}"
            for day, month_format, day_format in product(
                days, ("d", "02d"), ("d", "02d")
            )
        }
    )


def last_row_per_loan(rows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by loan and tracker day, keeping ``columns`` from the last row."""
    return (
        rows.filter("loan_id IS NOT NULL")
        .groupBy("loan_id", "file_date")
        .agg(F.max(struct("file_name", "row_no", *columns)).alias("last"))
        .select("loan_id", "file_date", *(f"last.{name}" for name in columns))
    )
