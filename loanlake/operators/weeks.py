"""Weekly time series operations. Each series has one row per week, which bounds window size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, expr, lag, lead, lit, nvl2

from loanlake.functions.expressions import ColumnOrName, quoted
from loanlake.functions.measures import ratio

_WEEK_COLUMNS = [f"week_{week_number:02d}" for week_number in range(1, 54)]


def weekly_window(week_col: str, *keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``week_col``."""
    return Window.partitionBy(*keys).orderBy(week_col)


def week_bounds(weekly_df: DataFrame, week_col: str) -> tuple[Column, Column]:
    """Return the earliest and latest week across all series as date literals."""
    first, last = weekly_df.agg(F.min(week_col), F.max(week_col)).first()
    return lit(first).cast("date"), lit(last).cast("date")


def fill_missing_weeks(
    weekly_df: DataFrame,
    week_col: str,
    keys: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add rows for the missing weeks in each series, filling the metric columns with 0.

    Each series spans its own earliest to latest week unless ``first`` or ``last`` is given.
    Each row is exploded across the gap that follows it, which avoids a calendar table join.
    """
    window = weekly_window(week_col, *keys)
    current_week = col(week_col)
    start = (
        current_week
        if first is None
        else nvl2(lag(week_col).over(window), current_week, first)
    )
    end = coalesce(
        date_sub(lead(week_col).over(window), 7), current_week if last is None else last
    )
    metric_cols = [
        quoted(name) for name in weekly_df.columns if name not in (week_col, *keys)
    ]
    return (
        weekly_df.withColumns({"_start": start, "_end": end})
        .selectExpr("*", "explode(sequence(_start, _end, INTERVAL 7 DAYS)) AS _week")
        .selectExpr(
            *keys,
            f"_week AS {week_col}",
            *(
                f"coalesce(if(_week = {week_col}, {name}, NULL), 0) AS {name}"
                for name in metric_cols
            ),
        )
    )


def rolling_sum(value: ColumnOrName, num_weeks: int, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(1 - num_weeks, 0))


def rolling_mean(value: ColumnOrName, num_weeks: int, window: WindowSpec) -> Column:
    """Return the trailing mean through the current week, ignoring weeks before the series began."""
    return ratio(
        rolling_sum(value, num_weeks, window), rolling_sum(lit(1), num_weeks, window)
    )


def ratio_to_lag(value: ColumnOrName, num_weeks: int, window: WindowSpec) -> Column:
    """Divide ``value`` by its value ``num_weeks`` earlier. A ratio of 1 means no change."""
    return ratio(value, lag(value, num_weeks).over(window))


def pivot_weeks(
    weekly_df: DataFrame, label_cols: Sequence[str], week_col: str, value_col: str
) -> DataFrame:
    """Pivot to one row per ISO year and ``label_cols``, with one column per ISO week."""
    return (
        weekly_df.selectExpr(
            f"extract(YEAROFWEEK FROM {week_col}) AS year",
            f"format_string('week_%02d', weekofyear({week_col})) AS heading",
            *label_cols,
            value_col,
        )
        .groupBy("year", *label_cols)
        .agg(
            expr(
                f"map_from_entries(collect_list(struct(heading, {value_col}))) AS by_week"
            )
        )
        .orderBy("year", *label_cols)
        .selectExpr(
            "year",
            *label_cols,
            *(f"by_week['{name}'] AS {name}" for name in _WEEK_COLUMNS),
        )
    )
