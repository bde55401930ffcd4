"""The four weekly reports, each published as a set of pivoted blocks."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, explode, lit

from loanlake.clock import DEFAULT_RUN_TIME, credit_periods
from loanlake.operators import weeks
from loanlake.operators.columns import create_literal_df, union_by_name
from loanlake.parallel import run_concurrently
from loanlake.plans.controls.release import MIDDAY, is_released
from loanlake.plans.ingest.uk_weekly import get_current_lines, get_current_sales
from loanlake.plans.reports import credit_quality, weekly_trends
from loanlake.plans.reports.report import publish_report
from loanlake.plans.reports.trend_sheet import SHEET_LABELS, compute_full_sheet_metrics
from loanlake.plans.run import Run
from loanlake.workspace import materialize

_LABEL_SCHEMA = (
    "report string, block_no int, measure string, block string, is_published boolean"
)


class Table(NamedTuple):
    """A source table for blocks: its builder, row label SQL and pivot column (week or period)."""

    build: Callable[[Run], DataFrame]
    line: str
    heading: str


def _read_loans(run: Run) -> DataFrame:
    return run.production("purchased_loans")


def _compute_uk_rates(run: Run) -> DataFrame:
    lines = get_current_lines(run.table("stored_files"), run.table("sheet_rows"))
    return weekly_trends.compute_uk_rate_trend(lines)


def _compute_trend_changes(run: Run) -> DataFrame:
    window = weeks.weekly_window("week_start", *SHEET_LABELS)
    return (
        compute_full_sheet_metrics(run)
        .withColumn("rolling_4", avg("figure").over(window.rowsBetween(-3, 0)))
        .withColumn("delta_4", weeks.ratio_to_lag("rolling_4", 4, window) - 1)
        .withColumn("yoy", weeks.ratio_to_lag("figure", 52, window) - 1)
    )


_STATES_TABLE = Table(
    lambda run: weekly_trends.compute_merchant_purchases_by_state(_read_loans(run)),
    "'Merchant'",
    "week_start",
)
_ROLLING_TABLE = Table(
    lambda run: weekly_trends.compute_merchant_trend(_read_loans(run)),
    "'Merchant'",
    "week_start",
)
_BANDS_TABLE = Table(
    lambda run: credit_quality.compute_band_allocation(_read_loans(run), run.day),
    "risk_bucket",
    "period",
)
_METRICS_TABLE = Table(
    lambda run: credit_quality.compute_credit_metrics(_read_loans(run), run.day),
    "line",
    "period",
)
_UK_SALES_TABLE = Table(
    lambda run: weekly_trends.compute_uk_trend(get_current_sales(run)),
    "category",
    "week_date",
)
_UK_RATES_TABLE = Table(_compute_uk_rates, "product", "week_date")
_TREND_TABLE = Table(
    _compute_trend_changes,
    f"format_string('%02d %s: %s, %s', {', '.join(SHEET_LABELS)})",
    "week_start",
)

_STATE_COLUMNS = " ".join(
    f"amount_{state.lower()}" for state in weekly_trends.MAIN_STATES
)

# Each report's blocks in order, with the measures each block selects from its source tables.
BLOCKS = {
    "merchant": {
        "purchases": {
            _STATES_TABLE: f"{_STATE_COLUMNS} non_top_7 total_sum total_count"
        },
        "wac": {_ROLLING_TABLE: "wac"},
        "rolling_4": {_ROLLING_TABLE: "amount_4 count_4 wac_4"},
        "rolling_8": {_ROLLING_TABLE: "amount_8 count_8"},
    },
    "credit": {
        "risk_percent": {_BANDS_TABLE: "pct_of_upb avg_risk_score"},
        "risk_dollars": {_BANDS_TABLE: "max_upb"},
        "other_metrics": {
            _METRICS_TABLE: "max_upb avg_fico avg_ltv purchase_ltv experienced_pct high_balance_pct"
        },
    },
    "uk": {
        "volumes": {_UK_SALES_TABLE: "week_gbp week_usd"},
        "wac": {_UK_RATES_TABLE: "wac"},
        "rolling_4": {_UK_SALES_TABLE: "rolling_4_usd", _UK_RATES_TABLE: "wac_4"},
        "delta": {_UK_SALES_TABLE: "ratio_4"},
    },
    "trend": {"sheet": {_TREND_TABLE: "figure rolling_4 delta_4 yoy"}},
}


def build_block_sheets(run: Run, report: str) -> dict[str, DataFrame]:
    """Build a report's numbered blocks: one row per line and measure, pivoted by week or period."""
    get_table_df = cache(lambda table: materialize(table.build(run)))

    def unpivot_measures(table: Table, measures: str) -> DataFrame:
        measure_exprs = (f"double({name}) AS {name}" for name in measures.split())
        wide_df = get_table_df(table).selectExpr(
            f"{table.line} line", f"{table.heading} heading", *measure_exprs
        )
        return wide_df.unpivot(["line", "heading"], None, "measure", "cell")

    def build_block(tables: dict[Table, str]) -> DataFrame:
        long_df = union_by_name(unpivot_measures(*pair) for pair in tables.items())
        if next(iter(tables)).heading != "period":
            return weeks.pivot_weeks(long_df, ["line", "measure"], "heading", "cell")
        by_period = long_df.groupBy("line", "measure").pivot(
            "heading", list(credit_periods(run.day))
        )
        return by_period.max("cell").orderBy("line", "measure")

    blocks = enumerate(BLOCKS[report].items(), 1)
    return {
        f"{block_no} {name}": build_block(tables) for block_no, (name, tables) in blocks
    }


def unpivot_block(block: DataFrame, report: str, block_no: int) -> DataFrame:
    """Unpivot a published block to one row per cell, labeled by report, block number and measure."""
    value_cols = [
        name for name in block.columns if name not in ("year", "line", "measure")
    ]
    label_cols = lit(report).alias("report"), lit(block_no).alias("block_no")
    return block.select(
        *label_cols, "measure", explode(array(*value_cols)).alias("cell")
    )


def weekly_reports_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    report_names: Sequence[str] = tuple(BLOCKS),
) -> DataFrame:
    """Publish the merchant, credit, UK and trend reports if the day's midday load is released.

    Each report is published atomically. Returns control totals: the count and sum of cells per
    block and measure, read back from the published output.
    """
    if unknown := set(report_names) - set(BLOCKS):
        raise ValueError(f"unknown weekly reports: {', '.join(sorted(unknown))}")
    run = Run.start(spark, data_dir, output, run_time)
    reports = list(dict.fromkeys(report_names))
    released = is_released(run, run.day, MIDDAY)
    label_rows = [
        (report, block_no, measure, block, released)
        for report in reports
        for block_no, (block, tables) in enumerate(BLOCKS[report].items(), 1)
        for measure in " ".join(tables.values()).split()
    ]
    if not (released and reports):
        return create_literal_df(
            spark, label_rows, f"{_LABEL_SCHEMA}, cell_count bigint, cell_sum double"
        )

    def publish_and_unpivot(report: str) -> DataFrame:
        published = publish_report(
            run, f"weekly_{report}", build_block_sheets(run, report)
        )
        return union_by_name(
            unpivot_block(block, report, n)
            for n, block in enumerate(published.values(), 1)
        )

    cell_dfs = run_concurrently(
        spark, (partial(publish_and_unpivot, report) for report in reports)
    )
    return (
        union_by_name([create_literal_df(spark, label_rows, _LABEL_SCHEMA), *cell_dfs])
        .groupBy("report", "block_no", "measure")
        .agg(
            *(F.max(name).alias(name) for name in ("block", "is_published")),
            count("cell").alias("cell_count"),
            coalesce(F.sum("cell"), lit(0.0)).alias("cell_sum"),
        )
    )
