"""The company's weekly trend sheet.

Loans are pre-aggregated once into additive weekly sums. Every line and section of the sheet is
derived from those aggregates, so adding one does not require another scan of the loans.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import week_start
from loanlake.functions.expressions import sql_text
from loanlake.operators.columns import union_by_name
from loanlake.operators.joins import prepare_for_skew_join
from loanlake.operators.weeks import fill_missing_weeks, pivot_weeks
from loanlake.plans.reports.report import Report
from loanlake.plans.run import Run
from loanlake.sinks.editions import Sheets
from loanlake.sources import tracker
from loanlake.workspace import materialize

SHEET_LABELS = ("section_no", "section", "metric", "line")

# SQL predicate that selects the loans for each report line.
_LINE_FILTERS = {
    "Total": "true",
    "Bridge": "product = 'Bridge'",
    "DSCR": "product = 'DSCR'",
    "Ground Up": "product = 'Ground Up'",
    "Correspondent": "channel = 'Correspondent'",
    "Merchant": "channel = 'Merchant'",
    "Table Funded": "channel = 'Table Funded'",
    "Bridge 1-4": "product = 'Bridge' AND property_type = 'SFR 1-4'",
}
_PRODUCTS = ("Total", "Bridge", "DSCR")
_PORTFOLIOS = (*_PRODUCTS, "Ground Up", "Correspondent", "Merchant", "Table Funded")
_SMALL_BRIDGE = ("Bridge 1-4",)

# (numerator, denominator) pairs, each summed over the loans where both are non-null.
_RATIOS = {
    "wac": ("interest_rate * max_amount", "max_amount"),
    "net_wac": ("net_yield * max_amount", "max_amount"),
    "price": ("purchase_price", "initial_amount"),
    "fico": ("fico * max_amount", "max_amount"),
    "ltv": ("as_is_ltv * max_amount", "max_amount"),
    "size": ("max_amount", "1"),
}
_WEEKLY_WINDOW_SPEC = "PARTITION BY line ORDER BY week_start"
_OVER_FOUR_WEEKS = f"OVER ({_WEEKLY_WINDOW_SPEC} ROWS 3 PRECEDING)"


class Metric(NamedTuple):
    """A metric definition: its section, title, applicable report lines and SQL expression."""

    section: str
    title: str
    lines: Sequence[str]
    formula: str


def _ratio_sql(name: str) -> str:
    return f"try_divide(double({name}_above), double({name}_below))"


def _rolling_ratio_sql(name: str) -> str:
    numerator, denominator = (
        f"double(sum({name}_{suffix}) {_OVER_FOUR_WEEKS})"
        for suffix in ("above", "below")
    )
    return f"try_divide({numerator}, {denominator})"


def _pct_change_sql(column: str, lag_weeks: int) -> str:
    return f"try_divide(double({column}), double(lag({column}, {lag_weeks}) OVER ({_WEEKLY_WINDOW_SPEC}))) - 1"


def _build_portfolio_metrics(lines: Sequence[str]) -> list[Metric]:
    return [
        Metric("Loan Count", "Loans", lines, "loans"),
        Metric("Payoffs", "Payoffs", lines, "payoffs"),
        Metric("Payoff Count", "Loans", lines, "paid_loans"),
        Metric("WAC", "Interest rate", lines, _ratio_sql("wac")),
        Metric("NET-WAC", "Net yield", lines, _ratio_sql("net_wac")),
    ]


_PREMIUM_METRIC = Metric(
    "Purchase Premium", "Premium", _PRODUCTS, f"{_ratio_sql('price')} - 1"
)
_SUMMARY_METRICS = (
    Metric("Purchases", "Purchases", _PRODUCTS, "purchases"),
    *_build_portfolio_metrics(_PRODUCTS),
    _PREMIUM_METRIC,
)
_FULL_SHEET_METRICS = (
    Metric("Purchases & Draws", "Purchases", _PORTFOLIOS, "purchases"),
    Metric("Purchases & Draws", "Draws", _PORTFOLIOS, "draws"),
    Metric(
        "Purchases & Draws", "Purchases and draws", _PORTFOLIOS, "purchases + draws"
    ),
    Metric("Purchases & Draws", "Booked draws", _PORTFOLIOS, "booked_draws"),
    *_build_portfolio_metrics(_PORTFOLIOS),
    Metric("First Loss", "Balance", _PRODUCTS, "first_loss"),
    Metric("First Loss", "Loans", _PRODUCTS, "first_loss_loans"),
    Metric("First Loss", "Booked losses", _PRODUCTS, "booked_losses"),
    _PREMIUM_METRIC,
    Metric("Credit Metrics", "Average loan", _SMALL_BRIDGE, _ratio_sql("size")),
    Metric("Credit Metrics", "Credit score", _SMALL_BRIDGE, _ratio_sql("fico")),
    Metric("Credit Metrics", "Loan to value", _SMALL_BRIDGE, _ratio_sql("ltv")),
    Metric("Rolling 4", "Purchases", _PRODUCTS, "purchases_4"),
    Metric("Rolling 4", "Draws", _PRODUCTS, f"avg(draws) {_OVER_FOUR_WEEKS}"),
    Metric(
        "Rolling 4", "Payoffs", _PRODUCTS, f"avg(double(payoffs)) {_OVER_FOUR_WEEKS}"
    ),
    Metric("Rolling 4", "Loans", _PRODUCTS, f"avg(loans) {_OVER_FOUR_WEEKS}"),
    Metric("Rolling 4 Weighted", "Interest rate", _PRODUCTS, _rolling_ratio_sql("wac")),
    Metric("Rolling 4 Weighted", "Net yield", _PRODUCTS, _rolling_ratio_sql("net_wac")),
    Metric("Rolling 4 Weighted", "Credit score", _PRODUCTS, _rolling_ratio_sql("fico")),
    Metric("Rolling 4 Weighted", "Loan to value", _PRODUCTS, _rolling_ratio_sql("ltv")),
    Metric(
        "4 Week Average Delta",
        "Purchases",
        _PRODUCTS,
        _pct_change_sql("purchases_4", 4),
    ),
    Metric("Year over Year", "Purchases", _PRODUCTS, _pct_change_sql("purchases", 52)),
    Metric("Year over Year", "Loans", _PRODUCTS, _pct_change_sql("loans", 52)),
)


def _with_line_bitmask(loans: DataFrame, lines: Sequence[str]) -> DataFrame:
    """Add ``line_bits``, which has bit i set if the loan belongs to ``lines[i]``."""
    bitmask_sql = " + ".join(
        f"if({_LINE_FILTERS[line]}, {1 << bit}, 0)" for bit, line in enumerate(lines)
    )
    return loans.selectExpr("*", f"{bitmask_sql} AS line_bits")


def _sum_by_week(df: DataFrame, day: str, **sum_exprs: str) -> DataFrame:
    return (
        df.filter(f"{day} IS NOT NULL")
        .groupBy("line_bits", week_start(day).alias("week_start"))
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
    )


def _aggregate_purchases(loans: DataFrame, lines: Sequence[str]) -> list[DataFrame]:
    ratio_exprs = {}
    for name, (numerator, denominator) in _RATIOS.items():
        ratio_exprs[f"{name}_above"] = f"nvl2({denominator}, {numerator}, NULL)"
        ratio_exprs[f"{name}_below"] = f"nvl2({numerator}, {denominator}, NULL)"
    loans = _with_line_bitmask(loans, lines)
    return [
        _sum_by_week(
            loans, "purchase_date", purchases="max_amount", loans="1", **ratio_exprs
        ),
        _sum_by_week(loans, "payoff_date", payoffs="max_amount", paid_loans="1"),
    ]


def _join_line_bitmask(
    events: DataFrame, loans: DataFrame, lines: Sequence[str]
) -> DataFrame:
    """Add the ``line_bits`` of each event's loan; unmatched events count only toward the total."""
    loan_attributes = loans.groupBy("loan_id").agg(
        *(F.min(name).alias(name) for name in ("product", "channel", "property_type"))
    )
    return _with_line_bitmask(
        events.join(prepare_for_skew_join(loan_attributes), "loan_id", "left"), lines
    )


def _aggregate_ledger(
    loans: DataFrame, ledger: DataFrame, lines: Sequence[str]
) -> DataFrame:
    """Sum booked draws and losses by week from deduplicated ledger entries."""
    entries = (
        ledger.filter("entry_type IN ('Draw', 'Loss')")
        .drop("balance_before")
        .distinct()
    )
    return _sum_by_week(
        _join_line_bitmask(entries, loans, lines),
        "posted_date",
        booked_draws="if(entry_type = 'Draw', amount, 0)",
        booked_losses="if(entry_type = 'Loss', amount, 0)",
    )


def _aggregate_servicing(
    loans: DataFrame, tracker_df: DataFrame, lines: Sequence[str]
) -> DataFrame:
    """Derive weekly draws and first losses from each loan's tracker history.

    A draw is an increase in the balance above its previous peak, so a missing balance does not
    create a false draw. A first loss is a loan's first day at 120+ days past due or in REO, valued
    at the last known balance as of that day.
    """
    over_prior_rows = """OVER (PARTITION BY loan_id ORDER BY file_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    balance_sql = "nanvl(upb_actual_ending, NULL)"
    events = (
        tracker.last_row_per_loan(
            tracker.filter_dated_rows(tracker_df), "mba", "upb_actual_ending"
        )
        .withColumns(
            {
                "upb": tracker.unpaid_balance(),
                "is_lost": F.expr("mba IN ('120+', 'REO')"),
            }
        )
        .selectExpr(
            "*",
            f"greatest(upb - max(if(upb > 0, upb, NULL)) {over_prior_rows}, 0) AS drawn",
            f"coalesce({balance_sql}, last({balance_sql}, true) {over_prior_rows}) AS last_known",
            f"is_lost AND (any(is_lost) {over_prior_rows}) IS NOT TRUE AS is_first_loss",
        )
    )
    return _sum_by_week(
        _join_line_bitmask(events, loans, lines),
        "file_date",
        draws="drawn",
        first_loss="if(is_first_loss, last_known, 0)",
        first_loss_loans="if(is_first_loss, 1, 0)",
    )


def _densify_weekly_sums(
    aggregates: Sequence[DataFrame], lines: Sequence[str]
) -> DataFrame:
    """Return one row per line and week, filling gaps between the first and last week with data."""
    combined = union_by_name(aggregates)
    line_literals = ", ".join(map(sql_text, lines))
    weekly = (
        combined.selectExpr("*", f"posexplode(array({line_literals})) AS (bit, line)")
        .groupBy("line", "week_start")
        .agg(
            *(
                F.expr(f"sum(if(getbit(line_bits, bit) = 1, {name}, NULL)) AS {name}")
                for name in combined.columns[2:]
            )
        )
    )
    return fill_missing_weeks(weekly, "week_start", ["line"])


def _compute_metrics(weekly: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    sections = list(dict.fromkeys(metric.section for metric in metrics))
    stack_args = ", ".join(
        f"{sections.index(metric.section) + 1}, {sql_text(metric.section)},"
        f" {sql_text(metric.title)}, line IN ({', '.join(map(sql_text, metric.lines))}), f{index}"
        for index, metric in enumerate(metrics)
    )
    return (
        weekly.selectExpr(
            "*", f"avg(double(purchases)) {_OVER_FOUR_WEEKS} AS purchases_4"
        )
        .selectExpr(
            "line",
            "week_start",
            *(
                f"double({metric.formula}) AS f{index}"
                for index, metric in enumerate(metrics)
            ),
        )
        .selectExpr(
            "line",
            "week_start",
            f"stack({len(metrics)}, {stack_args}) AS (section_no, section, metric, is_shown, figure)",
        )
        .filter("is_shown")
    )


def _build_pivot_sheets(metrics_df: DataFrame, label_cols: Sequence[str]) -> Sheets:
    metrics_df = materialize(metrics_df)
    return {
        "figures": metrics_df,
        "grid": pivot_weeks(metrics_df, label_cols, "week_start", "figure"),
    }


def _build_summary_sheets(run: Run) -> Sheets:
    weekly = _densify_weekly_sums(
        _aggregate_purchases(run.production("purchased_loans"), _PRODUCTS), _PRODUCTS
    )
    return _build_pivot_sheets(
        _compute_metrics(weekly, _SUMMARY_METRICS).select(
            "section_no", "line", "week_start", "section", "figure"
        ),
        ["section_no", "section", "line"],
    )


def compute_full_sheet_metrics(run: Run) -> DataFrame:
    """Compute the full sheet's metrics, keyed by :data:`SHEET_LABELS` and ``week_start``."""
    loans = run.production("purchased_loans")
    lines = list(_LINE_FILTERS)
    servicing_sums = _aggregate_servicing(loans, run.table("payment_status"), lines)
    ledger_sums = _aggregate_ledger(loans, run.table("loan_ledger"), lines)
    weekly = _densify_weekly_sums(
        [*_aggregate_purchases(loans, lines), servicing_sums, ledger_sums], lines
    )
    return _compute_metrics(weekly, _FULL_SHEET_METRICS).select(
        *SHEET_LABELS, "week_start", "figure"
    )


def _build_full_sheets(run: Run) -> Sheets:
    return _build_pivot_sheets(compute_full_sheet_metrics(run), SHEET_LABELS)


WEEKLY_TREND_REPORT = Report("weekly_trend_report", _build_summary_sheets)
FULL_TREND_REPORT = Report("weekly_trend_full_sheet", _build_full_sheets)


def weekly_trend_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish weekly purchases, payoffs, rates and premium by product as one ordered table.

    Rates are weighted by maximum balance, and empty weeks are included so that the series have no
    gaps. A second sheet pivots the weeks into columns.
    """
    return WEEKLY_TREND_REPORT.publish(Run.start(spark, data_dir, output, run_time))


def weekly_trend_full_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish all thirteen sections of the weekly trend sheet, by product and by channel.

    Extends the summary with draws, first losses, credit metrics and rolling comparisons.
    """
    return FULL_TREND_REPORT.publish(Run.start(spark, data_dir, output, run_time))
