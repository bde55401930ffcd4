"""Daily dashboard of pre-close and post-close loans in the deal pipeline."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, date_format, expr

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.formats import currency, percent, reformat_date
from loanlake.functions.measures import MONEY_TYPE, exact_percentage, sum_money, ratio
from loanlake.operators.columns import require_columns, union_by_name
from loanlake.operators.picks import collect_top_values
from loanlake.operators.totals import with_group_total, with_total_row
from loanlake.plans.controls.release import MIDDAY, is_released
from loanlake.plans.reports.report import first_sheet, publish_report, row_count_line
from loanlake.plans.run import Run
from loanlake.sinks.editions import Sheets
from loanlake.sources.tables import read_with_inferred_schema, read_production
from loanlake.workspace import materialize

SHEET_NAMES = (
    "product_matrix",
    "post_change",
    "pre_change",
    "combined_change",
    "pre_submissions",
    "post_submissions",
    "pre_channels",
    "post_channels",
    "all_channels",
    "loan_export",
)

_HAS_CLOSE_TYPE = "close_type IN ('PRE', 'POST')"
_PRODUCT_COLUMNS = {
    "bridge": "product = 'Bridge'",
    "dscr": "product = 'DSCR'",
    "ground_up": "product = 'Ground Up'",
    "total": "true",
}
_EXPORT_COLUMNS = (
    "originator",
    "loan_id",
    "product",
    "close_type",
    "loan_state",
    "created_date",
    "submit_date",
    "closing_date",
    "property_address",
    "current_balance",
    "max_amount",
)


def get_latest_snapshot(deals: DataFrame) -> DataFrame:
    """Return the latest snapshot, filtering on a literal date so the scan skips older snapshots."""
    (latest_date,) = collect_top_values(deals, "snapshot_date", 1)
    return deals.filter(col("snapshot_date") == latest_date)


def build_product_matrix(deals: DataFrame) -> DataFrame:
    """Pivot each originator's balance by product and closing type, and add a grand total row."""
    balance_columns = [
        sum_money(
            "current_balance", expr(f"{predicate} AND close_type = '{close_type}'")
        ).alias(f"{name}_{close_type.lower()}")
        for name, predicate in _PRODUCT_COLUMNS.items()
        for close_type in ("PRE", "POST")
    ]
    originator_totals = (
        deals.filter(_HAS_CLOSE_TYPE).groupBy("originator").agg(*balance_columns)
    )
    return with_total_row(originator_totals, ["originator"], "Grand Total")


def compute_day_over_day(
    deals: DataFrame, current_date: date | None, previous_date: date | None
) -> DataFrame:
    """Compare two snapshots' balances per scope and originator, with a grand total per scope."""
    scopes = {"PRE": "close_type = 'PRE'", "POST": "close_type = 'POST'", "ALL": "true"}
    is_current = col("snapshot_date") == current_date
    aggregations = []
    for scope, predicate in scopes.items():
        in_scope = expr(predicate)
        aggregations += [
            count_if(in_scope).alias(f"rows_{scope}"),
            sum_money("current_balance", in_scope & ~is_current).alias(
                f"before_{scope}"
            ),
            sum_money("current_balance", in_scope & is_current).alias(f"now_{scope}"),
        ]
    snapshots = deals.filter(
        col("snapshot_date").isin(current_date, previous_date)
    ).filter(_HAS_CLOSE_TYPE)
    originator_totals = snapshots.groupBy("originator").agg(*aggregations)
    stack_args = ", ".join(
        f"'{name}', rows_{name}, before_{name}, now_{name}" for name in scopes
    )
    return (
        with_total_row(originator_totals, ["originator"], "Grand Total")
        .selectExpr("*", f"stack(3, {stack_args}) AS (scope, loans, before, now)")
        .filter("is_total OR loans > 0")
        .selectExpr(
            "scope",
            "originator",
            "is_total",
            "before AS previous_balance",
            "now AS current_balance",
            f"CAST(now - before AS {MONEY_TYPE}) AS delta",
        )
    )


def summarize_submissions(deals: DataFrame) -> DataFrame:
    """Compute loan count, amounts and balance share per closing type, originator and channel."""
    amount_columns = ("initial_amount", "max_amount", "current_balance")
    summary = (
        deals.filter(_HAS_CLOSE_TYPE)
        .groupBy("close_type", "originator", "channel")
        .agg(
            count("*").alias("loan_count"),
            *(sum_money(name).alias(name) for name in amount_columns),
        )
    )
    return (
        with_group_total(summary, "close_type", "current_balance", "whole")
        .withColumn("upb_share", ratio("current_balance", "whole"))
        .drop("whole")
    )


def compute_channel_shares(deals: DataFrame) -> DataFrame:
    """Compute each channel's percentage of the balance per scope.

    Loans with a null channel count towards the denominator for PRE and POST, but not for ALL.
    """
    return (
        deals.filter(_HAS_CLOSE_TYPE)
        .selectExpr(
            "channel", "current_balance", "explode(array(close_type, 'ALL')) AS scope"
        )
        .filter("channel IS NOT NULL OR scope <> 'ALL'")
        .groupBy("scope", "channel")
        .agg(sum_money("current_balance").alias("balance"))
        .selectExpr("*", "sum(balance) OVER (PARTITION BY scope) AS whole")
        .filter("channel IS NOT NULL")
        .withColumn("pct_upb", exact_percentage("balance", "whole"))
        .withColumn("pct_text", percent("pct_upb"))
        .drop("whole")
    )


def format_loan_export(deals: DataFrame) -> DataFrame:
    """Select the export columns in order and format dates and amounts as display strings."""
    return require_columns(deals, _EXPORT_COLUMNS).withColumns(
        {
            "created_date": reformat_date("created_date", "yyyy-MM-dd", "MM-dd-yyyy"),
            "submit_date": date_format("submit_date", "MM-dd-yyyy"),
            "closing_date": reformat_date("closing_date", "yyyy-MM-dd", "MM-dd-yyyy"),
            "current_balance": currency("current_balance"),
            "max_amount": currency("max_amount"),
        }
    )


def build_dashboard_sheets(deals: DataFrame) -> Sheets:
    """Build the dashboard sheets, keyed by name, from the two latest snapshots of ``deals``."""
    current_date, previous_date = collect_top_values(deals, "snapshot_date", 2)
    current_deals = deals.filter(col("snapshot_date") == current_date)
    changes = materialize(compute_day_over_day(deals, current_date, previous_date))
    submissions = materialize(summarize_submissions(current_deals))
    channel_shares = materialize(compute_channel_shares(current_deals))
    sheets = (
        build_product_matrix(current_deals),
        *(changes.filter(f"scope = '{scope}'") for scope in ("POST", "PRE", "ALL")),
        *(submissions.filter(f"close_type = '{scope}'") for scope in ("PRE", "POST")),
        *(
            channel_shares.filter(f"scope = '{scope}'")
            for scope in ("PRE", "POST", "ALL")
        ),
        format_loan_export(current_deals),
    )
    return dict(zip(SHEET_NAMES, sheets, strict=True))


def dashboard_product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the latest deal balances by originator, product and closing type.

    Uses the latest production snapshot and adds a grand total row. The total columns also include
    products that have no dedicated column.
    """
    return build_product_matrix(
        get_latest_snapshot(read_production(spark, data_dir, "deal_loans"))
    )


def dashboard_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each originator's deal balance between the latest and previous snapshots.

    The previous snapshot is from the last business day, which may not be yesterday. The scopes are
    pre-close, post-close and combined, each with a grand total.
    """
    deals = read_production(spark, data_dir, "deal_loans")
    return compute_day_over_day(deals, *collect_top_values(deals, "snapshot_date", 2))


def dashboard_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest pre-close and post-close submissions by originator and channel.

    Each row includes its share of the closing type's balance. Null originators and channels form
    their own groups, so the shares sum to 1.
    """
    return summarize_submissions(
        get_latest_snapshot(read_production(spark, data_dir, "deal_loans"))
    )


def dashboard_channel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sourcing channel's percentage of the latest deal balance.

    The scopes are pre-close, post-close and combined. Percentages are computed from exact amounts,
    rounded half to even, and also returned as display strings.
    """
    return compute_channel_shares(
        get_latest_snapshot(read_production(spark, data_dir, "deal_loans"))
    )


def dashboard_loan_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the latest deals at loan level, raising an error that names any missing column.

    Consumers rely on the column order. Unparseable dates are passed through unchanged.
    """
    raw_deals = read_with_inferred_schema(spark, data_dir, "deal_loans")
    deals = require_columns(raw_deals, ["env", "snapshot_date", *_EXPORT_COLUMNS])
    run = Run.start(spark, data_dir, output, run_time)
    sheets = {
        "loans": format_loan_export(get_latest_snapshot(deals.filter("env = 'prod'")))
    }
    return first_sheet(publish_report(run, "dashboard_loan_export", sheets))


def dashboard_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish all ten dashboard sheets if the run date's midday load has been released.

    Publishing is atomic, so totals and details are always consistent. Returns the number of rows
    written for each sheet.
    """
    run = Run.start(spark, data_dir, output, run_time)
    released, published_sheets = is_released(run, run.day, MIDDAY), {}
    if released:
        published_sheets = publish_report(
            run, "dashboard", build_dashboard_sheets(run.production("deal_loans"))
        )
    return union_by_name(
        row_count_line(
            run,
            published_sheets.get(name),
            sheet_no=sheet_no,
            sheet=name,
            is_published=released,
        )
        for sheet_no, name in enumerate(SHEET_NAMES, 1)
    )
