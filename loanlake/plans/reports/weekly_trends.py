"""Weekly time series for the merchant channel, each originator and the UK lender."""

from datetime import datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import format_week_range, week_start
from loanlake.functions.measures import sum_money, ratio, weighted_sums
from loanlake.functions.numbers import plain_number
from loanlake.operators import weeks
from loanlake.plans.ingest.uk_weekly import get_current_lines, get_current_sales
from loanlake.plans.reports.report import Report
from loanlake.plans.run import Run
from loanlake.sinks.editions import Sheets
from loanlake.sources.tables import read_production
from loanlake.workspace import materialize

# The states in which the merchant channel does most of its business.
MAIN_STATES = ("CA", "CO", "AZ", "WA", "OR", "TX", "MO")

_UK_PRODUCTS = ("Bridge", "Rehab", "Ground up")


def _group_by_week(loans: DataFrame, *keys: str) -> GroupedData:
    dated_loans = loans.filter("purchase_date IS NOT NULL")
    return dated_loans.groupBy(*keys, week_start("purchase_date").alias("week_start"))


def compute_merchant_purchases_by_state(loans: DataFrame) -> DataFrame:
    """Aggregate the merchant channel's purchases by week, with one column for each main state."""
    state = col("state_code")
    weekly = _group_by_week(loans.filter("channel = 'Merchant'")).agg(
        *(
            sum_money("max_amount", state == s).alias(f"amount_{s.lower()}")
            for s in MAIN_STATES
        ),
        sum_money("max_amount", state.isNull() | ~state.isin(*MAIN_STATES)).alias(
            "non_top_7"
        ),
        sum_money("max_amount").alias("total_sum"),
        count("*").alias("total_count"),
    )
    return weeks.fill_missing_weeks(weekly, "week_start").select(
        "week_start",
        format_week_range("week_start").alias("week_range"),
        *weekly.columns[1:],
    )


def compute_merchant_trend(loans: DataFrame) -> DataFrame:
    """Compute weekly merchant volume, count and rate, with four- and eight-week rolling metrics."""
    weighted_rate_sum, weight_sum = weighted_sums("interest_rate", "max_amount")
    weekly = _group_by_week(loans.filter("channel = 'Merchant'")).agg(
        sum_money("max_amount").alias("amount"),
        count("*").alias("loan_count"),
        weighted_rate_sum.alias("interest"),
        weight_sum.alias("rated"),
    )
    window = weeks.weekly_window("week_start")
    return weeks.fill_missing_weeks(weekly, "week_start").select(
        "week_start",
        "amount",
        "loan_count",
        ratio("interest", "rated").alias("wac"),
        weeks.rolling_mean("amount", 4, window).alias("amount_4"),
        weeks.rolling_mean("loan_count", 4, window).alias("count_4"),
        ratio(*(weeks.rolling_sum(c, 4, window) for c in ("interest", "rated"))).alias(
            "wac_4"
        ),
        weeks.rolling_mean("amount", 8, window).alias("amount_8"),
        weeks.rolling_mean("loan_count", 8, window).alias("count_8"),
    )


def compute_uk_trend(sales: DataFrame) -> DataFrame:
    """Compute weekly totals and four-week trends per category over a shared date range."""
    weekly = materialize(
        sales.groupBy("category", col("date_index_date").alias("week_date")).agg(
            F.sum("week_gbp").alias("week_gbp"), F.sum("week_usd").alias("week_usd")
        )
    )
    window = weeks.weekly_window("week_date", "category")
    first_week, last_week = weeks.week_bounds(weekly, "week_date")
    return (
        weeks.fill_missing_weeks(
            weekly, "week_date", ["category"], first_week, last_week
        )
        .withColumn("rolling_4_usd", weeks.rolling_mean("week_usd", 4, window))
        .withColumn("ratio_4", weeks.ratio_to_lag("rolling_4_usd", 4, window))
    )


def compute_uk_rate_trend(lines: DataFrame) -> DataFrame:
    """Compute each product's weekly and rolling four-week interest rate, weighted by purchases.

    A workbook is included for a product only if both its weekly rate and purchases are positive.
    """
    product_sql = (
        "if(block = 'wac' AND category = 'Bridging', 'Bridge', category) AS product"
    )
    per_workbook = (
        lines.select("*", expr(product_sql), plain_number("week_text").alias("figure"))
        .filter(col("product").isin(*_UK_PRODUCTS))
        .groupBy("file_id", "file_date", "product")
        .agg(
            expr("max(if(block = 'sales', figure, NULL)) AS purchases"),
            expr("max(if(block = 'wac', figure, NULL)) AS rate"),
        )
        .filter("purchases > 0 AND rate > 0")
    )
    week_date = week_start("file_date", "Sunday").alias("week_date")
    weekly = per_workbook.groupBy("product", week_date).agg(
        expr("sum(purchases) AS purchases_gbp"),
        expr("sum(purchases * rate) AS interest"),
    )
    window = weeks.weekly_window("week_date", "product")
    rolling_sums = (
        weeks.rolling_sum(name, 4, window) for name in ("interest", "purchases_gbp")
    )
    return weeks.fill_missing_weeks(weekly, "week_date", ["product"]).select(
        "product",
        "week_date",
        "purchases_gbp",
        ratio("interest", "purchases_gbp").alias("wac"),
        ratio(*rolling_sums).alias("wac_4"),
    )


def _build_pivot_sheets(
    weekly: DataFrame, week_col: str, label_cols: list[str], value_cols: list[str]
) -> Sheets:
    """Return the weekly table and a pivoted copy with metrics as rows and weeks as columns."""
    weekly = materialize(weekly)
    long_df = weekly.unpivot([week_col, *label_cols], value_cols, "line", "figure")
    pivoted_df = weeks.pivot_weeks(long_df, [*label_cols, "line"], week_col, "figure")
    return {"weeks": weekly, "grid": pivoted_df}


def _build_merchant_sheets(run: Run) -> Sheets:
    loans = run.production("purchased_loans")
    weekly = compute_merchant_purchases_by_state(loans)
    sheets = _build_pivot_sheets(weekly, "week_start", [], weekly.columns[2:])
    return {**sheets, "rolling": compute_merchant_trend(loans)}


def _build_uk_sheets(run: Run) -> Sheets:
    weekly = compute_uk_trend(get_current_sales(run))
    return _build_pivot_sheets(weekly, "week_date", ["category"], weekly.columns[2:])


def _build_uk_rate_sheets(run: Run) -> Sheets:
    weekly = compute_uk_rate_trend(
        get_current_lines(run.table("stored_files"), run.table("sheet_rows"))
    )
    return _build_pivot_sheets(weekly, "week_date", ["product"], weekly.columns[2:])


MERCHANT_PURCHASE_REPORT = Report("merchant_weekly_purchases", _build_merchant_sheets)
UK_TREND_REPORT = Report("uk_weekly_trend", _build_uk_sheets)
UK_RATE_TREND_REPORT = Report("uk_weekly_rate_trend", _build_uk_rate_sheets)


def merchant_weekly_purchases(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish weekly merchant purchases for the seven main states and all other states combined.

    Weeks run from Monday to Sunday, and empty weeks are included. A second sheet pivots the weeks
    into columns, and a third contains the rates and rolling averages.
    """
    return MERCHANT_PURCHASE_REPORT.publish(
        Run.start(spark, data_dir, output, run_time)
    )


def merchant_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly merchant volume, count and rate, with four- and eight-week rolling metrics.

    The four-week rate is weighted over all loans in the window, not an average of weekly rates.
    """
    return compute_merchant_trend(read_production(spark, data_dir, "purchased_loans"))


def weekly_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each originator's four-week change in rolling volume and YoY change in weekly volume.

    Each series runs from the originator's first purchase to the latest week across all originators,
    so an originator that stops selling shows a decline.
    """
    loans = read_production(spark, data_dir, "purchased_loans").filter(
        "originator IS NOT NULL"
    )
    weekly = _group_by_week(loans, "originator").agg(
        sum_money("max_amount").alias("amount")
    )
    last_week = loans.select(week_start(F.max("purchase_date"))).scalar()
    window = weeks.weekly_window("week_start", "originator")
    return (
        weeks.fill_missing_weeks(weekly, "week_start", ["originator"], last=last_week)
        .withColumn("rolling_4", weeks.rolling_mean("amount", 4, window))
        .withColumns(
            {
                "delta_4": weeks.ratio_to_lag("rolling_4", 4, window) - 1,
                "yoy": weeks.ratio_to_lag("amount", 52, window) - 1,
            }
        )
    )


def uk_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish four-week trends of UK purchases, draws and payoffs in USD from the raw workbooks.

    ``ratio_4`` compares the four-week average with that of four weeks earlier; 1 means no change.
    A second sheet pivots the weeks into columns.
    """
    return UK_TREND_REPORT.publish(Run.start(spark, data_dir, output, run_time))


def uk_weekly_rate_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the UK lender's weighted-average interest rate by product and week.

    Each book reports its own rate, so the rates are weighted by each book's purchases that week.
    A second sheet pivots the weeks into columns.
    """
    return UK_RATE_TREND_REPORT.publish(Run.start(spark, data_dir, output, run_time))
