"""Purchased loan reports, plus the date labels and number formats shared across reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_sub, last_day

from loanlake import clock
from loanlake.clock import DEFAULT_RUN_TIME, Period
from loanlake.functions import dates, formats
from loanlake.operators.columns import cast_columns_to_string, require_columns
from loanlake.plans.reports.report import (
    Report,
    all_sheets,
    first_sheet,
    publish_report,
)
from loanlake.plans.run import Run
from loanlake.sinks.editions import Sheets
from loanlake.sources.tables import (
    read_with_inferred_schema,
    read_production,
    read_table,
)

# Weekly window offsets in days before the run: shared start, purchases end and risk score end.
_WEEK_FROM, _PURCHASES_TO, _RISK_TO = 7, 3, 1

# Investor report columns in output order, followed by the investor-specific column renames.
_INVESTOR_COLUMNS = (
    "seller_loan_id",
    "loan_id",
    "originator",
    "purchase_date",
    "purchase_price",
    "initial_amount",
    "max_amount",
    "as_is_ltv",
    "loan_purpose",
    "fico",
    "interest_rate",
    "property_address",
    "state_code",
    "property_type",
    "product",
)
_INVESTOR_NAMES = {
    "initial_amount": "min_upb",
    "max_amount": "max_upb",
    "interest_rate": "rate",
    "property_address": "address",
}


def filter_by_purchase_period(loans_df: DataFrame, period: Period) -> DataFrame:
    return loans_df.filter(
        f"purchase_date BETWEEN DATE '{period.first}' AND DATE '{period.last}'"
    )


def format_investor_list(loans_df: DataFrame) -> DataFrame:
    """Format loans as strings with the investor's column names, using empty strings for nulls."""
    currency_columns = ("purchase_price", "initial_amount", "max_amount")
    formatted_df = require_columns(loans_df, _INVESTOR_COLUMNS).withColumns(
        {name: formats.currency(name) for name in currency_columns}
    )
    return cast_columns_to_string(formatted_df, "").withColumnsRenamed(_INVESTOR_NAMES)


def get_risk_score_periods(run_date: date) -> dict[str, Period]:
    """Return the reporting periods for ``run_date``, keyed by frequency."""
    periods = {"weekly": clock.lookback_period(run_date, _WEEK_FROM, _RISK_TO)}
    if clock.is_first_working_day(run_date):
        periods["monthly"] = clock.previous_month(run_date)
    return periods


def _build_risk_score_sheets(run: Run) -> Sheets:
    loans_df = run.production("purchased_loans")
    return {
        frequency: filter_by_purchase_period(loans_df, period).selectExpr(
            f"'{frequency}' AS frequency",
            f"DATE '{period.first}' AS period_start",
            f"DATE '{period.last}' AS period_end",
            "loan_id",
            "originator",
            "purchase_date",
            "max_amount",
            "risk_score",
            "risk_bucket",
        )
        for frequency, period in get_risk_score_periods(run.day).items()
    }


RISK_SCORE_REPORT = Report("risk_score_report", _build_risk_score_sheets, all_sheets)


def purchased_loans_weekly(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish last week's purchased loans for an investor (Monday to Friday for a Monday run).

    The window spans seven to three days before the run and is used as the output folder name. If a
    column the investor expects is missing, the job fails with an error naming it.
    """
    run = Run.start(spark, data_dir, output, run_time)
    week = clock.lookback_period(run.day, _WEEK_FROM, _PURCHASES_TO)
    source_df = read_with_inferred_schema(spark, data_dir, "purchased_loans")
    loans_df = require_columns(source_df, ["env", *_INVESTOR_COLUMNS]).filter(
        "env = 'prod'"
    )
    sheets = {"loans": format_investor_list(filter_by_purchase_period(loans_df, week))}
    return first_sheet(
        publish_report(run, "purchased_loans", sheets, f"{week.first}_{week.last}")
    )


def risk_score_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish risk scores for loans purchased last week.

    On the first working day of the month only, a separate monthly sheet covers the previous month.
    A loan may appear on both sheets.
    """
    return RISK_SCORE_REPORT.publish(Run.start(spark, data_dir, output, run_time))


def report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date labels and reporting windows of scheduled jobs for every purchase date.

    Each row holds the week, folder, title and windows that a run on that date would use.
    """
    run_dates_df = read_table(spark, data_dir, "purchased_loans").selectExpr(
        "purchase_date AS run_date"
    )
    week_start = dates.week_start("run_date", "Sunday")
    calendar_exprs = {
        "previous_sunday": week_start,
        "date_index": dates.date_index(week_start),
        "month_end": last_day("run_date"),
        "folder_text": dates.format_date_path("run_date"),
        "title_text": dates.format_title_date("run_date"),
        "is_first_working_day": dates.is_first_working_day("run_date"),
        "week_from": date_sub("run_date", _WEEK_FROM),
        "purchases_to": date_sub("run_date", _PURCHASES_TO),
        "risk_to": date_sub("run_date", _RISK_TO),
    }
    return run_dates_df.dropna().distinct().withColumns(calendar_exprs)


def report_number_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each loan's premium and rates in the reports' number formats, side by side.

    Rounding and sign conventions differ because each report keeps the format its readers are
    used to.
    """
    loans_df = read_production(spark, data_dir, "purchased_loans")
    return loans_df.selectExpr(
        "*", "purchase_price - initial_amount AS premium"
    ).select(
        "loan_id",
        "premium",
        formats.currency("premium").alias("premium_currency"),
        formats.compact_amount("premium").alias("premium_compact"),
        formats.rate_percent("interest_rate").alias("rate_percent"),
        formats.short_percent("net_yield").alias("yield_short"),
        formats.whole_percent("as_is_ltv").alias("ltv_whole"),
    )
