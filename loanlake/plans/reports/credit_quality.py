"""Credit quality reports for loans purchased last week, in the last four weeks and the half year."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from loanlake.clock import DEFAULT_RUN_TIME, credit_periods
from loanlake.functions.measures import sum_money, percentage, total, weighted_mean
from loanlake.plans.reports.purchases import filter_by_purchase_period
from loanlake.plans.reports.report import Report
from loanlake.plans.run import Run
from loanlake.sinks.editions import Sheets
from loanlake.sources.tables import read_production
from loanlake.workspace import materialize

_IS_EXPERIENCED = "borrower_experience >= 3"
_IS_SMALL_RESIDENTIAL = "property_type = 'SFR 1-4'"
_IS_HIGH_BALANCE = "max_amount >= if(state_code = 'CA', 1000000, 750000)"


def explode_by_period(loans: DataFrame, run_date: date) -> DataFrame:
    """Return a row per loan and ``period`` containing its purchase date. Periods share an end date."""
    periods = credit_periods(run_date)
    stack_args = ", ".join(
        f"'{name}', DATE '{period.first}'" for name, period in periods.items()
    )
    longest_period = min(periods.values())
    return (
        filter_by_purchase_period(loans, longest_period)
        .selectExpr(
            "*", f"stack({len(periods)}, {stack_args}) AS (period, period_start)"
        )
        .filter("purchase_date >= period_start")
    )


def compute_band_allocation(loans: DataFrame, run_date: date) -> DataFrame:
    """Compute loan count, balance, balance share and weighted mean score per period and risk band."""
    period_total = F.sum("max_upb").over(Window.partitionBy("period"))
    return (
        explode_by_period(loans.filter("risk_bucket IS NOT NULL"), run_date)
        .groupBy("period", "risk_bucket")
        .agg(
            count("*").alias("loan_count"),
            sum_money("max_amount").alias("max_upb"),
            weighted_mean("risk_score", "max_amount").alias("avg_risk_score"),
        )
        .withColumn("pct_of_upb", percentage("max_upb", period_total))
        .select(
            "period",
            "risk_bucket",
            "loan_count",
            "max_upb",
            "pct_of_upb",
            "avg_risk_score",
        )
    )


def compute_credit_metrics(loans: DataFrame, run_date: date) -> DataFrame:
    """Compute balance, weighted FICO and weighted LTV per period and product line.

    Also computes the experienced-borrower and high-balance shares.
    """
    purchase_ltv = expr("if(loan_purpose = 'Purchase', as_is_ltv, NULL)")
    experienced_upb = total("max_amount", expr(_IS_EXPERIENCED))
    residential_upb = total("max_amount", expr(_IS_SMALL_RESIDENTIAL))
    high_balance_upb = total(
        "max_amount", expr(f"{_IS_SMALL_RESIDENTIAL} AND {_IS_HIGH_BALANCE}")
    )
    product_lines_sql = (
        "if(product IN ('Bridge', 'DSCR'), array('Total', product), array('Total'))"
    )
    return (
        explode_by_period(loans.filter("max_amount IS NOT NULL"), run_date)
        .selectExpr("*", f"explode({product_lines_sql}) AS line")
        .groupBy("period", "line")
        .agg(
            sum_money("max_amount").alias("max_upb"),
            weighted_mean("fico", "max_amount").alias("avg_fico"),
            weighted_mean("as_is_ltv", "max_amount").alias("avg_ltv"),
            weighted_mean(purchase_ltv, "max_amount").alias("purchase_ltv"),
            percentage(experienced_upb, F.sum("max_amount")).alias("experienced_pct"),
            percentage(high_balance_upb, residential_upb).alias("high_balance_pct"),
        )
    )


def _build_band_sheets(run: Run) -> Sheets:
    allocation = materialize(
        compute_band_allocation(run.production("purchased_loans"), run.day)
    )

    def pivot_by_period(value_column: str) -> DataFrame:
        period_columns = (
            total(value_column, col("period") == name).alias(name)
            for name in credit_periods(run.day)
        )
        return (
            allocation.groupBy("risk_bucket")
            .agg(*period_columns)
            .orderBy("risk_bucket")
        )

    return {
        "allocation": allocation,
        "percent": pivot_by_period("pct_of_upb"),
        "dollars": pivot_by_period("max_upb"),
        "metrics": compute_credit_metrics(run.production("purchased_loans"), run.day),
    }


RISK_BAND_REPORT = Report("risk_band_allocation", _build_band_sheets)


def risk_band_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report the maximum balance of purchased loans by risk band and period, in percent and dollars.

    Comparing last week with the last four weeks and the half year shows any drift towards riskier
    loans. Loans without a band are excluded from the allocation. The last sheet has credit metrics.
    """
    return RISK_BAND_REPORT.publish(Run.start(spark, data_dir, output, run_time))


def credit_metrics_by_period(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare the credit quality of purchases by product and period, weighted by balance.

    Experienced borrowers have three or more prior projects. The high-balance share covers only
    one- to four-unit homes and counts loans of at least $750,000 ($1,000,000 in California).
    """
    return compute_credit_metrics(
        read_production(spark, data_dir, "purchased_loans"), run_time.date()
    )
