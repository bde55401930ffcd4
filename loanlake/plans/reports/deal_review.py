"""Due-diligence and table-funding reports for deals under review."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.formats import currency
from loanlake.functions.measures import sum_money
from loanlake.operators.columns import (
    cast_columns_to_string,
    create_literal_df,
    require_columns,
    union_by_name,
)
from loanlake.operators.ordering import with_global_row_number
from loanlake.operators.totals import with_total_row
from loanlake.plans.controls.release import MIDDAY, is_released
from loanlake.plans.reports.dashboard import get_latest_snapshot
from loanlake.plans.reports.report import Report, all_sheets, publish_report
from loanlake.plans.run import Run
from loanlake.sinks.editions import Sheets
from loanlake.sources.tables import read_with_inferred_schema

# Due-diligence firms that each receive a separate report.
FIRMS = ("Veltrane Review", "Ombrik")

_EXCEPTION_COLUMNS = (
    "exception_id",
    "loan_id",
    "dd_account_name",
    "exception_description",
    "initial_comment",
    "condition_created_date",
    "dd_response_date",
    "is_dd_last_response",
)


def number_open_exceptions(exceptions: DataFrame) -> DataFrame:
    """Add a global row number to the sorted open exceptions and cast the other columns to string."""
    exceptions = require_columns(exceptions, _EXCEPTION_COLUMNS)
    numbered = with_global_row_number(exceptions, _EXCEPTION_COLUMNS, "source_index")
    return cast_columns_to_string(numbered, "", keep=["source_index"]).selectExpr(
        "source_index", "dd_account_name", "* EXCEPT (source_index, dd_account_name)"
    )


def _build_submission_sheets(run: Run) -> Sheets:
    pending_loans = (
        get_latest_snapshot(run.production("deal_loans"))
        .filter((col("loan_state") == "Submitted") & col("dd_firm").isin(*FIRMS))
        .selectExpr(
            "dd_firm",
            "false AS no_loans",
            "loan_id",
            "originator",
            "product",
            "submit_date",
            "max_amount",
        )
    )
    firms_with_loans = sorted(
        row.dd_firm for row in pending_loans.select("dd_firm").distinct().collect()
    )
    placeholder_rows = [(firm, True) for firm in FIRMS if firm not in firms_with_loans]
    placeholders = create_literal_df(
        run.spark, placeholder_rows, "dd_firm string, no_loans boolean"
    )
    return {
        "all_firms": union_by_name([pending_loans, placeholders]),
        **{
            firm: pending_loans.filter(col("dd_firm") == firm).drop("no_loans")
            for firm in firms_with_loans
        },
    }


def _build_table_funding_sheets(run: Run) -> Sheets:
    loans = get_latest_snapshot(run.production("deal_loans")).filter(
        "channel = 'Table Funded'"
    )
    amount_columns = {
        "initial_loan_amount": "initial_amount",
        "maximum_loan_amount": "max_amount",
    }
    status_totals = loans.groupBy(col("loan_state").alias("loan_status")).agg(
        *(sum_money(source).alias(name) for name, source in amount_columns.items()),
        count("*").alias("loan_count"),
    )
    summary = (
        with_total_row(status_totals, ["loan_status"], "Total")
        .withColumns({name: currency(name) for name in amount_columns})
        .orderBy("is_total", "loan_status")
    )
    return {"summary": summary, "loans": loans.drop("env", "channel")}


DILIGENCE_SUBMISSION_REPORT = Report(
    "diligence_submission_report", _build_submission_sheets, is_gated=False
)
TABLE_FUNDING_REPORT = Report(
    "table_funding_report", _build_table_funding_sheets, is_gated=False
)


def pending_diligence_by_firm(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    only_if_released: bool = False,
) -> DataFrame:
    """Split the open review exceptions into one action report per due-diligence firm.

    With ``only_if_released``, rows are returned but not written until the midday load is released.
    """
    run = Run.start(spark, data_dir, output, run_time)
    exceptions = number_open_exceptions(
        read_with_inferred_schema(spark, data_dir, "diligence_items")
    )
    reports = {
        firm: exceptions.filter(col("dd_account_name") == firm) for firm in FIRMS
    }
    if not only_if_released or is_released(run, run.day, MIDDAY):
        reports = publish_report(run, "pending_diligence", reports)
    return all_sheets(reports)


def diligence_submission_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """List the loans pending review at each due-diligence firm.

    A firm with no pending loans gets a placeholder row in the overview and no separate sheet.
    """
    return DILIGENCE_SUBMISSION_REPORT.publish(
        Run.start(spark, data_dir, output, run_time)
    )


def table_funding_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Summarize the latest table-funded deals by review status, with a loan-level detail sheet.

    These loans are funded at closing and cannot wait for the daily load, so the report skips the
    release check. The total row is sorted last.
    """
    return TABLE_FUNDING_REPORT.publish(Run.start(spark, data_dir, output, run_time))
