"""Entry points that build multiple reports, subject to the release gate."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.operators.columns import union_by_name
from loanlake.parallel import run_concurrently
from loanlake.plans.controls.release import EVENING, MIDDAY, is_released
from loanlake.plans.reports import investor_tape, tracker_reports
from loanlake.plans.reports.credit_quality import RISK_BAND_REPORT
from loanlake.plans.reports.deal_review import (
    DILIGENCE_SUBMISSION_REPORT,
    TABLE_FUNDING_REPORT,
)
from loanlake.plans.reports.purchases import RISK_SCORE_REPORT
from loanlake.plans.reports.report import publish_report, row_count_line
from loanlake.plans.reports.trend_sheet import FULL_TREND_REPORT, WEEKLY_TREND_REPORT
from loanlake.plans.reports.weekly_trends import (
    MERCHANT_PURCHASE_REPORT,
    UK_RATE_TREND_REPORT,
    UK_TREND_REPORT,
)
from loanlake.plans.run import Run
from loanlake.sources import tracker
from loanlake.workspace import materialize

_SCHEDULED_REPORTS = (
    UK_TREND_REPORT,
    WEEKLY_TREND_REPORT,
    MERCHANT_PURCHASE_REPORT,
    RISK_BAND_REPORT,
    tracker_reports.TRACKER_EXPORT_REPORT,
    RISK_SCORE_REPORT,
    TABLE_FUNDING_REPORT,
    DILIGENCE_SUBMISSION_REPORT,
)
REPORTS = {
    report.name: report
    for report in (*_SCHEDULED_REPORTS, FULL_TREND_REPORT, UK_RATE_TREND_REPORT)
}

# The defaults cover every outcome: all scheduled reports plus an unknown name, on two dates.
DEFAULT_REQUESTS = (*(report.name for report in _SCHEDULED_REPORTS), "no_such_report")
DEFAULT_REPORT_DATES = (date(2024, 6, 27), date(2024, 7, 1))

# Sheet names for each evening portfolio report, in output order.
PORTFOLIO_SHEETS = {
    "tracker": ("status_summary_side_by_side", "status_tracker_export"),
    "comparator": ("status_comparator_summary", "status_comparator"),
    "investor": ("investor_tape_export", "investor_tape_comparator"),
    "originator": ("originator_delinquency", "originator_maturity"),
}


def _get_portfolio_builders(run: Run) -> dict[str, Callable[[], Sequence[DataFrame]]]:
    tracker_df = run.table("payment_status")
    files_df = run.table("stored_files")
    snapshot_dates = tracker.tracker_days(tracker_df)
    latest_df = tracker.filter_by_days(tracker_df, snapshot_dates[-1:])

    def build_comparator_sheets() -> Sequence[DataFrame]:
        changes_df = materialize(
            tracker_reports.detect_status_changes(tracker_df, snapshot_dates)
        )
        return tracker_reports.summarize_changes(changes_df), changes_df

    return {
        "tracker": lambda: (
            tracker_reports.build_summary_sheet(latest_df),
            tracker_reports.build_loan_sheet(
                latest_df, run.production("purchased_loans")
            ),
        ),
        "comparator": build_comparator_sheets,
        "investor": lambda: (
            investor_tape.format_tape(investor_tape.validate_tapes(files_df)),
            investor_tape.diff_latest_tapes(files_df),
        ),
        "originator": lambda: (
            tracker_reports.rank_originators(tracker_df),
            tracker_reports.summarize_maturity_bands(
                tracker_reports.assign_maturity_bands(latest_df)
            ),
        ),
    }


def report_dispatch(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    reports: Sequence[str] = DEFAULT_REQUESTS,
    report_dates: Sequence[date] = DEFAULT_REPORT_DATES,
) -> DataFrame:
    """Build each requested report by name, skipping gated reports for unreleased dates.

    The report date determines the release check and the output folder; the data is as of
    ``run_time``. Blocked and unknown requests write nothing and do not stop the others.
    """
    run = Run.start(spark, data_dir, output, run_time)
    unique_dates = list(dict.fromkeys(report_dates))
    release_flags = run_concurrently(
        spark, (partial(is_released, run, day, MIDDAY) for day in unique_dates)
    )
    released_by_date = dict(zip(unique_dates, release_flags))

    def process_request(name: str) -> DataFrame:
        report = REPORTS.get(name)
        publish_dates = [
            day
            for day in unique_dates
            if report and (released_by_date[day] or not report.is_gated)
        ]
        results_by_date = (
            dict(zip(publish_dates, report.publish_for(run, publish_dates)))
            if publish_dates
            else {}
        )
        skip_reason = "blocked" if report else "unknown"
        return union_by_name(
            row_count_line(
                run,
                results_by_date.get(day),
                report_date=day,
                report=name,
                outcome="written" if day in results_by_date else skip_reason,
            )
            for day in unique_dates
        )

    return union_by_name(
        run_concurrently(
            spark, (partial(process_request, name) for name in dict.fromkeys(reports))
        )
    )


def portfolio_reports_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the four portfolio reports if the run date passes the evening release gate.

    The reports cover the tracker, status changes, the investor tape and originators. Each has two
    sheets that are published together. Returns one row per sheet with its written row count.
    """
    run = Run.start(spark, data_dir, output, run_time)
    released = is_released(run, run.day, EVENING)
    builders = _get_portfolio_builders(run) if released else {}

    def publish_if_released(report_name: str) -> DataFrame:
        sheet_names, published_sheets = PORTFOLIO_SHEETS[report_name], {}
        if released:
            published_sheets = publish_report(
                run, report_name, dict(zip(sheet_names, builders[report_name]()))
            )
        build_status_row = partial(row_count_line, run, report=report_name)
        return union_by_name(
            build_status_row(
                published_sheets.get(name),
                sheet_no=sheet_no,
                sheet=name,
                is_published=released,
            )
            for sheet_no, name in enumerate(sheet_names, 1)
        )

    return union_by_name(
        run_concurrently(
            spark, (partial(publish_if_released, name) for name in PORTFOLIO_SHEETS)
        )
    )
