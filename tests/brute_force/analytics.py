"""Reference implementations of jobs that iterate over runs or months, or compose other jobs."""

import copy
import math
from collections import Counter, defaultdict
from datetime import date, datetime

from tests.brute_force import csv_jobs, json_jobs, workbook_jobs
from tests.brute_force.reading import NOW, TODAY
from tests.brute_force.tracker import dated_rows

_BUCKETS = ["Current", "1-29", "30-59", "60-89", "90-119", "120+", "REO"]


def _count_rows(data, job_name):
    reference_job = getattr(csv_jobs, job_name, None) or getattr(
        workbook_jobs, job_name, None
    )
    return len(list(reference_job(data)) if reference_job else data.sql(job_name))


def _get_released_cutoffs(data):
    decisions = data.sql("report_release_gate")
    return {(day, cutoff) for day, cutoff, *_, is_released in decisions if is_released}


def _count_rows_per_file(data, *jobs):
    for job in jobs:
        for file_id, count in Counter(row[0] for row in job(data.announced())).items():
            yield job.__name__, file_id, count


def ingest_all_feeds(data):
    return _count_rows_per_file(
        data,
        csv_jobs.daily_servicer_csv_bronze,
        csv_jobs.database_export_bronze,
        csv_jobs.latin1_daily_csv_bronze,
        csv_jobs.zip_archive_bronze,
        csv_jobs.replace_by_date_bronze,
        json_jobs.json_envelope_bronze,
        workbook_jobs.servicer_workbook_bronze,
        workbook_jobs.monthly_advance_bronze,
        workbook_jobs.monthly_statement_bronze,
        workbook_jobs.offset_header_bronze,
        workbook_jobs.force_placed_insurance_bronze,
        workbook_jobs.asset_management_bronze,
        workbook_jobs.exclusion_list_split,
        workbook_jobs.funding_account_balance,
    )


def stream_all_feeds(data):
    yield from ingest_all_feeds(data)
    yield from _count_rows_per_file(
        data,
        csv_jobs.property_data_bronze,
        workbook_jobs.trade_finance_bronze,
        workbook_jobs.custody_inventory_bronze,
        workbook_jobs.warehouse_tape_bronze,
        workbook_jobs.warehouse_payoff_ledger_bronze,
        workbook_jobs.securitized_payoff_bronze,
        workbook_jobs.uk_weekly_sales_usd,
        workbook_jobs.uk_weekly_wac,
    )


def report_dispatch(data):
    gated_reports = "merchant_weekly_purchases weekly_trend_report risk_band_allocation uk_weekly_trend"
    gated_reports = [
        *gated_reports.split(),
        "status_tracker_export",
        "risk_score_report",
    ]
    for day in (date(2024, 6, 27), TODAY):
        yield day, "no_such_report", "unknown", None
        for report in (
            "table_funding_report",
            "diligence_submission_report",
            *gated_reports,
        ):
            if report in gated_reports and (day, "12:30") not in _get_released_cutoffs(
                data
            ):
                yield day, report, "blocked", None
            else:
                yield day, report, "written", _count_rows(data, report)


def portfolio_reports_publish(data):
    is_released = (TODAY, "17:30") in _get_released_cutoffs(data)
    for report, *sheets in [
        ("tracker", "status_summary_side_by_side", "status_tracker_export"),
        ("comparator", "status_comparator_summary", "status_comparator"),
        ("investor", "investor_tape_export", "investor_tape_comparator"),
        ("originator", "originator_delinquency", "originator_maturity"),
    ]:
        for sheet_no, sheet in enumerate(sheets, 1):
            yield report, sheet_no, sheet, is_released, (
                _count_rows(data, sheet) if is_released else None
            )


def delinquency_bookmark_resume(data):
    files, bookmark = defaultdict(list), {}
    for day, row in dated_rows(data):
        files[row.file_name, day].append(row)
    for run_no, now in enumerate([datetime(2024, 3, 5, 12), NOW, NOW], 1):
        received = [
            file
            for file, rows in files.items()
            if min(r.received_at for r in rows) < now
        ]
        month_ends = {
            day.replace(day=1): day for day in sorted(day for _, day in received)
        }.values()
        eligible = [
            (name, day)
            for name, day in received
            if name not in bookmark
            and day.year >= 2022
            and f"{day:%Y%m}" != f"{now:%Y%m}"
        ]
        for name, day in (
            eligible if any(day in month_ends for _, day in eligible) else ()
        ):
            balances = [
                r.upb_actual_ending or 0.0
                for r in files[name, day]
                if r.mba is not None
            ]
            total = sum((value for value in balances if not math.isnan(value)), 0.0)
            bookmark[name] = (
                name,
                day,
                run_no,
                day in month_ends,
                total if day in month_ends else None,
            )
    return bookmark.values()


def delinquency_projection(data):
    transitions = defaultdict(Counter)
    for _, from_state, to_state, count, _ in data.sql("delinquency_roll_rates"):
        transitions[from_state][to_state] += count
    rows = [(day, row) for day, row in dated_rows(data) if day < TODAY]
    latest_day = max((day for day, _ in rows), default=None)
    latest_rows = {
        r.loan_id: r for day, r in rows if day == latest_day and r.loan_id is not None
    }
    counts_by_originator = defaultdict(Counter)
    for row in latest_rows.values():
        counts_by_originator[row.originator][
            row.mba if row.mba in _BUCKETS else "Other"
        ] += 1
    counts_by_originator.pop(None, None)
    for originator, loan_counts in counts_by_originator.items():
        for months_ahead in range(13):
            next_counts = Counter()
            for state in (*_BUCKETS, "Other", "Exited"):
                yield originator, months_ahead, state, float(loan_counts[state])
                outgoing_counts = transitions[state] or Counter([state])
                for to_state, count in outgoing_counts.items():
                    next_counts[to_state] += (
                        loan_counts[state] * count / outgoing_counts.total()
                    )
            loan_counts = next_counts


def report_number_formats(data):
    def format_or_none(value, formatter):
        return None if value is None else formatter(value)

    def format_compact(value):
        return (
            str(value)
            if value < 0
            else str(int(value)) if value < 999 else f"${value:,.0f}"
        )

    for loan in (loan for loan in data.purchased_loans if loan.env == "prod"):
        amounts = loan.purchase_price, loan.initial_amount
        premium = None if None in amounts else amounts[0] - amounts[1]
        yield (
            loan.loan_id,
            premium,
            format_or_none(premium, "${:,.2f}".format),
            format_or_none(premium, format_compact),
            format_or_none(loan.interest_rate, "{:.2%}".format),
            format_or_none(
                loan.net_yield, lambda rate: f"{rate * 100:.2f}".removesuffix("0") + "%"
            ),
            format_or_none(loan.as_is_ltv, lambda ratio: f"{math.trunc(ratio * 100)}%"),
        )


def custody_daily_load(data):
    previous_day = date.min
    for day in (date(2024, 6, 27), date(2024, 6, 28), TODAY):
        snapshot = copy.copy(data)
        snapshot.stored_files = [
            file for file in data.stored_files if file.updated_at.date() <= day
        ]
        row_counts = Counter(
            row[0] for row in workbook_jobs.custody_inventory_bronze(snapshot)
        )
        by_directory = defaultdict(list)
        for file in snapshot.files(
            r"\Acustody/.*_WITH_EXCEPTIONS_ALL_ACCOUNTS\.xlsx\Z", current=True
        ):
            by_directory[file.directory].append(file)
        prefix = f"vault.out.{day:%Y}" if day.day == 1 else f"vault.out.{day:%Y%m}"
        for files in by_directory.values():
            new_files = [
                file for file in files if file.updated_at.date() > previous_day
            ]
            latest_names = sorted(
                {file.name for file in files if file.name.startswith(prefix)}
            )[-2:]
            for file in new_files or [
                file for file in files if file.name in latest_names
            ]:
                yield day, file.id, file.path, (
                    "delivered" if new_files else "fallback"
                ), row_counts[file.id]
        previous_day = day


def loan_position_table(data):
    paid_off = defaultdict(bool)
    credit_lines = defaultdict(list)
    exception_counts = defaultdict(Counter)
    for loan in data.purchased_loans:
        if loan.env == "prod" and loan.loan_id is not None:
            paid_off[loan.loan_id] |= loan.payoff_date is not None
    rows = dated_rows(data)
    latest_rows = {row.loan_id: row for day, row in rows if day == rows[-1][0]}
    for file_id, loan, credit_line, day, _ in workbook_jobs.trade_finance_bronze(data):
        if credit_line not in (None, "nan"):
            credit_lines[loan].append(
                (day[-4:] + day if day else "", file_id, credit_line)
            )
    for (
        file_id,
        _,
        _,
        sent_date,
        _,
        column_names,
        cells,
    ) in workbook_jobs.custody_inventory_bronze(data):
        record = dict(zip(column_names, cells))
        has_exception = record.get("Exception Code") is not None
        exception_counts[record.get("Collateral Key")][
            sent_date, file_id
        ] += has_exception
    document_counts = Counter(document.loan_id for document in data.counsel_docs)
    for loan, is_paid_off in paid_off.items():
        row = latest_rows.get(loan)
        upb = row and row.upb_actual_ending
        yield (
            *(
                loan,
                is_paid_off,
                row is not None,
                row and row.mba,
                upb if upb == upb else None,
            ),
            max(credit_lines[loan], default=[None])[-1],
            max(exception_counts[loan].items(), default=[None])[-1],
            document_counts[loan],
        )
