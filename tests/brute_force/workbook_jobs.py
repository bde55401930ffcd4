"""Brute-force reference implementations of the workbook jobs and file routing rules."""

import calendar
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tests.brute_force import reading
from tests.brute_force.reading import (
    TODAY,
    regex_extract,
    number,
    parse_date,
    read_sheet,
    parse_datetime,
)

_WAREHOUSE_LINES = ["ms", "db", "kvr", "northgate", "quillon", "oxbow"]
_SALES_CATEGORIES = (
    "Total|Rehab|Bridge|Ground up|Draws|Payoffs|Total Loans Purchased|Total Acquisitions"
    "|Total Pay Offs|No. Current Loans|Total AUM"
).split("|")


def _find_first_keyword(text, words):
    return next((word for word in words if word in text), None)


def _first_cell_equals(label):
    return lambda row_no, cells: cells[:1] == [label]


def _any_cell_contains(label):
    return lambda row_no, cells: any(label in (cell or "").lower() for cell in cells)


def _match_rule(data, bucket, path):
    for rule in sorted(data.feed_registry, key=lambda rule: rule.rule_no):
        has_keywords = all(
            word is None or word in path.lower() for word in rule.keywords
        )
        if rule.bucket_name in (None, bucket) and rule.marker in path and has_keywords:
            return rule
    return None


def _parse_rule_date(rule, path):
    return rule.date_format and parse_date(
        regex_extract(rule.date_pattern, path), rule.date_format
    )


def route_file_events(data):
    direct_folders = "Foreclosure|Bankruptcy|LossMitigation|Draws|Master Report|Master Extension Tracker"
    events = {
        e.event_id: e for e in data.file_events if e.event_type == "OBJECT_FINALIZE"
    }
    for event_id, event in events.items():
        match = re.fullmatch(
            "projects/_/buckets/([^/]+)/objects/(.*)", event.resource_name, re.S
        )
        bucket, path = match.groups() if match else (None, None)
        rule = match and _match_rule(data, bucket, path)
        if not rule:
            yield event_id, bucket, path, None, None, None, None
            continue
        day = _parse_rule_date(rule, path) if rule.date_pattern else TODAY
        folder = rule.folder_name or (
            rule.folder_pattern and regex_extract(rule.folder_pattern, path)
        )
        path_infix = "/" if folder in direct_folders.split("|") else "/to-process-v2/"
        target = None if folder is None else rule.source_name + path_infix + folder
        yield event_id, bucket, path, rule.feed, day, folder, target


def servicer_workbook_bronze(data):
    for file in data.stored_files:
        rule = _match_rule(data, file.bucket_name, file.path)
        if not rule or rule.reader != "sheet":
            continue
        day = rule.date_pattern and _parse_rule_date(rule, file.path)
        table = read_sheet(file, *filter(None, [rule.sheet_name]))
        if day and table and table.cleaned().names:
            fmt = (rule.stamp_format or "").replace("yyyy", "%Y").replace("MM", "%m")
            date_stamp = (TODAY if rule.stamp_run_date else day).strftime(
                fmt.replace("dd", "%d")
            )
            metadata = rule.feed, rule.folder_name, day, date_stamp or None
            yield from table.cleaned().rows(file.id, *metadata)


def monthly_advance_bronze(data):
    for file in data.files("Alder/Monthly/"):
        day = parse_date(regex_extract(r"\d{1,2}_\d{1,2}_\d{4}", file.path), "M_d_yyyy")
        folder = regex_extract(r"[\d_]+(.+)\.xlsx", file.path)
        table = read_sheet(file)
        if day and folder and table and table.cleaned().names:
            yield from table.cleaned(reading.snake).rows(file.id, folder, day)


def monthly_statement_bronze(data):
    for file in data.files("Dogwood/Monthly|PostPurchase/Remittance"):
        table, out_fmt = read_sheet(file), "%d/%m/%Y"
        if "Dogwood/Monthly" not in file.path:
            table = read_sheet(file, "LOAN_LEVEL")
            out_fmt = "%Y-%m-%d 00:00:00"
            folder = "monthly_remittance"
            pattern = r"\b\d\d\.\d\d\.\d{4}\b"
            in_fmt = "MM.dd.yyyy"
        elif "fpi" in file.path.lower():
            folder = "fpi"
            pattern = r"\d{8}"
            in_fmt = "yyyyMMdd"
        elif "suspense" in file.path.lower():
            folder = "suspense_balance_report"
            pattern = r"\b\d\d\.\d\d\.\d\d\b"
            in_fmt = "MM.dd.yy"
        else:
            continue
        day = parse_date(regex_extract(pattern, file.path), in_fmt)
        if day and table:
            yield from table.rename(reading.safe).rows(
                file.id, folder, day, day.strftime(out_fmt)
            )


def offset_header_bronze(data):
    for file in data.files(r"Larch/.*\.xlsx\Z"):
        day = parse_date(file.directory.split("/")[-1], "yyyy-MM-dd")
        table = read_sheet(file, is_header=lambda row_no, cells: row_no == 4)
        table = table and table.take(range(2, len(table.names))).cleaned()
        if day and table and table.names:
            folder = re.sub(r"\s+\(\d+\)", "", file.name[:-5])
            yield from table.rows(file.id, folder, day, "07/01/2024")


def force_placed_insurance_bronze(data):
    for file in data.files("Merchants/reports/"):
        table = read_sheet(file, "Force Placed", is_header=_any_cell_contains("loan #"))
        if table and "insurer" in file.path.lower() and "premium" in file.path.lower():
            table = table.rename(reading.normal)
            for keys, cells in zip(table.columns("loan", "trans_code"), table.records):
                if None not in keys:
                    yield file.id, *keys, TODAY, "01/07/2024", table.names, cells


def _asset_workbooks(data, marker=""):
    for file in data.files("AssetManagement/AM Consolidated", current=True):
        if date_str := regex_extract(r"\d{1,2}\.\d{1,2}\.\d{4}", file.path):
            day = parse_date(date_str, "M.d.yyyy")
        else:
            day = parse_date(
                regex_extract(r"\d\d-[A-Za-z]{3}-\d{4}", file.path), "dd-MMM-yyyy"
            )
        if day and marker in file.path:
            yield file, day


def asset_management_bronze(data):
    for marker, sheet, dataset, column_mapping in [
        ("", "Master List_Bridge", "originator_am_mapping", {}),
        (
            "Securitization",
            "Materially Modified Loans",
            "materially_modified_loans",
            {},
        ),
        ("Securitization", "Targeted Rate", "targeted_rate", {}),
        (
            "Securitization",
            "Trigger Data",
            "trigger_rate",
            {"Rev. Per End Date": "Rev Per End Date"},
        ),
    ]:
        for file, day in _asset_workbooks(data, marker):
            if table := read_sheet(file, sheet):
                table.names = [column_mapping.get(name, name) for name in table.names]
                yield from table.rows(file.id, dataset, day)


def exclusion_list_split(data):
    key_column = "Originator Loan Number"
    for file, day in _asset_workbooks(data, "Securitization"):
        if table := read_sheet(
            file, "Exclusion List", is_header=_first_cell_equals(key_column)
        ):
            table = table.filled()
            column_slices = {
                "deq_60_plus": slice(2),
                "default_mortgage_loans": slice(2, None),
            }
            for dataset, column_slice in column_slices.items():
                names = table.raw[column_slice]
                for cells in table.records if key_column in names else ():
                    if (
                        loan := cells[column_slice][names.index(key_column)]
                    ) is not None:
                        yield file.id, dataset, day, loan, names, cells[column_slice]


def funding_account_balance(data):
    label_col = "Securitization Balance"
    for file, day in _asset_workbooks(data, "Securitization"):
        table = read_sheet(
            file, "Funding Account Balance", is_header=_first_cell_equals(label_col)
        )
        rows = (
            table.columns(label_col, "Amount")
            if table and "Amount" in table.names
            else []
        )
        if all(amount is None or number(amount) is not None for _, amount in rows):
            yield from ((file.id, day, name, number(amount)) for name, amount in rows)


def trade_finance_bronze(data):
    for file in data.files(r"\Atrade-finance/.*\.xlsx\Z"):
        table = read_sheet(file)
        date_str = regex_extract(r"\d\d\.\d\d\.\d{4}", file.name)
        if (
            not table
            or len(table.names) < 3
            or (date_str and not parse_date(date_str, "MM.dd.yyyy"))
        ):
            continue
        filename_line = _find_first_keyword(
            file.name, ["Northgate", "Quillon", "Oxbow-Bridge"]
        )
        loan_column = _find_first_keyword(
            table.names, ["Loan Number", "Primary Loan ID"]
        )
        line_column = _find_first_keyword(table.names, ["Warehouse Line Allocation"])
        if loan_column or line_column or filename_line:
            for cells in table.columns(loan_column, line_column):
                loan, line = ("nan" if cell is None else cell for cell in cells)
                allocation = loan_column and loan, filename_line or (
                    line_column and line
                )
                yield file.id, *allocation, date_str and date_str.replace(
                    ".", "/"
                ), TODAY


def custody_inventory_bronze(data):
    suffix_pattern = r"DOCUMENT_INVENTORY_WITH_EXCEPTIONS_ALL_ACCOUNTS\.xlsx\Z"
    for file in data.files(rf"\Acustody/.*{suffix_pattern}", current=True):
        timestamp_str, file_type, *folder_parts = file.name.split(".")[-2].split("_")
        sent_at = parse_datetime(timestamp_str, "yyyyMMddHHmmss")
        table = read_sheet(file)
        if sent_at and table and table.cleaned().names:
            folder = "_".join(folder_parts).lower()
            yield from table.cleaned().rows(
                file.id, folder, file_type, sent_at, sent_at.date()
            )


def _classify_lender_file(file):
    name = file.name.lower()
    file_type = _find_first_keyword(
        name, ["transaction", "house_agg", "payoff", "tape"]
    )
    line = (
        _find_first_keyword(name, _WAREHOUSE_LINES)
        if file_type in ("tape", "payoff")
        else None
    )
    if file_type == "payoff" and not line:
        if "fund" in name and "equity" in name:
            line = "equity"
        elif "daily" in name and "report" in name:
            line = "secur"
    if ".xlsx" not in name:
        return "not_excel", None, None
    if not _find_first_keyword(
        name, [*_WAREHOUSE_LINES, "equity", "transaction", "house"]
    ):
        return "unknown_line", None, None
    if not file_type:
        return "unknown_type", None, None
    if file_type in ("tape", "payoff") and not line:
        return "no_line", None, None
    return "accepted", file_type, line


def _lender_files(data):
    for file in data.files(r"\Arepo/"):
        date_str = regex_extract(r"\d{4}-\d{1,2}-\d{1,2}", file.path)
        day = parse_date(date_str, "yyyy-M-d") if date_str else TODAY
        yield file, file.path.split("/")[1], *_classify_lender_file(file), day


def _keep_first_deliveries(deliveries):
    partitions = {}
    for file, key, table in deliveries:
        if table and table.records and None not in key:
            partitions.setdefault(
                key, table.rename(reading.squeezed).rows(file.id, *key)
            )
    return [row for rows in partitions.values() for row in rows]


def warehouse_file_classify(data):
    return [(file.id, *rest) for file, *rest in _lender_files(data)]


def warehouse_tape_bronze(data):
    deliveries = []
    for file, book, _, file_type, line, day in _lender_files(data):
        tape = read_sheet(file, "SHEET_1", "Sheet1")
        consolidated = read_sheet(file, "Consolidated", "Consolidated_Tape")
        if file_type == "tape" and tape and consolidated:
            deliveries.append((file, (book, f"{line}_tape", day), tape))
            deliveries.append(
                (file, (book, f"{line}_tape_consolidated", day), consolidated)
            )
    return _keep_first_deliveries(deliveries)


def warehouse_payoff_ledger_bronze(data):
    deliveries = []
    for file, book, _, file_type, line, day in _lender_files(data):
        if file_type == "transaction":
            dataset = "transaction_action_detail"
            table = read_sheet(file, "Transactions")
        elif file_type == "house_agg":
            dataset, table = file_type, read_sheet(file)
        elif file_type == "payoff" and line != "secur":
            segment = _find_first_keyword(file.name.lower(), ["performing", "npl"])
            northgate_prefix = {"performing": "Perf ", "npl": "NPL ", None: "No such "}[
                segment
            ]
            prefix = {
                "equity": "Equity ",
                "quillon": "",
                "northgate": northgate_prefix,
            }.get(line)
            sheets = [] if prefix is None else [f"{prefix}Payoff Loan Details"]
            dataset = f"{line}_payoff"
            table = read_sheet(file, *sheets)
        else:
            continue
        deliveries.append((file, (book, dataset, day), table))
    return _keep_first_deliveries(deliveries)


def securitized_payoff_bronze(data):
    required_columns = ["Loan Number", "Beginning UPB", "Principal", "Loss Amount"]
    required_columns += ["Gross Interest", "Warehouse Line"]
    first_file_by_partition = {}
    for file, book, _, _, line, day in _lender_files(data):
        table = read_sheet(file, is_header=_any_cell_contains("loan number"))
        if (
            line == "secur"
            and day
            and table
            and set(required_columns) <= set(table.names)
        ):
            for cells in table.columns(*required_columns):
                is_complete = None not in (cells[0], cells[-1])
                if (
                    is_complete
                    and first_file_by_partition.setdefault((book, day), file) is file
                ):
                    yield file.id, book, day, *(
                        "nan" if cell is None else cell for cell in cells
                    )


def uk_weekly_grid(data):
    for file in data.files(r"\Auk_weekly/.*\.xlsx\Z", current=True):
        match, table = re.search(
            r"(\d\d) *([A-Za-z]+) *(\d{4})", file.name
        ), read_sheet(file)
        if not match or not table:
            continue
        months = [
            m
            for m in range(1, 13)
            if calendar.month_name[m].startswith(match[2].title())
        ]
        day = months and parse_date(f"{match[1]}.{months[0]}.{match[3]}", "dd.M.yyyy")
        table = table.filled()
        for row_no, cells in enumerate(
            table.records if day and len(table.names) >= 4 else ()
        ):
            section = "sales" if row_no < len(table.records) - 4 else "wac"
            yield file.id, row_no, day, section, *cells[:4]


def _uk_figures(data, target_section, categories):
    rows_by_file = defaultdict(set)
    for file_id, _, day, section, category, *cells in uk_weekly_grid(data):
        rows = rows_by_file[file_id, day]
        if section == target_section and category in categories:
            amounts = (0.0 if cell in (None, "N/a") else number(cell) for cell in cells)
            rows.add((category, *amounts))
    for (file_id, day), rows in rows_by_file.items():
        if not any(category == "Ground up" for category, *_ in rows):
            rows.add(("Ground up", 0.0, 0.0, 0.0))
        week_start = day - timedelta(int(f"{day:%w}"))
        date_fields = (
            day,
            week_start,
            f"{week_start.year}{week_start.timetuple().tm_yday}",
        )
        if not any(None in row for row in rows):
            yield from ((file_id, *row, *date_fields) for row in rows)


def uk_weekly_wac(data):
    return _uk_figures(data, "wac", ["Bridging", "Rehab", "Ground up"])


def uk_weekly_sales_usd(data):
    fx_rates = dict(data.sql("fx_rate_table"))
    for row in _uk_figures(data, "sales", _SALES_CATEGORIES):
        rate = fx_rates.get(row[5], 1.27)
        yield *row, rate, row[5] not in fx_rates, *(
            gbp_amount * rate for gbp_amount in row[2:5]
        )


def uk_weekly_trend(data):
    sales = list(uk_weekly_sales_usd(data))
    week_starts = [row[6] for row in sales]
    for category in {row[1] for row in sales}:
        usd_totals, means = [], []
        for day_offset in range(0, (max(week_starts) - min(week_starts)).days + 1, 7):
            week_start = min(week_starts) + timedelta(day_offset)
            rows = [row for row in sales if (row[1], row[6]) == (category, week_start)]
            usd_totals.append(sum((row[10] for row in rows), 0.0))
            means.append(sum(usd_totals[-4:]) / len(usd_totals[-4:]))
            ratio = means[-1] / means[-5] if len(means) > 4 and means[-5] else None
            gbp_total = sum((row[2] for row in rows), 0.0)
            yield category, week_start, gbp_total, usd_totals[-1], means[-1], ratio


def uk_weekly_rate_trend(data):
    weekly_metrics = defaultdict(lambda: {"sales": [0.0], "wac": [0.0]})
    for file_id, _, day, section, category, cell, *_ in uk_weekly_grid(data):
        product = "Bridge" if (section, category) == ("wac", "Bridging") else category
        week_start = day - timedelta(day.isoweekday() % 7)
        weekly_metrics[product, week_start, file_id][section].append(
            reading.number(cell) or 0.0
        )
    for product in ("Bridge", "Rehab", "Ground up"):
        loans = [
            (week_start, max(metrics["sales"]), max(metrics["wac"]))
            for (name, week_start, _), metrics in weekly_metrics.items()
            if name == product and max(metrics["sales"]) and max(metrics["wac"])
        ]
        week_starts = [week_start for week_start, *_ in loans]
        for day_offset in (
            range(0, (max(week_starts) - min(week_starts)).days + 1, 7) if loans else ()
        ):
            week_start = min(week_starts) + timedelta(day_offset)
            windows = [
                [x for x in loans if 0 <= (week_start - x[0]).days < 7 * n]
                for n in (1, 4)
            ]
            amounts = [sum((x[1] for x in window), 0.0) for window in windows]
            interest = [sum(x[1] * x[2] for x in window) for window in windows]
            rates = [
                total / amount if amount else None
                for total, amount in zip(interest, amounts)
            ]
            yield product, week_start, amounts[0], *rates


def weekly_raw_files_to_csv(data):
    files_by_directory = defaultdict(list)
    for file in data.files(r"\Amerchant-raw/", current=True):
        if file.updated_at >= datetime(2024, 6, 27, 12):
            files_by_directory[file.directory].append(file)
    for files in files_by_directory.values():
        if len(files) >= 4 and any(
            "ytd production" in file.path.lower() for file in files
        ):
            for file in (file for file in files if file.path.endswith(".xlsx")):
                table = read_sheet(file) or reading.Table([], [])
                target = f"csv-converted/{file.path.split('/', 1)[1][:-5]}.csv"
                yield file.id, file.directory, target, len(table.records), len(
                    table.names
                )


def header_name_cleaning(data):
    headers = {}
    for row in sorted(data.sheet_rows, key=lambda row: -row.row_no):
        headers[row.file_id, row.sheet_no] = row.cells
    normalizers = reading.safe, reading.snake, reading.squeezed, reading.normal
    counts = Counter(cell for cells in headers.values() for cell in cells if cell)
    for name, count in counts.items():
        is_valid = bool(reading.Table([name], []).cleaned().names)
        yield name, count, is_valid, *(normalize(name) for normalize in normalizers)
