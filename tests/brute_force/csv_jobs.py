"""Brute-force reference implementations of the CSV jobs."""

import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

from tests.brute_force.reading import (
    NOW,
    TODAY,
    regex_extract,
    number,
    read_csv,
    parse_date,
    safe,
)

_DAILY_PATH_PATTERN = "Alder/Daily/|Birch/"
_PROPERTY_PATH_PATTERN = r"\Aproperty-data/input/.*\.csv\Z"


def _validate_daily_file(file):
    day = parse_date(regex_extract(r"\d+", file.path), "yyyyMMdd")
    folder = file.name.endswith(".csv") and file.name[:-4].partition("_")[2]
    table = read_csv(file.file_bytes)
    table = table and table.keep(lambda name: not name.startswith("Unnamed")).rename(
        safe
    )
    if not day:
        status = "bad_date"
    elif not folder:
        status = "bad_name"
    elif not table:
        status = "broken"
    elif not (table.records and table.names):
        status = "empty"
    else:
        status = "passed" if len(table.names) >= 4 else "few_columns"
    return status, day, folder, table


def _iter_valid_daily_files(data):
    for file in data.files(_DAILY_PATH_PATTERN):
        status, day, folder, table = _validate_daily_file(file)
        if status == "passed":
            yield file, day, folder, table


def _tables(data, pattern, **options):
    return [
        (f, t) for f in data.files(pattern, **options) if (t := read_csv(f.file_bytes))
    ]


def _get_dataset_name(file):
    names = """block_group_distribution sales_history listing_status property_info value_info
        test_tbd"""
    return next((name for name in names.split() if name in file.path), None)


def file_quality_gate(data):
    for file in data.files(_DAILY_PATH_PATTERN):
        status, _, _, table = _validate_daily_file(file)
        yield file.id, file.path, status, table and len(table.records), table and len(
            table.names
        )


def daily_servicer_csv_bronze(data):
    for file, day, folder, table in _iter_valid_daily_files(data):
        source = "Alder" if "Alder/Daily/" in file.path else "Birch"
        yield from table.rows(file.id, source, folder, day, f"{day:%m/%d/%Y}")


def stream_file_ingest(data):
    for file in data.announced().files(_DAILY_PATH_PATTERN):
        status, day, folder, table = _validate_daily_file(file)
        if status == "passed":
            yield file.id, "loaded", folder, day, len(table.records)
        else:
            yield file.id, "quarantined", None, None, 0


def feed_schema_drift(data):
    latest_schemas = {}
    for file, day, folder, table in sorted(
        _iter_valid_daily_files(data), key=lambda item: item[1]
    ):
        prev_file_id, prev_names = latest_schemas.get(
            (file.directory, folder), (None, table.names)
        )
        latest_schemas[file.directory, folder] = file.id, table.names
        for name in {*prev_names, *table.names}:
            old_pos, new_pos = (
                names.index(name) if name in names else None
                for names in (prev_names, table.names)
            )
            if old_pos != new_pos:
                change = (
                    "added"
                    if old_pos is None
                    else "removed" if new_pos is None else "moved"
                )
                yield file.id, name, prev_file_id, folder, day, change, old_pos, new_pos


def loan_master_upsert(data):
    master, first_seen = {}, {}
    for file, day, folder, table in sorted(
        _iter_valid_daily_files(data), key=lambda item: item[1]
    ):
        if "Alder/Daily/" in file.path and folder == "LoanAdmin":
            for loan, status, balance in table.columns(
                "Loan Number", "Status", "Prin_ Balance"
            ):
                first_seen_date = first_seen.setdefault(loan, day)
                master[loan] = (
                    loan,
                    file.id,
                    day,
                    first_seen_date,
                    status,
                    number(balance),
                )
    return [row for loan, row in master.items() if loan is not None]


def database_export_bronze(data):
    for file, table in _tables(data, "dbo/"):
        folder = regex_extract(r"dbo/([^/]+)/[^/]+\.csv", file.path)
        if folder and file.bucket_name == "dbexport":
            yield from table.rows(file.id, folder, TODAY, "07/01/2024")


def latin1_daily_csv_bronze(data):
    for file in data.files("Merchants/reports/DailyFiles"):
        day = parse_date(regex_extract(r"\d{8}", file.path), "yyyyMMdd")
        folder = regex_extract(r"(\w+)_\d{8}\.csv", file.path)
        table = read_csv(file.file_bytes, "latin-1")
        if day and folder and table and table.cleaned().names:
            yield from table.cleaned().rows(file.id, folder, day, f"{day:%d/%m/%Y}")


def replace_by_date_bronze(data):
    partitions = {}
    for file, table in _tables(data, "Elm/"):
        day = parse_date(regex_extract(r"\d{6}", file.path), "MMddyy")
        if day and table.records and "_" in file.name:
            folder = file.name.rpartition("_")[0]
            partitions[folder, day] = table.rename(safe).rows(
                file.id, folder, day, null="nan"
            )
    return [row for rows in partitions.values() for row in rows]


def stream_replace_by_date(data):
    counts = Counter(
        (folder, day, file) for file, folder, day, *_ in replace_by_date_bronze(data)
    )
    return [(*key, count) for key, count in counts.items()]


def property_data_bronze(data):
    for file, table in _tables(data, _PROPERTY_PATH_PATTERN):
        if _get_dataset_name(file):
            yield from table.rows(
                file.id, _get_dataset_name(file), TODAY, NOW, True, null="nan"
            )


def property_value_history(data):
    price_history = defaultdict(dict)
    for file, table in _tables(data, _PROPERTY_PATH_PATTERN):
        if _get_dataset_name(file) == "value_info":
            for property_id, price in table.columns("property_id", "price_mean"):
                price_history[property_id][file.updated_at] = price
    price_history.pop(None, None)
    for property_id, prices in price_history.items():
        change_times = [next(group) for _, group in groupby(sorted(prices), prices.get)]
        for valid_from, valid_to in zip(change_times, [*change_times[1:], None]):
            yield property_id, valid_from, valid_to, valid_to is None, prices[
                valid_from
            ]


def csv_type_inference(data):
    type_checks = {
        "empty": lambda cell: False,
        "boolean": lambda cell: cell.lower() in ("true", "false"),
        "integer": lambda cell: re.fullmatch("-?[0-9]+", cell)
        and -(2**63) <= int(cell) < 2**63,
        "double": lambda cell: number(cell) is not None,
        "string": lambda cell: True,
    }
    for file, table in _tables(data, _PROPERTY_PATH_PATTERN):
        for position, name in enumerate(table.names):
            values = [
                cells[position]
                for cells in table.records
                if cells[position] is not None
            ]
            dtype = next(
                dtype for dtype, check in type_checks.items() if all(map(check, values))
            )
            yield file.id, position, name, dtype, len(values), len(table.records) - len(
                values
            )


def _call_or_none_if_corrupt(action, argument):
    try:
        return action(argument)
    except (zipfile.BadZipFile, zlib.error, ValueError):
        return None


def zip_archive_bronze(data):
    for file in data.files(r"Cedar/.*\.zip\Z"):
        day = parse_date(regex_extract(r"\d{8}", file.name), "yyyyMMdd")
        archive = _call_or_none_if_corrupt(zipfile.ZipFile, io.BytesIO(file.file_bytes))
        if not day or not archive:
            continue
        for member in archive.infolist():
            name = member.filename.split("/")[-1].replace("ByClient", "")
            folder = regex_extract(r"\A\d{8}_(.+)\.csv\Z", name)
            table = read_csv(
                _call_or_none_if_corrupt(archive.read, member), skip_overlong=True
            )
            for cells in table.records if folder and table else ():
                cells = [cell and re.sub("[\r\n]", " ", cell) for cell in cells]
                yield file.id, member.filename, folder, day, f"{day:%m/%d/%Y}", table.names, cells


def drop_repeated_columns(data):
    for file, table in _tables(data, r"\A(saved-reports/trend_pivot|Birch)/"):
        indices = [
            i
            for i, cell in enumerate(table.raw)
            if not cell or cell not in table.raw[:i]
        ]
        yield from table.take(indices).rows(file.id, len(table.raw) - len(indices))


def audit_report_extract(data):
    for report, prefix, field in [
        ("bridge", "Bridge Audit Report ", "Category"),
        ("dscr", "Bridge Dscr Report ", "Loan Field"),
    ]:
        latest = {
            file.directory: file
            for file in data.files(rf"\Asaved-reports/audit_{report}/")
        }
        columns = [prefix + name for name in ("Loan ID", field, "Loan Info", "Tpr")]
        for file in latest.values():
            if table := read_csv(file.file_bytes):
                yield from (
                    (file.id, report, *cells) for cells in table.columns(*columns)
                )


def investor_tape_export(data):
    def normalize_column_name(name):
        prefix = "Investor Tape "
        return name.replace(prefix, "") if prefix in name else name.replace("_", " ")

    def format_date(text):
        parsed = parse_date(text, "yyyy-MM-dd") or parse_date(text, "M/d/yyyy")
        return str(parsed) if parsed else text

    def format_currency(text):
        return text if number(text) is None else f"${Decimal(text):,.2f}"

    def format_percent(text):
        return text if number(text) is None else f"{Decimal(text) * 100:,.2f}%"

    def identity(text):
        return text

    formatters = {
        **dict.fromkeys(["Loan Number", "Originator", "State", "Zip Code"], identity),
        "Note Date": format_date,
        "Current Maturity Date": format_date,
        "UPB Actual Ending": format_currency,
        "Current Loan Rate": format_percent,
        "Delinquency Status": identity,
        "Servicer UPB": format_currency,
    }
    for file, table in _tables(data, r"\Asaved-reports/investor_tape/"):
        table = table.rename(normalize_column_name)
        for cells in (
            table.columns(*formatters) if set(formatters) <= set(table.names) else ()
        ):
            yield file.id, *(
                formatter(cell) for formatter, cell in zip(formatters.values(), cells)
            )


def investor_tape_comparator(data):
    fields = [
        "Current Maturity Date",
        "UPB Actual Ending",
        "Current Loan Rate",
        "Delinquency Status",
    ]
    tapes = defaultdict(dict)
    for file, table in _tables(data, r"\Asaved-reports/investor_tape/", current=True):
        records = table.columns(
            *(f"Investor Tape {name}" for name in ["Loan Number", *fields])
        )
        tapes[file.directory][file.name] = {
            loan: rest for loan, *rest in reversed(records) if loan
        }
    for directory, tapes_by_name in tapes.items():
        if len(tapes_by_name) < 2:
            continue
        old_tape, new_tape = (
            tapes_by_name[name] for name in sorted(tapes_by_name)[-2:]
        )
        for loan in {*old_tape, *new_tape}:
            if loan not in old_tape:
                yield directory, loan, "Loan Number", "added", None, loan
            elif loan not in new_tape:
                yield directory, loan, "Loan Number", "removed", loan, None
            else:
                for field, old_value, new_value in zip(
                    fields, old_tape[loan], new_tape[loan]
                ):
                    if old_value != new_value:
                        yield directory, loan, field, "changed", old_value, new_value


def report_grid_transpose(data):
    labels = [
        f"Purchases Table {label}" for label in ("Row Num", "Week Range", "Month")
    ]
    states = ["CA", "CO", "AZ", "WA", "OR", "TX", "MO", "Non-Top 7"]
    for file, table in _tables(data, r"\Asaved-reports/merchant_grid/"):
        data_rows = [
            cells for row_no, cells in enumerate(table.records[:-1]) if row_no != 3
        ]
        for column in range(2, len(table.names)):
            week = {cells[1]: cells[column] for cells in reversed(data_rows)}
            amounts = [
                number(week[state] or "0") if state in week else None
                for state in states
            ]
            total = None if None in amounts else sum(amounts)
            yield file.id, column - 1, *map(week.get, labels), *amounts, total


def wide_pivot_thinning(data):
    for file, table in _tables(data, r"\Asaved-reports/trend_pivot/"):
        for record_no, cells in enumerate(table.records):
            for week_no, column in enumerate(range(4, len(cells), 2), 1):
                header = table.names[column].split(".")[0]
                yield file.id, record_no, week_no, cells[1], header, cells[column]


def report_text_to_number(data):
    for *key, _, _, cell in wide_pivot_thinning(data):
        text = (cell or "").strip(" ")
        signed = number(re.sub("[^0-9.-]", "", text))
        fraction = signed / 100 if signed is not None and text.endswith("%") else None
        yield *key, cell, number(text), signed, number(
            re.sub("[^0-9.]", "", text)
        ), fraction
