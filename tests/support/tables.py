"""Helpers for building small input tables. All test data is synthetic."""

import io
import json
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_FLAG = pa.bool_()
_DATE, _TIME = pa.date32(), pa.timestamp("us")
_MONEY = pa.decimal128(14, 2)
_RATE = pa.decimal128(7, 5)


def _build_schema(*column_groups):
    return pa.schema(
        [(name, dtype) for names, dtype in column_groups for name in names.split()]
    )


_COURT_TYPE = pa.struct({"county": _TEXT, "docket": _INT})

SCHEMAS = {
    "stored_files": _build_schema(
        ("file_id size_bytes", _LONG),
        ("bucket_name file_path", _TEXT),
        ("updated_at", _TIME),
        ("file_bytes", pa.binary()),
    ),
    "sheet_rows": _build_schema(
        ("file_id", _LONG),
        ("sheet_no row_no", _INT),
        ("sheet_name", _TEXT),
        ("cells", pa.list_(_TEXT)),
    ),
    "file_events": _build_schema(
        ("event_id file_id", _LONG),
        ("event_type resource_name", _TEXT),
        ("event_time published_at", _TIME),
    ),
    "feed_registry": _build_schema(
        ("rule_no", _LONG),
        (
            "feed bucket_name marker reader sheet_name source_name folder_name folder_pattern",
            _TEXT,
        ),
        (
            "date_pattern date_format stamp_format check_set watch_bucket watch_prefix",
            _TEXT,
        ),
        ("keywords", pa.list_(_TEXT)),
        ("stamp_run_date", _FLAG),
        ("buffer_days", _INT),
    ),
    "fx_rates": _build_schema(("date_text rate_text", _TEXT)),
    "api_replies": _build_schema(
        ("reply_id pull_id", _LONG),
        ("run_date", _DATE),
        ("api request_key body", _TEXT),
        ("fetched_at", _TIME),
    ),
    "counsel_docs": _build_schema(
        ("doc_id", _TEXT),
        ("created_on updated_on", _TIME),
        ("loan_id", _TEXT),
        ("matter", pa.struct({"kind": _TEXT, "on_hold": _FLAG, "court": _COURT_TYPE})),
        ("firm", pa.struct({"title": _TEXT, "billed_cents": _LONG})),
        ("tags", pa.list_(_TEXT)),
        ("notes", pa.list_(pa.struct({"noted_on": _DATE, "remark": _TEXT}))),
    ),
    "run_log": _build_schema(
        ("run_id", _LONG), ("run_started_time run_finished_time", _TIME)
    ),
    "deal_loans": _build_schema(
        ("loan_id env loan_state originator product close_type channel dd_firm", _TEXT),
        ("property_address created_date closing_date", _TEXT),
        ("snapshot_date submit_date", _DATE),
        ("initial_amount max_amount current_balance", _MONEY),
    ),
    "diligence_items": _build_schema(
        ("exception_id", _LONG),
        ("loan_id dd_account_name exception_description initial_comment", _TEXT),
        ("condition_created_date dd_response_date", _DATE),
        ("is_dd_last_response", _FLAG),
    ),
    "purchased_loans": _build_schema(
        (
            "loan_id env loan_status source_servicer originator seller_loan_id channel",
            _TEXT,
        ),
        (
            "product loan_purpose property_type property_address state_code risk_bucket",
            _TEXT,
        ),
        ("in_snapshot", _FLAG),
        ("purchase_date payoff_date", _DATE),
        ("purchase_price initial_amount max_amount", _MONEY),
        ("interest_rate net_yield as_is_ltv", _RATE),
        ("fico borrower_experience risk_score", _INT),
    ),
    "payment_status": _build_schema(
        ("file_name loan_id mba_header mba product originator servicer", _TEXT),
        ("row_no days_delinquent", _INT),
        ("received_at", _TIME),
        ("upb_actual_ending", pa.float64()),
        ("maturity_date", _DATE),
    ),
    "loan_ledger": _build_schema(
        ("entry_id", _LONG),
        ("loan_id entry_type", _TEXT),
        ("posted_date", _DATE),
        ("amount balance_before", _MONEY),
    ),
}

_PARSERS_BY_TYPE = {
    _DATE: date.fromisoformat,
    _TIME: datetime.fromisoformat,
    _MONEY: Decimal,
    _RATE: Decimal,
}


def build_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def envelope(**payloads):
    return json.dumps({"data": payloads})


class TablesBuilder:
    """Build all input tables row by row. Dates, timestamps and decimals may be given as strings."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}

    def add(self, table, **values):
        for name, value in values.items():
            parser = _PARSERS_BY_TYPE.get(SCHEMAS[table].field(name).type)
            values[name] = parser(value) if parser and isinstance(value, str) else value
        self.rows[table].append(values)
        return values

    def file(self, path, content=None, *, bucket="landing", at=None, announced=True):
        """Add a file and return its ID. The default timestamp increases with each file added."""
        file_id = len(self.rows["stored_files"]) + 1
        at = at or datetime(2024, 6, 1) + timedelta(minutes=file_id)
        content = content.encode() if isinstance(content, str) else content
        self.add(
            "stored_files",
            file_id=file_id,
            bucket_name=bucket,
            file_path=path,
            updated_at=at,
            size_bytes=len(content or b""),
            file_bytes=content,
        )
        if announced:
            self.event(file_id, f"projects/_/buckets/{bucket}/objects/{path}", at=at)
        return file_id

    def workbook(self, path, sheets, **options):
        """Add a workbook from ``{sheet name: rows}`` or one sheet's rows. ``None`` skips a row."""
        file_id = self.file(path, **options)
        sheets_by_name = sheets if isinstance(sheets, dict) else {"Sheet1": sheets}
        for sheet_no, (name, rows) in enumerate(sheets_by_name.items()):
            self.sheet(file_id, sheet_no, name, rows)
        return file_id

    def sheet(self, file_id, sheet_no, name, rows):
        sheet_metadata = {"file_id": file_id, "sheet_no": sheet_no, "sheet_name": name}
        for row_no, cells in enumerate(rows):
            if cells is not None:
                self.add("sheet_rows", **sheet_metadata, row_no=row_no, cells=cells)

    def event(
        self, file_id, resource_name, event_type="OBJECT_FINALIZE", at="2024-06-20"
    ):
        return self.add(
            "file_events",
            event_id=len(self.rows["file_events"]) + 1,
            event_type=event_type,
            file_id=file_id,
            resource_name=resource_name,
            event_time=at,
            published_at=at,
        )

    def rule(self, feed, marker, **overrides):
        defaults = {
            "rule_no": len(self.rows["feed_registry"]) + 1,
            "keywords": [],
            "reader": "sheet",
            "source_name": feed,
            "stamp_run_date": False,
            "check_set": "daily",
            "watch_bucket": "landing",
            "watch_prefix": marker,
            "buffer_days": 0,
        }
        self.add("feed_registry", feed=feed, marker=marker, **(defaults | overrides))

    def reply(self, api, body, pull_id=1, key=None):
        reply_id = len(self.rows["api_replies"]) + 1
        metadata = {
            "run_date": "2024-06-05",
            "fetched_at": "2024-06-05",
            "request_key": key,
        }
        self.add(
            "api_replies",
            reply_id=reply_id,
            pull_id=pull_id,
            api=api,
            body=body,
            **metadata,
        )

    def tracker(
        self,
        extract_date,
        loans,
        *,
        name="PST.xlsx",
        received_at="2022-01-01",
        **overrides,
    ):
        """Add a payment status tracker file from ``(loan_id, mba, balance[, product])`` tuples."""
        defaults = {"mba_header": "MBA", "originator": "Orvath", "servicer": "Alder"}
        for row_no, loan in enumerate(loans):
            self.add(
                "payment_status",
                file_name=f"payment-status-tracker/daily-extracts/{extract_date}/{name}",
                row_no=row_no,
                received_at=received_at,
                **(defaults | overrides),
                **dict(zip(("loan_id", "mba", "upb_actual_ending", "product"), loan)),
            )

    def write(self, output_dir, without=None):
        Path(output_dir).mkdir(parents=True, exist_ok=True)
        for name in SCHEMAS.keys() - {without}:
            table = pa.Table.from_pylist(self.rows[name], SCHEMAS[name])
            pq.write_table(table, f"{output_dir}/{name}.parquet")
        return str(output_dir)
