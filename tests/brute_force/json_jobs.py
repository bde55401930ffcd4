"""Brute-force reference implementations of the JSON and nested document jobs."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from tests.brute_force.reading import TODAY, parse_date

_INVALID = object()
_JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def _parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return _INVALID


def _get_nested_field(value, *names):
    for name in names:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _filter_objects(value):
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )


def _to_typed_columns(value):
    json_type = _JSON_TYPE_NAMES.get(type(value), "number")
    text = (
        re.sub("[\n\r\t]", " ", value) if json_type == "string" else json.dumps(value)
    )
    return (
        json_type,
        text if json_type in ("string", "boolean") else None,
        float(value) if json_type == "number" else None,
        text if json_type in ("object", "array") else None,
    )


def _iter_reports(data):
    for file in data.files("dogwood/daily_extracts/"):
        day = parse_date("/".join(re.findall(r"\d+", file.path)[:3]), "yyyy/M/d")
        payload = _get_nested_field(_parse_json(file.file_bytes), "data")
        if day and payload and isinstance(payload, dict):
            yield file, day, payload


def json_envelope_bronze(data):
    for file, day, payload in _iter_reports(data):
        api = next(iter(payload))
        folder = file.directory.split("/")[-1]
        for entry_no, item in enumerate(
            [] if api == "getApiVersion" else _filter_objects(payload[api])
        ):
            for name, value in item.items():
                yield file.id, entry_no, name, folder, api, day, *_to_typed_columns(
                    value
                )


def api_fanout_ids(data):
    list_endpoints = [
        ("loan", "getLoanPortfolio", "loanAccount"),
        ("invoice", "getInvoiceList", "numInvoice"),
    ]
    counts = Counter(
        (day, entity_type, item[id_field])
        for _, day, payload in _iter_reports(data)
        for entity_type, api, id_field in list_endpoints
        for item in _filter_objects(payload.get(api))
        if isinstance(item.get(id_field), str)
    )
    return [(*key, count) for key, count in counts.items()]


def api_reply_merge(data):
    rows = defaultdict(list)
    failures = defaultdict(list)
    for reply in data.api_replies:
        group_key = (reply.pull_id, reply.api)
        body = _parse_json(reply.body)
        payload = _get_nested_field(body, "data")
        if body is _INVALID or payload == []:
            continue
        if not isinstance(payload, dict) or reply.api not in payload:
            failures[group_key].append(reply.reply_id)
            continue
        result = payload[reply.api]
        for entry_no, item in enumerate(
            _filter_objects(result if isinstance(result, list) else [result])
        ):
            account = item.get(
                "account" if item.get("loanAccount") is None else "loanAccount"
            )
            details = False, account, len(item), json.dumps(item)
            rows[group_key].append((reply.reply_id, entry_no, *group_key, *details))
    for group_key, reply_ids in failures.items():
        rows[group_key] = [(min(reply_ids), 0, *group_key, True, None, None, None)]
    return [row for group_rows in rows.values() for row in group_rows]


def api_reply_bronze(data):
    run_dates = {reply.reply_id: reply.run_date for reply in data.api_replies}
    for reply_id, entry_no, pull_id, api, *_, entry_json in api_reply_merge(data):
        folder = "loan_details" if api == "getLoanDetails" else api
        day = run_dates[reply_id]
        for name, value in json.loads(entry_json or "{}").items():
            metadata = pull_id, api, folder, day, f"{day:%m/%d/%Y}"
            yield reply_id, entry_no, name, *metadata, *_to_typed_columns(value)


def api_pull_gaps(data):
    outcomes = defaultdict(list)
    for reply in data.api_replies:
        body = _parse_json(reply.body)
        payload = _get_nested_field(body, "data")
        is_success = payload == [] or isinstance(payload, dict) and reply.api in payload
        outcome = (
            "sound" if is_success else "unreadable" if body is _INVALID else "error"
        )
        outcomes[reply.run_date, reply.api, reply.request_key].append(outcome)
    loan_apis = (
        "getLoanDetails getLoanCharges getLoanAttachments getFundingInformation".split()
    )
    for day, entity_type, request_key, _ in api_fanout_ids(data):
        for api in loan_apis if entity_type == "loan" else ["getInvoiceDetail"]:
            attempts = outcomes[day, api, request_key]
            if "sound" not in attempts:
                yield day, api, request_key, min(attempts, default="never_asked"), len(
                    attempts
                )


def loan_charge_details(data):
    def parse_amount(value):
        return float(value) if type(value) in (int, float) else None

    def get_date(item):
        return parse_date(str(item.get("date")), "yyyy-MM-dd")

    for reply in data.api_replies:
        charges = reply.api == "getLoanCharges" and _get_nested_field(
            _parse_json(reply.body), "data", reply.api
        )
        for charge_no, charge in enumerate(_filter_objects(charges)):
            identifiers = charge.get("loanAccount"), charge.get("reference")
            charge_fields = (
                *identifiers,
                get_date(charge),
                parse_amount(charge.get("totalDue")),
            )
            details = list(enumerate(_filter_objects(charge.get("details")), 1))
            for detail_no, detail in details or [(0, {})]:
                payment = (
                    get_date(detail),
                    detail.get("payerName"),
                    parse_amount(detail.get("amount")),
                )
                yield reply.reply_id, charge_no, detail_no, *charge_fields, *payment


def counsel_docs_full_pull(data):
    paths = "doc_id created_on updated_on loan_id matter.kind matter.on_hold matter.court.county"
    paths += " matter.court.docket firm.title firm.billed_cents tags notes"

    def to_string(value):
        if isinstance(value, list):
            return json.dumps(
                value, default=str, ensure_ascii=False, separators=(",", ":")
            )
        return "nan" if value is None else str(value)

    for document in data.counsel_docs:
        values = (
            _get_nested_field(vars(document), *path.split("."))
            for path in paths.split()
        )
        yield *map(to_string, values), TODAY - timedelta(1)


def counsel_docs_incremental_pull(data):
    target = {}
    for run_date in (date(2024, 6, 21), date(2024, 6, 22), date(2024, 6, 22), TODAY):
        start_date, batch = run_date - timedelta(1), data.counsel_docs
        if target:
            start_date = (
                start_date if max(target) == start_date else max(target) + timedelta(1)
            )
            watermark = datetime(start_date.year, start_date.month, start_date.day)
            batch = [
                d
                for d in batch
                if any(t and t >= watermark for t in (d.created_on, d.updated_on))
            ]
        if batch:
            target[start_date] = batch
    for day, documents in target.items():
        yield from (
            (day, d.doc_id, "nan" if d.loan_id is None else d.loan_id)
            for d in documents
        )
