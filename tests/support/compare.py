"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import json
import math
from datetime import datetime
from decimal import Decimal

# JSON columns are normalized before comparison so formatting differences are ignored.
_JSON_COLUMNS = ("record_json", "nested_json")


def rows_of(df):
    """Collect the rows as tuples, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def assert_same_rows(actual, expected, columns=()):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    json_indices = [
        index for index, name in enumerate(columns) if name in _JSON_COLUMNS
    ]
    actual, expected = (
        sorted((_normalize_row(row, json_indices) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(map(_values_match, found, wanted)), (
            found,
            wanted,
        )
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_rows(df, expected):
    assert_same_rows(rows_of(df), expected, df.columns)


def _normalize_row(row, json_indices):
    return tuple(
        (
            json.dumps(json.loads(value, parse_int=float), sort_keys=True)
            if index in json_indices and value is not None
            else value
        )
        for index, value in enumerate(row)
    )


def _format_exact_value(value):
    if isinstance(value, float):
        return ""
    return f"{value:.6f}" if isinstance(value, Decimal) else repr(value)


def _sort_key(row):
    exact_values = [_format_exact_value(value) for value in row]
    return exact_values, [round(value, 4) for value in row if isinstance(value, float)]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
