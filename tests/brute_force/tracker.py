"""Helpers for reading payment tracker rows by date."""

from functools import cache

from tests.brute_force.reading import parse_date


@cache
def _parse_tracker_day(file_name):
    return ".xlsx" in file_name and parse_date(
        "/".join(file_name.split("/")[2:5]), "yyyy/M/d"
    )


def dated_rows(data):
    """Return ``(day, row)`` for rows with a tracker date, sorted by date, file and row number."""
    rows = [
        (day, row)
        for row in data.payment_status
        if (day := _parse_tracker_day(row.file_name))
    ]
    return sorted(rows, key=lambda pair: (pair[0], pair[1].file_name, pair[1].row_no))
