"""Tests for parsing, listing and filtering by the tracker dates in file paths."""

from datetime import date

import pytest

from loanlake.sources import tracker
from tests.support.compare import assert_rows

STANDARD_FOLDER = "payment-status-tracker/daily-extracts"
DAY = date(2024, 6, 3)
EXPECTED_DAY_BY_PATH = {
    f"{STANDARD_FOLDER}/2024/6/3/a.xlsx": DAY,
    f"{STANDARD_FOLDER}/2024/06/03/é/a.xlsx.bak": DAY,
    "é//2024/6/03/a.xlsx": DAY,
    "a.xlsx/b/2024/06/3": DAY,
    f"{STANDARD_FOLDER}/2024/6/30/a.xlsx": date(2024, 6, 30),
    f"{STANDARD_FOLDER}/2024/6/31/a.xlsx": None,
    f"{STANDARD_FOLDER}/2024/6/3 /a.xlsx": None,
    f"{STANDARD_FOLDER}/2024/6/3.xlsx": None,
    f"{STANDARD_FOLDER}/2024/6/3/a.csv": None,
    f"{STANDARD_FOLDER}/0000/6/3/a.xlsx": None,
    f"{STANDARD_FOLDER}/old/2024/6/3/a.xlsx": None,
    "a.xlsx/2024/6/3": None,
    "": None,
}


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [(path,) for path in EXPECTED_DAY_BY_PATH], "file_name string"
    )


def test_tracker_day_is_parsed_from_third_to_fifth_path_segments(rows):
    assert_rows(tracker.with_tracker_day(rows), EXPECTED_DAY_BY_PATH.items())
    assert tracker.tracker_days(rows) == [DAY, date(2024, 6, 30)]


@pytest.mark.parametrize("other_days", [0, 9])
def test_filter_by_days_matches_all_path_formats(rows, other_days):
    days = [DAY, *(date(2023, month + 1, 1) for month in range(other_days))]
    expected = [(path, day) for path, day in EXPECTED_DAY_BY_PATH.items() if day == DAY]
    assert_rows(tracker.filter_by_days(rows, days), expected)
