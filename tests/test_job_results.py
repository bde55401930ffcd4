"""Tests that compare each exact-result job with a DuckDB or Python reference implementation."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from loanlake.jobs import JOBS
from loanlake.verification import get_equivalent_sql
from tests.brute_force import REFERENCE_JOBS
from tests.support.compare import assert_same_rows, rows_of

EXACT_JOBS = sorted({*REFERENCE_JOBS, *get_equivalent_sql()})


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Small jobs are latency-bound, so they run concurrently."""

    def run_job(job, data):
        df = JOBS[job](spark, folders[data])
        return df.columns, rows_of(df)

    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in request.session.items
        if item.originalname == "test_job_gives_the_expected_rows"
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_gives_the_expected_rows(results, warehouse, job, data):
    tables = warehouse(data)
    expected = (
        list(REFERENCE_JOBS[job](tables)) if job in REFERENCE_JOBS else tables.sql(job)
    )
    assert expected or data == "empty", "the input does not exercise this job"
    columns, rows = results[job, data].result()
    assert_same_rows(rows, expected, columns)


def test_all_jobs_are_documented():
    text = (Path(__file__).parents[1] / "JOBS.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(JOBS)


def test_only_jobs_with_dedicated_tests_lack_a_reference_implementation():
    assert set(JOBS) - set(EXACT_JOBS) == {
        "approx_balance_percentiles",
        "approx_distinct_loans",
        "capture_folder",
        "compact_merged_tables",
        "compact_table",
        "delinquency_risk_model",
        "ingest_landing_folder",
        "weekly_reports_publish",
        "weekly_trend_full_sheet",
    }
