"""Tests that optimized writes to tables with one partition per source file read back correctly."""

from datetime import date
from unittest import mock

from loanlake import storage
from loanlake.jobs import JOBS
from loanlake.sinks import small_partitions
from tests.support.compare import assert_rows
from tests.support.stored import data_files, stopped_after, read_stored_values

REPLACE_BY_DATE_JOB = JOBS["replace_by_date_bronze"]
REPORTS_PATH = "bronze/Elm/to-process-v2/reports"


def test_special_characters_in_report_and_column_names_round_trip(
    spark, run, tables, output
):
    names = ["Trial", "Fees (2), a.b & c+d", "..", "50% a=b:c", ""]
    for index, name in enumerate(names):
        tables.file(f"Elm/{name}_060324.csv", f"path,a `b`,_0\n{index},x,")
    run(REPLACE_BY_DATE_JOB)
    stored_df = spark.read.option("mergeSchema", True).parquet(
        str(output / REPORTS_PATH)
    )
    assert_rows(
        stored_df.select("folder", "ingestion_date", "path", "`a ``b```", "_0"),
        [
            (name or None, date(2024, 6, 3), str(i), "x", "nan")
            for i, name in enumerate(names)
        ],
    )


def test_large_report_is_split_into_multiple_files(run, tables, output):
    loan_ids = [str(index) for index in range(25_001)]
    tables.file("Elm/Trial_060324.csv", "\n".join(["loan", *loan_ids]))
    with mock.patch.object(small_partitions, "_RECORDS_PER_FILE", 12_000):
        run(REPLACE_BY_DATE_JOB)
    assert len(data_files(output / REPORTS_PATH)) == 3
    assert read_stored_values(output / REPORTS_PATH, "loan") == sorted(loan_ids)


def test_task_retries_do_not_duplicate_rows(run, tables, output):
    original_write_files = small_partitions._write_files

    def write_twice(*args):
        original_write_files(*args)
        original_write_files(*args)

    tables.file("Elm/Trial_060324.csv", "loan\n1\n1")
    with mock.patch.object(small_partitions, "_write_files", write_twice):
        run(REPLACE_BY_DATE_JOB)
    assert read_stored_values(output / REPORTS_PATH, "loan") == ["1", "1"]


def test_rerun_recovers_from_partial_write_without_duplicates(run, tables, output):
    tables.file("Elm/Trial_060324.csv", "loan\n1\n1")
    tables.file("Elm/Fees_060324.csv", "loan\n2")
    with stopped_after(small_partitions, "_write_files"):
        run(REPLACE_BY_DATE_JOB)
    (partial_file,) = data_files(output / REPORTS_PATH / "folder=Fees")
    partial_file.rename(partial_file.with_name(".unfinished"))

    assert run(REPLACE_BY_DATE_JOB).count() == 3
    assert read_stored_values(output / REPORTS_PATH, "loan") == ["1", "1", "2"]


def test_unmounted_storage_falls_back_to_spark_writer(run, tables, output):
    tables.file("Elm/Trial_060324.csv", "loan\n1")
    with (
        mock.patch.object(storage, "is_mounted", return_value=False),
        mock.patch.object(
            storage, "locate_for_tasks", side_effect=OSError("unknown store")
        ),
    ):
        run(REPLACE_BY_DATE_JOB)
    assert read_stored_values(output / REPORTS_PATH / "folder=Trial", "loan") == ["1"]
