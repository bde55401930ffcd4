"""Tests that streaming results match batch results regardless of order, batching or restarts."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from loanlake.jobs import JOBS
from loanlake.streaming import runner
from tests.brute_force import REFERENCE_JOBS
from tests.support.awkward import build_edge_case_tables
from tests.support.compare import assert_rows
from tests.support.stored import stopped_after, read_stored_values

SOURCE_TABLE_BY_STREAM = {
    "stream_all_feeds": "file_events",
    "stream_delinquency_totals": "payment_status",
    "stream_feed_freshness": "stored_files",
    "stream_file_ingest": "file_events",
    "stream_object_inventory": "file_events",
    "stream_replace_by_date": "stored_files",
    "stream_weekly_barrier": "stored_files",
}


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_STREAM)
def test_out_of_order_batches_and_replay_do_not_change_result(
    spark, folders, warehouse, tmp_path, output, job
):
    table_name = SOURCE_TABLE_BY_STREAM[job]
    data_dir = build_edge_case_tables().write(tmp_path / "input", without=table_name)
    source_dir = tmp_path / f"input/{table_name}.parquet"
    source_dir.mkdir()
    table = pq.read_table(f"{folders['awkward']}/{table_name}.parquet")
    shuffled_indexes = random.Random(1).sample(range(len(table)), len(table))
    # A lender's first delivery each day is final, so keep these order-sensitive rows in one batch.
    is_lender_event = [
        "/objects/repo/" in row.get("resource_name", "") for row in table.to_pylist()
    ]
    batches = [
        [i for i in shuffled_indexes[batch_id::3] if not is_lender_event[i]]
        for batch_id in range(3)
    ]
    batches[1] += [i for i in shuffled_indexes if is_lender_event[i]]

    def write_batch_and_run(batch_id):
        pq.write_table(
            table.take(batches[batch_id]), source_dir / f"wave-{batch_id}.parquet"
        )
        return JOBS[job](spark, data_dir, output=str(output))

    write_batch_and_run(0)
    with stopped_after(runner, "_apply_once_written"):
        write_batch_and_run(1)
    full_dataset = warehouse("awkward")
    assert_rows(
        write_batch_and_run(2),
        (
            REFERENCE_JOBS[job](full_dataset)
            if job in REFERENCE_JOBS
            else full_dataset.sql(job)
        ),
    )


def test_feed_becomes_stale_without_new_files(spark, tables, tmp_path, output):
    tables.rule("fir", "fir/")
    tables.file("fir/a.xlsx", at="2024-06-03")
    data_dir = tables.write(tmp_path / "input")

    def check_freshness(day):
        options = {"output": str(output), "run_time": datetime(2024, 6, day)}
        return (
            JOBS["stream_feed_freshness"](spark, data_dir, **options).first().freshness
        )

    assert [check_freshness(3), check_freshness(4)] == ["fresh", "stale"]


def test_rejected_lender_files_are_quarantined_with_reason(run, tables, output):
    for name in ("db tape.csv", "somebody.xlsx", "db notes.xlsx"):
        tables.file(f"repo/x/{name}")
    assert run(JOBS["stream_all_feeds"]).isEmpty()
    assert read_stored_values(output / "quarantine", "reason") == [
        "not_excel",
        "unknown_line",
        "unknown_type",
    ]
