"""Tests for tables updated in place: merges, the job bookmark, rewrites and compaction."""

import random
import shutil
from datetime import date, datetime
from unittest import mock

import pytest

from loanlake.jobs import JOBS
from loanlake.plans.curated.compaction import compact_table
from loanlake.sinks.tables import StoredTable
from tests.brute_force import REFERENCE_JOBS
from tests.support.awkward import build_edge_case_tables
from tests.support.compare import assert_rows, rows_of
from tests.support.stored import (
    data_files,
    stopped_after,
    read_stored_rows,
    read_stored_values,
)


@pytest.mark.parametrize("job", ["loan_master_upsert", "property_value_history"])
def test_merges_are_idempotent_and_order_independent(run, tables, warehouse, job):
    files = build_edge_case_tables().rows["stored_files"]
    random.Random(3).shuffle(files)
    for batch_id in (0, 1, 2, 0):
        tables.rows["stored_files"] = files[batch_id::3]
        merged_df = run(JOBS[job], load_cutoffs=[])
    assert_rows(merged_df, REFERENCE_JOBS[job](warehouse("awkward")))


@pytest.mark.parametrize(
    ("job", "table", "stored_after"),
    [
        ("loan_master_upsert", "curated/loan_master", (20_100, 20_000)),
        ("property_value_history", "curated/property_values", (20_200, 20_100)),
        ("stream_object_inventory", "inventory", (20_100, 20_000)),
    ],
)
def test_merge_only_appends_changes_until_compaction(
    spark, tables, tmp_path, output, job, table, stored_after
):
    def prepare_load(batch_id, num_keys, event_type):
        lines = "".join(f"\n{key},{batch_id}" for key in range(num_keys))
        num_previous_files = len(tables.rows["stored_files"])
        tables.file(
            f"Alder/Daily/x/2024060{batch_id}_LoanAdmin.csv",
            f"Loan Number,Status,c,d{lines}",
        )
        tables.file(
            "property-data/input/x/value_info.csv", f"property_id,price_mean{lines}"
        )
        del (
            tables.rows["stored_files"][:num_previous_files],
            tables.rows["file_events"][:],
        )
        for key in range(num_keys):
            tables.event(key, f"object {key}", event_type)
        tables.write(tmp_path / "wave")
        (tmp_path / "wave/file_events.parquet").rename(
            events_dir / f"{batch_id}.parquet"
        )
        data_dir = tables.write(events_dir.parent, without="file_events")
        return lambda: JOBS[job](spark, data_dir, output=str(output))

    (events_dir := tmp_path / "input/file_events.parquet").mkdir(parents=True)
    prepare_load(1, 20_000, "OBJECT_FINALIZE")()
    files_before = data_files(output / table)
    run_load = prepare_load(2, 100, "OBJECT_DELETE")
    merged_rows = sorted(rows_of(run_load()), key=str)
    assert (
        files_before < data_files(output / table)
        and len(read_stored_rows(output / table)) == stored_after[0]
    )

    JOBS["compact_merged_tables"](spark, str(output))
    assert sorted(rows_of(run_load()), key=str) == merged_rows
    assert len(read_stored_rows(output / table)) == stored_after[1]


def test_interruption_between_rollup_and_bookmark_creates_no_duplicates(
    run, tables, output
):
    job = JOBS["delinquency_bookmark_resume"]
    tables.tracker("2024/5/31", [("1", "REO", 10.0)], mba_header="MBA-Classification")
    with stopped_after(StoredTable, "append_missing"):
        run(job, run_times=[datetime(2024, 6, 3)])
    assert not (output / "delinquency/bookmark").exists()

    assert run(job, run_times=[datetime(2024, 6, 3)]).count() == 1
    assert read_stored_values(
        output / "delinquency/monthly/file_date=2024-05-31", "upb"
    ) == [10.0]


def test_rollup_skips_bookmarked_files_and_quarantines_undated_files(
    run, tables, output
):
    job = JOBS["monthly_delinquency_rollup"]
    tables.tracker(
        "2024/5/31", [("1", "Current", 30.0), ("2", "120+", 50.0), ("3", "REO", 20.0)]
    )
    tables.tracker("2024/6/28", [("1", "Current", 5.0)])
    tables.tracker("stray", [("1", "Current", 5.0)])
    may_df = run(job, run_time=datetime(2024, 6, 30))
    assert_rows(
        may_df.filter("is_derived AND product_group = 'Total'").select(
            "mba", "upb", "pct_of_upb"
        ),
        [("60+", 50.0, 50.0), ("60+ & REO", 20.0, 70.0)],
    )
    files_before = data_files(output / "delinquency/monthly")

    dates_df = run(job).select("file_date").distinct()
    assert_rows(dates_df, [(date(2024, 5, 31),), (date(2024, 6, 28),)])
    assert len(data_files(output / "delinquency/monthly") - files_before) == 1
    assert read_stored_values(output / "quarantine", "reason") == ["no_tracker_day"]


@pytest.fixture
def scattered(spark, output):
    """Return a table with three files each in partitions ``01`` and ``02``, and one in ``03``."""
    table = StoredTable(spark, str(output), ("day",))
    for start in (0, 100, 200):
        table.append(
            spark.range(start, start + 100).selectExpr(
                "id", "'0' || (1 + id % 2) AS day"
            )
        )
    table.append(
        spark.range(300, 301).selectExpr("id", "'extra' AS note", "'03' AS day")
    )
    return table


def test_compaction_preserves_rows_and_skips_compacted_partitions(
    spark, scattered, output
):
    unchanged_files = data_files(output / "day=03")
    stats_df = compact_table(spark, scattered.path, partition_by=["day"])
    assert_rows(stats_df.select("day", "data_files"), [("01", 1), ("02", 1), ("03", 1)])
    assert read_stored_values(output, "id") == list(range(301))
    assert data_files(output / "day=03") == unchanged_files
    assert not list(output.glob("_rewrites/*"))


def test_compaction_of_empty_table_is_noop(spark, tmp_path):
    assert_rows(compact_table(spark, str(tmp_path)), [])


def test_compaction_does_not_increase_file_count(spark, scattered, output):
    partition_bytes = sum(file.stat().st_size for file in data_files(output / "day=01"))
    compact_table(
        spark,
        scattered.path,
        partition_by=["day"],
        target_file_bytes=partition_bytes * 2 // 3,
    )
    assert len(data_files(output / "day=01")) <= 2
    assert read_stored_values(output, "id") == list(range(301))


def test_interrupted_partition_swap_causes_no_data_loss(spark, scattered, output):
    def delete_partition_and_fail(*_):
        shutil.rmtree(output / "day=01")
        raise RuntimeError("stopped by the test")

    with mock.patch.object(
        StoredTable, "_overwrite", delete_partition_and_fail
    ), pytest.raises(RuntimeError):
        compact_table(spark, scattered.path, partition_by=["day"])
    assert sorted(rows_of(scattered.read("id bigint"))) == [(n,) for n in range(301)]

    scattered.append(spark.range(301, 302).selectExpr("id", "'01' AS day"))
    assert read_stored_values(output, "id") == list(range(302))
    assert scattered.read("id bigint").count() == 302


def test_bronze_table_can_be_compacted_between_loads(spark, run, tables, output):
    table_dir = output / "bronze/Birch/Foreclosure"
    for header in ("a,b,c,d", "d,c,b,e"):
        tables.file("Birch/x/20240603_Foreclosure.csv", f"{header}\n1,2,3,4\n")
        rows_before = rows_of(run(JOBS["daily_servicer_csv_bronze"]))
    compact_table(spark, str(table_dir))
    assert len(data_files(table_dir)) == 1 and len(read_stored_rows(table_dir)) == 2
    assert_rows(run(JOBS["daily_servicer_csv_bronze"]), rows_before)
