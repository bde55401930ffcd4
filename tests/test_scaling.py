"""Tests for scalability optimizations such as predicate pushdown and bounded broadcasts."""

from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import desc

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.jobs import JOBS
from loanlake.operators import joins
from loanlake.operators.picks import top_n_per_key
from loanlake.plans.ingest import routing
from loanlake.plans.reports.tracker_reports import build_loan_sheet
from loanlake.plans.run import Run
from loanlake.sinks.tables import StoredTable
from loanlake.sources import tracker
from loanlake.sources.files import join_to_files
from loanlake.sources.registry import load_rules
from loanlake.sources.tables import read_table
from tests.support.compare import assert_rows
from tests.support.stored import data_files, read_stored_values


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_file_join_pushes_down_id_range_and_broadcasts_only_within_limit(
    large, tables, tmp_path, plan_of, limit, join
):
    for name in "abcde":
        tables.file(name, name)
    files_df = read_table(large, tables.write(tmp_path), "stored_files")
    with mock.patch.object(joins, "MAX_BROADCAST_ITEMS", limit):
        joined_df = join_to_files(files_df, large.range(2, 5, 2).toDF("file_id"))

    assert_rows(joined_df.select("file_bytes"), [(b"b",), (b"d",)])
    assert join in plan_of(joined_df)
    assert "GreaterThanOrEqual(file_id,2), LessThanOrEqual(file_id,4)" in plan_of(
        joined_df
    )


def test_top_n_per_key_limits_hot_keys_before_shuffle(spark, plan_of):
    df = spark.range(1000, numPartitions=4).selectExpr("id", "id % 2 AS key")
    plan = plan_of(top_n_per_key(df, ["key"], [desc("id")]))
    assert (
        plan.index(", Partial") < plan.index("hashpartitioning") < plan.index(", Final")
    )


def test_filter_on_many_tracker_days_is_pushed_down_to_parquet(large, folders, plan_of):
    large.conf.set("spark.sql.maxMetadataStringLength", "100000")
    tracker_df = read_table(large, folders["empty"], "payment_status")
    days = [date(2022 + offset // 12, 1 + offset % 12, 28) for offset in range(30)]
    plan = plan_of(tracker.filter_by_days(tracker_df, days).select("loan_id"))
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert all(
        f"daily-extracts/{day.year}/{day.month}/28/)" in pushed_filters for day in days
    )
    assert "ReadSchema: struct<file_name:string,loan_id:string>" in plan


def test_roll_rates_shuffle_by_loan_id_once(large, folders, plan_of):
    plan = plan_of(JOBS["delinquency_roll_rates"](large, folders["sample"]))
    assert plan.count("hashpartitioning(loan_id") == 1 and "partial_max" in plan


def test_tracker_rows_with_null_join_key_bypass_join(large, folders, plan_of):
    tracker_df, loans_df = (
        read_table(large, folders["sample"], t)
        for t in ("payment_status", "purchased_loans")
    )
    pushed_filters = [
        line
        for line in plan_of(build_loan_sheet(tracker_df, loans_df)).splitlines()
        if "PushedFilters" in line
    ]
    assert sorted(line.split()[-1] for line in pushed_filters) == [
        *["[IsNotNull(loan_id)]"] * 2,
        "[IsNull(loan_id)]",
    ]


@pytest.mark.parametrize("job", ["report_release_gate", "custody_fallback_files"])
def test_controls_do_not_read_file_content(large, folders, plan_of, job):
    assert "file_bytes" not in plan_of(JOBS[job](large, folders["sample"]))


@pytest.mark.parametrize("job", ["drop_repeated_columns", "wide_pivot_thinning"])
def test_csv_parsing_avoids_shuffles_and_python_udfs(large, folders, plan_of, job):
    plan = plan_of(JOBS[job](large, folders["sample"]))
    assert "StringStartsWith(file_path,saved-reports/trend_pivot/)" in plan
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_routing_and_freshness_check_handle_large_registry(
    spark, run, tables, tmp_path
):
    for index in range(2001):
        tables.rule(f"feed {index}", f"in/{index}/", folder_pattern=f"{index}/([a-z]+)")
    tables.file("in/2000/last.xlsx", at="2024-07-01")
    routed_df = JOBS["route_file_events"](spark, tables.write(tmp_path / "input"))
    assert_rows(routed_df.select("feed", "folder"), [("feed 2000", "last")])
    assert run(JOBS["source_freshness_check"]).count() == 2000


def test_per_report_partitions_add_no_files_to_job_commit(run, tables, output):
    reports_dir = output / "bronze/Elm/to-process-v2/reports"
    original_append = StoredTable.append
    committed_files = []

    def append_and_record_files(table, *args):
        original_append(table, *args)
        if table.path == str(reports_dir):
            committed_files.extend(data_files(reports_dir))

    for index in range(20):
        tables.file(f"Elm/Report{index}_060324.csv", f"loan\n{index}")
    with mock.patch.object(StoredTable, "append", append_and_record_files):
        assert run(JOBS["stream_all_feeds"]).count() == 20
    assert not committed_files
    for index in range(20):
        partition_dir = reports_dir / f"folder=Report{index}/ingestion_date=2024-06-03"
        assert read_stored_values(partition_dir, "loan") == [str(index)]


def test_routing_excludes_rule_column_from_shuffle(large, folders, plan_of):
    files_df, registry_df = (
        read_table(large, folders["sample"], t)
        for t in ("stored_files", "feed_registry")
    )
    feeds = (
        routing.get_servicer_feeds(load_rules(registry_df))
        + routing.get_partner_feeds()
    )
    run = Run.start(large, folders["sample"], None, DEFAULT_RUN_TIME)
    plan_nodes = plan_of(routing.get_pending_routes(run, files_df, feeds)).split("\n\n")
    (shuffle_node,) = (node for node in plan_nodes if "hashpartitioning" in node)
    assert "rule#" not in shuffle_node
