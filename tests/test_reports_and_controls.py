"""Tests for report and control job outputs and the conditions that block publishing."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from loanlake.cli import main
from loanlake.jobs import JOBS
from loanlake.operators.columns import MissingColumnsError
from loanlake.sinks.editions import get_current_edition, publish, read_published
from loanlake.sources.tables import register_views
from tests.support.compare import assert_rows, rows_of
from tests.support.stored import list_child_names, read_stored_rows, read_stored_values


def add_deal(tables, **values):
    tables.add(
        "deal_loans", **({"env": "prod", "snapshot_date": "2024-07-01"} | values)
    )


def add_purchase(tables, day, **values):
    tables.add("purchased_loans", env="prod", purchase_date=day, **values)


@pytest.fixture
def sheets(spark, output):
    return lambda name, day="2024-07-01": read_published(
        spark, f"{output}/reports/{name}/{day}"
    )


def test_publish_is_atomic_across_sheets(spark, output):
    def get_published_counts():
        return {
            name: df.count() for name, df in read_published(spark, str(output)).items()
        }

    failing_df = spark.range(1).selectExpr(
        "string(raise_error('stopped by the test')) AS id"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        publish(spark, str(output), {"a": spark.range(5), "b": failing_df})
    assert get_published_counts() == {}
    publish(spark, str(output), {"a": spark.range(1), "b/é": spark.range(0)})
    with pytest.raises(Exception, match="stopped by the test"):
        publish(spark, str(output), {"a": spark.range(5), "b": failing_df})
    assert get_published_counts() == {"a": 1, "b/é": 0}
    publish(spark, str(output), {"a": spark.range(3)})
    assert get_published_counts() == {"a": 3}


def test_stale_feed_blocks_gated_reports_for_that_date(run, tables, output):
    def dispatch_reports():
        requested = ["risk_score_report", "table_funding_report", "nothing"]
        result_df = run(
            JOBS["report_dispatch"], reports=requested, report_dates=[date(2024, 7, 1)]
        )
        return [
            dict(result_df.select("report", "outcome").collect())[name]
            for name in requested
        ]

    tables.add("run_log", run_id=1, run_finished_time="2024-07-01 13:00")
    tables.rule("silent", "fir/", check_set="monthly")
    assert run(JOBS["source_freshness_check"], check_set="daily").count() == 0
    assert run(JOBS["source_freshness_check"], stop_reports=False).count() == 1
    assert dispatch_reports() == ["written", "written", "unknown"]

    run(JOBS["source_freshness_check"], check_set="monthly")
    assert list_child_names(output / "control") == ["2024-07-01-file-checker.log"]
    assert dispatch_reports() == ["blocked", "written", "unknown"]


def test_closed_release_gate_blocks_all_writes(run, tables, output):
    tables.add("run_log", run_id=1, run_finished_time="2024-07-01 12:29")
    tables.add("diligence_items", dd_account_name="Ombrik")
    for job in ("dashboard_publish", "portfolio_reports_publish"):
        assert set(rows_of(run(JOBS[job]).select("is_published", "row_count"))) == {
            (False, None)
        }
    assert run(JOBS["pending_diligence_by_firm"], only_if_released=True).count() == 1
    assert not output.exists()


def test_diligence_reports_are_split_by_firm(run, tables, sheets):
    for firm in ("Ombrik", "Veltrane Review", "Other"):
        tables.add("diligence_items", dd_account_name=firm)
    add_deal(tables, dd_firm="Ombrik", loan_state="Submitted")
    run(JOBS["pending_diligence_by_firm"])
    run(JOBS["diligence_submission_report"])

    indexes = {
        firm: df.first().source_index
        for firm, df in sheets("pending_diligence").items()
    }
    assert indexes == {"Ombrik": 0, "Veltrane Review": 2}
    assert set(sheets("diligence_submission_report")) == {"all_firms", "Ombrik"}


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("dashboard_loan_export", "deal_loans", "closing_date"),
        ("pending_diligence_by_firm", "diligence_items", "initial_comment"),
        ("purchased_loans_weekly", "purchased_loans", "fico"),
    ],
)
def test_missing_column_error_includes_column_name(
    spark, tables, tmp_path, job, table, column
):
    path = f"{tables.write(tmp_path)}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns([column]), path)
    with pytest.raises(MissingColumnsError, match=column):
        JOBS[job](spark, str(tmp_path))


def test_total_row_is_written_last(spark, run, tables, output):
    for state in ("Zed", None, "Approved"):
        add_deal(tables, channel="Table Funded", loan_state=state)
    run(JOBS["table_funding_report"])
    edition_dir = output / get_current_edition(
        spark, f"{output}/reports/table_funding_report/2024-07-01"
    )
    states = [row["loan_status"] for row in read_stored_rows(edition_dir / "summary")]
    assert states == [None, "Approved", "Zed", "Total"]
    assert len(read_stored_rows(edition_dir / "loans")) == 3


def test_reporting_periods_are_derived_from_run_date(run, tables, sheets):
    add_purchase(tables, "2024-05-28")
    for day, frequencies in [(3, {"weekly", "monthly"}), (4, {"weekly"})]:
        run(JOBS["risk_score_report"], run_time=datetime(2024, 6, day))
        assert set(sheets("risk_score_report", f"2024-06-0{day}")) == frequencies
    run(JOBS["purchased_loans_weekly"], run_time=datetime(2024, 6, 3))
    assert sheets("purchased_loans", "2024-05-27_2024-05-31")["loans"].count() == 1


def test_reports_pivot_weeks_and_periods_into_columns(run, tables, sheets):
    add_purchase(
        tables, "2024-06-11", channel="Merchant", max_amount="30", risk_bucket="A"
    )
    add_purchase(
        tables, "2024-06-25", channel="Merchant", max_amount="10", risk_bucket="B"
    )
    for job in (
        "merchant_weekly_purchases",
        "weekly_trend_report",
        "risk_band_allocation",
    ):
        run(JOBS[job])

    columns = ["year", "week_23", "week_24", "week_25", "week_26"]
    merchant_df = sheets("merchant_weekly_purchases")["grid"].filter(
        "line = 'total_sum'"
    )
    company_df = sheets("weekly_trend_report")["grid"].filter(
        "line = 'Total' AND section_no = 1"
    )
    assert rows_of(merchant_df.select(columns)) == [(2024, None, 30, 0, 10)]
    assert rows_of(company_df.select(columns)) == [(2024, None, 30, 0, 10)]
    band_sheets = sheets("risk_band_allocation")
    assert_rows(
        band_sheets["percent"], [("A", 0.0, 75.0, 75.0), ("B", 100.0, 25.0, 25.0)]
    )
    assert rows_of(band_sheets["dollars"])[0] == (
        "A",
        Decimal(0),
        Decimal(30),
        Decimal(30),
    )


def test_tracker_sheets_have_expected_layout_and_date(run, tables, sheets):
    tables.tracker("2024/6/28", [("1", "Current", 1.0)])
    run(JOBS["status_tracker_export"])
    run(JOBS["status_summary_side_by_side"])
    assert sheets("status_tracker_export", "2024-06-28")["loans"].count() == 1
    columns = sheets("status_summary")["summary"].columns
    assert [index for index, name in enumerate(columns) if "blank" in name] == [
        5,
        6,
        11,
        12,
    ]


def test_reconciliation_history_accumulates_without_duplicates(run, tables, output):
    add_deal(tables, loan_id="1", loan_state="Submitted")
    add_deal(tables, loan_id="2")
    for day in (1, 2, 2):
        for job in ("env_reconcile_totals", "env_reconcile_groups"):
            run(JOBS[job], run_time=datetime(2024, 7, day))

    run_times = [datetime(2024, 7, 1), datetime(2024, 7, 2)]
    assert (
        read_stored_values(output / "reconciliation/deal_loan_count", "updated_at")
        == run_times
    )
    assert (
        read_stored_values(output / "reconciliation/deal_status", "group_label")
        == ["Submitted"] * 2
    )
    assert (
        read_stored_values(output / "quarantine/reconciliation", "updated_at")
        == run_times
    )


def test_input_tables_can_be_queried_by_name(spark, tables, tmp_path):
    add_deal(tables, loan_id="1")
    session = spark.newSession()
    register_views(session, tables.write(tmp_path))
    assert_rows(session.sql("SELECT count(DISTINCT loan_id) FROM deal_loans"), [(1,)])


def test_work_lists_exclude_processed_files(spark, run, tables, output):
    def run_and_count_pending():
        run(JOBS["remote_file_sync"])
        run(JOBS["missed_event_backfill"])
        work_list_dirs = (
            f"{output}/work_lists/{name}" for name in ("remote_copies", "backfill")
        )
        return [
            read_published(spark, folder)["files"].count() for folder in work_list_dirs
        ]

    tables.file("out/Elm_Trial.csv", bucket="remote", at="2024-06-30")
    assert run_and_count_pending() == [1, 0]
    copied_file = tables.file("Elm/Elm_Trial.csv", announced=False)
    assert run_and_count_pending() == [0, 1]
    tables.event(copied_file, "anything")
    assert run_and_count_pending() == [0, 0]


def test_quality_gate_min_columns_is_configurable(run, tables, output):
    tables.file("Birch/x/20240603_Fees.csv", "a,b\n1,2\n")
    assert run(JOBS["file_quality_gate"], min_columns=2).first().verdict == "passed"
    assert run(JOBS["file_quality_gate"]).first().verdict == "few_columns"
    assert read_stored_values(output / "quarantine", "verdict") == ["few_columns"]


def test_cli_derives_report_dates_from_run_time(spark, tables, tmp_path, output):
    data_dir = tables.write(tmp_path / "input")
    options = "--run-time 2024-06-04T01:00+05:30 --reports table_funding_report".split()
    main(
        [
            "report_dispatch",
            data_dir,
            f"--output={output}",
            f"--result={output}/result",
            *options,
        ]
    )
    assert read_stored_values(output / "result", "outcome") == ["written"]
    assert list_child_names(output / "reports/table_funding_report") == ["2024-06-03"]
    with pytest.raises(SystemExit):
        main(["report_dispatch", data_dir])
