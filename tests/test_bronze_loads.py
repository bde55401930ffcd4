"""Tests for bronze ingestion: storage layout, quarantine, reruns, resends and crash recovery."""

import csv
import json
from datetime import date, datetime
from unittest import mock

import pytest

from loanlake.jobs import JOBS
from loanlake.plans.ingest.api_replies import read_current_envelope_index
from loanlake.plans.ingest.landing_folder import ingest_landing_folder
from loanlake.sinks import layouts
from loanlake.sinks.bronze import Bronze
from loanlake.sinks.bronze_tables import BronzeTables
from loanlake.sinks.editions import read_published
from loanlake.sinks.tables import StoredTable
from tests.brute_force import REFERENCE_JOBS
from tests.support.awkward import INVENTORY_FILE_NAME, build_edge_case_tables
from tests.support.compare import assert_rows, rows_of
from tests.support.stored import (
    list_child_names,
    data_files,
    stopped_after,
    read_stored_rows,
    read_stored_values,
)
from tests.support.tables import envelope, build_zip

DAILY_JOB = JOBS["daily_servicer_csv_bronze"]
REPLACE_BY_DATE_JOB = JOBS["replace_by_date_bronze"]
CUSTODY_JOB = JOBS["custody_inventory_bronze"]


def report(*lines, header="loan,b,c,d"):
    return "\n".join([header, *lines])


def collect_first_cells(df):
    return sorted(row.cell_values[0] for row in df.collect())


def test_sanitizes_column_names_and_quarantines_invalid_files(run, tables, output):
    tables.file(
        "Alder/Daily/x/20240603_LoanAdmin.csv", report("1,2,3,4", header="a.b,1st,,c,d")
    )
    tables.file("Birch/x/20240604_Foreclosure.csv", report("2"))
    tables.file("Birch/x/20240631_Foreclosure.csv", report("3"))
    tables.file("Birch/x/20240605_Foreclosure.csv", report("1,2,3,4,5"))
    run(DAILY_JOB)

    (row,) = read_stored_rows(
        output / "bronze/Alder/to-process-v2/LoanAdmin/ingestion_date=2024-06-03"
    )
    assert list(row.items())[:5] == [
        ("a_b", "1"),
        ("_1st", "2"),
        ("c", "4"),
        ("d", None),
        ("data_date", "06/03/2024"),
    ]
    assert list_child_names(output / "bronze/Birch/Foreclosure") == [
        "ingestion_date=2024-06-04"
    ]
    assert read_stored_values(output / "quarantine", "reason") == ["bad_date", "broken"]


def test_rerun_loads_only_new_files_despite_schema_drift(run, tables, output):
    tables.file("Birch/x/20240604_Fees.csv", report("1"))
    tables.file("Birch/x/20240604_Fees.csv", "")
    run(DAILY_JOB)
    files_before = data_files(output)
    assert collect_first_cells(run(DAILY_JOB)) == ["1"]
    assert data_files(output) == files_before

    tables.file("Birch/x/20240604_Fees.csv", report("new,2", header="extra,LOAN,b,c"))
    assert_rows(
        run(DAILY_JOB).select("column_names", "cell_values"),
        [
            (["loan", "b", "c", "d"], ["1", None, None, None]),
            (["extra", "LOAN", "b", "c"], ["new", "2", None, None]),
        ],
    )
    assert files_before < data_files(output)
    assert len(read_stored_rows(output / "quarantine")) == 1


def test_rerun_completes_interrupted_commit_without_duplicates(run, tables, output):
    tables.file("Birch/x/20240603_Fees.csv", report("1", "1"))
    tables.file("Birch/x/20240604_Fees.csv", report("2"))
    tables.file("Birch/x/20240604_Trial.csv", report("3"))
    tables.file("Birch/x/undated.csv", report("4"))
    with stopped_after(Bronze, "_append_rows"):
        run(DAILY_JOB)
    (lost_file,) = data_files(
        output / "bronze/Birch/to-process-v2/Fees/ingestion_date=2024-06-04"
    )
    lost_file.unlink()

    assert collect_first_cells(run(DAILY_JOB)) == ["1", "1", "2", "3"]
    assert read_stored_values(output / "bronze", "loan") == ["1", "1", "2", "3"]
    assert read_stored_values(output / "quarantine", "reason") == ["bad_date"]


def test_rerun_does_not_commit_task_output_from_killed_run(run, tables, output):
    tables.file("Birch/x/20240603_Fees.csv", report("1", "2"))
    with stopped_after(Bronze, "_append_rows"):
        run(DAILY_JOB)
    # Spark stages task output in this directory until the job commits.
    table_dir = output / "bronze/Birch/to-process-v2/Fees"
    task_dir = table_dir / "_temporary/0/task_202406031200_0001_m_000000"
    task_dir.mkdir(parents=True)
    (table_dir / "ingestion_date=2024-06-03").rename(
        task_dir / "ingestion_date=2024-06-03"
    )

    run(DAILY_JOB)
    assert read_stored_values(table_dir, "loan") == ["1", "2"]


@pytest.mark.parametrize("name", ["Trial_060324", "_060324"])
def test_resent_file_replaces_rows_from_interrupted_load(run, tables, output, name):
    tables.file(f"Elm/{name}.csv", report("old"))
    with stopped_after(Bronze, "_append_rows"):
        run(REPLACE_BY_DATE_JOB)
    tables.file(f"Elm/{name}.csv", report("new"))
    run(REPLACE_BY_DATE_JOB)
    assert read_stored_values(output / "bronze", "loan") == ["new"]


def test_writes_one_partition_per_report_at_high_cardinality(run, tables, output):
    for i in range(2001):
        tables.file(f"Elm/Report{i:04d}_060324.csv", report("1"))
    run(REPLACE_BY_DATE_JOB)
    partitions = list_child_names(output / "bronze/Elm/to-process-v2/reports")
    assert partitions == [f"folder=Report{i:04d}" for i in range(2001)]


def test_tables_with_same_schema_are_batched_into_one_write(run, tables, output):
    for day in ("20240603", "20240603", "20240604"):
        for i in range(30):
            tables.file(f"Birch/x/{day}_Fees{i}.csv", report(str(i)))
        with mock.patch.object(
            StoredTable, "append", autospec=True, side_effect=StoredTable.append
        ) as mock_append:
            result_df = run(DAILY_JOB)
        assert (
            sum("/bronze/" in call.args[0].path for call in mock_append.call_args_list)
            == 1
        )
    assert result_df.count() == 90
    for i in range(30):
        table_dir = output / f"bronze/Birch/to-process-v2/Fees{i}"
        assert (
            read_stored_values(table_dir / "ingestion_date=2024-06-03", "loan")
            == [str(i)] * 2
        )
        assert read_stored_values(table_dir / "ingestion_date=2024-06-04", "loan") == [
            str(i)
        ]


def test_loads_all_tables_when_count_exceeds_page_size(run, tables, output):
    for i in range(5):
        tables.file(
            f"Birch/x/20240603_T{i}.csv", report(str(i), header=f"loan,b,c,d{i % 2}")
        )
    with mock.patch.object(layouts, "_TABLES_PER_PAGE", 2):
        assert (
            collect_first_cells(run(DAILY_JOB))
            == read_stored_values(output / "bronze", "loan")
            == list("01234")
        )


def test_large_file_preserves_record_numbers_across_chunks(run, tables, output):
    tables.file("Birch/x/20240603_Fees.csv", report(*map(str, range(25_001))))
    run(DAILY_JOB)
    actual = sorted(
        (row["_record_no"], int(row["loan"]))
        for row in read_stored_rows(output / "bronze")
    )
    assert actual == [(i, i) for i in range(25_001)]
    assert read_stored_values(output / "ledger", "row_count") == [25_001]


def test_resent_report_overwrites_only_its_date_partition(run, tables, output):
    table_dir = output / "bronze/Elm/to-process-v2/reports"
    tables.file("Elm/Trial_060324.csv", report("old", "old"), at="2024-06-03")
    tables.file("Elm/Trial_060424.csv", report("kept"), at="2024-06-04")
    tables.file("Elm/Fees_060324.csv", report("other"), at="2024-06-03")
    run(REPLACE_BY_DATE_JOB)
    unchanged_files = data_files(table_dir) - data_files(
        table_dir / "folder=Trial/ingestion_date=2024-06-03"
    )

    tables.file("Elm/Trial_060324.csv", report("new"), at="2024-06-05")
    tables.file("Elm/Trial_060424.csv", report(), at="2024-06-05")
    tables.file("Elm/Fees_060324.csv", report("late but older"), at="2024-06-01")
    assert (
        collect_first_cells(run(REPLACE_BY_DATE_JOB))
        == read_stored_values(table_dir, "loan")
        == ["kept", "new", "other"]
    )
    assert unchanged_files < data_files(table_dir)
    assert read_stored_values(output / "quarantine", "reason") == [
        "empty",
        "superseded",
    ]


@pytest.mark.parametrize("stop", [None, "_append_rows", "_drop_replaced_rows"])
def test_resent_workbook_preserves_other_workbooks_in_partition(
    run, tables, output, stop
):
    resent_path, other_path = (
        f"custody/{book}/vault.out.20240603120000_A_{INVENTORY_FILE_NAME}"
        for book in "xy"
    )
    tables.workbook(resent_path, [["loan"], ["old"]])
    tables.workbook(other_path, [["loan", "note"], ["other", "stays"]])
    run(CUSTODY_JOB)

    tables.workbook(resent_path, [["loan"], ["new"]])
    del tables.rows["stored_files"][:2]
    if stop:
        with stopped_after(Bronze, stop):
            run(CUSTODY_JOB)
    assert_rows(
        run(CUSTODY_JOB).select("cell_values"), [(["new"],), (["other", "stays"],)]
    )
    assert read_stored_values(output / "bronze", "loan") == ["new", "other"]


@pytest.mark.parametrize(
    ("job", "marker"),
    [
        ("custody_inventory_bronze", "custody/"),
        ("asset_management_bronze", "AssetManagement/"),
        ("exclusion_list_split", "AssetManagement/"),
        ("funding_account_balance", "AssetManagement/"),
        ("uk_weekly_sales_usd", "uk_weekly/"),
        ("uk_weekly_wac", "uk_weekly/"),
    ],
)
def test_resent_empty_workbook_deletes_previously_loaded_rows(
    run, tables, output, job, marker
):
    tables.rows = build_edge_case_tables().rows
    run(JOBS[job])
    assert read_stored_rows(output / "bronze")
    for path in {file["file_path"] for file in tables.rows["stored_files"]}:
        if marker in path:
            tables.workbook(path, [["only a header"]], at="2024-08-01")
    assert rows_of(run(JOBS[job])) == read_stored_rows(output / "bronze") == []


def test_replaced_rows_are_deleted_after_two_interrupted_loads(run, tables, output):
    path = f"custody/x/vault.out.20240603120000_A_{INVENTORY_FILE_NAME}"
    tables.workbook(path, [["loan"], ["old"]])
    with stopped_after(Bronze, "_append_rows"):
        run(CUSTODY_JOB)
    tables.workbook(path, [["loan"]])
    with stopped_after(StoredTable, "rewrite_partitions"):
        run(CUSTODY_JOB)
    assert (
        collect_first_cells(run(CUSTODY_JOB))
        == read_stored_rows(output / "bronze")
        == []
    )


def test_late_arriving_earlier_file_does_not_overwrite_loaded_date(run, tables, output):
    job = JOBS["warehouse_payoff_ledger_bronze"]
    tables.workbook(
        "repo/a/2024-6-3/db payoff.xlsx", [["loan"], ["first"]], at="2024-06-04"
    )
    tables.workbook("repo/a/2024-6-3/house_agg.xlsx", [["loan"]], at="2024-06-04")
    run(job)
    tables.workbook(
        "repo/a/2024-6-3/db payoff.xlsx", [["loan"], ["earlier"]], at="2024-06-03"
    )
    tables.workbook(
        "repo/a/2024-6-3/house_agg.xlsx", [["loan"], ["open day"]], at="2024-06-05"
    )

    assert collect_first_cells(run(job)) == ["first", "open day"]
    assert read_stored_values(output / "quarantine", "reason") == [
        "already_loaded",
        "empty",
    ]
    created_at_by_loan = {
        row["loan"]: row.get("created_at")
        for row in read_stored_rows(output / "bronze")
    }
    assert created_at_by_loan == {"first": datetime(2024, 7, 1, 12), "open day": None}


def test_audit_columns_depend_on_statement_type(run, tables, output):
    tables.workbook("Dogwood/Monthly/fpi 20240603.xlsx", [["a"], ["1"]])
    tables.workbook(
        "PostPurchase/Remittance 06.03.2024.xlsx", {"LOAN_LEVEL": [["a"], ["1"]]}
    )
    run(JOBS["monthly_statement_bronze"], run_time=datetime(2024, 6, 4, 9))

    (insurance,), (remittance,) = (
        read_stored_rows(output / "bronze" / source) for source in ("dogwood", "Repo")
    )
    assert insurance["created_at"] == datetime(2024, 6, 4, 9)
    assert insurance["data_date"] == "03/06/2024"
    assert (
        remittance["data_date"] == datetime(2024, 6, 3)
        and "created_at" not in remittance
    )


def test_quarantines_rows_with_extra_fields_and_unreadable_archives(
    run, tables, output
):
    tables.file(
        "Cedar/20240603.zip", build_zip({"20240603_Fees.csv": "a\n1\n2,extra\n3\n"})
    )
    tables.file("Cedar/20240604.zip", "no archive")
    tables.file("Cedar/undated.zip", "no archive")

    assert collect_first_cells(run(JOBS["zip_archive_bronze"])) == ["1", "3"]
    assert {
        (row["reason"], row["line"]) for row in read_stored_rows(output / "quarantine")
    } == {
        ("too_many_fields", "2,extra"),
        ("unreadable_archive", None),
        ("bad_date", None),
    }


def test_json_reports_are_exported_to_csv_once_per_run_date(run, tables, output):
    path = "dogwood/daily_extracts/2024/6/3/notes/report.json"
    for item in (
        {"id": "007", "text": ' a "b",\nc'},
        {"id": "008", "place": {"zip": "01"}},
    ):
        tables.file(path, envelope(getNotes=[item]))
        run(JOBS["json_envelope_bronze"])

    csv_files = (output / "csv/dogwood/2024/7/1").rglob("*.csv")
    rows = [
        row
        for file in csv_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sorted(rows, key=lambda row: row["id"]) == [
        {"id": "007", "text": ' a "b", c', "place": "", "data_date": "06/03/2024"},
        {"id": "008", "text": "", "place": '{"zip":"01"}', "data_date": "06/03/2024"},
    ]
    assert read_stored_values(output / "bronze/dogwood/to-process-v2/notes", "id") == [
        "007",
        "008",
    ]


def test_ingest_all_feeds_resumes_and_quarantines_unrouted_files(run, tables, output):
    daily_file_id = tables.file("Birch/x/20240603_Fees.csv", report("1", "2"))
    replace_file_id = tables.file("Elm/Trial_060324.csv", report("3"))
    tables.file("inbox/stray.csv", report("4"))
    with stopped_after(BronzeTables, "append"):
        run(JOBS["ingest_all_feeds"])

    assert_rows(
        run(JOBS["ingest_all_feeds"]),
        [
            (DAILY_JOB.__name__, daily_file_id, 2),
            (REPLACE_BY_DATE_JOB.__name__, replace_file_id, 1),
        ],
    )
    assert read_stored_values(output / "bronze", "loan") == ["1", "2", "3"]
    assert read_stored_values(output / "quarantine", "reason") == ["unrouted"]


def test_ingest_all_feeds_reruns_after_edge_case_files(run, tables, output, warehouse):
    tables.rows = build_edge_case_tables().rows
    events = tables.rows["file_events"]
    for event_batch in (events[::2], events):
        tables.rows["file_events"] = event_batch
        loaded_df = run(JOBS["ingest_all_feeds"])
    assert_rows(loaded_df, REFERENCE_JOBS["ingest_all_feeds"](warehouse("awkward")))
    (row,) = (
        row
        for row in read_stored_rows(output / "bronze/Birch")
        if row.get("Amt ${USD}")
    )
    assert (row["_file_slot__1"], row["${env:HOME}"]) == ("2", "4")


def test_envelope_over_variant_size_limit_loads_all_records(run, tables, output):
    loans = [{"loanAccount": f"{i:05d}", "note": "x" * 10_000} for i in range(14_000)]
    tables.file(
        "dogwood/daily_extracts/2024/6/3/all/a.json", envelope(getLoanPortfolio=loans)
    )
    assert tables.rows["stored_files"][0]["size_bytes"] > 128 << 20
    ids = [loan["loanAccount"] for loan in loans]
    assert sorted(row.id_value for row in run(JOBS["api_fanout_ids"]).collect()) == ids
    assert run(JOBS["json_envelope_bronze"]).count() == 2 * len(ids)
    assert read_stored_values(output / "bronze", "loanAccount") == ids


def test_object_over_variant_size_limit_preserves_id_and_charge(
    spark, tables, tmp_path
):
    record = {"scan": "x" * (129 << 20), "loanAccount": "007", "totalDue": 5}
    tables.file(
        "dogwood/daily_extracts/2024/6/3/all/a.json",
        envelope(getLoanPortfolio=[record]),
    )
    tables.reply("getLoanCharges", envelope(getLoanCharges=[record]))
    data_dir = tables.write(tmp_path)
    (id_row,) = JOBS["api_fanout_ids"](spark, data_dir).collect()
    (charge,) = JOBS["loan_charge_details"](spark, data_dir).collect()
    assert (id_row.id_value, charge.loan_account, charge.total_due) == ("007", "007", 5)


def test_api_load_is_idempotent_and_late_error_retracts_its_group(run, tables, output):
    job = JOBS["api_reply_bronze"]
    table_dir = output / "bronze/dogwood-api/to-process-v2/loan_details"
    for pull_id in (1, 2):
        tables.reply("getLoanDetails", envelope(getLoanDetails={"n": pull_id}), pull_id)
    run(job)
    run(job)
    assert read_stored_values(table_dir / "ingestion_date=2024-06-05", "n") == [
        "1",
        "2",
    ]

    tables.reply("getLoanDetails", '{"errors": []}', 1)
    tables.reply("getLoanDetails", envelope(getLoanDetails={"n": 3}), 1)
    assert [row.number_value for row in run(job).collect()] == [2]
    assert read_stored_values(table_dir, "n") == ["2"]
    assert read_stored_values(output / "quarantine", "reason") == [
        "error_reply",
        "withheld",
    ]
    (csv_file,) = (output / "csv/dogwood-api/2024/7/1").rglob("*.csv")
    assert csv_file.read_text() == "n,data_date\n2,06/05/2024\n"


def test_custody_load_reads_previous_run_state_from_output(run, tables):
    tables.workbook(
        f"custody/x/vault.out.20240603120000_A_{INVENTORY_FILE_NAME}",
        [["a"], ["1"]],
        at="2024-06-03",
    )
    result_dfs = (
        run(JOBS["custody_daily_load"], run_dates=[date(2024, 6, day)])
        for day in (3, 3, 4)
    )
    actual = [rows_of(df.select("reason", "row_count")) for df in result_dfs]
    assert actual == [[("delivered", 1)], [("delivered", 1)], [("fallback", 1)]]


def test_landing_folder_is_ingested_incrementally(spark, tmp_path, output):
    source_dir = tmp_path / "landing zone/Birch/book"
    source_dir.mkdir(parents=True)
    (source_dir / "20240603_Late Fees.csv").write_text(report("1", "2"))
    (source_dir / "20240604_Fees.csv").write_text("")
    ingest_landing_folder(spark, str(tmp_path / "landing zone"), output=str(output))
    files_before = data_files(output / "bronze")

    (source_dir / "20240605_Fees.csv").write_text(report("3"))
    (tmp_path / "landing zone/notes.txt").write_text("x")
    assert_rows(
        ingest_landing_folder(
            spark, str(tmp_path / "landing zone"), output=str(output)
        ),
        [
            ("Birch/book/20240603_Late Fees.csv", 14, "loaded", 2),
            ("Birch/book/20240604_Fees.csv", 0, "quarantined", 0),
            ("Birch/book/20240605_Fees.csv", 12, "loaded", 1),
            ("notes.txt", 1, "quarantined", 0),
        ],
    )
    assert len(data_files(output / "bronze") - files_before) == 1


def test_document_pulls_overwrite_their_date_partition(run, tables, output):
    tables.add("counsel_docs", doc_id="a", created_on="2024-06-01")
    run(JOBS["counsel_docs_full_pull"])
    tables.add("counsel_docs", doc_id="b", updated_on="2024-07-02")
    assert run(JOBS["counsel_docs_full_pull"]).count() == 2

    docs_df = run(JOBS["counsel_docs_incremental_pull"], run_dates=[date(2024, 7, 9)])
    assert_rows(
        docs_df.select("ingested_date", "doc_id"),
        [(date(2024, 6, 30), "a"), (date(2024, 6, 30), "b"), (date(2024, 7, 1), "b")],
    )


def test_fanout_overwrites_all_id_lists_for_a_date(run, tables):
    path = "dogwood/daily_extracts/2024/6/3/ids/report.json"
    tables.file(path, envelope(getInvoiceList=[{"numInvoice": "1"}]))
    run(JOBS["api_fanout_ids"])
    tables.rows["stored_files"].clear()
    tables.file(path, envelope(getLoanPortfolio=[{"loanAccount": "007"}]))
    assert rows_of(run(JOBS["api_fanout_ids"])) == [
        (date(2024, 6, 3), "loan", "007", 1)
    ]


def test_envelopes_are_written_only_for_groups_without_errors(
    spark, run, tables, output
):
    def merge_and_read_envelopes():
        run(JOBS["api_reply_merge"])
        paths = (
            row.envelope
            for row in read_current_envelope_index(spark, str(envelope_dir)).collect()
        )
        return {
            "/".join(p.split("/")[1:-1]): json.loads((envelope_dir / p).read_text())
            for p in paths
        }

    envelope_dir = output / "api_envelopes"
    tables.reply("getA", envelope(getA=[{"n": 1}, None, {"n": 2}]))
    tables.reply("getA", envelope(getA=None))
    tables.reply("getA", envelope(getA={"n": 3}))
    tables.reply("getB", envelope(getB=[]))
    assert merge_and_read_envelopes() == {
        "2024/6/5/getA": {"data": {"getA": [{"n": 1}, {"n": 2}, {"n": 3}]}},
        "2024/6/5/getB": {"data": {"getB": []}},
    }
    tables.reply("getA", '{"errors": []}')
    assert list(merge_and_read_envelopes()) == ["2024/6/5/getB"]
    assert (
        len(list(envelope_dir.rglob("*.json"))) == 2
    ), "an unchanged list is not written again"
    assert read_stored_values(output / "quarantine", "body") == ['{"errors": []}']


def test_large_merge_writes_single_envelope_in_order(run, tables, output):
    items = [{"n": i, "code": f"{hash(str(i))}"} for i in range(300_000)]
    for start in range(0, len(items), 100):
        tables.reply("getA", envelope(getA=items[start : start + 100]))
    run(JOBS["api_reply_merge"])
    (file,) = output.rglob("*.json")
    assert file.name == "getA_1.json" and json.loads(file.read_text()) == {
        "data": {"getA": items}
    }


def test_sheet_is_written_to_single_csv_regardless_of_row_numbers(run, tables, output):
    for name in ("YTD Production", "b", "c", "d"):
        file_id = tables.workbook(
            f"merchant-raw/x/{name}.xlsx", [["a"], ["1"]], at="2024-06-30"
        )
    tables.add(
        "sheet_rows",
        file_id=file_id,
        sheet_no=0,
        sheet_name="Sheet1",
        row_no=1 << 20,
        cells=["2"],
    )
    run(JOBS["weekly_raw_files_to_csv"])
    assert len(list_child_names(output / "csv-converted/x")) == 4
    assert (output / "csv-converted/x/d.csv").read_text() == "a\n1\n2\n"


def test_complete_deliveries_are_converted_to_csv(spark, run, tables, output):
    sheet = [
        ["a", None],
        ["1", 'x,"y"\nz'],
        [],
        [None, " 2"],
        *([str(n)] for n in range(12)),
    ]
    for name in ("YTD Production", "b", "c"):
        tables.workbook(f"merchant-raw/x/{name}.xlsx", sheet, at="2024-06-30")
        tables.workbook(f"merchant-raw/y/{name}.xlsx", sheet, at="2024-06-30")
    for rows in ([["old"]], [["new"]]):
        tables.workbook("merchant-raw/x/d.xlsx", rows, at="2024-06-30")
        run(JOBS["weekly_raw_files_to_csv"])

    with open(output / "csv-converted/x/b.csv", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["a", "Unnamed: 1"],
            ["1", 'x,"y"\nz'],
            ["", " 2"],
            *([str(n), ""] for n in range(12)),
        ]
    assert (output / "csv-converted/x/d.csv").read_text() == "new\n"
    assert list_child_names(output / "csv-converted") == ["x"]
    incomplete_df = read_published(spark, f"{output}/work_lists/incomplete_deliveries")[
        "directories"
    ]
    assert rows_of(incomplete_df) == [("merchant-raw/y", 3, True)]


def test_applies_fallback_rate_and_quarantines_invalid_amounts(run, tables, output):
    header = ["a", "b", "c", "d"]
    footer = [["WAC"]] * 4
    tables.workbook(
        "uk_weekly/x/28 June 2024.xlsx", [header, ["Rehab", "10", "1", "1"], *footer]
    )
    tables.workbook(
        "uk_weekly/y/28 June 2024.xlsx", [header, ["Rehab", "tbd", "1", "1"], *footer]
    )
    sales_df = run(JOBS["uk_weekly_sales_usd"], fallback_rate=2.0)
    assert_rows(
        sales_df.select("category", "week_usd"), [("Rehab", 20.0), ("Ground up", 0.0)]
    )
    assert read_stored_values(output / "quarantine", "reason") == ["bad_amount"]
