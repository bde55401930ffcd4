"""Ingest the consolidated asset-management workbook, whose sheets feed seven datasets.

A resent workbook replaces all data loaded from its previous version.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, get, nvl2, transform, when

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import extract_date, parse_date
from loanlake.functions.expressions import typed_literal
from loanlake.functions.numbers import is_plain_number, plain_number
from loanlake.functions.paths import regexp_extract_or_null
from loanlake.operators.gates import flag_rejected_rows
from loanlake.plans.ingest.feed import (
    CELL_COLUMNS,
    Feed,
    require_header,
    with_target_table,
    build_workbook_delivery,
)
from loanlake.plans.run import Run
from loanlake.sinks.bronze import Delivery
from loanlake.sinks.ledger import CURRENT_VERSION
from loanlake.sources.headers import (
    expand_cells_to_columns,
    align_columns,
    rename_columns,
)
from loanlake.sources.workbooks import (
    drop_empty_columns,
    first_matching_sheet,
    first_cell_equals,
    locate_sheet_tables,
)

_SOURCE = "AM-Securitization"
_IS_WORKBOOK = "contains(file_path, 'AssetManagement/AM Consolidated')"
_IS_SECURITIZATION = "contains(file_path, 'Securitization')"

# Plain sheet names by dataset. Of these, non-securitization workbooks contain only the mapping.
_MAPPING_DATASET = "originator_am_mapping"
_SHEET_BY_DATASET = {
    _MAPPING_DATASET: "Master List_Bridge",
    "materially_modified_loans": "Materially Modified Loans",
    "targeted_rate": "Targeted Rate",
    "trigger_rate": "Trigger Data",
}

_LOAN_NUMBER_HEADER = "Originator Loan Number"
_BALANCE_TITLE = "Securitization Balance"


def _with_ingestion_date(files: DataFrame) -> DataFrame:
    dotted_date_text = regexp_extract_or_null(
        "file_path", r"([0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})"
    )
    month_name_date = extract_date(
        "file_path", "([0-9]{2}-[A-Za-z]{3}-[0-9]{4})", "dd-MMM-yyyy"
    )
    file_date = nvl2(
        dotted_date_text, parse_date(dotted_date_text, "M.d.yyyy"), month_name_date
    )
    return flag_rejected_rows(
        files.withColumn("ingestion_date", file_date), bad_date="ingestion_date IS NULL"
    )


def _read_plain_sheets(files: DataFrame, run: Run) -> Delivery:
    def normalize_trigger_header(name: Column) -> Column:
        needs_rename = (col("part") == "trigger_rate") & (name == "Rev. Per End Date")
        return when(needs_rename, "Rev Per End Date").otherwise(name)

    grid = run.grid_of(files)
    datasets = explode(typed_literal(_SHEET_BY_DATASET, "map<string,string>"))
    expected_sheets = (
        _with_ingestion_date(files)
        .select("*", datasets.alias("part", "wanted_sheet"))
        .filter(f"part = '{_MAPPING_DATASET}' OR {_IS_SECURITIZATION}")
    )
    tables = locate_sheet_tables(
        with_target_table(expected_sheets, _SOURCE, col("part")),
        grid,
        array("wanted_sheet"),
    )
    return build_workbook_delivery(
        rename_columns(tables, normalize_trigger_header), grid
    )


def _read_exclusion_lists(files: DataFrame, run: Run) -> Delivery:
    def extract_loan_records(records: DataFrame) -> DataFrame:
        with_loan_number = records.selectExpr(
            "*", "get(cell_values, loan_place) AS loan_number"
        )
        return with_loan_number.filter("loan_number IS NOT NULL")

    grid = run.grid_of(files)
    sheets = locate_sheet_tables(
        _with_ingestion_date(files),
        grid,
        first_matching_sheet("Exclusion List"),
        first_cell_equals(_LOAN_NUMBER_HEADER),
    )
    # Each side-by-side table has its own loan number column, so restore the raw header names.
    raw_header = transform(
        "header",
        lambda entry: entry.withField("name", get("header_cells", entry["position"])),
    )
    sheets = require_header(sheets).withColumn("header", raw_header)
    tables = drop_empty_columns(sheets, grid).selectExpr(
        "* EXCEPT (part, header)",
        """explode(map(
            'deq_60_plus', slice(header, 1, 2),
            'default_mortgage_loans', slice(header, 3, array_size(header)))) AS (part, header)""",
    )
    tables = with_target_table(tables, _SOURCE, col("part")).selectExpr(
        "*",
        f"int(array_position(header.name, '{_LOAN_NUMBER_HEADER}')) - 1 AS loan_place",
    )
    return build_workbook_delivery(
        flag_rejected_rows(tables, missing_columns="loan_place < 0"),
        grid,
        extract_loan_records,
    )


def _read_funding_balances(files: DataFrame, run: Run) -> Delivery:
    def parse_balances(records: DataFrame) -> DataFrame:
        expanded = expand_cells_to_columns(records, ["securitization", "amount_text"])
        return expanded.withColumn("amount", plain_number("amount_text"))

    grid = run.grid_of(files)
    tables = locate_sheet_tables(
        with_target_table(
            _with_ingestion_date(files), _SOURCE, "funding_account_balance"
        ),
        grid,
        first_matching_sheet("Funding Account Balance"),
        first_cell_equals(_BALANCE_TITLE),
    )
    tables = align_columns(require_header(tables), [_BALANCE_TITLE, "Amount"])
    return build_workbook_delivery(
        flag_rejected_rows(tables, missing_columns="header[1].position IS NULL"),
        grid,
        parse_balances,
        keeps_cells=False,
        flaw=when(~is_plain_number("amount_text"), "bad_amount"),
    )


PLAIN_SHEETS = Feed(
    name="asset_management_bronze",
    claims=_IS_WORKBOOK,
    read=_read_plain_sheets,
    policy=CURRENT_VERSION,
)
EXCLUSION_LIST_FEED = Feed(
    name="exclusion_list_split",
    claims=f"{_IS_WORKBOOK} AND {_IS_SECURITIZATION}",
    read=_read_exclusion_lists,
    policy=CURRENT_VERSION,
    columns={"loan_number": "string"},
)
FUNDING_BALANCE_FEED = Feed(
    name="funding_account_balance",
    claims=f"{_IS_WORKBOOK} AND {_IS_SECURITIZATION}",
    read=_read_funding_balances,
    policy=CURRENT_VERSION,
    columns={"securitization": "string", "amount": "double"},
)


def asset_management_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Split each asset-management workbook into one bronze dataset per plain sheet.

    A missing or empty sheet is recorded in quarantine and does not block the others.
    """
    bronze = PLAIN_SHEETS.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().selectExpr(
        "file_id", "part AS dataset", "ingestion_date", *CELL_COLUMNS
    )


def exclusion_list_split(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Split the exclusion sheet's two side-by-side tables into delinquent and defaulted loans.

    After empty spacer columns are dropped, the first two columns are the delinquent list.
    """
    bronze = EXCLUSION_LIST_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().selectExpr(
        "file_id", "part AS dataset", "ingestion_date", "loan_number", *CELL_COLUMNS
    )


def funding_account_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the funding-account balance of each securitization.

    A workbook with any non-numeric amount is rejected, as a partial list would misstate the total.
    """
    bronze = FUNDING_BALANCE_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select(
        "file_id", "ingestion_date", "securitization", "amount"
    )
