"""Ingest warehouse lender workbooks, keeping only the first delivery for each day."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, lower, nvl2

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import parse_date, to_utc_instant
from loanlake.functions.formats import NULL_TEXT
from loanlake.functions.names import squeezed_name
from loanlake.functions.paths import (
    file_name,
    find_first_substring,
    regexp_extract_or_null,
)
from loanlake.operators.columns import computed_once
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
from loanlake.sinks.ledger import keep_first_per
from loanlake.sinks.tables import StoredTable
from loanlake.sources.headers import (
    find_missing_columns,
    expand_cells_to_columns,
    align_columns,
    rename_columns,
)
from loanlake.sources.workbooks import any_cell_contains, locate_sheet_tables
from loanlake.workspace import materialize

_SOURCE = "Repo"
_IS_LENDER_FILE = "startswith(file_path, 'repo/')"

# Keywords matched as substrings of the lowercased file name, in priority order.
_WAREHOUSE_LINE_NAMES = ("ms", "db", "kvr", "northgate", "quillon", "oxbow")
_OTHER_SENDERS = ("equity", "transaction", "house")
_FILE_TYPES = ("transaction", "house_agg", "payoff", "tape")

_WAREHOUSE_LINE_SQL = """CASE
    WHEN file_type IN ('tape', 'payoff') AND named_line IS NOT NULL THEN named_line
    WHEN file_type = 'payoff' AND contains(name, 'fund') AND contains(name, 'equity') THEN 'equity'
    WHEN file_type = 'payoff' AND contains(name, 'daily') AND contains(name, 'report') THEN 'secur'
    END"""
_CLASSIFICATION_SQL = f"""CASE
    WHEN NOT {_IS_LENDER_FILE} THEN NULL
    WHEN NOT contains(name, '.xlsx') THEN 'not_excel'
    WHEN named_line IS NULL AND other_sender IS NULL THEN 'unknown_line'
    WHEN file_type IS NULL THEN 'unknown_type'
    WHEN file_type IN ('tape', 'payoff') AND warehouse_line IS NULL THEN 'no_line'
    ELSE 'accepted' END"""

# Preferred and fallback sheet names for each of a tape's two tables.
_TAPE_SHEETS = """map(
    'tape', array('SHEET_1', 'Sheet1'),
    'tape_consolidated', array('Consolidated', 'Consolidated_Tape'))"""

_LEDGER_DATASET = """CASE file_type
    WHEN 'transaction' THEN 'transaction_action_detail'
    WHEN 'house_agg' THEN 'house_agg'
    ELSE warehouse_line || '_payoff' END"""
# Null selects the first sheet; an empty array selects no sheet.
_LEDGER_SHEET = """CASE
    WHEN file_type = 'transaction' THEN array('Transactions')
    WHEN warehouse_line = 'equity' THEN array('Equity Payoff Loan Details')
    WHEN warehouse_line = 'quillon' THEN array('Payoff Loan Details')
    WHEN warehouse_line = 'northgate' THEN CASE
        WHEN contains(name, 'performing') THEN array('Perf Payoff Loan Details')
        WHEN contains(name, 'npl') THEN array('NPL Payoff Loan Details')
        ELSE array() END
    END"""

# Mapping from securitization report headers to bronze column names.
_PAYOFF_COLUMNS = {
    "Loan Number": "loan_id",
    "Beginning UPB": "beginning_actual_upb",
    "Principal": "principal_collected",
    "Loss Amount": "loss_amount",
    "Gross Interest": "gross_interest_collected",
    "Warehouse Line": "warehouse_line",
}


def classify_lender_files(files: DataFrame) -> DataFrame:
    """Add ``book``, ``verdict``, ``file_type`` and ``warehouse_line``.

    ``verdict`` is null outside the lender directory. For rejected files it is copied to ``refusal``.
    """
    files_with_name = files.drop("file_bytes").withColumn("name", lower(file_name()))
    keyword_matches = computed_once(
        files_with_name,
        named_line=find_first_substring("name", _WAREHOUSE_LINE_NAMES),
        other_sender=find_first_substring("name", _OTHER_SENDERS),
        file_type=find_first_substring("name", _FILE_TYPES),
    )
    return (
        keyword_matches.withColumn("warehouse_line", expr(_WAREHOUSE_LINE_SQL))
        .withColumn("verdict", expr(_CLASSIFICATION_SQL))
        .selectExpr(
            "* EXCEPT (named_line, other_sender, file_type, warehouse_line)",
            "split_part(file_path, '/', 2) AS book",
            "if(verdict = 'accepted', file_type, NULL) AS file_type",
            "if(verdict = 'accepted', warehouse_line, NULL) AS warehouse_line",
        )
        .withColumn("refusal", expr("nullif(verdict, 'accepted')"))
    )


def _delivery_date(run_date: date) -> Column:
    """Parse the date from the file path, using ``run_date`` if the path contains none."""
    date_text = regexp_extract_or_null("file_path", "([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})")
    return nvl2(date_text, parse_date(date_text, "yyyy-M-d"), lit(run_date))


def _with_delivery_metadata(files: DataFrame, run: Run) -> DataFrame:
    metadata_columns = {
        "ingestion_date": _delivery_date(run.day),
        "created_at": to_utc_instant(run.time),
    }
    files_with_metadata = files.drop("refusal").withColumns(metadata_columns)
    return materialize(
        flag_rejected_rows(files_with_metadata, bad_date="ingestion_date IS NULL")
    )


def _read_tapes(files: DataFrame, run: Run) -> Delivery:
    tapes = _with_delivery_metadata(files, run)
    grid = run.grid_of(tapes)
    expected_tables = tapes.selectExpr(
        "*", f"explode({_TAPE_SHEETS}) AS (part, wanted_sheets)"
    )
    expected_tables = with_target_table(
        expected_tables, _SOURCE, concat_ws("_", "warehouse_line", "part")
    )
    tables = locate_sheet_tables(
        expected_tables, grid, col("wanted_sheets")
    ).selectExpr(
        "*",
        "every(sheet_no IS NOT NULL) OVER (PARTITION BY file_id) AS has_both_sheets",
    )
    tables = flag_rejected_rows(tables, missing_sheet="NOT has_both_sheets")
    return build_workbook_delivery(rename_columns(tables, squeezed_name), grid)


def _read_payoff_ledgers(files: DataFrame, run: Run) -> Delivery:
    ledgers = _with_delivery_metadata(files, run)
    grid = run.grid_of(ledgers)
    expected_tables = with_target_table(ledgers, _SOURCE, expr(_LEDGER_DATASET))
    tables = locate_sheet_tables(expected_tables, grid, expr(_LEDGER_SHEET))
    return build_workbook_delivery(rename_columns(tables, squeezed_name), grid)


def _read_securitized_payoffs(files: DataFrame, run: Run) -> Delivery:
    def extract_payoffs(records: DataFrame) -> DataFrame:
        column_names = list(_PAYOFF_COLUMNS.values())
        valid_records = expand_cells_to_columns(records, column_names).dropna(
            subset=["loan_id", "warehouse_line"]
        )
        return valid_records.fillna(NULL_TEXT, column_names)

    reports = _with_delivery_metadata(files, run).drop("warehouse_line")
    grid = run.grid_of(reports)
    tables = locate_sheet_tables(
        with_target_table(reports, _SOURCE, "secur_payoff"),
        grid,
        header_rule=any_cell_contains("Loan Number"),
    )
    tables = require_header(tables).withColumn(
        "missing", find_missing_columns(list(_PAYOFF_COLUMNS))
    )
    tables = flag_rejected_rows(tables, missing_columns="size(missing) > 0")
    tables = align_columns(tables, list(_PAYOFF_COLUMNS))
    return build_workbook_delivery(tables, grid, extract_payoffs, keeps_cells=False)


_lender_feed = partial(
    Feed,
    describe=classify_lender_files,
    policy=keep_first_per("book", "table_name", "ingestion_date"),
)

TAPE_FEED = _lender_feed(
    name="warehouse_tape_bronze", claims="file_type = 'tape'", read=_read_tapes
)
PAYOFF_LEDGER_FEED = _lender_feed(
    name="warehouse_payoff_ledger_bronze",
    claims="file_type <> 'tape' AND NOT warehouse_line <=> 'secur'",
    read=_read_payoff_ledgers,
    columns={"created_at": "timestamp"},
    columns_of_table={"transaction_action_detail": {}, "house_agg": {}},
)
SECURITIZED_PAYOFF_FEED = _lender_feed(
    name="securitized_payoff_bronze",
    claims="warehouse_line = 'secur'",
    read=_read_securitized_payoffs,
    columns={
        **dict.fromkeys(_PAYOFF_COLUMNS.values(), "string"),
        "created_at": "timestamp",
    },
)


def warehouse_file_classify(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Classify lender workbooks by warehouse line and file type, logging rejects to quarantine.

    Classification uses only the file name. Keywords match as substrings in a fixed order, so use
    this job to check how a new naming pattern will be classified.
    """
    run = Run.start(spark, data_dir, output, run_time)
    files = classify_lender_files(run.table("stored_files").filter(_IS_LENDER_FILE))
    rejected_files = files.filter("verdict <> 'accepted'").select(
        "file_id", "file_path", "verdict"
    )
    StoredTable(spark, f"{run.output}/quarantine/lender_files").append_missing(
        rejected_files, ["file_id"]
    )
    ingestion_date = _delivery_date(run.day).alias("ingestion_date")
    return files.select(
        "file_id", "book", "verdict", "file_type", "warehouse_line", ingestion_date
    )


def warehouse_tape_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load lenders' loan tapes and consolidated tapes without overwriting dates already loaded.

    A workbook must have both sheets. If a sheet is empty, a later file can still load that date.
    """
    bronze = TAPE_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().selectExpr(
        "file_id", "book", "table_name AS dataset", "ingestion_date", *CELL_COLUMNS
    )


def warehouse_payoff_ledger_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load lenders' payoff, transaction and paydown workbooks.

    The sheet name depends on the lender. Only the first file with records is loaded for each book,
    dataset and date; later files are recorded as skipped.
    """
    bronze = PAYOFF_LEDGER_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().selectExpr(
        "file_id", "book", "table_name AS dataset", "ingestion_date", *CELL_COLUMNS
    )


def securitized_payoff_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Extract loan payoffs from daily securitization reports into a fixed six-column schema.

    The header follows a variable number of title rows. Rows missing a loan number or warehouse line
    are totals and are dropped. Only the first file with payoffs is loaded for each book and date.
    """
    bronze = SECURITIZED_PAYOFF_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select(
        "file_id", "book", "ingestion_date", *_PAYOFF_COLUMNS.values()
    )
