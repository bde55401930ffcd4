"""Ingest warehouse line allocations and custody document inventories."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    get,
    lit,
    lower,
    split,
    try_element_at,
    try_to_timestamp,
)

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import parse_date
from loanlake.functions.formats import NULL_TEXT
from loanlake.functions.paths import (
    file_name,
    find_first_substring,
    regexp_extract_or_null,
)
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
from loanlake.sources.headers import clean_columns, align_columns
from loanlake.sources.workbooks import locate_sheet_tables

# Warehouse lines that can appear in an allocation file name, in order of precedence.
_WAREHOUSE_LINE_NAMES = ("Northgate", "Quillon", "Oxbow-Bridge")
_ALLOCATION_COLUMNS = ["Loan Number", "Primary Loan ID", "Warehouse Line Allocation"]


def _allocation_cell_sql(column_name: str) -> str:
    """Build SQL that reads a cell as a string, yielding null only if the column is missing."""
    index = _ALLOCATION_COLUMNS.index(column_name)
    return f"nvl2(header[{index}].position, coalesce(cell_values[{index}], '{NULL_TEXT}'), NULL)"


def _read_allocations(files: DataFrame, run: Run) -> Delivery:
    def with_allocation_columns(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "*",
            f"coalesce({_allocation_cell_sql('Loan Number')}, {_allocation_cell_sql('Primary Loan ID')}) loan_number",
            f"coalesce(named_line, {_allocation_cell_sql('Warehouse Line Allocation')}) warehouse_line",
        )

    sheet_rows = run.grid_of(files)
    date_text = regexp_extract_or_null(file_name(), r"([0-9]{2}\.[0-9]{2}\.[0-9]{4})")
    files = with_target_table(files, "trade-finance", "allocations").withColumns(
        {
            "ingestion_date": lit(run.day),
            "named_line": find_first_substring(file_name(), _WAREHOUSE_LINE_NAMES),
            "date_text": date_text,
            "trade_finance_date": date_format(
                parse_date(date_text, "MM.dd.yyyy"), "MM/dd/yyyy"
            ),
        }
    )
    tables = flag_rejected_rows(
        require_header(locate_sheet_tables(files, sheet_rows)),
        bad_date="date_text IS NOT NULL AND trade_finance_date IS NULL",
        few_columns="size(header) < 3",
    )
    tables = flag_rejected_rows(
        align_columns(tables, _ALLOCATION_COLUMNS),
        missing_columns="named_line IS NULL AND array_max(header.position) IS NULL",
    )
    return build_workbook_delivery(
        tables, sheet_rows, with_allocation_columns, keeps_cells=False
    )


def _read_custody_inventories(files: DataFrame, run: Run) -> Delivery:
    sheet_rows = run.grid_of(files)
    stem = try_element_at(split(file_name(), r"\."), lit(-2))
    timestamp_text, file_type, subject = (
        get(split(stem, "_", 3), index) for index in range(3)
    )
    files = files.withColumns(
        {
            "file_date": try_to_timestamp(
                concat(timestamp_text, lit("Z")), lit("yyyyMMddHHmmssX")
            ),
            "ingestion_date": parse_date(timestamp_text, "yyyyMMddHHmmss"),
            "file_type": file_type,
            "folder": lower(subject),
        }
    )
    files = flag_rejected_rows(
        with_target_table(files, "custody", col("folder")),
        bad_date="ingestion_date IS NULL",
    )
    tables = clean_columns(locate_sheet_tables(files, sheet_rows))
    return build_workbook_delivery(
        flag_rejected_rows(tables, no_columns="size(header) = 0"), sheet_rows
    )


ALLOCATION_FEED = Feed(
    name="trade_finance_bronze",
    claims="startswith(file_path, 'trade-finance/') AND endswith(file_path, '.xlsx')",
    read=_read_allocations,
    columns={
        "loan_number": "string",
        "warehouse_line": "string",
        "trade_finance_date": "string",
    },
)
CUSTODY_INVENTORY_FEED = Feed(
    name="custody_inventory_bronze",
    claims="""startswith(file_path, 'custody/')
        AND endswith(file_path, 'DOCUMENT_INVENTORY_WITH_EXCEPTIONS_ALL_ACCOUNTS.xlsx')""",
    read=_read_custody_inventories,
    policy=CURRENT_VERSION,
    columns={"file_type": "string", "file_date": "timestamp"},
)


def trade_finance_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Extract the warehouse line that finances each loan from allocation workbooks.

    The loan number comes from ``Loan Number`` or, if that column is missing, ``Primary Loan ID``.
    A warehouse line in the file name overrides the ``Warehouse Line Allocation`` column.
    """
    bronze = ALLOCATION_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select(
        "file_id", *ALLOCATION_FEED.columns, "ingestion_date"
    )


def custody_inventory_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load custody document inventories, parsing timestamp, type and folder from each file name.

    A resent file overwrites only its own rows; other files with the same date are unaffected.
    """
    bronze = CUSTODY_INVENTORY_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select(
        "file_id", "folder", "file_type", "file_date", "ingestion_date", *CELL_COLUMNS
    )
