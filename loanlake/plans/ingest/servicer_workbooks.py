"""Ingest servicer workbooks: standard ones configured in the registry, and four custom formats."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, expr, lit, regexp_replace, when

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import extract_date, parse_date, to_utc_instant
from loanlake.functions.expressions import case_when
from loanlake.functions.names import normal_name, safe_name, snake_name
from loanlake.functions.paths import file_name, regexp_extract_or_null, parent_name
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
from loanlake.sources import registry
from loanlake.sources.headers import (
    clean_columns,
    keep_columns,
    find_missing_columns,
    rename_columns,
)
from loanlake.sources.workbooks import (
    first_matching_sheet,
    any_cell_contains,
    locate_sheet_tables,
)
from loanlake.workspace import materialize

_REMITTANCE = "monthly_remittance"

# Maps each monthly statement type to the (regex, format) of the date in its file path.
_STATEMENT_DATE_FORMATS = {
    "fpi": ("([0-9]{8})", "yyyyMMdd"),
    "suspense_balance_report": (r"(?U)\b([0-9]{2}\.[0-9]{2}\.[0-9]{2})\b", "MM.dd.yy"),
    _REMITTANCE: (r"(?U)\b([0-9]{2}\.[0-9]{2}\.[0-9]{4})\b", "MM.dd.yyyy"),
}
_STATEMENT_KIND = f"""CASE
    WHEN NOT contains(file_path, 'Dogwood/Monthly') THEN '{_REMITTANCE}'
    WHEN contains(lower(file_path), 'fpi') THEN 'fpi'
    WHEN contains(lower(file_path), 'suspense') THEN 'suspense_balance_report' END"""

_TITLE_ROWS, _MARGIN_COLUMNS = 4, 2

# An insurance report row is a transaction if both of these columns are non-null.
_TRANSACTION_COLUMNS = ("loan", "trans_code")

_DATA_DATE_COLUMNS = {"data_date": "string"}


def _require_date_and_folder(files: DataFrame) -> DataFrame:
    return flag_rejected_rows(
        files, bad_name="folder IS NULL", bad_date="ingestion_date IS NULL"
    )


def _require_columns(tables: DataFrame) -> DataFrame:
    return flag_rejected_rows(tables, no_columns="size(header) = 0")


def _read_plain_workbooks(files: DataFrame, run: Run) -> Delivery:
    files = materialize(
        files.withColumn("ingestion_date", registry.extract_rule_date())
        .withColumn("data_date", registry.format_rule_date(run.day))
        .selectExpr(
            "* EXCEPT (rule)",
            *("rule.feed", "rule.source_name", "rule.folder_name AS folder"),
            "coalesce(rule.folder_name, rule.feed) AS table_name",
            "rule.sheet_name AS wanted_sheet",
        )
    )
    sheet_rows = run.grid_of(files)
    sheet_selector = expr("if(wanted_sheet IS NULL, NULL, array(wanted_sheet))")
    tables = locate_sheet_tables(
        flag_rejected_rows(files, bad_date="ingestion_date IS NULL"),
        sheet_rows,
        sheet_selector,
    )
    return build_workbook_delivery(_require_columns(clean_columns(tables)), sheet_rows)


def build_registry_workbook_feed(rules: DataFrame) -> Feed:
    """Build the feed for all workbooks whose registry rule uses the ``sheet`` reader."""
    return Feed(
        name="servicer_workbook_bronze",
        describe=lambda files: registry.with_rule(
            files.drop("file_bytes"), rules, ["file_id"]
        ),
        claims="rule.reader = 'sheet'",
        read=_read_plain_workbooks,
        columns=_DATA_DATE_COLUMNS,
    )


def _read_monthly_advances(files: DataFrame, run: Run) -> Delivery:
    sheet_rows = run.grid_of(files)
    files = files.withColumns(
        {
            "folder": regexp_extract_or_null("file_path", r"[0-9_]+(.+)\.xlsx"),
            "ingestion_date": extract_date(
                "file_path", "([0-9]{1,2}_[0-9]{1,2}_[0-9]{4})", "M_d_yyyy"
            ),
        }
    )
    files = _require_date_and_folder(with_target_table(files, "Alder", col("folder")))
    tables = clean_columns(locate_sheet_tables(files, sheet_rows), snake_name)
    return build_workbook_delivery(_require_columns(tables), sheet_rows)


def _read_monthly_statements(files: DataFrame, run: Run) -> Delivery:
    sheet_rows = run.grid_of(files)
    folder = col("folder")
    is_remittance = folder == _REMITTANCE
    statement_date = case_when(
        (folder == kind, extract_date("file_path", *date_spec))
        for kind, date_spec in _STATEMENT_DATE_FORMATS.items()
    )
    data_date = when(
        is_remittance, date_format("ingestion_date", "yyyy-MM-dd 00:00:00")
    )
    files = (
        files.withColumn("folder", expr(_STATEMENT_KIND))
        .withColumns(
            {"ingestion_date": statement_date, "created_at": to_utc_instant(run.time)}
        )
        .withColumn(
            "data_date",
            data_date.otherwise(date_format("ingestion_date", "dd/MM/yyyy")),
        )
    )
    files = with_target_table(
        files, when(is_remittance, "Repo").otherwise("dogwood"), folder
    )
    sheet_selector = when(is_remittance, first_matching_sheet("LOAN_LEVEL"))
    tables = locate_sheet_tables(
        _require_date_and_folder(files), sheet_rows, sheet_selector
    )
    return build_workbook_delivery(rename_columns(tables, safe_name), sheet_rows)


def _read_special_servicing(files: DataFrame, run: Run) -> Delivery:
    sheet_rows = run.grid_of(files)
    extension_or_copy_suffix = r"(?U)\.xlsx\z|\s+\([0-9]+\)"
    files = files.withColumns(
        {
            "folder": regexp_replace(file_name(), extension_or_copy_suffix, ""),
            "ingestion_date": parse_date(parent_name(), "yyyy-MM-dd"),
            "data_date": lit(f"{run.day:%m/%d/%Y}"),
        }
    )
    files = _require_date_and_folder(with_target_table(files, "larch", col("folder")))
    tables = locate_sheet_tables(
        files, sheet_rows, header_rule=col("row_no") == _TITLE_ROWS
    )
    tables = keep_columns(tables, lambda column: column["position"] >= _MARGIN_COLUMNS)
    return build_workbook_delivery(_require_columns(clean_columns(tables)), sheet_rows)


def _with_transaction_columns(records: DataFrame, column_names_expr: str) -> DataFrame:
    cell_exprs = (
        f"get(cell_values, int(array_position({column_names_expr}, '{name}')) - 1) AS {name}"
        for name in _TRANSACTION_COLUMNS
    )
    return records.selectExpr("*", *cell_exprs)


def _read_insurance_premiums(files: DataFrame, run: Run) -> Delivery:
    def filter_transactions(records: DataFrame) -> DataFrame:
        return _with_transaction_columns(records, "header.name").dropna(
            subset=_TRANSACTION_COLUMNS
        )

    sheet_rows = run.grid_of(files)
    files = with_target_table(files, "Merchants", "force_placed_insurance").withColumns(
        {"ingestion_date": lit(run.day), "data_date": lit(f"{run.day:%d/%m/%Y}")}
    )
    tables = locate_sheet_tables(
        files,
        sheet_rows,
        first_matching_sheet("Force Placed"),
        any_cell_contains("Loan #"),
    )
    tables = rename_columns(require_header(tables), normal_name)
    tables = tables.withColumn("missing", find_missing_columns(_TRANSACTION_COLUMNS))
    tables = flag_rejected_rows(tables, missing_columns="size(missing) > 0")
    return build_workbook_delivery(tables, sheet_rows, filter_transactions)


MONTHLY_ADVANCE_FEED = Feed(
    name="monthly_advance_bronze",
    claims="contains(file_path, 'Alder/Monthly/')",
    read=_read_monthly_advances,
)
MONTHLY_STATEMENT_FEED = Feed(
    name="monthly_statement_bronze",
    claims="""contains(file_path, 'Dogwood/Monthly')
        OR contains(file_path, 'PostPurchase/Remittance')""",
    read=_read_monthly_statements,
    columns={"data_date": "string", "created_at": "timestamp"},
    columns_of_table={_REMITTANCE: {"data_date": "timestamp_ntz"}},
)
SPECIAL_SERVICING_FEED = Feed(
    name="offset_header_bronze",
    claims="contains(file_path, 'Larch/') AND endswith(file_path, '.xlsx')",
    read=_read_special_servicing,
    columns=_DATA_DATE_COLUMNS,
)
INSURANCE_PREMIUM_FEED = Feed(
    name="force_placed_insurance_bronze",
    claims="""contains(file_path, 'Merchants/reports/')
        AND contains(lower(file_path), 'insurer') AND contains(lower(file_path), 'premium')""",
    read=_read_insurance_premiums,
    columns=_DATA_DATE_COLUMNS,
)


def servicer_workbook_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load standard servicer workbooks into bronze, as configured in the feed registry.

    Each file's rule defines its sheet, date format, ``data_date`` and folder, so adding a feed only
    requires a new registry row.
    """
    run = Run.start(spark, data_dir, output, run_time)
    bronze = build_registry_workbook_feed(
        registry.load_rules(run.table("feed_registry"))
    ).load(run)
    return bronze.records().select(
        "file_id", "feed", "folder", "ingestion_date", "data_date", *CELL_COLUMNS
    )


def monthly_advance_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load monthly workbooks from the servicer Alder, converting camelCase headers to snake_case.

    The file name starts with the month, day and year, followed by the table name.
    """
    bronze = MONTHLY_ADVANCE_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select("file_id", "folder", "ingestion_date", *CELL_COLUMNS)


def monthly_statement_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load monthly insurance, suspense and remittance workbooks, classified by file path.

    The statement type determines the sheet and date format. Insurance and suspense rows are
    timestamped with the run time; remittances store ``data_date`` as a timestamp.
    """
    bronze = MONTHLY_STATEMENT_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select(
        "file_id", "folder", "ingestion_date", "data_date", *CELL_COLUMNS
    )


def offset_header_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load special-servicing workbooks, skipping the leading title rows and margin columns.

    The ingestion date comes from the parent directory name. Copies such as ``Master Report (2)``
    are loaded into the same table as the original.
    """
    bronze = SPECIAL_SERVICING_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select(
        "file_id", "folder", "ingestion_date", "data_date", *CELL_COLUMNS
    )


def force_placed_insurance_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Find the table in each insurance premium workbook and load its transactions.

    Rows missing a loan number or transaction code, such as subtotals and notes, are filtered out.
    """
    bronze = INSURANCE_PREMIUM_FEED.load(Run.start(spark, data_dir, output, run_time))
    return _with_transaction_columns(bronze.records(), "column_names").select(
        "file_id", *_TRANSACTION_COLUMNS, "ingestion_date", "data_date", *CELL_COLUMNS
    )
