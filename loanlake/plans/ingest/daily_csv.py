"""Ingest daily CSV reports from the servicers Alder and Birch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import extract_date
from loanlake.functions.names import safe_name
from loanlake.functions.paths import file_name, regexp_extract_or_null
from loanlake.operators.gates import filter_accepted_rows, flag_rejected_rows
from loanlake.plans.ingest.feed import CELL_COLUMNS, Feed, build_csv_delivery
from loanlake.plans.run import Run
from loanlake.sinks.bronze import Bronze, Delivery
from loanlake.sources.csv_files import parse_csv_tables
from loanlake.sources.headers import keep_columns, rename_columns

MIN_COLUMNS = 4

_IS_DAILY_FILE = "contains(file_path, 'Alder/Daily/') OR contains(file_path, 'Birch/')"


def select_daily_files(files: DataFrame) -> DataFrame:
    """Filter ``files`` to daily reports and derive the source, folder and date from each path."""
    return files.filter(_IS_DAILY_FILE).withColumns(
        {
            "source_name": expr(
                "if(contains(file_path, 'Alder/Daily/'), 'Alder', 'Birch')"
            ),
            "folder": regexp_extract_or_null(file_name(), r"(?s)\A[^_]*_(.+)\.csv\z"),
            "ingestion_date": extract_date("file_path", "([0-9]+)", "yyyyMMdd"),
        }
    )


def validate_daily_files(files: DataFrame, min_columns: int = MIN_COLUMNS) -> DataFrame:
    """Parse and validate files from :func:`select_daily_files`, sanitizing their column names.

    ``reason`` holds the first check that each file fails.
    """
    tables = keep_columns(
        parse_csv_tables(files), lambda entry: ~entry["name"].startswith("Unnamed")
    )
    validated = flag_rejected_rows(
        tables,
        bad_date="ingestion_date IS NULL",
        bad_name="folder IS NULL",
        broken="is_broken",
        empty="row_count = 0 OR size(header) = 0",
        few_columns=f"size(header) < {min_columns}",
    )
    return rename_columns(validated, safe_name)


def read_valid_daily_files(files: DataFrame) -> DataFrame:
    """Return CSV tables for the files from :func:`select_daily_files` that pass validation."""
    return filter_accepted_rows(validate_daily_files(files))


def _read(files: DataFrame, run: Run) -> Delivery:
    tables = validate_daily_files(select_daily_files(files)).selectExpr(
        "*",
        "folder AS table_name",
        "date_format(ingestion_date, 'MM/dd/yyyy') AS data_date",
    )
    return build_csv_delivery(tables)


DAILY_CSV_FEED = Feed(
    name="daily_servicer_csv_bronze",
    claims=_IS_DAILY_FILE,
    read=_read,
    columns={"data_date": "string"},
)


def get_daily_outcomes(bronze: Bronze) -> DataFrame:
    """Return the load outcome and bronze row count for each processed daily file."""
    return (
        bronze.ledger()
        .join(bronze.row_counts(), "file_id", "left")
        .selectExpr(
            "file_id",
            "outcome",
            "if(outcome = 'loaded', folder, NULL) AS folder",
            "if(outcome = 'loaded', ingestion_date, NULL) AS ingestion_date",
            "coalesce(stored_rows, 0) AS row_count",
        )
    )


def daily_servicer_csv_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load daily servicer CSV files that pass data quality checks into all-string bronze tables.

    The file name determines the ingestion date and target table. Unnamed columns are dropped.
    """
    bronze = DAILY_CSV_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select(
        "file_id", "source_name", "folder", "ingestion_date", "data_date", *CELL_COLUMNS
    )
