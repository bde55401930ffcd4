"""CSV feeds with custom handling: database dumps, Latin-1, resends, vendor data and archives."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, expr, lit, replace

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import extract_date, to_utc_instant
from loanlake.functions.formats import NULL_TEXT, replace_with_spaces
from loanlake.functions.names import safe_name
from loanlake.functions.paths import (
    file_name,
    find_first_substring,
    regexp_extract_or_null,
)
from loanlake.operators.gates import flag_rejected_rows
from loanlake.plans.ingest.feed import (
    CELL_COLUMNS,
    Feed,
    build_csv_delivery,
    with_target_table,
)
from loanlake.plans.run import Run
from loanlake.sinks.bronze import Delivery
from loanlake.sinks.ledger import keep_latest_per
from loanlake.sources.archives import extract_zip_members
from loanlake.sources.csv_files import parse_csv_tables, parse_csv_tables_lenient
from loanlake.sources.headers import clean_columns, rename_columns

# The property-data vendor's datasets, in the order they are matched against a file path.
PROPERTY_DATASETS = (
    "block_group_distribution",
    "sales_history",
    "listing_status",
    "property_info",
    "value_info",
    "test_tbd",
)

_DATA_DATE_COLUMNS = {"data_date": "string"}

_REPORT_NAME_PATTERN = r"(?s)[0-9]{8}_(.+)\.csv"


def extract_property_dataset() -> Column:
    return find_first_substring("file_path", PROPERTY_DATASETS)


def _fill_null_text(cell: Column) -> Column:
    return coalesce(cell, lit(NULL_TEXT))


def _read_database_export(files: DataFrame, run: Run) -> Delivery:
    files = files.withColumns(
        {
            "folder": regexp_extract_or_null("file_path", r"dbo/([^/]+)/[^/]+\.csv"),
            "ingestion_date": lit(run.day),
            "data_date": lit(f"{run.day:%m/%d/%Y}"),
        }
    )
    files = flag_rejected_rows(
        with_target_table(files, "dbexport", col("folder")), bad_name="folder IS NULL"
    )
    return build_csv_delivery(parse_csv_tables(files))


def _read_latin1(files: DataFrame, run: Run) -> Delivery:
    file_date = extract_date("file_path", "([0-9]{8})", "yyyyMMdd")
    files = files.withColumns(
        {
            "folder": regexp_extract_or_null("file_path", r"(?U)(\w+)_[0-9]{8}\.csv"),
            "ingestion_date": file_date,
            "data_date": date_format(file_date, "dd/MM/yyyy"),
        }
    )
    files = flag_rejected_rows(
        files, bad_date="ingestion_date IS NULL", bad_name="folder IS NULL"
    )
    tables = parse_csv_tables(
        with_target_table(files, "Merchants", col("folder")), "ISO-8859-1"
    )
    return build_csv_delivery(clean_columns(tables))


def _read_resent_reports(files: DataFrame, run: Run) -> Delivery:
    files = files.withColumns(
        {
            "folder": regexp_extract_or_null(file_name(), r"(?s)\A(.*)_"),
            "ingestion_date": extract_date("file_path", "([0-9]{6})", "MMddyy"),
        }
    )
    files = flag_rejected_rows(
        files, bad_date="ingestion_date IS NULL", bad_name="folder IS NULL"
    )
    tables = parse_csv_tables(with_target_table(files, "Elm", "reports"))
    return build_csv_delivery(rename_columns(tables, safe_name), _fill_null_text)


def _read_property_data(files: DataFrame, run: Run) -> Delivery:
    files = files.withColumns(
        {
            "dataset": extract_property_dataset(),
            "ingestion_date": lit(run.day),
            "valid_from": to_utc_instant(run.time),
            "isactive": lit(True),
        }
    )
    files = flag_rejected_rows(
        with_target_table(files, "property-data", col("dataset")),
        bad_name="dataset IS NULL",
    )
    return build_csv_delivery(parse_csv_tables(files), _fill_null_text)


def _read_archives(files: DataFrame, run: Run) -> Delivery:
    dated_files = files.withColumn(
        "ingestion_date", extract_date(file_name(), "([0-9]{8})", "yyyyMMdd")
    )
    archives = dated_files.selectExpr(
        "* EXCEPT (file_bytes)",
        "if(ingestion_date IS NULL, NULL, file_bytes) AS file_bytes",
        "date_format(ingestion_date, 'MM/dd/yyyy') AS data_date",
    )

    def is_report(member: str) -> bool:
        return bool(
            re.fullmatch(
                _REPORT_NAME_PATTERN, member.rpartition("/")[2].replace("ByClient", "")
            )
        )

    report_name = replace(file_name("member"), lit("ByClient"))
    members = extract_zip_members(archives, is_report).withColumns(
        {
            "part": expr("coalesce(string(member_no), '')"),
            "folder": regexp_extract_or_null(
                report_name, rf"\A{_REPORT_NAME_PATTERN}\z"
            ),
        }
    )
    members = flag_rejected_rows(
        with_target_table(members, "Cedar", col("folder")),
        bad_date="ingestion_date IS NULL",
        unreadable_archive="NOT is_readable",
        empty="member IS NULL",
        bad_name="folder IS NULL",
    )
    return build_csv_delivery(
        parse_csv_tables_lenient(members),
        lambda cell: replace_with_spaces(cell, "\r\n"),
    )


DATABASE_EXPORT_FEED = Feed(
    name="database_export_bronze",
    claims="bucket_name = 'dbexport'",
    read=_read_database_export,
    columns=_DATA_DATE_COLUMNS,
)
LATIN1_CSV_FEED = Feed(
    name="latin1_daily_csv_bronze",
    claims="contains(file_path, 'Merchants/reports/DailyFiles')",
    read=_read_latin1,
    columns=_DATA_DATE_COLUMNS,
)
# Report names include the loan book, so reports are partitions of one table, not separate tables.
RESENT_REPORT_FEED = Feed(
    name="replace_by_date_bronze",
    claims="contains(file_path, 'Elm/')",
    read=_read_resent_reports,
    policy=keep_latest_per("folder", "ingestion_date"),
    split_by="folder",
)
PROPERTY_DATA_FEED = Feed(
    name="property_data_bronze",
    claims="startswith(file_path, 'property-data/input/') AND endswith(file_path, '.csv')",
    read=_read_property_data,
    columns={"valid_from": "timestamp", "isactive": "boolean"},
)
ZIP_ARCHIVE_FEED = Feed(
    name="zip_archive_bronze",
    claims="contains(file_path, 'Cedar/') AND endswith(file_path, '.zip')",
    read=_read_archives,
    columns=_DATA_DATE_COLUMNS,
)


def database_export_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load CSV dumps of an operational database, one bronze table per source table.

    Dumps are undated, so the run date is used as the ingestion date. Column names are preserved.
    """
    bronze = DATABASE_EXPORT_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select(
        "file_id", "folder", "ingestion_date", "data_date", *CELL_COLUMNS
    )


def latin1_daily_csv_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the merchant servicer's daily ISO-8859-1 files, preserving accented characters.

    Decoding as UTF-8 would mark any file with an accent as malformed. The file name prefix before
    the date determines the table, and columns containing only margin notes are dropped.
    """
    bronze = LATIN1_CSV_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select(
        "file_id", "folder", "ingestion_date", "data_date", *CELL_COLUMNS
    )


def replace_by_date_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the servicer Elm's daily reports; a resent file overwrites that report for its date.

    A rejected resend leaves existing data intact. Missing values are stored as the string ``nan``.
    Data is partitioned by report and date, so a resend does not affect other reports' files.
    """
    bronze = RESENT_REPORT_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select("file_id", "folder", "ingestion_date", *CELL_COLUMNS)


def property_data_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load a property-data vendor's files, one table per dataset, valid from the run time.

    The dataset is the first known name matched in the path; files with no match are quarantined.
    Missing values are stored as the string ``nan``.
    """
    bronze = PROPERTY_DATA_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select(
        "file_id", "dataset", "ingestion_date", "valid_from", "isactive", *CELL_COLUMNS
    )


def zip_archive_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Extract the servicer Cedar's archives and load each CSV member into its own bronze table.

    A line with too many fields is quarantined and the rest of its member is loaded. Likewise, a
    corrupt member does not affect the rest of the archive.
    """
    bronze = ZIP_ARCHIVE_FEED.load(Run.start(spark, data_dir, output, run_time))
    return bronze.records().select(
        "file_id", "member", "folder", "ingestion_date", "data_date", *CELL_COLUMNS
    )
