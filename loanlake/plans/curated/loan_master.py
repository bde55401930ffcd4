"""One current row per loan, merged from the daily loan administration files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from loanlake.functions.numbers import plain_number
from loanlake.plans.ingest.daily_csv import select_daily_files, read_valid_daily_files
from loanlake.sinks.upserts import MergedTable
from loanlake.sources.csv_files import explode_csv_records
from loanlake.sources.files import FILE_ORDER, split_by_arrival
from loanlake.sources.headers import expand_cells_to_columns, align_columns
from loanlake.sources.tables import read_table
from loanlake.workspace import resolve_output_folder

_MASTER_SCHEMA = """loan_number string, file_id bigint, as_of_date date, first_seen date,
    loan_status string, principal_balance double, updated_at timestamp_ntz, record_no int"""

# Sort key that determines the latest record. Stored on each row for comparison in later merges.
_RECENCY_COLUMNS = ("as_of_date", *FILE_ORDER, "record_no")
_VALUE_COLUMNS = ("loan_status", "principal_balance")


def loan_master_table(spark: SparkSession, output: str) -> MergedTable:
    path = f"{output}/curated/loan_master"
    return MergedTable(spark, path, _MASTER_SCHEMA, "loan_number", _get_latest_per_loan)


def merge_loan_files(master: MergedTable, files: DataFrame) -> None:
    """Upsert loans into the master table. Loads are idempotent and can run in any order."""
    reports = select_daily_files(files).filter(
        "source_name = 'Alder' AND folder = 'LoanAdmin'"
    )
    tables = align_columns(
        read_valid_daily_files(reports), ["Loan Number", "Status", "Prin_ Balance"]
    )
    records = (
        expand_cells_to_columns(
            explode_csv_records(tables), ["loan_number", "loan_status", "balance_text"]
        )
        .filter("loan_number IS NOT NULL")
        .selectExpr("*", "ingestion_date AS as_of_date", "ingestion_date AS first_seen")
        .withColumn("principal_balance", plain_number("balance_text"))
    )
    master.merge(_get_latest_per_loan(records))


def _get_latest_per_loan(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("loan_number")
        .agg(
            F.max(struct(*_RECENCY_COLUMNS, *_VALUE_COLUMNS)).alias("newest"),
            F.min("first_seen").alias("first_seen"),
        )
        .select("loan_number", "newest.*", "first_seen")
    )


def loan_master_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    load_cutoffs: Sequence[datetime] = (datetime(2024, 6, 15),),
) -> DataFrame:
    """Merge daily loan administration files into one current row per loan.

    Files are processed in batches ending at ``load_cutoffs``. A late or resent file never
    overwrites newer data, and loans missing from later files are retained.
    """
    master = loan_master_table(spark, resolve_output_folder(spark, output))
    for files in split_by_arrival(
        read_table(spark, data_dir, "stored_files"), load_cutoffs
    ):
        merge_loan_files(master, files)
    return master.read().select(
        "loan_number", "file_id", "as_of_date", "first_seen", *_VALUE_COLUMNS
    )
