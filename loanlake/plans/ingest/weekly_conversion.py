"""Convert the merchant servicer's weekly workbooks to CSV once a delivery is complete."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, regexp_replace

from loanlake.clock import DEFAULT_RUN_TIME, days_since_sunday
from loanlake.functions.dates import timestamp_ntz_literal
from loanlake.functions.paths import directory
from loanlake.operators.picks import top_n_per_key
from loanlake.parallel import run_concurrently
from loanlake.plans.run import Run
from loanlake.sinks.editions import publish
from loanlake.sinks.named_files import write_named_files
from loanlake.sources.files import FILE_ORDER, get_current_files
from loanlake.sources.workbooks import extract_sheet_records, locate_sheet_tables
from loanlake.workspace import materialize

IS_RAW_FILE = "startswith(file_path, 'merchant-raw/')"
# A complete delivery has at least this many files, including the year-to-date report.
FILES_PER_DELIVERY = 4
IS_TRIGGER = "contains(upper(file_path), 'YTD PRODUCTION')"


def get_recent_deliveries(files: DataFrame, since: datetime) -> DataFrame:
    """Return current raw files updated at or after ``since``, flagging complete directories."""
    recent_files = files.filter(IS_RAW_FILE).filter(
        col("updated_at") >= timestamp_ntz_literal(since)
    )
    recent_files = get_current_files(recent_files.drop("file_bytes")).withColumn(
        "directory", directory()
    )
    directory_stats = recent_files.groupBy("directory").agg(
        expr("count(*) AS file_count"), expr(f"any({IS_TRIGGER}) AS has_trigger")
    )
    return recent_files.join(directory_stats, "directory").selectExpr(
        "*", f"file_count >= {FILES_PER_DELIVERY} AND has_trigger AS is_complete"
    )


def write_sheets_as_csv(tables: DataFrame, grid: DataFrame, folder: str) -> None:
    """Write every table to its ``csv_path``: the header, then the records in sheet order."""
    tables = top_n_per_key(tables, ["csv_path"], [desc(name) for name in FILE_ORDER])
    records = extract_sheet_records(tables, grid).select(
        "csv_path", "record_no", "cell_values"
    )
    headers = tables.selectExpr(
        "csv_path", "-1 AS record_no", "header.name AS cell_values"
    )
    escaped_field_sql = (
        r"""if(cell RLIKE '[",\r\n]', '"' || replace(cell, '"', '""') || '"', cell)"""
    )
    line_sql = (
        f"array_join(transform(cell_values, cell -> {escaped_field_sql}), ',', '')"
    )
    csv_lines = headers.unionByName(records).selectExpr(
        "csv_path AS path",
        "record_no AS position",
        rf"""regexp_replace({line_sql}, r'\A\z', '""') || '\n' AS content""",
    )
    write_named_files(csv_lines, folder)


def weekly_raw_files_to_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    days_before_sunday: int = 3,
) -> DataFrame:
    """Convert a week's workbooks to CSV for each directory with a complete delivery.

    The lookback window starts ``days_before_sunday`` days before the latest Sunday. Incomplete
    directories are published to a work list.
    """
    run = Run.start(spark, data_dir, output, run_time)
    since = run_time - timedelta(days=days_since_sunday(run.day) + days_before_sunday)
    files = materialize(get_recent_deliveries(run.table("stored_files"), since))
    workbooks = files.filter("is_complete AND endswith(file_path, '.xlsx')").withColumn(
        "csv_path",
        regexp_replace(
            "file_path", r"(?s)\Amerchant-raw/(.*)\.xlsx\z", "csv-converted/$1.csv"
        ),
    )
    grid = run.grid_of(workbooks)
    tables = materialize(locate_sheet_tables(workbooks, grid))
    incomplete_deliveries = files.filter("NOT is_complete").select(
        "directory", "file_count", "has_trigger"
    )
    run_concurrently(
        spark,
        [
            partial(write_sheets_as_csv, tables, grid, run.output),
            partial(
                publish,
                spark,
                f"{run.output}/work_lists/incomplete_deliveries",
                {"directories": incomplete_deliveries.distinct()},
            ),
        ],
    )
    record_counts = extract_sheet_records(tables, grid).groupBy("file_id").count()
    return tables.join(record_counts, "file_id", "left").selectExpr(
        "file_id",
        "directory",
        "csv_path",
        "coalesce(count, 0) AS record_count",
        "coalesce(array_size(header), 0) AS column_count",
    )
