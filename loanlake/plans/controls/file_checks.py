"""Validation, header profiling and column type inference for delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, min_by, struct

from loanlake.functions import names
from loanlake.functions.numbers import is_plain_number
from loanlake.functions.paths import directory
from loanlake.operators.ordering import range_partition_and_sort, with_adjacent_value
from loanlake.plans.ingest.csv_feeds import PROPERTY_DATA_FEED
from loanlake.plans.ingest.daily_csv import (
    MIN_COLUMNS,
    select_daily_files,
    validate_daily_files,
    read_valid_daily_files,
)
from loanlake.sinks.tables import StoredTable
from loanlake.sources.csv_files import explode_csv_records, parse_valid_csv_tables
from loanlake.sources.files import FILE_ORDER
from loanlake.sources.headers import keep_columns
from loanlake.sources.tables import read_table
from loanlake.workspace import materialize, resolve_output_folder

_NAME_RULES = (
    names.safe_name,
    names.snake_name,
    names.squeezed_name,
    names.normal_name,
)


def detect_column_changes(headers_df: DataFrame) -> DataFrame:
    """Find columns added, removed or moved from ``previous.column_names`` to ``column_names``."""
    position_template = "int(nullif(array_position({}, column_name), 0)) - 1"
    return (
        headers_df.filter("previous.column_names <> column_names")
        .selectExpr(
            "*",
            "explode(array_union(previous.column_names, column_names)) AS column_name",
        )
        .selectExpr(
            "*",
            f"{position_template.format('previous.column_names')} AS old_position",
            f"{position_template.format('column_names')} AS new_position",
        )
        .filter("NOT old_position <=> new_position")
        .selectExpr(
            "*",
            """CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed'
                ELSE 'moved' END AS change_kind""",
        )
    )


def infer_column_types(tables_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each CSV table."""
    cells_df = explode_csv_records(tables_df, keep_empty=True).selectExpr(
        "file_id",
        "record_no",
        "posexplode(arrays_zip(header.name, cell_values)) AS (column_no, pair)",
    )
    cells_df = cells_df.selectExpr(
        "*", "pair.name AS column_name", "pair.cell_values AS cell"
    )
    inferred_type = """CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN every(lower(cell) IN ('true', 'false')) THEN 'boolean'
        WHEN NOT every(is_number) THEN 'string'
        WHEN any(is_number AND (contains(cell, '.') OR try_cast(cell AS bigint) IS NULL))
            THEN 'double'
        ELSE 'integer' END"""
    return (
        cells_df.withColumn("is_number", is_plain_number("cell"))
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            expr(f"{inferred_type} AS inferred_type"),
            expr("count(cell) AS filled_count"),
            expr("count(record_no) - count(cell) AS null_count"),
        )
    )


def file_quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    min_columns: int = MIN_COLUMNS,
) -> DataFrame:
    """Validate every daily servicer file before loading, and quarantine those that fail.

    ``verdict`` names the first failed check: date, name, readability, emptiness, then
    ``min_columns``. The load applies the same checks, so this job serves as its dry run.
    """
    files_df = select_daily_files(read_table(spark, data_dir, "stored_files"))
    validation_df = materialize(
        validate_daily_files(files_df, min_columns).selectExpr(
            "file_id",
            "file_path",
            "coalesce(reason, 'passed') AS verdict",
            "if(is_broken, NULL, row_count) AS record_count",
            "if(is_broken, NULL, size(header)) AS column_count",
        )
    )
    quarantine = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/quarantine/file_quality_gate"
    )
    quarantine.append_missing(
        validation_df.filter("verdict <> 'passed'"), ["file_id", "verdict"]
    )
    return validation_df


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed or moved between consecutive files of a daily report.

    The bronze layer accepts any header, so a servicer's schema drift would otherwise go unnoticed
    until something downstream breaks. Files are compared within the same directory and report.
    """
    valid_df = read_valid_daily_files(
        select_daily_files(read_table(spark, data_dir, "stored_files"))
    )
    order_by = ["ingestion_date", *FILE_ORDER]
    headers_df = valid_df.select(
        directory().alias("directory"),
        "folder",
        *order_by,
        col("header.name").alias("column_names"),
    )
    report_keys = ["directory", "folder"]
    sorted_df = range_partition_and_sort(
        materialize(headers_df), [*report_keys, *order_by]
    )
    lagged_df = with_adjacent_value(
        sorted_df, "previous", struct("file_id", "column_names"), report_keys
    )
    return detect_column_changes(lagged_df).selectExpr(
        "file_id",
        "column_name",
        "previous.file_id AS previous_file_id",
        "folder",
        "ingestion_date",
        "change_kind",
        "old_position",
        "new_position",
    )


def header_name_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw workbook column name with the result of each normalization rule.

    This shows the column names a feed would get under each rule, and which names would collide.
    """
    return (
        read_table(spark, data_dir, "sheet_rows")
        .groupBy("file_id", "sheet_no")
        .agg(min_by("cells", "row_no").alias("header"))
        .selectExpr("explode(header) AS raw_name")
        .filter("raw_name <> ''")
        .groupBy("raw_name")
        .agg(count("*").alias("occurrences"))
        .withColumns(
            {rule.__name__: rule("raw_name") for rule in (names.is_kept, *_NAME_RULES)}
        )
    )


def drop_repeated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate columns by name in pivot exports and Birch files, keeping the first occurrence.

    Exports reuse names for helper columns regardless of their values. Blank names do not count as
    duplicates. ``dropped_count`` is the number of columns removed from each file.
    """
    files_df = read_table(spark, data_dir, "stored_files").filter(
        "startswith(file_path, 'saved-reports/trend_pivot/') OR startswith(file_path, 'Birch/')"
    )
    tables_df = parse_valid_csv_tables(files_df).selectExpr(
        "*", "size(filter(header, entry -> entry.is_repeat)) AS dropped_count"
    )
    return explode_csv_records(
        keep_columns(tables_df, lambda entry: ~entry["is_repeat"])
    ).selectExpr(
        "file_id", "dropped_count", "header.name AS column_names", "cell_values"
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for every property-data file from all values, without sampling.

    The bronze layer stores strings; this shows which columns can safely be cast downstream and
    which are always empty.
    """
    files_df = read_table(spark, data_dir, "stored_files").filter(
        PROPERTY_DATA_FEED.claims
    )
    return infer_column_types(parse_valid_csv_tables(files_df))
