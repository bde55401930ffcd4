"""Capture files from a landing folder into the input tables that all other jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanlake import storage
from loanlake.operators.joins import broadcast_if_small
from loanlake.operators.ordering import with_global_row_number
from loanlake.sinks.tables import StoredTable
from loanlake.sources.files import join_to_files
from loanlake.sources.folders import list_folder, with_content
from loanlake.sources.xlsx_files import (
    get_valid_workbook_ids,
    extract_workbook_parts,
    parse_workbook_rows,
)
from loanlake.workspace import materialize, resolve_output_folder, staged

_IS_WORKBOOK = "endswith(lower(file_path), '.xlsx')"

# Composite key that identifies a version of a file.
_FILE_VERSION_KEY = ["bucket_name", "file_path", "updated_at", "size_bytes"]


def with_file_ids(listed_files: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Assign each listed file its existing ``file_id`` (flagged by ``is_stored``) or a new one.

    New IDs start after the highest stored ID and follow path order. Each capture, and each feed's
    files within it, thus form an ID range that lets the Parquet reader skip all other content.
    """
    stored_files = stored_files.select(
        "file_id", *_FILE_VERSION_KEY, lit(True).alias("is_stored")
    )
    joined = materialize(
        listed_files.select(_FILE_VERSION_KEY).join(
            stored_files, _FILE_VERSION_KEY, "left"
        )
    )
    (next_id,) = stored_files.selectExpr("coalesce(max(file_id), 0) + 1").first()
    numbered = with_global_row_number(
        joined.filter("file_id IS NULL").drop("file_id"), ["file_path"], "file_id"
    )
    new_files = numbered.selectExpr(
        f"file_id + {next_id} AS file_id", *_FILE_VERSION_KEY, "false AS is_stored"
    )
    return new_files.unionByName(joined.filter("is_stored"))


def capture_folder(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    bucket_name: str = "landing",
) -> DataFrame:
    """Add a folder's new and changed files to ``stored_files``, ``sheet_rows`` and ``file_events``.

    A corrupt workbook is stored as raw bytes and gets a quarantine entry instead of a file event.
    Quarantine entries and events are written last, and a file counts as new until it has one, so
    an interrupted run is safe to retry. Returns the new files.
    """
    output = resolve_output_folder(spark, output)
    files_table, sheet_rows_table, events_table = (
        StoredTable(spark, f"{output}/{name}.parquet")
        for name in ("stored_files", "sheet_rows", "file_events")
    )
    quarantine_table = StoredTable(spark, f"{output}/quarantine/capture")
    listed_files = list_folder(spark, folder, bucket_name)
    processed_ids = events_table.read("file_id bigint").union(
        quarantine_table.read("file_id bigint")
    )
    files_with_ids = with_file_ids(listed_files, files_table.read(listed_files.schema))
    new_files = materialize(files_with_ids.join(processed_ids, "file_id", "left_anti"))
    if events_table.exists() and new_files.isEmpty():
        return new_files.drop("is_stored")

    with staged(with_content(new_files, folder)) as files:
        workbook_parts = extract_workbook_parts(files.filter(_IS_WORKBOOK))
        corrupt_files = materialize(
            new_files.filter(_IS_WORKBOOK)
            .join(get_valid_workbook_ids(workbook_parts), "file_id", "left_anti")
            .selectExpr(
                "file_id",
                "file_path",
                "'quarantined' outcome",
                "'damaged_workbook' reason",
            )
        )
        quarantine_reasons = broadcast_if_small(
            corrupt_files.select("file_id", "reason"), corrupt_files.count()
        )
        content_expr = (
            f"if({_IS_WORKBOOK} AND reason IS NULL, NULL, file_bytes) AS file_bytes"
        )
        files_to_store = files.filter("NOT is_stored").join(
            quarantine_reasons, "file_id", "left"
        )
        sorted_files = files_to_store.selectExpr(
            *listed_files.columns, content_expr
        ).sortWithinPartitions("file_id")
        storage.create_writer(sorted_files).mode("append").parquet(files_table.path)

    parsed_rows = parse_workbook_rows(
        workbook_parts.join(quarantine_reasons, "file_id", "left_anti")
    )
    existing_rows = join_to_files(sheet_rows_table.read(parsed_rows.schema), new_files)
    missing_rows = parsed_rows.join(
        existing_rows, ["file_id", "sheet_no", "row_no"], "left_anti"
    )
    sheet_rows_table.append(missing_rows.select(parsed_rows.columns))
    quarantine_table.append_missing(corrupt_files, ["file_id"])
    events_table.append(
        new_files.join(quarantine_reasons, "file_id", "left_anti").selectExpr(
            "file_id AS event_id",
            "'OBJECT_FINALIZE' AS event_type",
            "file_id",
            "'projects/_/buckets/' || bucket_name || '/objects/' || file_path AS resource_name",
            "updated_at AS event_time",
            "updated_at AS published_at",
        )
    )
    return new_files.drop("is_stored")
