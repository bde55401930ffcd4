"""Work lists of files to fetch, backfill or reload. These jobs read only file metadata."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, desc, expr, inline, lit

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import to_utc_instant, timestamp_ntz_literal
from loanlake.functions.expressions import typed_literal
from loanlake.functions.paths import directory, file_name
from loanlake.operators.picks import top_n_per_key
from loanlake.plans.ingest.financing import CUSTODY_INVENTORY_FEED
from loanlake.plans.run import Run
from loanlake.sinks.editions import publish
from loanlake.sources.files import get_current_files
from loanlake.sources.tables import read_table
from loanlake.workspace import materialize, resolve_output_folder

# One date that searches its own month, and a first-of-month date that searches the whole year.
DEFAULT_FALLBACK_DATES = (date(2024, 6, 28), date(2024, 7, 1))


def find_event_gaps(files_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Find stored files with no creation event, and creation events with no stored file."""
    event_summary_df = (
        events_df.filter("event_type IN ('OBJECT_FINALIZE', 'OBJECT_DELETE')")
        .groupBy("file_id")
        .agg(
            expr(
                "min(if(event_type = 'OBJECT_FINALIZE', event_time, NULL)) AS announced_at"
            ),
            expr("any(event_type = 'OBJECT_DELETE') AS is_deleted"),
        )
    )
    finding_expr = """CASE
        WHEN announced_at IS NOT NULL AND file_path IS NULL
            THEN if(is_deleted, 'deleted', 'vanished')
        WHEN announced_at IS NULL AND bucket_name IN ('landing', 'dbexport')
            AND NOT endswith(file_path, '/') THEN 'never_announced' END"""
    return (
        files_df.join(event_summary_df, "file_id", "full")
        .select(
            "file_id",
            expr(finding_expr).alias("finding"),
            to_utc_instant(coalesce("updated_at", "announced_at")).alias("seen_at"),
            "bucket_name",
            "file_path",
        )
        .filter("finding IS NOT NULL")
    )


def missed_event_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """After an outage, find files with no creation event and events whose file no longer exists.

    Files with no creation event are published as a backfill work list for ingestion.
    """
    files_df, events_df = (
        read_table(spark, data_dir, name) for name in ("stored_files", "file_events")
    )
    gaps_df = materialize(find_event_gaps(files_df, events_df))
    backfill_df = gaps_df.filter("finding = 'never_announced'").drop("finding")
    publish(
        spark,
        f"{resolve_output_folder(spark, output)}/work_lists/backfill",
        {"files": backfill_df},
    )
    return gaps_df.select("file_id", "finding", "seen_at")


def remote_file_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    days: int = 7,
) -> DataFrame:
    """List recent files on servicer Elm's remote server that are missing from the landing bucket.

    Only files modified in the last ``days`` days are included. The list is published to
    ``work_lists/remote_copies`` for a separate copy process, and is empty once all are copied.
    """
    run = Run.start(spark, data_dir, output, run_time)
    files_df = run.table("stored_files").drop("file_bytes")
    recent_df = files_df.filter("bucket_name = 'remote'").filter(
        file_name().startswith("Elm_")
        & (col("updated_at") >= timestamp_ntz_literal(run_time - timedelta(days=days)))
    )
    landing_df = files_df.filter(
        "bucket_name = 'landing' AND startswith(file_path, 'Elm/')"
    )
    to_copy_df = (
        get_current_files(recent_df)
        .withColumn("target_path", concat(lit("Elm/"), file_name()))
        .join(
            landing_df.selectExpr("file_path AS target_path").distinct(),
            "target_path",
            "left_anti",
        )
        .select("file_id", "file_path", "target_path", "size_bytes")
    )
    return publish(
        spark, f"{run.output}/work_lists/remote_copies", {"files": to_copy_df}
    )["files"]


def select_fallback_files(files_df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Select the search period's two latest inventory files by name, per run date and directory."""
    search_prefixes = [
        {
            "run_date": run_date,
            "prefix": f"vault.out.{run_date:%Y}"
            + ("" if run_date.day == 1 else f"{run_date:%m}"),
        }
        for run_date in dict.fromkeys(run_dates)
    ]
    candidates_df = (
        files_df.filter(CUSTODY_INVENTORY_FEED.claims)
        .select(directory().alias("directory"), file_name().alias("file_name"))
        .distinct()
        .select(
            "*",
            inline(
                typed_literal(
                    search_prefixes, "array<struct<run_date: date, prefix: string>>"
                )
            ),
        )
        .filter("startswith(file_name, prefix)")
    )
    latest_df = top_n_per_key(
        candidates_df, ["run_date", "directory"], [desc("file_name")], 2, "pick_no"
    )
    return latest_df.select("run_date", "directory", "pick_no", "file_name")


def custody_fallback_files(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = DEFAULT_FALLBACK_DATES,
) -> DataFrame:
    """Select the two latest custody inventories per directory, to reload if no new file arrives.

    Searches the run date's month, or its year on the first of a month, which has no files yet.
    """
    return select_fallback_files(read_table(spark, data_dir, "stored_files"), run_dates)
