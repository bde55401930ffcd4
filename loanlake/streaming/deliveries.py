"""Monitor file arrivals for feed freshness and weekly delivery completeness."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, expr, isnotnull, to_date

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import to_utc_instant, week_start
from loanlake.functions.paths import directory
from loanlake.operators.picks import top_n_per_key
from loanlake.plans.controls.freshness import (
    check_feed_freshness,
    get_latest_deliveries,
)
from loanlake.plans.ingest.weekly_conversion import (
    FILES_PER_DELIVERY,
    IS_RAW_FILE,
    IS_TRIGGER,
)
from loanlake.plans.run import Run
from loanlake.sinks.editions import get_current_edition, publish, read_published
from loanlake.sinks.tables import StoredTable
from loanlake.sources.registry import load_rules
from loanlake.sources.tables import stream_table
from loanlake.streaming.runner import process_stream
from loanlake.workspace import resolve_output_folder

_DELIVERY_KEY = ["directory", "week_start"]
_RELEASES_SCHEMA = """directory string, week_start date, file_count bigint, has_trigger boolean,
    released_at timestamp"""


def compute_delivery_releases(arrivals: DataFrame) -> DataFrame:
    """Compute when each delivery first had both four distinct paths and a trigger file."""
    paths = arrivals.groupBy(*_DELIVERY_KEY, "file_path").agg(
        F.min("updated_at").alias("landed_at")
    )
    threshold_times = (
        top_n_per_key(
            paths, _DELIVERY_KEY, [asc("landed_at")], FILES_PER_DELIVERY, "place"
        )
        .filter(f"place = {FILES_PER_DELIVERY}")
        .selectExpr(*_DELIVERY_KEY, "landed_at AS enough_at")
    )
    release_time = "CASE enough_at > trigger_at WHEN true THEN enough_at WHEN false THEN trigger_at END"
    return (
        paths.groupBy(_DELIVERY_KEY)
        .agg(
            count("*").alias("file_count"),
            expr(f"min(if({IS_TRIGGER}, landed_at, NULL)) AS trigger_at"),
        )
        .join(threshold_times, _DELIVERY_KEY, "left")
        .select(
            *_DELIVERY_KEY,
            "file_count",
            isnotnull("trigger_at").alias("has_trigger"),
            to_utc_instant(expr(release_time)).alias("released_at"),
        )
    )


def stream_weekly_barrier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Release each weekly delivery once four files have arrived, including the year-to-date file.

    The arrival log is partitioned by week, and each batch recomputes only the affected weeks. The
    result has one record per directory and week; ``released_at`` is null until it is complete.
    """
    output = resolve_output_folder(spark, output)
    log = StoredTable(spark, f"{output}/deliveries/arrivals", ("week_start",))
    releases = StoredTable(spark, f"{output}/deliveries/releases", ("week_start",))

    def process_batch(arrivals: DataFrame) -> None:
        weeks = [
            row.week_start for row in arrivals.select("week_start").distinct().collect()
        ]
        week_filter = col("week_start").isin(weeks)
        log.append_missing(arrivals, ["file_id"], week_filter)
        releases.replace_partitions(
            compute_delivery_releases(log.read(arrivals.schema).filter(week_filter))
        )

    files = stream_table(spark, data_dir, "stored_files").filter(IS_RAW_FILE)
    arrivals = files.select(
        "file_id",
        "file_path",
        "updated_at",
        directory().alias("directory"),
        week_start(to_date("updated_at"), "Thursday").alias("week_start"),
    )
    process_stream(
        arrivals, process_batch, f"{output}/progress/weekly_barrier", every=every
    )
    return releases.read(_RELEASES_SCHEMA)


def stream_feed_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Update each expected feed's latest delivery and freshness status as files arrive.

    Streaming state is one row per feed. Feeds go stale when nothing arrives, so the job runs on a
    schedule and checks known deliveries against the run date even when there are no new files.
    """
    run = Run.start(spark, data_dir, output, run_time)
    registry = run.table("feed_registry")
    folder = f"{run.output}/deliveries/freshness"
    files = stream_table(spark, data_dir, "stored_files")
    deliveries = get_latest_deliveries(files, load_rules(registry))

    def publish_freshness(latest_deliveries: DataFrame) -> None:
        status = check_feed_freshness(registry, latest_deliveries, run.day).select(
            "feed",
            "file_count",
            to_utc_instant("latest_at").alias("latest_at"),
            "latest_path",
            "freshness",
        )
        publish(spark, folder, {"status": status, "deliveries": latest_deliveries})

    prev_edition = get_current_edition(spark, folder)
    checkpoint_dir = f"{run.output}/progress/feed_freshness"
    process_stream(
        deliveries, publish_freshness, checkpoint_dir, output_mode="complete"
    )
    if get_current_edition(spark, folder) == prev_edition:
        publish_freshness(
            StoredTable(spark, f"{prev_edition or folder}/deliveries").read(
                deliveries.schema
            )
        )
    return read_published(spark, folder)["status"]
