"""Data freshness checks for registered feeds."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from loanlake import storage
from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.paths import file_name
from loanlake.plans.controls.release import stop_marker_path
from loanlake.plans.run import Run
from loanlake.sources.registry import load_rules, with_watching_feeds
from loanlake.workspace import materialize


def get_latest_deliveries(files_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each feed's file count and latest file (smallest path on ties). Supports streaming."""
    age_expr = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - updated_at"
    return (
        with_watching_feeds(files_df, rules_df)
        .groupBy("feed")
        .agg(
            expr("count(*) AS file_count"),
            expr("max(updated_at) AS latest_at"),
            expr(f"min(struct({age_expr} AS age, file_path)).file_path AS latest_path"),
        )
    )


def check_feed_freshness(
    registry_df: DataFrame, deliveries_df: DataFrame, run_date: date
) -> DataFrame:
    """Join registered feeds to deliveries and classify as ``missing``, ``stale`` or ``fresh``."""
    return registry_df.join(deliveries_df, "feed", "left").selectExpr(
        "* EXCEPT (file_count)",
        "coalesce(file_count, 0) AS file_count",
        f"""CASE
            WHEN latest_at IS NULL THEN 'missing'
            WHEN datediff(DATE '{run_date}', date(latest_at)) > buffer_days THEN 'stale'
            ELSE 'fresh' END AS freshness""",
    )


def source_freshness_check(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    check_set: str | None = None,
    stop_reports: bool = True,
) -> DataFrame:
    """Return the stale or missing feeds in ``check_set``, or in all sets if it is omitted.

    If any are found and ``stop_reports`` is set, write a marker to block the day's gated reports.
    """
    run = Run.start(spark, data_dir, output, run_time)
    registry_df = run.table("feed_registry")
    if check_set is not None:
        registry_df = registry_df.filter(col("check_set") == check_set)
    deliveries_df = get_latest_deliveries(
        run.table("stored_files"), load_rules(registry_df)
    )
    overdue_df = materialize(
        check_feed_freshness(registry_df, deliveries_df, run.day)
        .filter("freshness <> 'fresh'")
        .select(
            "feed",
            "check_set",
            "buffer_days",
            coalesce(file_name("latest_path"), lit("No files found")).alias(
                "latest_file"
            ),
            expr("coalesce(string(date(latest_at)), 'N/A') AS last_modified"),
        )
    )
    if stop_reports and not overdue_df.isEmpty():
        storage.create_marker(spark, stop_marker_path(run.output, run.day))
    return overdue_df
