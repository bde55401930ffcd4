"""Route storage notifications to feeds and run all servicer feeds concurrently."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.paths import resource_bucket, extract_object_path
from loanlake.operators.columns import create_literal_df, union_by_name
from loanlake.parallel import run_concurrently
from loanlake.plans.ingest import (
    asset_management,
    csv_feeds,
    financing,
    servicer_workbooks,
    uk_weekly,
    warehouse_lines,
)
from loanlake.plans.ingest.daily_csv import DAILY_CSV_FEED
from loanlake.plans.ingest.feed import Feed
from loanlake.plans.ingest.json_reports import JSON_REPORT_FEED
from loanlake.plans.run import Run
from loanlake.sinks.bronze_tables import build_table_path
from loanlake.sinks.tables import StoredTable
from loanlake.sources import registry
from loanlake.sources.files import (
    IS_CREATION_EVENT,
    filter_notified_files,
    join_to_files,
)
from loanlake.sources.tables import read_table
from loanlake.workspace import materialize, split_up


def route_events(events: DataFrame, rules: DataFrame, run_date: date) -> DataFrame:
    """Resolve the feed, date, folder and target of each distinct object-created notification."""
    creation_events = events.filter(IS_CREATION_EVENT).select(
        "event_id",
        resource_bucket("resource_name").alias("bucket_name"),
        extract_object_path("resource_name").alias("file_path"),
    )
    return (
        registry.with_rule(creation_events, rules, creation_events.columns)
        .withColumns(
            {
                "feed": col("rule.feed"),
                "ingestion_date": registry.extract_rule_date(undated=run_date),
                "folder": registry.resolve_rule_folder(),
            }
        )
        .withColumn("target", build_table_path("rule.source_name", "folder"))
        .drop("rule")
    )


def get_servicer_feeds(rules: DataFrame) -> list[Feed]:
    """Return the feeds that arrive through the shared landing notifications, largest first."""
    return [
        servicer_workbooks.build_registry_workbook_feed(rules),
        DAILY_CSV_FEED,
        JSON_REPORT_FEED,
        csv_feeds.ZIP_ARCHIVE_FEED,
        asset_management.PLAIN_SHEETS,
        asset_management.EXCLUSION_LIST_FEED,
        asset_management.FUNDING_BALANCE_FEED,
        servicer_workbooks.MONTHLY_ADVANCE_FEED,
        servicer_workbooks.MONTHLY_STATEMENT_FEED,
        servicer_workbooks.SPECIAL_SERVICING_FEED,
        servicer_workbooks.INSURANCE_PREMIUM_FEED,
        csv_feeds.RESENT_REPORT_FEED,
        csv_feeds.LATIN1_CSV_FEED,
        csv_feeds.DATABASE_EXPORT_FEED,
    ]


def get_partner_feeds() -> list[Feed]:
    """Return the lender, custodian and property-data vendor feeds."""
    return [
        warehouse_lines.TAPE_FEED,
        warehouse_lines.PAYOFF_LEDGER_FEED,
        warehouse_lines.SECURITIZED_PAYOFF_FEED,
        uk_weekly.build_weekly_sales_feed(),
        uk_weekly.WEEKLY_RATE_FEED,
        financing.ALLOCATION_FEED,
        financing.CUSTODY_INVENTORY_FEED,
        csv_feeds.PROPERTY_DATA_FEED,
    ]


def get_pending_routes(run: Run, files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per file and matching ``job`` that has not finished processing it.

    A file that matches no feed has a null ``job``, and a ``refusal`` reason if a feed's
    ``describe`` step set one.
    """
    files = flagged_files = files.drop("file_bytes").withColumn(
        "refusal", lit(None).cast("string")
    )
    # Drop the columns added by `describe` after evaluating `claims` to keep them out of shuffles.
    for describe in dict.fromkeys(feed.describe for feed in feeds):
        match_exprs = (
            f"({feed.claims}) AS _claim_{i}"
            for i, feed in enumerate(feeds)
            if feed.describe == describe
        )
        flagged_files = (
            describe(flagged_files) if describe else flagged_files
        ).selectExpr(*flagged_files.columns, *match_exprs)
    job_names_sql = ", ".join(
        f"if(_claim_{i}, '{feed.name}', NULL)" for i, feed in enumerate(feeds)
    )
    job_expr = f"explode_outer(array_compact(array({job_names_sql}))) AS job"
    routes = flagged_files.selectExpr(*files.columns, job_expr)
    processed_dfs = [
        feed.store(run).finished_files().withColumn("job", lit(feed.name))
        for feed in feeds
        if feed.store(run).exists()
    ]
    return (
        routes.join(union_by_name(processed_dfs), ["job", "file_id"], "left_anti")
        if processed_dfs
        else routes
    )


def quarantine_unrouted(run: Run, routes: DataFrame) -> None:
    """Quarantine the files from :func:`get_pending_routes` that match no feed."""
    unrouted_files = routes.filter("job IS NULL").selectExpr(
        "file_id",
        "file_path",
        "'quarantined' AS outcome",
        "coalesce(refusal, 'unrouted') reason",
    )
    quarantine_table = StoredTable(run.spark, f"{run.output}/quarantine/unrouted")
    quarantine_table.append_missing(unrouted_files, ["file_id"])


def ingest_files(run: Run, files: DataFrame, feeds: Sequence[Feed]) -> None:
    """Load the stored ``files`` into every matching feed that has not finished processing them.

    Files are routed by path only. The IDs and sheet rows of new files are read once and partitioned
    by feed. Other content is not copied: each feed reads it directly for its own ID range.
    """
    routes = materialize(get_pending_routes(run, files, feeds))
    pending_jobs = {row.job for row in routes.select("job").distinct().collect()}
    routed_ids = routes.filter("job IS NOT NULL").select("file_id", "job")
    sheet_rows = join_to_files(run.table("sheet_rows"), routed_ids, "job")
    with split_up(routed_ids, "job") as get_file_ids, split_up(
        sheet_rows, "job"
    ) as get_sheet_rows:

        def load_feed(feed: Feed) -> None:
            feed_files = join_to_files(
                run.table("stored_files"), get_file_ids(feed.name)
            )
            feed.load_new(
                replace(run, routed_grid=get_sheet_rows(feed.name)),
                feed.claimed(feed_files),
            )

        # Always run feeds with an after_load hook: an interrupted run may have left only that step.
        load_tasks = [
            partial(load_feed, feed)
            for feed in feeds
            if feed.name in pending_jobs or feed.after_load
        ]
        run_concurrently(
            run.spark, [*load_tasks, partial(quarantine_unrouted, run, routes)]
        )


def count_rows_per_file(run: Run, feeds: Sequence[Feed]) -> DataFrame:
    """Return the row count per job and file, as recorded in the ledgers.

    JSON reports use the field count, because their job returns one row per field.
    """

    def read_counts(feed: Feed) -> DataFrame:
        count_column = "field_count" if feed is JSON_REPORT_FEED else "row_count"
        entries = feed.store(run).standing()
        return entries.selectExpr(
            f"'{feed.name}' AS job", "file_id", f"{count_column} AS row_count"
        )

    started_feeds = [feed for feed in feeds if feed.store(run).exists()]
    empty_df = create_literal_df(
        run.spark, [], "job string, file_id bigint, row_count bigint"
    )
    counts = union_by_name(
        [
            empty_df,
            *run_concurrently(
                run.spark, (partial(read_counts, feed) for feed in started_feeds)
            ),
        ]
    )
    return counts.groupBy("job", "file_id").agg(F.sum("row_count").alias("row_count"))


def route_file_events(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Route each object-created notification to a feed, date and folder by the first matching rule.

    No data is loaded. The result shows where the registry routes each file; files that match no
    rule have a null feed.
    """
    rules = registry.load_rules(read_table(spark, data_dir, "feed_registry"))
    return route_events(
        read_table(spark, data_dir, "file_events"), rules, run_time.date()
    )


def ingest_all_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load every servicer file with a storage notification into bronze, regardless of format.

    Each feed tracks its progress in its own ledger and resumes from there after an interrupted run.
    """
    run = Run.start(spark, data_dir, output, run_time)
    files = filter_notified_files(run.table("stored_files"), run.table("file_events"))
    feeds = get_servicer_feeds(registry.load_rules(run.table("feed_registry")))
    ingest_files(run, files, feeds)
    return count_rows_per_file(run, feeds)
