"""Streaming bronze ingestion. The feeds' ledgers make batch replays idempotent."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.plans.ingest import routing
from loanlake.plans.ingest.csv_feeds import RESENT_REPORT_FEED
from loanlake.plans.ingest.daily_csv import DAILY_CSV_FEED, get_daily_outcomes
from loanlake.plans.run import Run
from loanlake.sources.files import IS_CREATION_EVENT, join_to_files
from loanlake.sources.registry import load_rules
from loanlake.sources.tables import stream_table
from loanlake.streaming.runner import process_stream
from loanlake.workspace import materialize


def _process_file_notifications(
    run: Run,
    stream_name: str,
    load_files: Callable[[DataFrame], object],
    every: str | None,
) -> None:
    """Call ``load_files`` with the stored files referenced by each batch of creation events."""

    def process_batch(file_ids: DataFrame) -> None:
        load_files(
            join_to_files(run.table("stored_files"), materialize(file_ids.distinct()))
        )

    file_ids = (
        stream_table(run.spark, run.data_dir, "file_events")
        .filter(IS_CREATION_EVENT)
        .select("file_id")
    )
    process_stream(
        file_ids, process_batch, f"{run.output}/progress/{stream_name}", every=every
    )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    every: str | None = None,
) -> DataFrame:
    """Load each daily servicer file exactly once as its notification arrives.

    Redeliveries are deduplicated by the ledger, not by streaming state, so there is no time limit.
    """
    run = Run.start(spark, data_dir, output, run_time)
    _process_file_notifications(
        run, "file_ingest", partial(DAILY_CSV_FEED.load, run), every
    )
    return get_daily_outcomes(DAILY_CSV_FEED.open(run))


def stream_all_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load servicer, lender and vendor files whose notifications arrived since the last run.

    The job reads only new notifications, so it can be scheduled every few minutes. It does not run
    continuously because several feeds are stored under the run date.
    """
    run = Run.start(spark, data_dir, output, run_time)
    feeds = (
        routing.get_servicer_feeds(load_rules(run.table("feed_registry")))
        + routing.get_partner_feeds()
    )
    _process_file_notifications(
        run, "all_feeds", partial(routing.ingest_files, run, feeds=feeds), None
    )
    return routing.count_rows_per_file(run, feeds)


def stream_replace_by_date(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    every: str | None = None,
) -> DataFrame:
    """Keep the latest load per report and day as files and resends arrive out of order.

    The ledger tracks the current file for each day, so older or rejected files overwrite nothing.
    Only the partition of the affected report and day is rewritten.
    """
    run = Run.start(spark, data_dir, output, run_time)

    def process_batch(files: DataFrame) -> None:
        RESENT_REPORT_FEED.load(run, files)

    files = stream_table(spark, data_dir, "stored_files").filter(
        RESENT_REPORT_FEED.claims
    )
    process_stream(
        files, process_batch, f"{run.output}/progress/replace_by_date", every=every
    )
    bronze = RESENT_REPORT_FEED.open(run)
    return (
        bronze.row_counts()
        .join(bronze.ledger(), "file_id")
        .selectExpr("folder", "ingestion_date", "file_id", "stored_rows AS row_count")
    )
