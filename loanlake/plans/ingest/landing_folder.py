"""Ingest daily CSV files directly from a landing folder instead of the ``stored_files`` table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.plans.ingest.daily_csv import DAILY_CSV_FEED, get_daily_outcomes
from loanlake.plans.ingest.routing import get_pending_routes, quarantine_unrouted
from loanlake.plans.run import Run
from loanlake.sources.folders import list_folder, with_content
from loanlake.workspace import materialize


def ingest_landing_folder(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Incrementally load the unprocessed daily CSV files in a landing folder.

    Returns every file in the folder with its outcome and bronze row count.
    """
    run = Run.start(spark, folder, output, run_time)
    listed_files = list_folder(spark, folder)
    routes = materialize(get_pending_routes(run, listed_files, [DAILY_CSV_FEED]))
    new_files = routes.filter("job IS NOT NULL").drop("job", "refusal")
    bronze = DAILY_CSV_FEED.load_new(run, with_content(new_files, folder))
    quarantine_unrouted(run, routes)
    return listed_files.join(get_daily_outcomes(bronze), "file_id", "left").selectExpr(
        "file_path",
        "size_bytes",
        "coalesce(outcome, 'quarantined') AS outcome",
        "coalesce(row_count, 0) AS row_count",
    )
