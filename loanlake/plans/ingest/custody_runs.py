"""Daily load of new custody inventories, falling back to the latest stored ones if none arrived."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from loanlake import storage
from loanlake.functions.paths import directory, file_name
from loanlake.operators.columns import union_by_name
from loanlake.operators.joins import prepare_for_skew_join
from loanlake.plans.controls.work_lists import select_fallback_files
from loanlake.plans.ingest.financing import CUSTODY_INVENTORY_FEED
from loanlake.plans.run import Run
from loanlake.sources.files import get_current_files
from loanlake.workspace import materialize, resolve_output_folder

DEFAULT_RUN_DATES = (date(2024, 6, 27), date(2024, 6, 28), date(2024, 7, 1))


def select_inventories_for_run(
    files: DataFrame, run_date: date, previous_run_date: date | None
) -> DataFrame:
    """Select the inventory files to load on ``run_date``. ``is_new`` is false for fallback files."""
    updated_date = to_date("updated_at")
    available_files = (
        files.drop("file_bytes")
        .filter(CUSTODY_INVENTORY_FEED.claims)
        .filter(updated_date <= run_date)
    )
    inventories = get_current_files(available_files).withColumns(
        {
            "directory": directory(),
            "file_name": file_name(),
            "is_new": (
                lit(True)
                if previous_run_date is None
                else updated_date > previous_run_date
            ),
        }
    )
    new_files = inventories.filter("is_new")
    fallback_keys = select_fallback_files(available_files, [run_date]).join(
        prepare_for_skew_join(new_files.select("directory").distinct()),
        "directory",
        "left_anti",
    )
    fallback_files = inventories.join(
        fallback_keys, ["directory", "file_name"], "left_semi"
    )
    return new_files.unionByName(fallback_files).drop("directory", "file_name")


def custody_daily_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_dates: Sequence[date] = DEFAULT_RUN_DATES,
) -> DataFrame:
    """Load each directory's new custody inventories, or its latest stored ones if none arrived.

    Each run considers files updated on or before its date and reads the previous run date from the
    output. A file selected again is loaded only if its rows are missing. Returns the files selected
    by each run and the reason for each.
    """
    output = resolve_output_folder(spark, output)
    run_log_path = f"{output}/control/custody_runs"
    results = []
    for run_date in sorted(set(run_dates)):
        run = Run(spark, data_dir, output, datetime.combine(run_date, time()))
        earlier_dates = [
            d
            for d in map(
                date.fromisoformat, storage.list_child_names(spark, run_log_path)
            )
            if d < run_date
        ]
        previous_run_date = max(earlier_dates, default=None)
        selected_files = materialize(
            select_inventories_for_run(
                run.table("stored_files"), run_date, previous_run_date
            )
        )
        bronze = CUSTODY_INVENTORY_FEED.load(run, selected_files.drop("is_new"))
        storage.create_marker(spark, f"{run_log_path}/{run_date}")
        run_summary = selected_files.join(
            bronze.row_counts(), "file_id", "left"
        ).selectExpr(
            f"DATE '{run_date}' AS run_date",
            "file_id",
            "file_path",
            "if(is_new, 'delivered', 'fallback') AS reason",
            "coalesce(stored_rows, 0) AS row_count",
        )
        # Materialize now because the next run may overwrite the files these counts are read from.
        results.append(materialize(run_summary))
    return union_by_name(results)
