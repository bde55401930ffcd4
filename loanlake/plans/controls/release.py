"""Release gate: reports are published only if a load has finished and no stop marker exists."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanlake import storage
from loanlake.clock import DEFAULT_RUN_TIME, Period
from loanlake.operators.columns import union_by_name
from loanlake.plans.run import Run
from loanlake.sources.tables import read_table

# Cutoffs in office local time. The midday and evening loads finish at or after these times.
MIDDAY, EVENING = "12:30", "17:30"


def compute_release_decisions(
    run_log_df: DataFrame, files_df: DataFrame, period: Period
) -> DataFrame:
    """Compute the release decision per date and cutoff in ``period``, even on days with no runs."""

    def filter_to_period(df: DataFrame, timestamp_col: str) -> DataFrame:
        start, end = (f"TIMESTAMP_NTZ '{day} 00:00:00'" for day in period)
        return df.filter(
            f"{timestamp_col} >= {start} AND {timestamp_col} < {end} + INTERVAL 1 DAY"
        ).selectExpr(f"date({timestamp_col}) AS report_date", timestamp_col)

    calendar_df = run_log_df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(sequence(DATE '{period.first}', DATE '{period.last}')) AS report_date"
    )
    runs_df = filter_to_period(run_log_df, "run_finished_time")
    markers_df = files_df.filter(
        "bucket_name = 'control' AND endswith(file_path, '.log')"
    )
    return (
        union_by_name(
            [calendar_df, runs_df, filter_to_period(markers_df, "updated_at")]
        )
        .selectExpr("*", f"explode(array('{MIDDAY}', '{EVENING}')) AS cutoff")
        .groupBy("report_date", "cutoff")
        .agg(
            expr(
                "count_if(date_format(run_finished_time, 'HH:mm') >= cutoff) AS finished_runs"
            ),
            expr("count(updated_at) AS stop_markers"),
        )
        .selectExpr("*", "finished_runs > 0 AND stop_markers = 0 AS is_released")
    )


def stop_marker_path(output_dir: str, day: date) -> str:
    """Return the path of the marker file the freshness check writes to block a day's reports."""
    return f"{output_dir}/control/{day}-file-checker.log"


def is_released(run: Run, day: date, cutoff: str) -> bool:
    """Return whether ``day`` is released. A marker not yet in the file inventory also blocks it."""
    if storage.exists(run.spark, stop_marker_path(run.output, day)):
        return False
    decisions_df = compute_release_decisions(
        run.table("run_log"), run.table("stored_files"), Period(day, day)
    )
    return dict(decisions_df.select("cutoff", "is_released").collect())[cutoff]


def report_release_gate(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return year-to-date report release decisions for each day and cutoff.

    A day is released if a warehouse load finished at or after the cutoff and no stop marker was
    written that day. Report jobs check a single day with :func:`is_released`.
    """
    return compute_release_decisions(
        read_table(spark, data_dir, "run_log"),
        read_table(spark, data_dir, "stored_files"),
        Period(date(run_time.year, 1, 1), run_time.date()),
    )
