"""Incremental month-end delinquency rollup by bucket and product, using a processed-file bookmark."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, lit, when, zeroifnull

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import timestamp_ntz_literal
from loanlake.functions.expressions import typed_literal
from loanlake.parallel import run_concurrently
from loanlake.sinks.tables import StoredTable
from loanlake.sources import tracker
from loanlake.sources.tables import read_table
from loanlake.workspace import materialize, resolve_output_folder

FIRST_DAY = date(2022, 1, 1)

# An initial run, an incremental run that picks up new and late-arriving files, and a rerun.
DEFAULT_RUN_TIMES = (datetime(2024, 3, 5, 12), DEFAULT_RUN_TIME, DEFAULT_RUN_TIME)

_ROLLUP_KEY = ("file_name", "product_group", "mba", "is_derived")
_ROLLUP_SCHEMA = """file_name string, product_group string, mba string, is_derived boolean,
    upb double, pct_of_upb double, file_date date, month_end date"""
_BOOKMARK_SCHEMA = (
    "file_name string, file_date date, run_no int, rolled_up boolean, upb double"
)

# Each amount's contribution to the balance and share of its own bucket and both derived buckets.
_ROLLUP_STACK_SQL = f"""stack(3,
    label, false, nvl2(label, amount, 0), amount,
    '60+', true,
        if(label IN {tracker.SIXTY_PLUS_BUCKETS}, amount, 0), if(label IN {tracker.SIXTY_PLUS_BUCKETS}, amount, 0),
    '60+ & REO', true, if(label = 'REO', amount, 0), if(label IN {tracker.SERIOUS_DELINQUENCY_BUCKETS}, amount, 0))"""


def compute_delinquency_rollup(tracker_df: DataFrame, files: DataFrame) -> DataFrame:
    """Compute balance and share per product group and bucket in ``files``, plus two derived buckets.

    ``60+`` sums the buckets at 60 or more days past due. ``60+ & REO`` adds REO to that share but,
    following the report's existing convention, shows only the REO balance. Files in the legacy
    layout have no product column, so they produce only the Total group, without derived buckets.
    """
    group_literals = ", ".join(
        f"'{name}'" for name in ("Total", *tracker.PRODUCT_GROUPS)
    )
    bucket_totals = tracker_df.groupBy(
        "file_name", tracker.product_group().alias("own"), "mba"
    ).agg(
        F.sum(tracker.unpaid_balance()).alias("amount"),
        expr("any(mba_header = 'MBA-Classification') AS is_old"),
    )
    # Explode each bucket total across all product groups, with a null label for non-matching
    # groups, so that groups without loans still get their derived buckets.
    exploded_df = (
        bucket_totals.repartition("file_name")
        .join(files, "file_name")
        .selectExpr("*", f"explode(array({group_literals})) AS product_group")
        .selectExpr(
            "* EXCEPT (mba)", "if(product_group IN ('Total', own), mba, NULL) AS label"
        )
    )
    over_group = "OVER (PARTITION BY file_name, product_group)"
    share_sql = f"100 * try_divide(share_upb, sum(if(is_derived, 0, upb)) {over_group})"
    return (
        exploded_df.selectExpr(
            "*", f"{_ROLLUP_STACK_SQL} AS (mba, is_derived, upb, share_upb)"
        )
        .groupBy(*_ROLLUP_KEY, "file_date")
        .agg(
            expr("sum(upb) AS upb"),
            expr("sum(share_upb) AS share_upb"),
            expr("any(is_old) AS is_old"),
        )
        .withColumns(
            {"share": expr(share_sql), "is_old": expr(f"any(is_old) {over_group}")}
        )
        .filter(
            "mba IS NOT NULL AND (NOT is_old OR product_group = 'Total' AND NOT is_derived)"
        )
        .selectExpr(
            *_ROLLUP_KEY,
            "upb",
            "if(is_derived, coalesce(share, 0), share) AS pct_of_upb",
            "file_date",
            "last_day(file_date) AS month_end",
        )
    )


class MonthlyRollup:
    """Incremental job that maintains the monthly rollup table and its bookmark from tracker data."""

    def __init__(self, tracker_df: DataFrame, output: str):
        spark = tracker_df.sparkSession
        self._rows = tracker_df
        self._table = StoredTable(
            spark, f"{output}/delinquency/monthly", ("file_date",)
        )
        self._bookmark = StoredTable(spark, f"{output}/delinquency/bookmark")
        self._undated = StoredTable(spark, f"{output}/quarantine/tracker_files")
        file_arrivals = tracker_df.groupBy("file_name").agg(
            F.min("received_at").alias("received_at")
        )
        self._files = materialize(tracker.with_tracker_day(file_arrivals))

    def rollup(self) -> DataFrame:
        return self._table.read(_ROLLUP_SCHEMA)

    def bookmark(self) -> DataFrame:
        return self._bookmark.read(_BOOKMARK_SCHEMA)

    def list_undated_files(self) -> None:
        undated_files = self._files.filter("file_date IS NULL")
        self._undated.append_missing(
            undated_files.selectExpr("file_name", "'no_tracker_day' AS reason"),
            ["file_name"],
        )

    def last_run_no(self) -> int:
        if not self._bookmark.exists():
            return 0
        return self.bookmark().selectExpr("coalesce(max(run_no), 0)").first()[0]

    def run(
        self, run_date: date, run_no: int, received_before: datetime | None = None
    ) -> None:
        """Roll up new files for each month's last tracker date, excluding the month of ``run_date``.

        Other new files are bookmarked without being aggregated, and only if the run rolls up at
        least one file.
        """
        candidate_files = self._files.filter("file_date IS NOT NULL")
        if received_before is not None:
            candidate_files = candidate_files.filter(
                col("received_at") < timestamp_ntz_literal(received_before)
            )
        candidate_files = candidate_files.join(
            self.bookmark().select("file_name", "run_no"), "file_name", "left"
        )
        is_new = f"""run_no IS NULL AND file_date >= DATE '{FIRST_DAY}'
            AND trunc(file_date, 'month') <> trunc(DATE '{run_date}', 'month')"""
        has_new_files = dict(
            candidate_files.groupBy("file_date").agg(expr(f"any({is_new})")).collect()
        )
        closing_dates = [
            day
            for day in tracker.get_month_closings(has_new_files)
            if has_new_files[day]
        ]
        if not closing_dates:
            return

        new_files = candidate_files.filter(is_new).select("file_name", "file_date")
        is_closing_date = array_contains(
            typed_literal(closing_dates, "array<date>"), col("file_date")
        )
        tracker_df = tracker.prefilter_by_days(self._rows, closing_dates)
        rollup = materialize(
            compute_delinquency_rollup(tracker_df, new_files.filter(is_closing_date))
        )
        self._table.append_missing(rollup, _ROLLUP_KEY, is_closing_date)

        totals = rollup.filter("product_group = 'Total' AND NOT is_derived")
        self._bookmark.append(
            new_files.join(
                totals.groupBy("file_name").sum("upb"), "file_name", "left"
            ).select(
                "file_name",
                "file_date",
                lit(run_no).alias("run_no"),
                is_closing_date.alias("rolled_up"),
                when(is_closing_date, zeroifnull("sum(upb)")).alias("upb"),
            )
        )


def monthly_delinquency_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Aggregate month-end unpaid balance and its share by bucket and product for each closed month.

    Bookmarked files are skipped. The bookmark is written after the data, and the data append is
    idempotent, so a failure between the two writes does not create duplicates.
    """
    job = MonthlyRollup(
        read_table(spark, data_dir, "payment_status"),
        resolve_output_folder(spark, output),
    )
    run_rollup = partial(job.run, run_time.date(), job.last_run_no() + 1)
    run_concurrently(spark, [run_rollup, job.list_undated_files])
    return job.rollup()


def delinquency_bookmark_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Run the monthly rollup at each of ``run_times`` on the files received before that time.

    Late-arriving files are picked up by the next run, and no file is processed twice. Returns the
    bookmark.
    """
    job = MonthlyRollup(
        read_table(spark, data_dir, "payment_status"),
        resolve_output_folder(spark, output),
    )
    for run_no, run_time in enumerate(run_times, job.last_run_no() + 1):
        job.run(run_time.date(), run_no, received_before=run_time)
    return job.bookmark()
