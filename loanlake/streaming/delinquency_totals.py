"""Running balances by tracker day and delinquency bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, year

from loanlake.sinks.tables import StoredTable
from loanlake.sinks.upserts import merge_into
from loanlake.sources import tracker
from loanlake.sources.tables import stream_table
from loanlake.streaming.runner import process_stream
from loanlake.workspace import resolve_output_folder

_TOTALS_SCHEMA = """file_date date, mba string, loan_count bigint, upb double, pct_of_upb double,
    is_month_last boolean"""


def _merge_totals(rows: DataFrame) -> DataFrame:
    """Upsert changed totals, then recompute ``pct_of_upb`` and ``is_month_last``."""
    month_window = "OVER (PARTITION BY trunc(file_date, 'month'))"
    return (
        rows.groupBy("year", "file_date", "mba")
        .agg(*(max_by(name, "is_change").alias(name) for name in ("loan_count", "upb")))
        .selectExpr(
            "*",
            "100 * try_divide(upb, sum(upb) OVER (PARTITION BY file_date)) AS pct_of_upb",
            f"file_date = max(file_date) {month_window} AS is_month_last",
        )
    )


def stream_delinquency_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update balances by tracker day and delinquency bucket as tracker files arrive.

    There is no watermark: files arrive weeks late, and state is only one row per day and bucket.
    """
    output = resolve_output_folder(spark, output)
    table = StoredTable(spark, f"{output}/delinquency/daily_totals", ("year",))
    totals = (
        tracker.filter_dated_rows(
            stream_table(spark, data_dir, "payment_status").filter("mba IS NOT NULL")
        )
        .groupBy("file_date", "mba")
        .agg(
            count("*").alias("loan_count"), F.sum(tracker.unpaid_balance()).alias("upb")
        )
        .withColumn("year", year("file_date"))
    )
    process_stream(
        totals,
        lambda updates: merge_into(table, updates, _merge_totals),
        f"{output}/progress/delinquency_totals",
        output_mode="update",
        every=every,
    )
    return table.read(_TOTALS_SCHEMA)
