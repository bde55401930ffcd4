"""One current row per purchased loan, combined from all reporting sources."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, get, struct

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import parse_date
from loanlake.functions.formats import NULL_TEXT
from loanlake.functions.numbers import nan_to_null
from loanlake.operators.columns import union_by_name
from loanlake.parallel import run_concurrently
from loanlake.plans.ingest.financing import ALLOCATION_FEED, CUSTODY_INVENTORY_FEED
from loanlake.plans.run import Run
from loanlake.sinks.editions import publish
from loanlake.sources import tracker
from loanlake.sources.tables import read_with_inferred_schema


def build_loan_positions(
    loans: DataFrame,
    tracker_rows: DataFrame,
    allocations: DataFrame,
    custody: DataFrame,
    counsel_docs: DataFrame,
) -> DataFrame:
    """Enrich each loan in ``loans`` with the latest data from every source.

    The sources are unioned and aggregated once instead of joined. Duplicate keys therefore never
    add rows, and a skewed key (one loan making up a third of a source) is partially aggregated
    before the shuffle.
    """
    upb = nan_to_null("upb_actual_ending").alias("upb")
    finance_date = parse_date("trade_finance_date", "MM/dd/yyyy")
    custody_by_inventory = custody.groupBy(
        _get_cell_value("Collateral Key").alias("loan_id"), "file_date", "file_id"
    )
    sources = [
        loans.selectExpr("loan_id", "payoff_date IS NOT NULL AS is_paid_off"),
        tracker_rows.select(
            "loan_id", struct("file_name", "row_no", "mba", upb).alias("tracker")
        ),
        allocations.filter(col("warehouse_line") != NULL_TEXT).select(
            col("loan_number").alias("loan_id"),
            struct(finance_date, "file_id", "warehouse_line").alias("lender"),
        ),
        custody_by_inventory.agg(
            count(_get_cell_value("Exception Code")).alias("exceptions")
        ).selectExpr("loan_id", "struct(file_date, file_id, exceptions) AS custodian"),
        counsel_docs.selectExpr("loan_id", "true AS counsel"),
    ]
    latest_aggs = (
        F.max(name).alias(name)
        for name in ("is_paid_off", "tracker", "lender", "custodian")
    )
    return (
        union_by_name(sources)
        .filter("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .agg(*latest_aggs, count("counsel").alias("counsel_doc_count"))
        .filter("is_paid_off IS NOT NULL")
        .selectExpr(
            "loan_id",
            "is_paid_off",
            "tracker IS NOT NULL AS is_tracked",
            "tracker.mba",
            "tracker.upb",
            "lender.warehouse_line",
            "custodian.exceptions AS custody_exceptions",
            "counsel_doc_count",
        )
    )


def _get_cell_value(column_name: str) -> Column:
    return get(
        "cell_values", array_position("column_names", column_name).cast("int") - 1
    )


def loan_position_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Combine tracker, lender, custodian and counsel data for each purchased loan.

    A null indicates that the loan is missing from a source. New lender and custody files are loaded
    into bronze first. The table is published under the run date in ``curated/loan_positions``.
    """
    run = Run.start(spark, data_dir, output, run_time)
    payment_status = run.table("payment_status")
    allocations, custody, tracker_dates = run_concurrently(
        spark,
        [
            lambda: ALLOCATION_FEED.load(run).records(),
            lambda: CUSTODY_INVENTORY_FEED.load(run).records(),
            partial(tracker.tracker_days, payment_status),
        ],
    )
    positions = build_loan_positions(
        run.production("purchased_loans"),
        tracker.filter_by_days(payment_status, tracker_dates[-1:]),
        allocations,
        custody,
        read_with_inferred_schema(spark, data_dir, "counsel_docs"),
    )
    folder = f"{run.output}/curated/loan_positions/{run.day}"
    return publish(spark, folder, {"loans": positions})["loans"]
