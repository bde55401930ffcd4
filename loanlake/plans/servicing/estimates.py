"""Low-cost approximate aggregates over the full tracker history, using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    trunc,
    xxhash64,
)

from loanlake.sinks.editions import publish
from loanlake.sources import tracker
from loanlake.sources.tables import read_table
from loanlake.workspace import resolve_output_folder

# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
# At this size, the normalized rank error of an estimated percentile rarely reaches 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_loan_sketches(tracker_df: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of loan IDs per servicer and month."""
    daily_sketches = (
        tracker_df.filter("servicer IS NOT NULL AND loan_id IS NOT NULL")
        .groupBy("servicer", tracker.extract_day_text())
        .agg(
            count("*").alias("row_count"),
            # Hash the IDs first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("loan_id"), _SKETCH_BITS).alias("loans"),
        )
    )
    return (
        tracker.filter_dated_rows(daily_sketches)
        .groupBy("servicer", trunc("file_date", "month").alias("month"))
        .agg(
            F.sum("row_count").alias("row_count"), hll_union_agg("loans").alias("loans")
        )
    )


def estimate_distinct_loans(sketches: DataFrame) -> DataFrame:
    """Estimate each servicer's distinct loans per month and over ``all`` months from sketches."""
    return (
        sketches.selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("servicer", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("loans")).alias("approx_loans"),
        )
    )


def approx_distinct_loans(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate each servicer's distinct loan count by month and overall, as a control total.

    The monthly sketches are persisted so they can later be merged over any range of months.
    """
    sketches = build_monthly_loan_sketches(
        read_table(spark, data_dir, "payment_status")
    )
    sketch_dir = f"{resolve_output_folder(spark, output)}/delinquency/loan_sketches"
    return estimate_distinct_loans(
        publish(spark, sketch_dir, {"monthly": sketches})["monthly"]
    )


def approx_balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of balances per tracker date and product.

    Each balance is added to one KLL sketch, and the sketches are merged for the total, so no raw
    rows are shuffled. The estimates are observed balances; for dates with many rows, they may
    differ between runs.
    """
    tracker_df = read_table(spark, data_dir, "payment_status")
    valid_df = tracker_df.filter(
        "upb_actual_ending IS NOT NULL AND NOT isnan(upb_actual_ending)"
    )
    sketches = valid_df.groupBy(
        tracker.extract_day_text(), tracker.product_group().alias("own")
    ).agg(
        count("*").alias("loan_count"),
        kll_sketch_agg_double("upb_actual_ending", _QUANTILE_SKETCH_SIZE).alias(
            "balances"
        ),
    )
    return (
        tracker.filter_dated_rows(sketches)
        .selectExpr("*", "explode(array_compact(array('Total', own))) AS product_group")
        .groupBy("file_date", "product_group")
        .agg(
            F.sum("loan_count").alias("loan_count"),
            kll_merge_agg_double("balances", _QUANTILE_SKETCH_SIZE).alias("balances"),
        )
        .withColumns(
            {
                name: kll_sketch_get_quantile_double("balances", lit(rank))
                for name, rank in _QUANTILES.items()
            }
        )
        .drop("balances")
    )
