"""Month-over-month loan transitions between delinquency buckets."""

from collections.abc import Sequence
from datetime import date, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    count_if,
    expr,
    inline,
    isnotnull,
)

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.expressions import typed_literal
from loanlake.functions.measures import percentage, total
from loanlake.sources import tracker
from loanlake.sources.tables import read_production, read_table

# Unrecognized bucket labels map to Other. Loans that leave the portfolio map to Exited.
STATES = (*tracker.BUCKETS, "Other", "Exited")


def _state_sql(label_col: str) -> str:
    return f"if({label_col} IN {tracker.BUCKETS}, {label_col}, 'Other')"


def get_closing_states(
    status_df: DataFrame, closing_dates: Sequence[date], *extra_cols: str
) -> DataFrame:
    """Return each loan's ``bucket`` on each closing date, with ``extra_cols`` from the same row."""
    return tracker.last_row_per_loan(
        tracker.filter_by_days(status_df, closing_dates), "mba", *extra_cols
    ).selectExpr(
        "loan_id",
        "trunc(file_date, 'month') AS month",
        f"{_state_sql('mba')} AS bucket",
        *extra_cols,
    )


def compute_monthly_transitions(
    status_df: DataFrame, closing_dates: Sequence[date]
) -> DataFrame:
    """Return one transition per loan and closing date, if the next calendar month also has a closing.

    Each row is exploded into the start of one transition and the end of another, which a single
    aggregation then pairs. With partial aggregation, each task shuffles one row per loan and
    transition regardless of duplicates.
    """
    closing_months = typed_literal(
        [day.replace(day=1) for day in closing_dates], "array<date>"
    )
    entry_sql = f"struct(file_name, row_no, {_state_sql('mba')} AS bucket)"
    return (
        tracker.filter_by_days(status_df.filter("loan_id IS NOT NULL"), closing_dates)
        .selectExpr(
            "loan_id", "trunc(file_date, 'month') AS month", f"{entry_sql} AS entry"
        )
        .selectExpr("*", "explode(array(0, 1)) AS side")
        .groupBy("loan_id", expr("add_months(month, -side) AS from_month"))
        .agg(
            expr("max(if(side = 0, entry, NULL)).bucket AS from_bucket"),
            expr(
                "coalesce(max(if(side = 1, entry, NULL)).bucket, 'Exited') AS to_bucket"
            ),
        )
        .filter(
            isnotnull("from_bucket")
            & array_contains(closing_months, add_months("from_month", 1))
        )
        .drop("loan_id")
    )


def compute_transition_matrix(transitions_df: DataFrame) -> np.ndarray:
    """Return pooled transition probabilities between ``STATES``.

    States with no observed outgoing transitions are absorbing.
    """
    counts = np.zeros((len(STATES), len(STATES)))
    for from_bucket, to_bucket, count in (
        transitions_df.groupBy("from_bucket", "to_bucket").count().collect()
    ):
        counts[STATES.index(from_bucket), STATES.index(to_bucket)] = count
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def delinquency_roll_rates(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute roll rates between buckets, including portfolio exits, for each closed month.

    Each month uses its last tracker date. Rates sum to 1 per month and starting bucket, and are
    the basis of the delinquency projection.
    """
    status_df = read_table(spark, data_dir, "payment_status")
    starting_count_sql = "sum(loan_count) OVER (PARTITION BY from_month, from_bucket)"
    return (
        compute_monthly_transitions(
            status_df, tracker.get_prior_month_closings(status_df, run_time.date())
        )
        .groupBy("from_month", "from_bucket", "to_bucket")
        .agg(F.count("*").alias("loan_count"))
        .selectExpr("*", f"loan_count / {starting_count_sql} AS roll_rate")
    )


def delinquency_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    months: int = 12,
) -> DataFrame:
    """Project loan counts per originator and bucket using the observed roll rates.

    All originators share the same powers of the 9x9 transition matrix, so the projection runs in
    a single pass instead of one join per month.
    """
    status_df = read_table(spark, data_dir, "payment_status")
    closing_dates = tracker.get_prior_month_closings(status_df, run_time.date())
    matrix = compute_transition_matrix(
        compute_monthly_transitions(status_df, closing_dates)
    )
    projections = [
        {
            "months_ahead": months_ahead,
            "mba_bucket": state,
            "chances": probabilities.tolist(),
        }
        for months_ahead in range(months + 1)
        for state, probabilities in zip(
            STATES, np.linalg.matrix_power(matrix, months_ahead).T
        )
    ]
    projection_type = (
        "array<struct<months_ahead: int, mba_bucket: string, chances: array<double>>>"
    )
    loan_counts_sql = ", ".join(f"count_if(bucket = '{state}')" for state in STATES)
    expected_loans_sql = " + ".join(
        f"loans[{i}] * chances[{i}]" for i in range(len(STATES))
    )
    return (
        get_closing_states(status_df, closing_dates[-1:], "originator")
        .filter("originator IS NOT NULL")
        .groupBy("originator")
        .agg(expr(f"array({loan_counts_sql}) AS loans"))
        .select("*", inline(typed_literal(projections, projection_type)))
        .selectExpr(
            "originator",
            "months_ahead",
            "mba_bucket",
            f"{expected_loans_sql} AS expected_loans",
        )
    )


def vintage_delinquency(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute serious delinquency (60+ days past due) by purchase quarter and months on book.

    Older loans have had more time to become delinquent, so vintages must be compared at the same
    age to detect changes in underwriting.
    """
    status_df = read_table(spark, data_dir, "payment_status")
    closing_df = tracker.filter_by_days(
        status_df, tracker.get_prior_month_closings(status_df, run_time.date())
    )
    purchases_df = (
        read_production(spark, data_dir, "purchased_loans")
        .groupBy("loan_id")
        .agg(F.min("purchase_date").alias("bought"))
    )
    age_sql = "12 * (year(file_date) - year(bought)) + month(file_date) - month(bought)"
    balance = tracker.unpaid_balance()
    is_serious = tracker.is_seriously_delinquent()
    return (
        tracker.last_row_per_loan(closing_df, "mba", "upb_actual_ending")
        .join(purchases_df, "loan_id")
        .selectExpr(
            "*", "trunc(bought, 'quarter') AS vintage", f"{age_sql} AS months_on_book"
        )
        .filter("months_on_book >= 0")
        .groupBy("vintage", "months_on_book")
        .agg(
            F.count("*").alias("loan_count"),
            F.sum(balance).alias("upb"),
            count_if(is_serious).alias("serious_count"),
            percentage(total(balance, is_serious), F.sum(balance)).alias("serious_pct"),
        )
    )
