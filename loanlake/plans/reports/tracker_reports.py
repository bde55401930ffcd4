"""Payment-status tracker reports: latest snapshot, daily status changes and originator metrics."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.formats import currency
from loanlake.functions.measures import percentage, total
from loanlake.functions.numbers import nan_to_null
from loanlake.operators.columns import union_by_name
from loanlake.operators.joins import prepare_for_skew_join
from loanlake.operators.ordering import rank_descending
from loanlake.operators.totals import with_total_row
from loanlake.plans.reports.report import Report, first_sheet, publish_report
from loanlake.plans.run import Run
from loanlake.sinks.editions import Sheets
from loanlake.sources import tracker
from loanlake.workspace import materialize

# The row filter for each side-by-side summary, and the columns every summary contains.
_SUMMARY_FILTERS = {
    "all": "true",
    "bridge": "product = 'Bridge'",
    "dscr": "product = 'DSCR'",
}
_SUMMARY_COLUMNS = ("mba", "count", "upb", "share")

_MATURITY_BAND = """CASE
    WHEN maturity_date IS NULL THEN 'unknown'
    WHEN datediff(maturity_date, file_date) < 0 THEN 'matured'
    WHEN datediff(maturity_date, file_date) <= 90 THEN 'due_0_90'
    WHEN datediff(maturity_date, file_date) <= 365 THEN 'due_91_365'
    ELSE 'later' END"""


def build_loan_sheet(tracker_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Enrich tracker rows with a formatted balance and each loan's purchase date and max amount."""
    purchases_df = loans_df.groupBy("loan_id").agg(
        F.min("purchase_date").alias("purchase_date"),
        F.max("max_amount").alias("max_amount"),
    )
    # Null join keys bypass the join: they never match and would all hash to one partition, causing skew.
    joined_df = tracker_df.filter("loan_id IS NOT NULL").join(
        prepare_for_skew_join(purchases_df), "loan_id", "left"
    )
    return union_by_name([joined_df, tracker_df.filter("loan_id IS NULL")]).select(
        "file_name",
        "row_no",
        "loan_id",
        "originator",
        "servicer",
        "product",
        "mba",
        "days_delinquent",
        "maturity_date",
        currency(nan_to_null("upb_actual_ending")).alias("upb_text"),
        "purchase_date",
        "max_amount",
    )


def join_summaries_by_position(tracker_df: DataFrame) -> DataFrame:
    """Summarize all, Bridge and DSCR loans by bucket, aligned by row number rather than label."""
    summary_labels_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in _SUMMARY_FILTERS.items()
    )
    bucket_order_sql = (
        f"nullif(array_position(array{tracker.BUCKETS}, mba), 0) NULLS LAST, mba"
    )
    summary_df = (
        tracker_df.filter("mba IS NOT NULL")
        .selectExpr("*", f"explode(array({summary_labels_sql})) AS summary")
        .filter("summary IS NOT NULL")
        .groupBy("summary", "mba")
        .agg(count("*").alias("count"), F.sum(tracker.unpaid_balance()).alias("upb"))
        .selectExpr(
            "*",
            "try_divide(upb, sum(upb) OVER (PARTITION BY summary)) AS share",
            f"row_number() OVER (PARTITION BY summary ORDER BY {bucket_order_sql}) AS line_no",
        )
    )
    return summary_df.groupBy("line_no").agg(
        *(
            F.expr(f"max(if(summary = '{summary}', {name}, NULL)) AS {summary}_{name}")
            for summary in _SUMMARY_FILTERS
            for name in _SUMMARY_COLUMNS
        )
    )


def build_summary_sheet(tracker_df: DataFrame) -> DataFrame:
    """Sort :func:`join_summaries_by_position` output and add two blank columns between summaries."""
    columns = ["line_no"]
    for i, summary in enumerate(_SUMMARY_FILTERS):
        if i:
            columns += [f"string(NULL) AS blank_{2 * i - offset}" for offset in (1, 0)]
        columns += [f"{summary}_{name}" for name in _SUMMARY_COLUMNS]
    return (
        join_summaries_by_position(tracker_df).selectExpr(*columns).orderBy("line_no")
    )


def detect_status_changes(
    tracker_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return loans added, removed or moved to another bucket between the last two ``snapshot_dates``."""
    loan_state = struct(
        "file_name", "row_no", "mba", nan_to_null("upb_actual_ending").alias("upb")
    )
    is_current = col("file_date") == max(snapshot_dates, default=None)
    change_kind_sql = """CASE WHEN previous IS NULL THEN 'new' WHEN current IS NULL THEN 'gone'
        WHEN NOT previous.mba <=> current.mba THEN 'changed' END"""
    return (
        tracker.filter_by_days(
            tracker_df.filter("loan_id IS NOT NULL"), snapshot_dates[-2:]
        )
        .groupBy("loan_id")
        .agg(
            F.max(when(~is_current, loan_state)).alias("previous"),
            F.max(when(is_current, loan_state)).alias("current"),
        )
        .selectExpr(
            "loan_id",
            f"{change_kind_sql} AS change_kind",
            "previous.mba AS previous_mba",
            "current.mba AS current_mba",
            "previous.upb AS previous_upb",
            "current.upb AS current_upb",
        )
        .filter("change_kind IS NOT NULL")
    )


def summarize_changes(changes_df: DataFrame) -> DataFrame:
    """Aggregate loan count and balance by change type and bucket transition, with a grand total."""
    group_columns = ["change_kind", "previous_mba", "current_mba"]
    summary_df = changes_df.groupBy(group_columns).agg(
        count("*").alias("loan_count"),
        total(F.expr("if(change_kind = 'gone', previous_upb, current_upb)")).alias(
            "upb"
        ),
    )
    return with_total_row(summary_df, group_columns, "Grand Total").drop("is_total")


def rank_originators(tracker_df: DataFrame) -> DataFrame:
    """Compute originator delinquency metrics per snapshot, ranked by seriously delinquent loan count."""
    balance = tracker.unpaid_balance()
    is_seriously_delinquent = tracker.is_seriously_delinquent()
    agg_exprs = {
        "loan_count": count("*"),
        "upb": F.sum(balance),
        "serious_count": count_if(is_seriously_delinquent),
        "serious_upb": total(balance, is_seriously_delinquent),
    }
    pre_aggregated_df = (
        tracker_df.filter("originator IS NOT NULL")
        .groupBy(tracker.extract_day_text(), "originator")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    summary_df = (
        tracker.filter_dated_rows(pre_aggregated_df)
        .groupBy("file_date", "originator")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .withColumn("serious_pct", percentage("serious_upb", "upb"))
    )
    return rank_descending(
        materialize(summary_df), "file_date", "serious_count", "count_rank"
    )


def assign_maturity_bands(tracker_df: DataFrame) -> DataFrame:
    """Assign tracker rows a ``band`` based on the days from ``file_date`` to maturity."""
    return tracker_df.filter("originator IS NOT NULL").select(
        "originator",
        F.expr(_MATURITY_BAND).alias("band"),
        "loan_id",
        "maturity_date",
        tracker.unpaid_balance().alias("upb"),
    )


def summarize_maturity_bands(loans_df: DataFrame) -> DataFrame:
    """Aggregate :func:`assign_maturity_bands` output by originator and band, with balance shares."""
    originator_upb = F.sum("upb").over(Window.partitionBy("originator"))
    return (
        loans_df.groupBy("originator", "band")
        .agg(count("*").alias("loan_count"), F.sum("upb").alias("upb"))
        .withColumn("pct_of_upb", percentage("upb", originator_upb))
    )


def _get_latest_snapshot(run: Run) -> tuple[DataFrame, date | None]:
    tracker_df = run.table("payment_status")
    latest_dates = tracker.tracker_days(tracker_df)[-1:]
    return tracker.filter_by_days(tracker_df, latest_dates), max(
        latest_dates, default=None
    )


def _get_latest_changes(run: Run) -> DataFrame:
    tracker_df = run.table("payment_status")
    return detect_status_changes(tracker_df, tracker.tracker_days(tracker_df))


def _build_export_sheets(run: Run) -> Sheets:
    snapshot_df, _ = _get_latest_snapshot(run)
    return {"loans": build_loan_sheet(snapshot_df, run.production("purchased_loans"))}


TRACKER_EXPORT_REPORT = Report("status_tracker_export", _build_export_sheets)


def status_tracker_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the latest loan-level tracker snapshot with purchase data, under its snapshot date.

    Every tracker row appears once. A loan with multiple purchase records uses its earliest
    purchase date and largest amount.
    """
    run = Run.start(spark, data_dir, output, run_time)
    snapshot_df, snapshot_date = _get_latest_snapshot(run)
    sheets = {"loans": build_loan_sheet(snapshot_df, run.production("purchased_loans"))}
    return first_sheet(
        publish_report(run, TRACKER_EXPORT_REPORT.name, sheets, snapshot_date)
    )


def status_summary_side_by_side(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the latest delinquency summaries for all, Bridge and DSCR loans side by side.

    Each summary lists only its non-empty buckets, so one row can show different buckets. The
    published sheet has two blank columns between summaries.
    """
    run = Run.start(spark, data_dir, output, run_time)
    snapshot_df, _ = _get_latest_snapshot(run)
    summary_df = first_sheet(
        publish_report(
            run, "status_summary", {"summary": build_summary_sheet(snapshot_df)}
        )
    )
    return summary_df.drop(
        *(name for name in summary_df.columns if name.startswith("blank_"))
    )


def status_comparator(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish loans added, removed or moved to another bucket between the two latest snapshots.

    This is the servicing team's daily worklist. Duplicate loans within a snapshot are resolved by
    keeping the last row.
    """
    run = Run.start(spark, data_dir, output, run_time)
    return first_sheet(
        publish_report(run, "status_comparator", {"loans": _get_latest_changes(run)})
    )


def status_comparator_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish a summary of the latest bucket transitions, along with the loan-level detail.

    Removed loans use their previous balance and all others use their current balance. The summary
    includes a grand total row.
    """
    run = Run.start(spark, data_dir, output, run_time)
    changes_df = materialize(_get_latest_changes(run))
    sheets = {"summary": summarize_changes(changes_df), "loans": changes_df}
    return first_sheet(publish_report(run, "status_comparator_summary", sheets))


def originator_delinquency(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish each originator's serious delinquency rate and rank for every snapshot date.

    Seriously delinquent means 60 days past due or worse. The rate is based on balance, while the
    rank is based on the number of seriously delinquent loans. Ties share a rank.
    """
    run = Run.start(spark, data_dir, output, run_time)
    sheets = {"delinquency": rank_originators(run.table("payment_status"))}
    return first_sheet(publish_report(run, "originator_delinquency", sheets))


def originator_maturity(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish each originator's balance by maturity band.

    Bands are measured from the latest snapshot date: matured, up to 90 days, up to 365 days, later,
    or unknown. A second sheet contains the loan-level detail.
    """
    run = Run.start(spark, data_dir, output, run_time)
    snapshot_df, _ = _get_latest_snapshot(run)
    loans_df = assign_maturity_bands(snapshot_df)
    sheets = {"maturity": summarize_maturity_bands(loans_df), "loans": loans_df}
    return first_sheet(publish_report(run, "originator_maturity", sheets))
