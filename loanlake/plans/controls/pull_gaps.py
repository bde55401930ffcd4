"""Completeness check of per-id API responses against the expected calls."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from loanlake.functions.expressions import typed_literal
from loanlake.operators.columns import union_by_name
from loanlake.plans.ingest.api_replies import parse_replies
from loanlake.plans.ingest.json_reports import JSON_REPORT_FEED, count_reported_ids
from loanlake.sinks.editions import publish
from loanlake.sources.tables import read_table
from loanlake.workspace import resolve_output_folder

# Default API calls expected for each loan and each invoice.
LOAN_CALLS = (
    "getLoanDetails",
    "getLoanCharges",
    "getLoanAttachments",
    "getFundingInformation",
)
INVOICE_CALLS = ("getInvoiceDetail",)


def find_outstanding_calls(
    ids_df: DataFrame,
    responses_df: DataFrame,
    calls_by_kind: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return expected calls with no valid response on their run date, and the reason for each."""
    api_names = typed_literal(dict(calls_by_kind), "map<string,array<string>>")[
        col("id_kind")
    ]
    expected_df = ids_df.select(
        "run_date", explode(api_names).alias("api"), "id_value", "id_kind"
    )
    attempts_df = parse_replies(responses_df).selectExpr(
        "run_date",
        "api",
        "request_key AS id_value",
        "is_failed",
        "is_readable AND NOT is_failed AS is_sound",
    )
    finding_expr = """CASE WHEN count(is_sound) = 0 THEN 'never_asked' WHEN any(is_failed) THEN 'error'
        ELSE 'unreadable' END"""
    return (
        union_by_name([expected_df, attempts_df])
        .groupBy("run_date", "api", "id_value")
        .agg(
            expr(f"{finding_expr} AS finding"),
            expr("count(is_sound) AS attempts"),
            expr("count(id_kind) > 0 AND count_if(is_sound) = 0 AS is_open"),
        )
        .filter("is_open")
        .drop("is_open")
    )


def api_pull_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    loan_calls: Sequence[str] = LOAN_CALLS,
    invoice_calls: Sequence[str] = INVOICE_CALLS,
) -> DataFrame:
    """List the per-id API calls that still lack a valid response, so only those are retried.

    A single error blocks an entire merged list; targeted retries avoid rerunning the full pull.
    A response with no records still counts as valid.
    """
    ids_df = count_reported_ids(
        read_table(spark, data_dir, "stored_files").filter(JSON_REPORT_FEED.claims)
    )
    responses_df = read_table(spark, data_dir, "api_replies")
    retries_df = find_outstanding_calls(
        ids_df, responses_df, {"loan": loan_calls, "invoice": invoice_calls}
    )
    output_dir = f"{resolve_output_folder(spark, output)}/work_lists/api_retries"
    return publish(spark, output_dir, {"calls": retries_df})["calls"]
