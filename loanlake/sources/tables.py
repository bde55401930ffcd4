"""Warehouse input tables, each a Parquet file or directory read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from loanlake import storage
from loanlake.session import configure_session

# Timestamps have no time zone. They are in UTC, except in run_log, which uses office local time.
SCHEMAS = {
    "stored_files": """
        file_id bigint, bucket_name string, file_path string, updated_at timestamp_ntz,
        size_bytes bigint, file_bytes binary""",
    "sheet_rows": """
        file_id bigint, sheet_no int, sheet_name string, row_no int, cells array<string>""",
    "file_events": """
        event_id bigint, event_type string, file_id bigint, resource_name string,
        event_time timestamp_ntz, published_at timestamp_ntz""",
    "feed_registry": """
        rule_no bigint, feed string, bucket_name string, marker string, keywords array<string>,
        reader string, sheet_name string, source_name string, folder_name string,
        folder_pattern string, date_pattern string, date_format string, stamp_format string,
        stamp_run_date boolean, check_set string, watch_bucket string, watch_prefix string,
        buffer_days int""",
    "fx_rates": "date_text string, rate_text string",
    "api_replies": """
        reply_id bigint, pull_id bigint, run_date date, api string, request_key string,
        fetched_at timestamp_ntz, body string""",
    "run_log": "run_id bigint, run_started_time timestamp_ntz, run_finished_time timestamp_ntz",
    "deal_loans": """
        loan_id string, env string, snapshot_date date, loan_state string, originator string,
        product string, close_type string, channel string, dd_firm string,
        property_address string, created_date string, closing_date string, submit_date date,
        initial_amount decimal(14,2), max_amount decimal(14,2), current_balance decimal(14,2)""",
    "purchased_loans": """
        loan_id string, env string, loan_status string, source_servicer string,
        in_snapshot boolean, originator string, seller_loan_id string, channel string,
        product string, loan_purpose string, property_type string, property_address string,
        state_code string, purchase_date date, payoff_date date, purchase_price decimal(14,2),
        initial_amount decimal(14,2), max_amount decimal(14,2), interest_rate decimal(7,5),
        net_yield decimal(7,5), as_is_ltv decimal(7,5), fico int, borrower_experience int,
        risk_score int, risk_bucket string""",
    "payment_status": """
        file_name string, row_no int, received_at timestamp_ntz, loan_id string,
        mba_header string, mba string, upb_actual_ending double, product string,
        originator string, servicer string, days_delinquent int, maturity_date date""",
    "loan_ledger": """
        entry_id bigint, loan_id string, posted_date date, entry_type string,
        amount decimal(14,2), balance_before decimal(14,2)""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with its inferred schema, for jobs that adapt to or validate its columns."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_production(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the production rows of a table that also holds a copy for another environment."""
    return read_table(spark, data_dir, name).filter("env = 'prod'")


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in ``data_dir`` as a temporary view for ad hoc SQL queries."""
    for entry in storage.list_child_names(spark, data_dir):
        name, _, extension = entry.rpartition(".")
        if extension == "parquet" and name.isidentifier():
            read_with_inferred_schema(spark, data_dir, name).createOrReplaceTempView(
                name
            )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up Parquet files as they arrive."""
    reader = configure_session(spark).readStream.schema(SCHEMAS[name])
    # The streaming file source accepts a single file only as a glob, hence the braces.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
