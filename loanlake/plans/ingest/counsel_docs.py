"""Flatten nested legal-matter documents into string columns, partitioned by ingestion date."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.functions.dates import timestamp_ntz_literal
from loanlake.functions.formats import NULL_TEXT
from loanlake.operators.columns import cast_columns_to_string, flatten
from loanlake.sinks.tables import StoredTable
from loanlake.sources.tables import read_with_inferred_schema
from loanlake.workspace import resolve_output_folder

# An initial load, a next-day run, a rerun of that day, and a run after a gap.
DEFAULT_PULL_DATES = (
    date(2024, 6, 21),
    date(2024, 6, 22),
    date(2024, 6, 22),
    date(2024, 7, 1),
)

_ONE_DAY = timedelta(days=1)


def get_document_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/bronze/counsel/documents", ("ingested_date",))


def flatten_documents(documents: DataFrame, ingested_date: date) -> DataFrame:
    """Flatten documents into one string column per schema field and add ``ingested_date``."""
    return cast_columns_to_string(flatten(documents), NULL_TEXT).withColumn(
        "ingested_date", lit(ingested_date)
    )


def load_incremental_documents(
    documents: DataFrame, target: StoredTable, run_date: date
) -> None:
    """Load documents created or updated since the target's latest partition date.

    An empty target gets a full load. If the latest partition is yesterday's, it is reloaded, so
    reruns are idempotent.
    """
    start_date = yesterday = run_date - _ONE_DAY
    partition_dates = target.partition_values()
    if partition_dates:
        latest_date = date.fromisoformat(partition_dates[-1])
        start_date = latest_date if latest_date == yesterday else latest_date + _ONE_DAY
        start_timestamp = timestamp_ntz_literal(datetime.combine(start_date, time.min))
        documents = documents.filter(
            (col("created_on") >= start_timestamp)
            | (col("updated_on") >= start_timestamp)
        )
    target.replace_partitions(flatten_documents(documents, start_date))


def counsel_docs_full_pull(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Flatten all legal-matter documents into yesterday's partition of an all-string bronze table.

    Columns are derived from the documents' schema, so new fields need no code change. Missing
    values are stored as the string ``nan``. A rerun overwrites the partition.
    """
    yesterday = run_time.date() - _ONE_DAY
    flattened = flatten_documents(
        read_with_inferred_schema(spark, data_dir, "counsel_docs"), yesterday
    )
    target = get_document_table(spark, resolve_output_folder(spark, output))
    target.replace_partitions(flattened)
    return target.read(flattened.schema).filter(col("ingested_date") == yesterday)


def counsel_docs_incremental_pull(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_dates: Sequence[date] = DEFAULT_PULL_DATES,
) -> DataFrame:
    """Incrementally load changed documents, once for each of ``run_dates``.

    The job keeps no separate state: its high-water mark is the latest partition date in its
    output. Returns all rows in the target table.
    """
    documents = read_with_inferred_schema(spark, data_dir, "counsel_docs")
    target = get_document_table(spark, resolve_output_folder(spark, output))
    for run_date in run_dates:
        load_incremental_documents(documents, target, run_date)
    return target.read("ingested_date date, doc_id string, loan_id string")
