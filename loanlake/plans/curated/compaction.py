"""Compaction for tables built from many small appends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from loanlake.operators.columns import create_literal_df, union_by_name
from loanlake.operators.joins import broadcast_if_small
from loanlake.plans.curated.loan_master import loan_master_table
from loanlake.plans.curated.property_values import versions_table
from loanlake.session import configure_session
from loanlake.sinks.tables import FILE_SLOT, StoredTable
from loanlake.streaming.inventory import inventory_table
from loanlake.workspace import materialize

TARGET_FILE_BYTES = 128 << 20

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def get_partition_sizes(table: StoredTable) -> DataFrame:
    """Return the data file count and total bytes per partition, using only the file listing."""
    partition_schema = ", ".join(f"{name} string" for name in table.partition_by)
    if not table.partition_values():
        return create_literal_df(
            table.spark, [], f"{partition_schema}, data_files int, bytes bigint"
        )
    reader = table.spark.read.format("binaryFile").schema(
        f"{_FILE_LISTING_SCHEMA}, {partition_schema}"
    )
    return (
        reader.load(table.path)
        .groupBy(*table.partition_by)
        .agg(count("*").cast("int").alias("data_files"), F.sum("length").alias("bytes"))
    )


def compact_table(
    spark: SparkSession,
    folder: str,
    *,
    partition_by: Sequence[str] = ("ingestion_date",),
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the partitions of a Parquet table that have more files than their size requires.

    Rows are unchanged, and an interrupted run leaves each partition complete in its old or new
    state. Concurrent writes are not allowed. Returns each partition's final file count and bytes.
    """
    table = StoredTable(configure_session(spark), folder, tuple(partition_by)).settled()
    fragmented_df = materialize(
        get_partition_sizes(table)
        .selectExpr(
            "*", f"greatest(ceil(bytes / {target_file_bytes}), 1) AS _wanted_files"
        )
        .filter("data_files > _wanted_files")
        .select(*partition_by, "_wanted_files")
    )
    if partition_count := fragmented_df.count():
        # Read partition values as strings so they are written back to the same directories.
        schema = StructType(
            [
                (
                    StructField(field.name, StringType())
                    if field.name in partition_by
                    else field
                )
                for field in table.read().schema
            ]
        )
        df = table.read(schema).withColumn(
            FILE_SLOT, xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        table.rewrite_partitions(
            df.join(
                broadcast_if_small(fragmented_df, partition_count), list(partition_by)
            )
            .withColumn(FILE_SLOT, pmod(FILE_SLOT, "_wanted_files"))
            .drop("_wanted_files")
        )
    return get_partition_sizes(table)


def compact_merged_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the changes appended to the loan master, valuation and object inventory tables.

    Merges are append-only to keep writes cheap, so reads slow down until compaction. ``folder`` is
    their output directory. Concurrent writes are not allowed. Returns each table's row count.
    """
    row_count_dfs = []
    for table_factory in (loan_master_table, versions_table, inventory_table):
        table = table_factory(configure_session(spark), folder.rstrip("/"))
        table.compact()
        row_count_dfs.append(
            table.read().select(lit(table.path).alias("path"), expr("count(*) rows"))
        )
    return union_by_name(row_count_dfs)
