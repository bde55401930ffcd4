"""Inventory of live objects, maintained from notifications so controls need not list storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, when

from loanlake.functions.dates import to_utc_instant
from loanlake.sinks.upserts import MergedTable
from loanlake.sources.tables import stream_table
from loanlake.streaming.runner import process_stream
from loanlake.workspace import resolve_output_folder

_VERSIONS_SCHEMA = (
    "resource_name string, file_id bigint, created_at timestamp, is_deleted boolean"
)


def inventory_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the object version table. Tombstones are kept, as creation events may arrive late."""

    def merge_events(df: DataFrame) -> DataFrame:
        return df.groupBy("resource_name", "file_id").agg(
            F.min("created_at").alias("created_at"),
            bool_or("is_deleted").alias("is_deleted"),
        )

    return MergedTable(
        spark, f"{output}/inventory", _VERSIONS_SCHEMA, "resource_name", merge_events
    )


def get_latest_live_versions(versions: DataFrame) -> DataFrame:
    """Return the latest live version and live version count of each resource that has one."""
    return (
        versions.filter("created_at IS NOT NULL AND NOT is_deleted")
        .groupBy("resource_name")
        .agg(
            expr("max(struct(created_at, file_id)) newest"),
            expr("count(*) live_versions"),
        )
        .select("resource_name", "newest.file_id", "newest.created_at", "live_versions")
    )


def stream_object_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the inventory of live objects from create and delete notifications.

    Events may arrive arbitrarily late, so version history never expires. It is stored in the table
    rather than in streaming state, and each batch only appends to it.
    """
    output = resolve_output_folder(spark, output)
    inventory = inventory_table(spark, output)
    is_deletion = col("event_type") == "OBJECT_DELETE"
    changes = (
        stream_table(spark, data_dir, "file_events")
        .filter("event_type IN ('OBJECT_FINALIZE', 'OBJECT_DELETE')")
        .select(
            "resource_name",
            "file_id",
            when(~is_deletion, to_utc_instant("event_time")).alias("created_at"),
            is_deletion.alias("is_deleted"),
        )
    )
    process_stream(
        changes,
        lambda batch: inventory.merge(inventory.resolve(batch)),
        f"{output}/progress/inventory",
        every=every,
    )
    return get_latest_live_versions(inventory.read())
