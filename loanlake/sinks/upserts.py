"""Upserts into stored tables, using merge-on-read or copy-on-write of small partitions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from loanlake import storage
from loanlake.sinks.tables import StoredTable
from loanlake.workspace import materialize

# Partitions rewritten by compaction. They do not limit parallelism: a large one has many files.
_NUM_BUCKETS = 4


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table. Changes are appended, so merge cost depends only on their size.

    ``resolve`` reduces the stored rows to the current state at read time. It must preserve
    ``schema``, combine only rows with the same ``key``, and be insensitive to order and duplicates.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    resolve: Callable[[DataFrame], DataFrame]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to ``keys``."""
        df = self._table().read(self.schema)
        return self.resolve(
            df if keys is None else df.join(keys, self.key, "left_semi")
        )

    def merge(self, changes: DataFrame) -> None:
        """Append ``changes`` unless an identical batch was already merged. Reads no stored data."""
        changes = materialize(changes.select(StructType.fromDDL(self.schema).names))
        count, checksum = changes.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
        marker_path = f"{self.path}.merged/{count}_{checksum}"
        if count and not storage.exists(self.spark, marker_path):
            self._table().append(self._in_buckets(changes), count)
            storage.create_marker(self.spark, marker_path)

    def compact(self) -> None:
        """Rewrite the table with only its current rows to speed up reads."""
        if self._table().settled().exists():
            self._table().rewrite_partitions(self._in_buckets(self.read()))

    def _table(self) -> StoredTable:
        return StoredTable(self.spark, self.path, ("bucket",))

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", pmod(xxhash64(self.key), _NUM_BUCKETS).cast("int")
        )


def merge_into(
    table: StoredTable, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the partitions affected by ``changes``; the others are neither read nor written.

    ``merge_fn`` receives the union of the changes and the existing rows of those partitions,
    projected to the columns of ``changes``, with an ``is_change`` flag to distinguish them. It
    must be idempotent so that a failed merge can be retried.
    """
    if not table.exists():
        table.append(merge_fn(changes.withColumn("is_change", lit(True))))
        return
    (partition_col,) = table.partition_by
    changes = materialize(changes)
    affected = [row[0] for row in changes.select(partition_col).distinct().collect()]
    if affected:
        existing = (
            table.settled()
            .read(changes.schema)
            .filter(col(partition_col).isin(affected))
        )
        combined = existing.selectExpr("*", "false AS is_change").unionByName(
            changes.selectExpr("*", "true AS is_change")
        )
        table.rewrite_partitions(merge_fn(combined))
