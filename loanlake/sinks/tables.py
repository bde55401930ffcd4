"""Plain Parquet tables with writes that are safe to retry after a failure."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

from loanlake import storage
from loanlake.functions.expressions import named
from loanlake.operators.columns import union_by_name
from loanlake.operators.joins import null_safe_anti_join
from loanlake.workspace import ScratchFolder, materialize

# Optional column: rows with the same value in the same partition are written to one file.
FILE_SLOT = "_file_slot"

# Standard CSV: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_SMALL_WRITE_ROWS = 500_000
_ROWS_PER_SMALL_FILE = 50
_MAX_SMALL_WRITE_TASKS = 64


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with Hive-style ``column=value`` partitioning on ``partition_by``."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def partition_values(self) -> list[str]:
        """Return the sorted values of the first partition column, using only directory names."""
        prefix = f"{self.partition_by[0]}="
        names = storage.list_child_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table with ``schema``, defaulting to the merged schema of all its files.

        If a schema is given and the table does not exist yet, return an empty DataFrame.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if schema is not None and not self.exists():
            return self._no_rows(schema)
        df = self._scan(self.path, schema)
        if staging_path := self._unfinished_rewrite():
            staged = self._scan(f"{staging_path}/rows", None)
            unchanged = null_safe_anti_join(
                self._scan(self.path, staged.schema), staged, self.partition_by
            )
            df = union_by_name([df.limit(0), unchanged, staged]).drop(FILE_SLOT)
        columns_match = schema is None or df.columns == schema.names
        return df if columns_match else df.select(*map(named, schema.names))

    def append(self, df: DataFrame, row_count: int | None = None) -> None:
        """Append ``df``. Passing ``row_count`` lets a small write run in parallel."""
        self._finish_rewrite()
        self._writer(df, row_count).mode("append").parquet(self.path)

    def append_missing(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        partition_filter: Column | None = None,
        row_count: int | None = None,
    ) -> None:
        """Append rows with new keys, checking only the partitions matching ``partition_filter``.

        This completes a write that failed at any point, even partway through its commit.
        """
        if self.exists():
            existing = self.read(df.schema)
            df = null_safe_anti_join(
                df,
                (
                    existing
                    if partition_filter is None
                    else existing.filter(partition_filter)
                ),
                key_columns,
            )
            # For an unpartitioned table, Spark would add an empty file on every retry.
            if not self.partition_by and (df := materialize(df)).isEmpty():
                return
        self.append(df, row_count)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._finish_rewrite()
        self._overwrite(df)

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Like :meth:`replace_partitions`, for rows derived from the table itself.

        These rows could not be recomputed after a partial overwrite, so they are staged first.
        While the staged copy is marked ready, :meth:`read` prefers it and the next write completes
        the overwrite, so readers always see a complete old or new version of each partition.
        """
        self._finish_rewrite()
        staging = ScratchFolder(self.spark, f"{self.path}/_rewrites")
        storage.create_writer(df).parquet(f"{staging.path}/rows")
        storage.create_marker(self.spark, f"{staging.path}/READY")
        self._overwrite(
            self.spark.read.schema(df.schema).parquet(f"{staging.path}/rows")
        )
        staging.discard("READY")
        staging.discard()

    def empty_partition(self, partition: Row, schema: StructType) -> None:
        """Truncate the given partition, which a dynamic partition overwrite cannot do."""
        catalog_utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        folders = (
            catalog_utils.getPartitionPathString(
                name, None if value is None else str(value)
            )
            for name, value in zip(self.partition_by, partition, strict=True)
        )
        empty_df = self._no_rows(schema).drop(*self.partition_by)
        storage.create_writer(empty_df).mode("overwrite").parquet(
            "/".join([self.path, *folders])
        )

    def is_at_rest(self) -> bool:
        """Return whether the table exists and has no pending rewrite."""
        return self.exists() and self._unfinished_rewrite() is None

    def settled(self) -> "StoredTable":
        """Complete any pending rewrite from an earlier run and return this table."""
        self._finish_rewrite()
        return self

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.range(0).select(inline(lit(None).cast(ArrayType(schema))))

    def _scan(self, path: str, schema: StructType | None) -> DataFrame:
        reader = self.spark.read
        return (
            reader.schema(schema) if schema else reader.options(mergeSchema=True)
        ).parquet(path)

    def _overwrite(self, df: DataFrame) -> None:
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        writer = self._writer(df, None).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def _writer(self, df: DataFrame, row_count: int | None) -> DataFrameWriter:
        cores = self.spark.sparkContext.defaultParallelism
        if FILE_SLOT in df.columns:
            num_tasks = max(
                cores, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
            df = df.repartition(num_tasks, *self.partition_by, FILE_SLOT).drop(
                FILE_SLOT
            )
        elif (
            self.partition_by
            and row_count is not None
            and row_count <= _SMALL_WRITE_ROWS
        ):
            # File creation dominates the cost of a small write, so spread it over a few tasks.
            num_tasks = min(
                cores, _MAX_SMALL_WRITE_TASKS, 1 + row_count // _ROWS_PER_SMALL_FILE
            )
            df = df.repartition(num_tasks, *self.partition_by)
        else:
            # Rebalance to write few files per partition while splitting skewed ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        return storage.create_writer(df).partitionBy(*self.partition_by)

    def _unfinished_rewrite(self) -> str | None:
        staging_root = f"{self.path}/_rewrites"
        for name in (
            storage.list_child_names(self.spark, staging_root)
            if self.partition_by
            else ()
        ):
            markers = storage.list_child_names(self.spark, f"{staging_root}/{name}")
            if "READY" in markers and "DONE" not in markers:
                return f"{staging_root}/{name}"
        return None

    def _finish_rewrite(self) -> None:
        staging_path = self._unfinished_rewrite()
        if staging_path is not None:
            self._overwrite(self.spark.read.parquet(f"{staging_path}/rows"))
            storage.create_marker(self.spark, f"{staging_path}/DONE")


def replace_csv_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` as CSV files with a header, overwriting only the partitions it contains."""
    df = df.withColumn(partition_col, storage.partition_value(partition_col))
    writer = storage.create_writer(df.hint("rebalance", partition_col)).partitionBy(
        partition_col
    )
    writer.options(header=True, partitionOverwriteMode="dynamic", **CSV_DIALECT)
    writer.mode("overwrite").csv(path)
