"""Read a directory tree as a file inventory with the ``stored_files`` schema.

Spark's file sources hold the whole listing on the driver, skip empty files, and would reread every
file to find the new ones. Here tasks list the tree breadth-first, and content is loaded only for
the rows that remain after filtering.
"""

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BinaryType, StructField, StructType

from loanlake import storage
from loanlake.operators.columns import create_literal_df, union_by_name
from loanlake.session import configure_session
from loanlake.workspace import materialize

_BATCH_NAMES = 10_000
_BATCH_BYTES = 16 << 20
_BYTES_PER_TASK = 128 << 20


def list_folder(
    spark: SparkSession, folder: str, bucket_name: str = "landing"
) -> DataFrame:
    """List ``folder`` recursively, one row per file. A modified file gets a new ``file_id``."""
    filesystem, base_path = storage.locate_for_tasks(configure_session(spark), folder)
    schema = (
        "file_path string, updated_at timestamp_ntz, size_bytes bigint, is_file boolean"
    )

    def build_batch(entries):
        return pa.record_batch(
            [
                pa.array(
                    [info.path[len(base_path) + 1 :] for info in entries], pa.string()
                ),
                pa.array([info.mtime for info in entries], pa.timestamp("us")),
                pa.array([info.size for info in entries], pa.int64()),
                pa.array(
                    [info.type != fs.FileType.Directory for info in entries], "bool"
                ),
            ],
            names=["file_path", "updated_at", "size_bytes", "is_file"],
        )

    def list_children(batches):
        for batch in batches:
            for parent in batch["file_path"].to_pylist():
                entries = filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{parent}".rstrip("/"))
                )
                for start in range(0, len(entries), _BATCH_NAMES):
                    yield build_batch(entries[start : start + _BATCH_NAMES])

    levels = []
    parents = create_literal_df(spark, [("",)], "file_path string")
    while True:
        levels.append(materialize(parents.mapInArrow(list_children, schema)))
        parents = levels[-1].filter("NOT is_file").select("file_path")
        if parents.isEmpty():
            break
        parents = parents.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return (
        union_by_name(levels)
        .filter("is_file")
        .withColumn("bucket_name", lit(bucket_name))
        .selectExpr(
            "xxhash64(bucket_name, file_path, updated_at, size_bytes) AS file_id",
            "bucket_name",
            "file_path",
            "updated_at",
            "size_bytes",
        )
    )


def with_content(inventory: DataFrame, folder: str) -> DataFrame:
    """Add ``file_bytes`` to the output of :func:`list_folder`; null if a file no longer exists."""
    spark = inventory.sparkSession
    filesystem, base_path = storage.locate_for_tasks(spark, folder)

    def read_file(path):
        try:
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def load_contents(batches):
        for batch in batches:
            start, contents, buffered_bytes = 0, [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), 1):
                contents.append(read_file(path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    yield batch[start:end].append_column(
                        "file_bytes", pa.array(contents, "binary")
                    )
                    start, contents, buffered_bytes = end, [], 0

    total_bytes = inventory.selectExpr("coalesce(sum(size_bytes), 0)").first()[0]
    num_tasks = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    schema = StructType([*inventory.schema, StructField("file_bytes", BinaryType())])
    sorted_df = inventory.repartitionByRange(num_tasks, "file_id").sortWithinPartitions(
        "file_id"
    )
    return sorted_df.mapInArrow(load_contents, schema)
