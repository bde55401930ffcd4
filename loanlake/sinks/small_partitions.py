"""Append to tables that have one small partition per delivered file.

On a mounted file system, Hadoop without its native libraries spawns a process for each file and
directory it creates, then commits them all on a single thread. That overhead far exceeds the cost
of writing the rows, so Spark only shuffles and sorts the data and its tasks write it with PyArrow.
"""

import posixpath
import uuid
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, expr, lit

from loanlake import storage
from loanlake.functions.expressions import named
from loanlake.sinks.tables import StoredTable

# Partition values that need no path escaping in any locale. Spark's writer handles all others.
_SAFE_PARTITION_VALUE_PATTERN = r"\A[A-Za-z0-9_ ().,&+-]+\z"

_RECORDS_PER_FILE = 500_000


def append_small_partitions(
    table: StoredTable, df: DataFrame, record_no: str, row_count: int
) -> None:
    """Append ``df`` to ``table``, splitting large partitions into multiple files by ``record_no``.

    Each file is committed atomically, but the write as a whole is not. As with any partial
    commit, a retry must exclude the rows that were already written.
    """
    spark = table.spark
    if not storage.is_mounted(spark, table.path):
        table.append(df, row_count)
        return
    partition_values = {name: named(name).cast("string") for name in table.partition_by}
    is_path_safe = lit(True)
    for value in partition_values.values():
        is_path_safe &= value.isNotNull() & value.rlike(_SAFE_PARTITION_VALUE_PATTERN)
    table.append(df.filter(~is_path_safe), row_count)

    folders = (
        concat(lit(f"{name}="), value) for name, value in partition_values.items()
    )
    file_no = expr(f"string({record_no} DIV {_RECORDS_PER_FILE})")
    file_name = concat_ws(
        "-", lit("part"), file_no, lit(f"{uuid.uuid4()}.snappy.parquet")
    )
    columns = [name for name in df.columns if name not in partition_values]
    # Column names may contain any character, so alias them by position.
    rows_with_path = df.filter(is_path_safe).select(
        concat_ws("/", *folders, file_name).alias("path"),
        *(named(name).alias(f"_{index}") for index, name in enumerate(columns)),
    )
    # A few rows can produce many files, so even a small write uses every core.
    num_tasks = max(
        spark.sparkContext.defaultParallelism, row_count // _RECORDS_PER_FILE
    )
    filesystem, base_path = storage.locate_for_tasks(spark, table.path)
    _write_files(
        rows_with_path.repartition(num_tasks, "path"), columns, filesystem, base_path
    )


def _write_files(
    placed: DataFrame, columns: list[str], system: fs.FileSystem, base: str
) -> None:
    """Write rows partitioned by ``path`` to those paths. A retried task overwrites its files."""

    def split_by_path(batches):
        for batch in batches:
            paths = pc.run_end_encode(batch["path"])
            data = batch.drop_columns("path").rename_columns(columns)
            bounds = pairwise([0, *paths.run_ends.to_pylist()])
            for path, (start, end) in zip(paths.values.to_pylist(), bounds):
                yield path, data[start:end]

    def write_file(target_path, batches):
        parent = posixpath.dirname(target_path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        system.create_dir(parent)
        first = next(batches)
        options = {
            "compression": "snappy",
            "store_schema": False,
            "write_page_checksum": True,
        }
        with pq.ParquetWriter(
            temp_path, first.schema, filesystem=system, **options
        ) as writer:
            writer.write_batch(first)
            for batch in batches:
                writer.write_batch(batch)
        system.move(temp_path, target_path)

    def write_partition(batches):
        file_count = 0
        for path, slices in groupby(split_by_path(batches), itemgetter(0)):
            write_file(f"{base}/{path}", map(itemgetter(1), slices))
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    placed.sortWithinPartitions("path").mapInArrow(
        write_partition, "files bigint"
    ).collect()
