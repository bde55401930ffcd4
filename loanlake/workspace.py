"""Working storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlake import storage

_local_folder_lock = threading.Lock()

# Rows may be megabytes in size, and by default Parquet buffers 100 before checking the page size.
# Small row groups let many tasks read a single task's output in parallel.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 << 20,
}


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared folder for local mode. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="loanlake-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    with _local_folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = _get_local_folder().name
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        # Have Spark delete each checkpoint once no DataFrame references it.
        sc._conf.setIfMissing(
            "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
        )
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class ScratchFolder:
    """A uniquely named temporary folder. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"

    def discard(self, subpath: str = "") -> None:
        hadoop_fs, hadoop_path = storage.resolve_path(
            self._spark, f"{self.path}/{subpath}"
        )
        hadoop_fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder path under the shared folder and delete it on exit."""
    scratch = ScratchFolder(spark, get_shared_folder(spark))
    try:
        yield scratch.path
    finally:
        scratch.discard()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage large ``rows`` as Parquet and yield a DataFrame that is valid until the block exits.

    Unlike a checkpoint, Parquet lets each query read only the columns and pages it needs.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as folder:
        storage.create_writer(rows).options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
            folder
        )
        yield spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def split_up(rows: DataFrame, key: str) -> Iterator[Callable[[object], DataFrame]]:
    """Stage ``rows`` partitioned by ``key`` and yield a function that reads one partition by value.

    Partition pruning skips all other values. The staged data is deleted when the block exits.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as folder:
        storage.create_writer(rows).partitionBy(key).parquet(folder)
        staged_df = spark.read.schema(rows.schema).parquet(folder)
        yield lambda value: staged_df.filter(col(key) == value).drop(key)
