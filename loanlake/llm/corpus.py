"""Helpers for reading corpus tables, building row keys and checkpointing between job phases."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from loanlake import workspace
from loanlake.functions.expressions import column
from loanlake.operators.joins import broadcast_if_small
from loanlake.session import configure_session

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    # By default Spark sends 64 MB Arrow batches, and a Python worker holds three copies of each.
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def row_key(docs: DataFrame) -> Column:
    """Build a non-null join key whose text hash distinguishes rows with duplicate or null ids."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def content_hash(content: Column | str) -> Column:
    """Return a 128-bit SHA-256 prefix for detecting exact duplicates. Null is hashed as empty."""
    as_bytes = column(content).cast("binary")
    return unhex(substring(sha2(coalesce(as_bytes, lit(b"")), 256), 1, 32))


def doc_id_fold(num_folds: int) -> Column:
    """Assign a document to a fold using the CRC-32 of its id string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each action within this context.

    Otherwise the files remain until the next garbage collection, so a job's disk usage is the sum
    of its phases rather than their maximum. A DataFrame captures the setting when it is created.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settled(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``rows`` and clean up the upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        df_with_cleanup = rows.select("*")
    return workspace.materialize(df_with_cleanup)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame in a staging table that is deleted when the context exits."""
    with ExitStack() as stack:
        with freeing_shuffles(rows.sparkSession):
            staged_df = stack.enter_context(workspace.staged(rows))
        yield staged_df


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is small enough."""
    rows = settled(rows)
    return broadcast_if_small(rows, rows.count())


def exclude_by_row_key(
    docs: DataFrame, exclusions: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on :func:`row_key`, preserving all columns.

    ``also_by`` lists additional join columns, for exclusions that depend on them.
    """
    keys = materialize_lookup(
        exclusions.select(struct("row_key", *also_by).alias("key")).distinct()
    )
    join_key = struct(row_key(docs).alias("row_key"), *(docs[name] for name in also_by))
    return docs.join(keys, join_key == keys["key"], "left_anti")
