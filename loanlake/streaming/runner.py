"""Run streaming queries that write to stored tables using ``foreachBatch``."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanlake import storage
from loanlake.workspace import scratch_folder

# Streaming state is small: one row per feed, or per day and bucket. Each state partition writes
# files in every batch, so a cluster's usual shuffle partition count would be far too high.
_STATE_PARTITIONS = 4

_stream_start_lock = threading.Lock()


def process_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Process each micro-batch of ``stream``, resuming from ``checkpoint_dir``.

    Return once all available input is processed, unless ``every`` sets a trigger interval such as
    ``"1 minute"`` at which to keep polling. Interrupted batches are replayed, so ``apply_batch``
    must be idempotent.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream.writeStream.foreachBatch(
            lambda batch, _: _apply_once_written(
                stream.sparkSession, batch, apply_batch
            )
        )
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    with _override_state_partitions(stream.sparkSession, _STATE_PARTITIONS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _override_state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count. Streams started in the block retain it."""
    conf_key = "spark.sql.shuffle.partitions"
    with _stream_start_lock:
        original_count = spark.conf.get(conf_key)
        spark.conf.set(conf_key, count)
        try:
            yield
        finally:
            spark.conf.set(conf_key, original_count)


def _apply_once_written(
    spark: SparkSession, batch: DataFrame, apply_batch: Callable[[DataFrame], None]
) -> None:
    """Stage ``batch`` as Parquet, then pass the staged copy to ``apply_batch``.

    The copy can be reused without rereading the source or updating streaming state again.
    """
    with scratch_folder(spark) as folder:
        storage.create_writer(batch).parquet(folder)
        apply_batch(spark.read.schema(batch.schema).parquet(folder))
