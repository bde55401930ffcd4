"""Write files with the exact names consumers require, which Spark's writers do not support."""

import posixpath
import uuid
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_replace

from loanlake import storage
from loanlake.workspace import scratch_folder

_COPY_BUFFER_BYTES = 8 << 20
_FRAGMENT_SCHEMA = (
    "path string, position long, opening binary, spool string, start long, end long"
)


def write_named_files(
    pieces: DataFrame,
    folder: str,
    *,
    opening: Column | None = None,
    separator: bytes = b"",
    closing: bytes = b"",
) -> int:
    """Write the ``content`` for each ``path``, ordered by ``position``, and return the file count.

    Paths are relative and cannot escape ``folder``. To support files of any size, content is range
    partitioned, sorted and serialized in parallel, and the fragments are then concatenated with a
    streaming copy. Each file is renamed to its final path only when complete.
    """
    spark = pieces.sparkSession
    output_fs, output_dir = storage.locate_for_tasks(spark, folder)

    def spool_partition(batches):
        """Write a sorted partition's content to a spool file and yield each path's byte ranges."""
        spool_path = f"{spool_dir}/{uuid.uuid4().hex}"
        spool_fs.create_dir(spool_dir)
        with spool_fs.open_output_stream(spool_path) as out:
            for batch in batches:
                sizes = pc.binary_length(batch["content"]).to_numpy()
                offsets = out.tell() + np.append(0, np.cumsum(sizes, dtype=np.int64))
                bounds = np.append(0, pc.run_end_encode(batch["path"]).run_ends)
                out.write(b"".join(batch["content"].to_pylist()))
                first_rows = batch.drop_columns("content").take(bounds[:-1])
                location_cols = [
                    [spool_path] * len(first_rows),
                    offsets[bounds[:-1]],
                    offsets[bounds[1:]],
                ]
                names = [*first_rows.schema.names, "spool", "start", "end"]
                yield pa.record_batch([*first_rows.columns, *location_cols], names)

    def read_fragment(fragment):
        with spool_fs.open_input_file(fragment["spool"]) as spool_file:
            for offset in range(fragment["start"], fragment["end"], _COPY_BUFFER_BYTES):
                yield spool_file.read_at(
                    min(_COPY_BUFFER_BYTES, fragment["end"] - offset), offset
                )

    def write_file(path, fragments):
        target_path = f"{output_dir}/{path}"
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        output_fs.create_dir(parent_dir)
        with output_fs.open_output_stream(temp_path, compression=None) as out:
            first_fragment = next(fragments)
            chunks = chain.from_iterable(
                map(read_fragment, chain([first_fragment], fragments))
            )
            out.write(first_fragment["opening"] + next(chunks, b"")[len(separator) :])
            out.writelines(chain(chunks, [closing]))
        output_fs.move(temp_path, target_path)

    def merge_fragments(batches):
        fragments = chain.from_iterable(batch.to_pylist() for batch in batches)
        file_count = 0
        for path, file_fragments in groupby(fragments, itemgetter("path")):
            write_file(path, file_fragments)
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    prefixed_content = concat(lit(separator), col("content").cast("binary"))
    sorted_df = pieces.select(
        sanitize_path("path").alias("path"),
        col("position").cast("long"),
        (lit("") if opening is None else opening).cast("binary").alias("opening"),
        coalesce(prefixed_content, lit(b"")).alias("content"),
    ).orderBy("path", "position")
    with scratch_folder(spark) as scratch_dir:
        spool_fs, spool_dir = storage.locate_for_tasks(spark, scratch_dir)
        # Fragment rows are small but expensive to process, so AQE must not coalesce their partitions.
        return (
            sorted_df.mapInArrow(spool_partition, _FRAGMENT_SCHEMA)
            .repartition(spark.sparkContext.defaultParallelism, "path")
            .sortWithinPartitions("path", "position", "start")
            .mapInArrow(merge_fragments, "files bigint")
            .selectExpr("coalesce(sum(files), 0)")
            .first()[0]
        )


def sanitize_path(path: Column | str) -> Column:
    """Escape ``.`` and ``..`` segments in a relative path to prevent path traversal."""
    return regexp_replace(path, r"(?<![^/])\.(?=\.?(/|\z))", "%2E")
