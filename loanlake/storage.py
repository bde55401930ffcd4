"""File utilities for any file system accessible to the Spark session."""

import hashlib
import secrets
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    regexp_count,
    sha2,
    substring,
    when,
)

_MAX_SEGMENT_LENGTH = 200

# Disable the checksum sidecar files Hadoop writes on mounted disks, since Parquet pages have their
# own checksums. Other file systems ignore these options.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Return ``df.write`` configured with the library's common write options.

    Hadoop commits all finished tasks under the write's attempt ID, which defaults to 0. A random
    ID prevents an append from also committing task output left behind by a killed run.
    """
    attempt_options = {
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(1 << 30)
    }
    return df.write.options(**_NO_CHECKSUM_FILES, **attempt_options)


def path_segment(name: str) -> str:
    """Escape a name taken from data into a single, non-hidden path segment."""
    segment = quote(name, safe=" ()") or "%00"
    if segment[0] in "._":
        segment = f"%{ord(segment[0]):02X}{segment[1:]}"
    if len(segment) > _MAX_SEGMENT_LENGTH:
        digest = hashlib.sha256(name.encode()).hexdigest()[:16]
        segment = f"{segment[:_MAX_SEGMENT_LENGTH]}-{digest}"
    return segment


def partition_value(name: str) -> Column:
    """Return a string column, shortening values too long for a folder name to a prefix and hash."""
    escaped_length = octet_length(name) + 2 * regexp_count(name, lit(r"[^\w -]"))
    shortened = concat_ws(
        "-", substring(name, 1, 40), substring(sha2(name, 256), 1, 16)
    )
    return when(escaped_length > _MAX_SEGMENT_LENGTH, shortened).otherwise(col(name))


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def locate_for_tasks(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` to an Arrow file system and path that Python tasks can open."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    uri = hadoop_fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        return fs.LocalFileSystem(), uri.getPath()
    return fs.FileSystem.from_uri(uri.toASCIIString().replace("s3a://", "s3://", 1))


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a mounted disk (``file`` scheme) rather than a remote store."""
    hadoop_fs, _ = resolve_path(spark, path)
    return hadoop_fs.getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = resolve_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    )


def move_files(spark: SparkSession, folder: str, target: str) -> None:
    """Recursively merge a newly written ``folder`` into ``target``. File names must be unique."""
    hadoop_fs, source_path = resolve_path(spark, folder)
    _, target_path = resolve_path(spark, target)
    if hadoop_fs.exists(target_path):
        for name in list_child_names(spark, folder):
            move_files(spark, f"{folder}/{name}", f"{target}/{name}")
    elif not (
        hadoop_fs.mkdirs(target_path.getParent())
        and hadoop_fs.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {folder} to {target}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It appears atomically, even on object stores."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    hadoop_fs.createNewFile(hadoop_path)
