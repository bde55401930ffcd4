"""Helpers for stored files. A redelivered path has several versions, each with its own ``file_id``."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, decode, desc, expr, try_validate_utf8

from loanlake.functions.dates import timestamp_ntz_literal
from loanlake.operators.joins import broadcast_if_small
from loanlake.operators.picks import top_n_per_key

# Sort key that orders files from oldest to newest.
FILE_ORDER = ("updated_at", "file_id")

IS_CREATION_EVENT = "event_type = 'OBJECT_FINALIZE'"

_STRIP_BOM_SQL = (
    "if(substring(file_bytes, 1, 3) = x'EFBBBF', substring(file_bytes, 4), file_bytes)"
)


def get_current_files(files: DataFrame) -> DataFrame:
    """Return the latest version of each path in each bucket."""
    return top_n_per_key(
        files, ["bucket_name", "file_path"], [desc(name) for name in FILE_ORDER]
    )


def join_to_files(df: DataFrame, files: DataFrame, *metadata_cols: str) -> DataFrame:
    """Filter ``df`` to the rows belonging to ``files``, adding their small ``metadata_cols``.

    Use this to fetch large content after selecting files. Statistics on ``files`` are computed
    first: the ID range lets the Parquet reader skip older deliveries, and a small list is
    broadcast to avoid shuffling content. A larger list uses a regular join.
    """
    count, min_id, max_id = files.selectExpr(
        "count(*)", "min(file_id)", "max(file_id)"
    ).first()
    file_lookup = broadcast_if_small(files.select("file_id", *metadata_cols), count)
    in_range = df.filter(col("file_id").between(min_id, max_id))
    return in_range.join(
        file_lookup, "file_id", "inner" if metadata_cols else "left_semi"
    )


def filter_notified_files(files: DataFrame, events: DataFrame) -> DataFrame:
    """Return the files with an object-created notification, ignoring duplicate events."""
    created_ids = events.filter(IS_CREATION_EVENT).select("file_id").distinct()
    return files.join(created_ids, "file_id", "left_semi")


def split_by_arrival(
    files: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield disjoint batches of the files that arrived before each cutoff, then the remainder."""
    for cutoff in sorted(cutoffs):
        is_before_cutoff = col("updated_at") < timestamp_ntz_literal(cutoff)
        yield files.filter(is_before_cutoff)
        files = files.filter(~is_before_cutoff)
    yield files


def decode_file_text(encoding: str = "UTF-8") -> Column:
    """Decode ``file_bytes`` after stripping the byte-order mark. Invalid UTF-8 becomes null.

    Any other ``encoding`` must be able to decode every byte value, as ISO-8859-1 can.
    """
    content = expr(_STRIP_BOM_SQL)
    if encoding == "UTF-8":
        return try_validate_utf8(content.cast("string"))
    return decode(content, encoding)
