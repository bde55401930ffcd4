"""Extract zip archives from a binary column. This runs in Python, as Spark has no unzip function."""

import io
import zipfile
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BATCH_BYTES = 16 << 20


def extract_zip_members(
    archives: DataFrame, name_filter: Callable[[str], bool]
) -> DataFrame:
    """Return one row per file in each archive, with its content as ``file_bytes``.

    Adds ``member``, its index ``member_no`` and the archive's ``is_readable`` flag. Members are
    decompressed one at a time, and only if they pass ``name_filter``. Skipped and corrupt members
    have null content. An unreadable or empty archive produces one row with a null ``member``.
    """
    passthrough_schema = archives.drop("file_bytes").schema
    member_schema = StructType.fromDDL(
        "member_no int, member string, file_bytes binary, is_readable boolean"
    )
    arrow_types = [pa.int32(), pa.string(), pa.binary(), pa.bool_()]

    def try_or_none(func, arg):
        # Each compression codec raises its own exception types for corrupt input.
        try:
            return func(arg)
        except MemoryError:
            raise
        except Exception:
            return None

    def iter_members(content):
        archive = try_or_none(zipfile.ZipFile, io.BytesIO(content))
        entries = enumerate(archive.infolist() if archive else [])
        files = [(member_no, info) for member_no, info in entries if not info.is_dir()]
        if not files:
            yield None, None, None, archive is not None
        for member_no, info in files:
            member_bytes = (
                try_or_none(archive.read, info) if name_filter(info.filename) else None
            )
            yield member_no, info.filename, member_bytes, True

    def build_batch(input_batch, rows):
        row_indices, *columns = zip(*rows)
        batch = input_batch.drop_columns(["file_bytes"]).take(list(row_indices))
        for name, values, data_type in zip(member_schema.names, columns, arrow_types):
            batch = batch.append_column(name, pa.array(values, data_type))
        return batch

    def unzip_batches(batches):
        for input_batch in batches:
            rows, buffered_bytes = [], 0
            for row_index, content in enumerate(input_batch["file_bytes"]):
                for member in iter_members(content.as_py()):
                    rows.append((row_index, *member))
                    buffered_bytes += len(member[2] or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_batch(input_batch, rows)
                        rows, buffered_bytes = [], 0
            if rows:
                yield build_batch(input_batch, rows)

    return archives.mapInArrow(
        unzip_batches, StructType(passthrough_schema.fields + member_schema.fields)
    )
