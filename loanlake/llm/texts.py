"""Text batches stored in a single byte buffer for vectorised tokenisation and hashing."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from loanlake.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    split_by_weight,
)

# Intermediate arrays use tens of bytes per byte of text; this size keeps them in the CPU cache.
BATCH_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a :meth:`TextBatch.mask` lookup table of the byte values that match a regex."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Spans(NamedTuple):
    """Byte ranges in a :class:`TextBatch`. Text ``i`` has spans ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


class TextBatch:
    """UTF-8 texts in one buffer, each surrounded by line feeds. Nulls are treated as empty."""

    def __init__(self, column: pa.Array, *, lower: bool = False):
        encoded_texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        buffer = b"\n".join([b"", *encoded_texts, b"\n" * 8])
        self.raw = buffer.lower() if lower else buffer
        self.sizes = np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts))
        self.bounds = 1 + sizes_to_offsets(self.sizes + 1)

    def __len__(self) -> int:
        return len(self.sizes)

    def mask(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the given :func:`byte_class`."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def eights(self) -> np.ndarray:
        """Return a sliding view of the eight bytes at each offset as little-endian integers."""
        return np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def runs(self, lookup_table: bytes) -> Spans:
        """Return the maximal runs of a :func:`byte_class`, which must exclude the line feed."""
        return self.runs_where(self.mask(lookup_table))

    def runs_where(self, mask: np.ndarray) -> Spans:
        """Return the maximal true runs of a per-byte mask, which must be false between texts."""
        edges = np.flatnonzero(mask[1:] != mask[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each byte range."""
        uint64_view, sizes = self.eights(), ends - starts
        hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_ranges = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_ranges] - 1) >> 3
        offsets = concat_ranges(1, n_extra_chunks) << 3
        range_ids = np.repeat(long_ranges, n_extra_chunks)
        chunks = (
            uint64_view[starts[range_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[range_ids] - offsets, 8)]
        )
        chunks += offsets.view(np.uint64) * HASH_MULTIPLIER
        hashes[long_ranges] += np.add.reduceat(
            splitmix64(chunks), sizes_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes + sizes.view(np.uint64) * HASH_MULTIPLIER

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Copy the byte ranges into an Arrow string array."""
        content = np.frombuffer(self.raw, np.uint8)[
            concat_ranges(starts, ends - starts)
        ]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(starts), buffers)


def hash_shingles(
    word_hashes: np.ndarray, words: Spans, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first word index of every ``size``-word shingle within each text."""
    n_windows = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:n_windows]
    for offset in range(1, size):
        hashes = splitmix64(hashes) + word_hashes[offset : offset + n_windows]
    shingle_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts() - size + 1, 0)
    )
    return hashes[shingle_starts], shingle_starts


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Group consecutive ``values`` into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about :data:`BATCH_BYTES` of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for rows in split_by_weight(sizes + 1, BATCH_BYTES):
            yield batch[rows]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Mapping[str, object]],
    result_schema: str,
    column: str = "text",
) -> DataFrame:
    """Replace ``column`` with the columns ``func`` computes from it, one row per input row.

    ``result_schema`` declares the new columns in DDL, e.g. ``"n_words long, score double"``.
    """
    schema = StructType(
        df.drop(column).schema.fields + StructType.fromDDL(result_schema).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches):
        for batch in split_batches(batches, column):
            columns = dict(zip(batch.schema.names, batch.columns)) | dict(
                func(batch[column])
            )
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(map_batches, schema)
