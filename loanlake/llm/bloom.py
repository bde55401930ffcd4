"""A size-bounded Bloom filter for discarding non-matching rows before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

_NUM_HASHES = 4
_BITS_PER_KEY = 128
# Capped at 16 MiB. More keys raise the false positive rate but never cause false negatives.
_MAX_BITS = 1 << 27


class BloomFilter:
    """A Bloom filter built in Spark from a single-column DataFrame of 64-bit hashes."""

    def __init__(self, hashes_df: DataFrame):
        self._size = min(
            1 << (_BITS_PER_KEY * (hashes_df.count() + 1)).bit_length(), _MAX_BITS
        )
        key = col(hashes_df.columns[0])
        low = key.bitwiseAND(0xFFFFFFFF)
        high = shiftrightunsigned(key, 32)
        bits = array(
            *((low + probe * high) % self._size for probe in range(_NUM_HASHES))
        )
        words = (
            hashes_df.select(explode(bits).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("place"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word"))
            .toArrow()
        )
        self._words = np.zeros(self._size // 64, np.int64)
        self._words[words["place"].to_numpy()] = words["word"].to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of ``hashes`` that match the filter, including any false positives."""
        indices = np.arange(len(hashes))
        for probe in range(_NUM_HASHES):
            bits = (hashes + np.uint64(probe) * (hashes >> np.uint64(32))).view(
                np.int64
            )
            bits &= self._size - 1
            hits = np.flatnonzero((self._words[bits >> 6] >> (bits & 63)) & 1)
            indices, hashes = indices[hits], hashes[hits]
        return indices
