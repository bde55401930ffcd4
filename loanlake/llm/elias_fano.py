"""Elias-Fano encoding of non-decreasing integers, with vectorized access and successor search."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class EliasFano:
    """A sequence of ``size`` values encoded in at most 2 + log2(max_value / size) bits each.

    The lowest ``width`` bits of each value are bit-packed in ``low``. The remaining bits are
    unary-coded: the value at index ``i`` sets bit ``i + (value >> width)`` of ``high``.
    """

    size: int
    width: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode non-decreasing values, which must lie between 0 and 2 ** 56."""
        size = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(size, 1)).bit_length() - 1, 0)
        as_bytes = values.astype("<i8").view(np.uint8).reshape(size, 8)
        low = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        high = np.zeros(size + (max_value >> width) + 1, bool)
        high[(values >> width) + np.arange(size)] = True
        # The padding lets any value be read with one eight-byte load.
        padded = np.append(np.packbits(low, bitorder="little"), np.zeros(8, np.uint8))
        return cls(size, width, padded, np.packbits(high, bitorder="little"))

    def to_bytes(self) -> bytes:
        header = np.array([self.size, self.width, len(self.low)], "<i8")
        return header.tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def view(cls, buffer) -> "EliasFano":
        """Return a zero-copy view of a sequence serialized by :meth:`to_bytes`."""
        size, width, low_bytes = np.frombuffer(buffer, "<i8", 3).tolist()
        payload = np.frombuffer(buffer, np.uint8, offset=24)
        return cls(size, width, payload[:low_bytes], payload[low_bytes:])

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self._high_parts[indices].astype(
            np.int64
        ) << self.width | self._low_parts(indices)

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``size`` if there is none."""
        last_bucket = len(self._bucket_starts) - 1
        buckets = targets >> self.width
        starts = self._bucket_starts[np.minimum(buckets, last_bucket)]
        ends = self._bucket_starts[np.minimum(buckets + 1, last_bucket)]
        target_low_bits = targets & ((1 << self.width) - 1)
        active = np.flatnonzero(starts < ends)
        while len(active):
            lower, upper = starts[active], ends[active]
            middle = (lower + upper) >> 1
            below_target = self._low_parts(middle) < target_low_bits[active]
            lower = np.where(below_target, middle + 1, lower)
            upper = np.where(below_target, upper, middle)
            starts[active], ends[active] = lower, upper
            active = active[lower < upper]
        return starts

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        int64_view = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=(1,))
        bit_offsets = indices * self.width
        return int64_view[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.width) - 1
        )

    # The two select indexes are not serialized. They are rebuilt in one pass over the unary bits.

    @cached_property
    def _high_parts(self) -> np.ndarray:
        set_bits = np.flatnonzero(
            np.unpackbits(self.high, bitorder="little").view(bool)
        )
        return (set_bits - np.arange(self.size)).astype(np.uint32)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return np.append(0, np.cumsum(np.bincount(self._high_parts)))
