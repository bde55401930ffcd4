"""NumPy helpers for ragged arrays: short segments stored contiguously in one flat array."""

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a bijective mixer with full avalanche."""
    values = values + HASH_MULTIPLIER
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each segment, with 0 for empty segments."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def duplicate_run_mask(is_start: np.ndarray) -> np.ndarray:
    """Return a mask marking elements in runs of two or more, given a :func:`run_start_mask`."""
    return ~(is_start & np.roll(is_start, -1))


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each exceeding ``limit`` by at most its last element's weight."""
    bounds = [
        *np.flatnonzero(
            run_start_mask(sizes_to_offsets(weights)[:-1] // limit)
        ).tolist(),
        len(weights),
    ]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]
