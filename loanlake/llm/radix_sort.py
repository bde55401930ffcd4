"""The two executor-side steps of a depth-limited suffix sort.

A *window* is a suffix truncated to the sort depth. Its leading radix digit is a hash of the bytes
at its *anchor*, a content-defined position in the window (a minimizer). Equal windows therefore
have equal digits, as do most adjacent windows, so a *run* of them can be shuffled as one text
segment instead of one row per window.
"""

from typing import NamedTuple

import numpy as np

from loanlake.llm.arrays import HASH_MULTIPLIER, duplicate_run_mask, run_start_mask
from loanlake.llm.texts import TextBatch

MAX_ANCHOR_RANGE = 1 << 15

_TILE_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
_MAX_JOINED_WINDOWS = 1024


class WindowRuns(NamedTuple):
    """Runs of ``counts`` windows that share a digit, at byte offset ``starts`` in text ``owners``.

    ``anchors`` counts a run's anchors; there are several where the text has a short repeat period.
    """

    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    digits: np.ndarray
    anchors: np.ndarray


def leading_digits(
    texts: TextBatch, window_bytes: int, anchor_range: int
) -> WindowRuns:
    """Group all windows into runs by leading digit.

    An anchor lies in a window's first ``anchor_range`` bytes. The digit hashes the
    ``window_bytes - anchor_range + 1`` bytes starting there, so a smaller range gives finer buckets.
    """
    digit_bytes = window_bytes - anchor_range + 1
    anchors = _find_anchors(texts, anchor_range, min(digit_bytes, 8))
    is_run_start = run_start_mask(anchors)
    is_run_start[texts.bounds[:-1]] = True
    offsets = np.flatnonzero(is_run_start[1 : texts.bounds[-1]]) + 1
    text_ids = np.searchsorted(texts.bounds, offsets, "right") - 1
    starts = offsets - texts.bounds[text_ids]
    n_windows = texts.sizes[text_ids] - window_bytes + 1
    counts = np.minimum(np.diff(offsets, append=texts.bounds[-1]), n_windows - starts)
    text_ids, starts, offsets, counts = (
        arr[counts > 0] for arr in (text_ids, starts, offsets, counts)
    )
    digits = texts.hashes(anchors[offsets], anchors[offsets] + digit_bytes).view(
        np.int64
    )
    run_starts = np.flatnonzero(
        run_start_mask(digits)
        | run_start_mask(text_ids)
        | run_start_mask(starts // _MAX_JOINED_WINDOWS)
    )
    n_anchors = np.diff(run_starts, append=len(digits))
    merged_counts = np.add.reduceat(counts, run_starts)
    return WindowRuns(
        text_ids[run_starts],
        starts[run_starts],
        merged_counts,
        digits[run_starts],
        n_anchors,
    )


def group_equal_prefixes(
    texts: TextBatch, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ``suffixes`` with a duplicate ``depth``-byte prefix, and the group offsets.

    Each pass sorts the groups that are still tied by their next eight bytes, most significant
    first, and drops singleton groups.
    """
    digits_by_offset = texts.eights().byteswap()
    suffixes = suffixes.copy()
    is_group_start = np.arange(len(suffixes)) == 0
    for offset in range(0, depth, 8):
        digits = digits_by_offset[offset:].take(suffixes) >> np.uint64(
            8 * max(offset + 8 - depth, 0)
        )
        splits = np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        if len(splits):
            group_ids = np.cumsum(is_group_start)
            is_split = np.zeros(group_ids[-1] + 1, bool)
            is_split[group_ids[splits]] = True
            rows = np.flatnonzero(is_split[group_ids])
            by_digit = rows[np.argsort(digits[rows])]
            order = by_digit[
                np.sort(group_ids[by_digit] << 32 | np.arange(len(rows))) & 0xFFFFFFFF
            ]
            suffixes[rows], digits[rows] = suffixes[order], digits[order]
            is_group_start |= run_start_mask(digits)
        is_tied = duplicate_run_mask(is_group_start)
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes, np.flatnonzero(is_group_start)


def _find_anchors(texts: TextBatch, anchor_range: int, hashed_bytes: int) -> np.ndarray:
    """Return each offset's minimizer: the leftmost lowest-hash position within ``anchor_range``."""
    uint64_view = texts.eights()
    anchors = np.zeros(len(uint64_view), np.int64)
    positions = np.arange(_TILE_SIZE + anchor_range, dtype=np.uint64)
    # Integer overflow discards everything after the first hashed_bytes bytes.
    multiplier = HASH_MULTIPLIER << np.uint64(64 - 8 * hashed_bytes)
    for start in range(0, len(uint64_view), _TILE_SIZE):
        keys = (
            uint64_view[start : start + _TILE_SIZE + anchor_range - 1] * multiplier
            & ~_POSITION_MASK
        )
        keys |= positions[: len(keys)]
        width = 1
        while width < anchor_range:
            step = min(width, anchor_range - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        anchors[start : start + len(keys)] = start + (keys & _POSITION_MASK).view(
            np.int64
        )
    return anchors
