"""An n-gram trie with Elias-Fano encoded levels, based on Pibiri and Venturini (2017).

Level ``k`` stores the last word of each ``k``-gram, grouped by context. The ``pointers`` to the
groups are already monotonic. Word ids are made monotonic by offsetting each group past the last
value of the previous one, so a child is found by a successor search relative to its context.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from loanlake.llm.arrays import sizes_to_offsets, run_start_mask
from loanlake.llm.elias_fano import EliasFano

# Probabilities are quantised to one byte. Resolution is finest near 1, and the last code means 0.
CERTAIN, IMPOSSIBLE = 0, 255
_LOG10_RANGE = 15
PROBABILITIES = np.append(
    10 ** (-_LOG10_RANGE * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0.0
)


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Map each probability to the code of the nearest positive value in :data:`PROBABILITIES`."""
    neg_log10 = -np.log10(
        np.clip(probabilities, 10.0**-_LOG10_RANGE, 1), dtype=np.float32
    )
    return np.rint(np.sqrt(neg_log10 / _LOG10_RANGE) * (IMPOSSIBLE - 1)).astype(
        np.uint8
    )


class UncompressedLevel(NamedTuple):
    """An uncompressed trie level. Parent ``i`` has the children ``pointers[i]:pointers[i + 1]``."""

    pointers: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def build_trie_levels(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[UncompressedLevel]:
    """Yield trie levels for sorted, distinct n-grams, given as one row of word ids per position."""
    is_node_start = np.arange(len(counts)) == 0
    for words in ngrams:
        is_parent_start = is_node_start
        is_node_start = is_node_start | run_start_mask(words)
        node_starts = np.flatnonzero(is_node_start)
        pointers = np.append(
            np.flatnonzero(is_parent_start[node_starts]), len(node_starts)
        )
        yield UncompressedLevel(
            pointers, words[node_starts], np.add.reduceat(counts, node_starts)
        )


class Level(NamedTuple):
    """A compressed level with each node's quantised discounted probability and back-off weight."""

    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    back_offs: np.ndarray

    @classmethod
    def encode(
        cls, level: UncompressedLevel, probabilities: np.ndarray, back_offs: np.ndarray
    ) -> "Level":
        offsets = sizes_to_offsets(level.words[level.pointers[1:] - 1] + 1)[:-1]
        monotonic_ids = level.words + np.repeat(offsets, np.diff(level.pointers))
        sequences = EliasFano.encode(level.pointers), EliasFano.encode(monotonic_ids)
        return cls(
            *sequences,
            quantise_probabilities(probabilities),
            quantise_probabilities(back_offs),
        )

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node index for each (parent, word) pair, or -1 if there is none."""
        is_run_start = run_start_mask(parents)
        run_parents = parents[is_run_start]
        run_ids = np.cumsum(is_run_start) - 1
        starts = self.pointers.at(run_parents)
        ends = self.pointers.at(run_parents + 1)
        offsets = np.where(starts > 0, self.words.at(np.maximum(starts - 1, 0)) + 1, 0)
        targets = offsets[run_ids] + words
        positions = np.minimum(self.words.successors(targets), ends[run_ids] - 1)
        return np.where(self.words.at(positions) == targets, positions, -1)


def write_trie(levels: Sequence[Level], filesystem: fs.FileSystem, path: str) -> None:
    """Write the trie to a memory-mappable Arrow file with one row per level."""
    rows = [
        {
            "pointers": level.pointers.to_bytes(),
            "words": level.words.to_bytes(),
            "probabilities": level.probabilities.tobytes(),
            "back_offs": level.back_offs.tobytes(),
        }
        for level in levels
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)


def open_trie(filesystem: fs.FileSystem, path: str) -> list[Level]:
    """Load the trie levels. Local files are memory-mapped; other files are read into memory."""
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return [
        Level(
            *(EliasFano.view(value.as_buffer()) for value in row[:2]),
            *(np.frombuffer(value.as_buffer(), np.uint8) for value in row[2:]),
        )
        for row in zip(*batch.columns)
    ]


def look_up_ngrams(levels: Sequence[Level], ngrams: np.ndarray) -> np.ndarray:
    """Look up the prefixes of ``ngrams``, returning two rows of codes per prefix length from 2 up.

    The first row is the back-off weight of the prefix's context (1 if the context is unseen). The
    second is the prefix's discounted probability (0 if the prefix is unseen). Adjacent n-grams with
    the same prefix share a lookup, so sorted input needs fewer searches.
    """
    n_ngrams = ngrams.shape[1]
    codes = np.tile(
        np.array([[CERTAIN], [IMPOSSIBLE]], np.uint8), (len(levels) - 1, n_ngrams)
    )
    active = np.arange(n_ngrams)
    nodes = np.zeros(n_ngrams, np.int64)
    for depth, level in enumerate(levels):
        words = ngrams[depth][active]
        is_run_start = run_start_mask(nodes) | run_start_mask(words)
        nodes = level.children(nodes[is_run_start], words[is_run_start])[
            np.cumsum(is_run_start) - 1
        ]
        active = active[nodes >= 0]
        nodes = nodes[nodes >= 0]
        if depth > 0:
            codes[2 * depth - 1][active] = level.probabilities[nodes]
        if depth < len(levels) - 1:
            codes[2 * depth][active] = level.back_offs[nodes]
    return codes
