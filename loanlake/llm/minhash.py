"""MinHash signatures, LSH banding, and pairwise comparison within a bounded batch of texts."""

import math

import numpy as np
import pyarrow as pa

from loanlake.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    segment_sums,
)
from loanlake.llm.texts import NOT_SPACE, TextBatch, hash_shingles

_SHINGLE_BATCH_SIZE = 256


class MinHash:
    """Find texts whose word shingle sets meet a Jaccard similarity threshold.

    Bands have as many rows as ``miss_probability`` allows. For a pair exactly at the threshold, it
    separately bounds the probability of sharing no band and of failing the signature check. More
    similar pairs have a much lower false negative rate. Shingles are represented as 64-bit hashes.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        similarity_percent: int = 80,
        n_hashes: int = 128,
        miss_probability: float = 1e-6,
    ):
        if shingle_words < 1 or not 0 < similarity_percent <= 100:
            raise ValueError(
                "shingles need a word, and similarity must be above 0 and at most 100"
            )
        self.shingle_words = shingle_words
        self.percent = similarity_percent
        threshold = similarity_percent / 100
        valid_band_rows = [
            rows
            for rows in range(1, n_hashes + 1)
            if (1 - threshold**rows) ** (n_hashes // rows) <= miss_probability
        ]
        if not valid_band_rows:
            raise ValueError(
                f"{n_hashes} hashes cannot keep misses that rare at this similarity"
            )
        self.band_rows = max(valid_band_rows)
        self.n_bands = n_hashes // max(valid_band_rows)
        # Hoeffding's inequality.
        margin = math.sqrt(-n_hashes * math.log(miss_probability) / 2)
        self.min_agreement = n_hashes * threshold - margin
        seeds = splitmix64(np.arange(3 * n_hashes, dtype=np.uint64))
        self._factors, self._addends, self._salts = seeds.reshape(3, n_hashes)

    def shingle_sets(self, column: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        texts = TextBatch(column, lower=True)
        words = texts.runs(NOT_SPACE)
        word_hashes = texts.hashes(words.starts, words.ends)
        hashes, starts = hash_shingles(word_hashes, words, self.shingle_words)
        offsets = np.searchsorted(starts, words.bounds)
        sets = []
        for i in range(len(texts)):
            shingles = np.sort(hashes[offsets[i] : offsets[i + 1]])
            tokens = word_hashes[words.bounds[i] : words.bounds[i + 1]]
            if len(tokens) and not len(shingles):
                shingles = splitmix64(
                    tokens + np.arange(len(tokens), dtype=np.uint64)
                ).sum(keepdims=True)
            sets.append(shingles[run_start_mask(shingles)])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures with the strongly universal multiply-add-shift hash family."""
        minima = np.full(
            (len(sets), len(self._factors)), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(minima, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                keys = shingles[start : start + _SHINGLE_BATCH_SIZE, None] >> np.uint64(
                    32
                )
                values = keys * self._factors
                values += self._addends
                np.minimum(row, values.min(axis=0), out=row)
        return (minima >> np.uint64(32)).astype(np.uint32)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one hash key per LSH band, salted so that keys differ across bands."""
        salted = splitmix64(signatures + self._salts)[
            :, : self.n_bands * self.band_rows
        ]
        return (
            salted.reshape(-1, self.n_bands, self.band_rows).sum(axis=2).view(np.int64)
        )

    def merge_groups(self, column: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Merge groups containing similar texts and return each text's group id.

        Merged groups take the smallest id. Only pairs in different groups are compared, and a pair
        must share a band and pass the signature check before its exact intersection is computed.
        """
        sets = self.shingle_sets(column)
        signatures = self.signatures(sets)
        bands = self.band_keys(signatures)
        sizes = np.array([len(shingles) for shingles in sets])
        bounds = sizes_to_offsets(sizes)
        _, shingle_ids, doc_frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        shared_counts = segment_sums(doc_frequencies[shingle_ids] > 1, bounds)
        groups = groups.copy()
        in_query = np.zeros(len(doc_frequencies), bool)
        for i in range(len(sets) - 1):
            candidates = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
            max_overlap = np.minimum(shared_counts[candidates], shared_counts[i])
            candidates = candidates[
                self._is_similar(max_overlap, sizes[candidates] + sizes[i])
            ]
            candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
            agreement = (signatures[candidates] == signatures[i]).sum(axis=1)
            candidates = candidates[agreement >= self.min_agreement]
            if len(candidates):
                query_ids = shingle_ids[bounds[i] : bounds[i + 1]]
                in_query[query_ids] = True
                in_both = in_query[
                    shingle_ids[concat_ranges(bounds[candidates], sizes[candidates])]
                ]
                in_query[query_ids] = False
                overlap = segment_sums(in_both, sizes_to_offsets(sizes[candidates]))
                matches = candidates[
                    self._is_similar(overlap, sizes[candidates] + sizes[i])
                ]
                linked_groups = groups[np.append(matches, i)]
                groups[np.isin(groups, linked_groups)] = linked_groups.min()
        return groups

    def _is_similar(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (summed_sizes - overlap)
