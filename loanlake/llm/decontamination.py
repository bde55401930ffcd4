"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles tagged with their positions. A document span
that contains ``needed`` of a window's ``n`` shingles must contain one of any ``n - needed + 1``,
so only that many, the rarest in the corpus, are joined to the documents. Length and position
filters discard alignments that do not fit in the document. Hashes are used only to generate
candidates; every match is verified against the actual words.

Texts are scanned twice and never shuffled. Neither table has to fit in memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from loanlake.llm.arrays import concat_ranges
from loanlake.llm.bloom import BloomFilter
from loanlake.llm.corpus import row_key, settled, exclude_by_row_key
from loanlake.llm.texts import (
    ALPHANUMERIC,
    TextBatch,
    to_list_array,
    map_texts,
    hash_shingles,
    split_batches,
)
from loanlake.operators.joins import broadcast_if_small

_SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    containment_percent: int = 100,
    hit_percent: int = 5,
) -> DataFrame:
    """Measure the overlap of each of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window_words`` consecutive words of an item, or all words of a shorter one. It matches a
    document span of equal length that has at least ``containment_percent`` of its three-word
    shingles in the same positions; 100 requires an exact match.

    Returns per input row ``row_key``, ``doc_id``, ``n_words``, ``occurrences`` (ranges of word
    indices), ``n_hit`` (words inside them), ``item_ids`` (distinct and sorted) and ``contaminated``
    (``n_hit`` is positive and at least ``hit_percent`` of ``n_words``).

    A null text has no words, and an item without words produces no windows. An item with a null id
    counts toward ``n_hit`` but is omitted from ``item_ids``. Rows with duplicate or null ids are
    evaluated independently. Other columns are ignored, and an empty benchmark matches nothing.
    """
    if window_words < 1 or not 0 < containment_percent <= 100:
        raise ValueError(
            "windows need a word, and containment must be above 0 and at most 100"
        )
    keyed_docs = docs.select(row_key(docs).alias("row_key"), "text")
    item_windows = settled(_build_benchmark_windows(benchmark, window_words))
    windows = item_windows.select("window_id", "words", "shingles").dropDuplicates(
        ["window_id"]
    )
    shingle_size = least(F.size("words"), lit(_SHINGLE_WORDS))
    sizes = [size for (size,) in item_windows.select(shingle_size).distinct().collect()]
    sizes = sizes or [_SHINGLE_WORDS]

    benchmark_filter = BloomFilter(item_windows.select(explode("shingles")).distinct())
    frequencies = _corpus_frequencies(keyed_docs, benchmark_filter, sizes)
    prefixes = settled(
        _select_prefix_shingles(windows, frequencies, containment_percent)
    )
    candidates = settled(
        _find_candidates(
            keyed_docs, BloomFilter(prefixes.select("shingle")), sizes, window_words
        )
    )
    matches = _verify_candidates(
        candidates, broadcast_if_small(prefixes, prefixes.count() * window_words)
    )

    items = broadcast_if_small(
        item_windows.select("window_id", "item_id"), item_windows.count()
    )
    occurrences = matches.groupBy("row_key").agg(
        array_sort(collect_set(struct("start", "end"))).alias("occurrences")
    )
    matched_items = (
        matches.select("row_key", "window_id")
        .distinct()
        .join(items, "window_id")
        .groupBy("row_key")
        .agg(array_sort(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = col("n_hit")
    return (
        candidates.drop("probes")
        .join(occurrences.join(matched_items, "row_key"), "row_key", "left")
        .select(
            "row_key",
            "row_key.doc_id",
            "n_words",
            coalesce("occurrences", array()).alias("occurrences"),
            coalesce(_count_covered_words("occurrences"), lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= hit_percent * col("n_words"))
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the ``docs`` flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_by_row_key(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


class _ShingledBatch:
    """A tokenized batch of texts, with shingle hashes for each of the given sizes."""

    def __init__(self, column: pa.Array, sizes: list[int]):
        self.texts = TextBatch(column, lower=True)
        self.words = self.texts.runs(ALPHANUMERIC)
        word_hashes = self.texts.hashes(self.words.starts, self.words.ends)
        self.by_size = [hash_shingles(word_hashes, self.words, size) for size in sizes]

    def passing(self, bloom_filter: BloomFilter) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and word positions of shingles that pass the filter, in text order."""
        hashes, starts = map(np.concatenate, zip(*self.by_size))
        indices = bloom_filter.passing(hashes)
        indices = indices[np.argsort(starts[indices])]
        return hashes[indices].view(np.int64), starts[indices]

    def word_lists(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        indices = concat_ranges(starts, counts)
        return to_list_array(
            counts,
            self.texts.strings(self.words.starts[indices], self.words.ends[indices]),
        )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Explode items into sliding windows, each with its words, shingles and a content hash id."""
    max_size = min(window_words, _SHINGLE_WORDS)

    def tokenize(column):
        batch = _ShingledBatch(column, list(range(1, max_size + 1)))
        starts = batch.words.bounds[:-1]
        counts = batch.words.counts()
        sizes = np.clip(counts, 1, max_size)
        hashes_by_size = np.zeros((max_size, batch.words.bounds[-1]), np.int64)
        for row, (hashes, positions) in zip(hashes_by_size, batch.by_size):
            row[positions] = hashes.view(np.int64)
        n_shingles = counts - sizes + 1
        shingles = hashes_by_size[
            np.repeat(sizes - 1, n_shingles), concat_ranges(starts, n_shingles)
        ]
        return {
            "words": batch.word_lists(starts, counts),
            "shingles": to_list_array(n_shingles, shingles),
        }

    items = map_texts(
        benchmark.select("item_id", "text"),
        tokenize,
        "words array<string>, shingles array<long>",
    )
    last_start = greatest(F.size("words") - window_words, lit(0))

    def slice_window(name: str, count: int) -> Column:
        positions = sequence("start", least(col("start") + count, F.size(name)) - 1)
        return transform(positions, lambda position: get(name, position)).alias(name)

    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .select(
            "item_id",
            slice_window("words", window_words),
            slice_window("shingles", window_words - max_size + 1),
        )
        .withColumn("window_id", unhex(sha2(array_join("words", " "), 256)))
    )


def _corpus_frequencies(
    docs: DataFrame, bloom_filter: BloomFilter, sizes: list[int]
) -> DataFrame:
    """Count corpus-wide occurrences of each shingle that passes ``bloom_filter``."""

    def count_shingles(batches):
        for batch in split_batches(batches, "text"):
            hashes, _ = _ShingledBatch(batch["text"], sizes).passing(bloom_filter)
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
            )

    counts = docs.select("text").mapInArrow(count_shingles, "shingle long, n long")
    return counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))


def _select_prefix_shingles(
    windows: DataFrame, frequencies: DataFrame, containment_percent: int
) -> DataFrame:
    """Select each window's prefix: its rarest shingles, one of which any match must contain."""
    by_rarity = Window.partitionBy("window_id").orderBy(
        "frequency", "shingle", "offset"
    )
    return (
        windows.select(
            "window_id",
            "words",
            F.size("shingles").alias("n_shingles"),
            ceil(F.size("shingles") * containment_percent / 100).alias("needed"),
            posexplode("shingles").alias("offset", "shingle"),
        )
        .join(frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(by_rarity))
        # Shingles absent from the corpus rank first but cannot match, so drop them after ranking.
        .filter("rank <= n_shingles - needed + 1 AND frequency IS NOT NULL")
        .drop("rank", "frequency")
    )


def _find_candidates(
    docs: DataFrame, prefix_filter: BloomFilter, sizes: list[int], window_words: int
) -> DataFrame:
    """Return each document's word count and candidate prefix shingles with their context words."""

    def build_probes(column):
        batch = _ShingledBatch(column, sizes)
        bounds = batch.words.bounds
        hashes, positions = batch.passing(prefix_filter)
        doc_indices = np.searchsorted(bounds, positions, "right") - 1
        starts = np.maximum(positions - window_words + 1, bounds[doc_indices])
        ends = np.minimum(positions + window_words, bounds[doc_indices + 1])
        probes = pa.StructArray.from_arrays(
            [
                hashes,
                positions - bounds[doc_indices],
                positions - starts,
                batch.word_lists(starts, ends - starts),
            ],
            ["shingle", "place", "before", "context"],
        )
        probe_counts = np.bincount(doc_indices, minlength=len(column))
        return {
            "n_words": batch.words.counts(),
            "probes": to_list_array(probe_counts, probes),
        }

    probe_schema = (
        "struct<shingle long, place long, before long, context array<string>>"
    )
    return map_texts(docs, build_probes, f"n_words long, probes array<{probe_schema}>")


def _verify_candidates(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return verified window matches: row_key, window_id, and start and end word indices."""
    length = F.size("words")
    start = col("place") - col("offset")
    shingle_size = length - col("n_shingles") + 1
    shift = (col("before") - col("offset")).cast("int")

    def matches_at(pos: Column) -> Column:
        return F.slice("words", pos, shingle_size) == F.slice(
            "context", pos + shift, shingle_size
        )

    matched_positions = F.filter(sequence(lit(1), "n_shingles"), matches_at)
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    return (
        candidates.select("row_key", "n_words", inline("probes"))
        .join(prefixes, "shingle")
        .filter(when(in_bounds, F.size(matched_positions) >= col("needed")))
        .select(
            "row_key", "window_id", start.alias("start"), (start + length).alias("end")
        )
    )


def _count_covered_words(occurrences: str) -> Column:
    """Count the words in the union of the ranges, which must be sorted by start."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(covered, max_end).cast("struct<covered long, reached long>")

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reached, span.end)
        return make_state(
            acc.covered + max_end - greatest(acc.reached, span.start), max_end
        )

    return aggregate(occurrences, make_state(lit(0), lit(0)), merge_span).covered
