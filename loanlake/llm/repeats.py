"""Exact substring deduplication using a depth-limited radix sort of all suffixes in the corpus.

The first pass shuffles by each suffix's leading digit (see ``radix_sort``) without moving any text.
Most buckets hold a single suffix and are dropped. The rest are joined to their bytes and sorted
within tasks by most-significant-digit passes; the groups that are still equal at full depth are
exactly the repeated windows.

A bucket too large for one task is salted and sorted in parts. Each part forwards one representative
window per group to another distributed pass with a longer digit, so buckets shrink on every pass
regardless of what caused the skew.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from loanlake.llm.arrays import concat_ranges
from loanlake.llm.corpus import content_hash, settled
from loanlake.llm.radix_sort import (
    MAX_ANCHOR_RANGE,
    group_equal_prefixes,
    leading_digits,
)
from loanlake.llm.texts import TextBatch, to_list_array, map_texts, split_batches
from loanlake.operators.joins import prepare_for_skew_join

_ANCHOR_RANGE_DIVISOR = 12


def remove_repeated_substrings(
    docs: DataFrame, *, window_bytes: int = 200, bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every window of UTF-8 bytes that occurs more than once in ``docs`` (doc_id, text).

    All occurrences are removed, including overlapping ones and those within a single text. Windows
    never span texts and are matched against the original input. ``bucket_bytes`` controls how much
    of a bucket is sorted at once and does not affect the result.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``removed`` (the maximal byte ranges,
    end exclusive) and ``kept``. ``kept`` is binary because a removal may split a character.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Ids do not affect
    matching, so duplicate rows count as repeats. Other columns are ignored, and empty input gives
    empty output.
    """
    if window_bytes < 1:
        raise ValueError("a window needs at least one byte")
    content = coalesce(col("text").cast("binary"), lit(b""))
    hashed_docs = docs.select(
        "doc_id", content_hash("text").alias("digest"), content.alias("content")
    )
    anchor_range = min(2 * window_bytes // 3 + 1, MAX_ANCHOR_RANGE)
    repeats = _find_repeated_windows(
        hashed_docs.drop("doc_id"), window_bytes, anchor_range, bucket_bytes
    )
    byte_range = struct(
        "start", (col("start") + col("count") + window_bytes - 1).alias("end")
    )
    ranges_by_digest = settled(
        repeats.groupBy("digest").agg(collect_list(byte_range).alias("covered"))
    )
    return hashed_docs.join(ranges_by_digest, "digest", "left").mapInArrow(
        _remove_covered_ranges,
        f"""doc_id {docs.schema["doc_id"].dataType.simpleString()}, n_bytes long,
            removed array<struct<start long, end long>>, kept binary""",
    )


def _find_repeated_windows(
    texts: DataFrame, window_bytes: int, anchor_range: int, bucket_bytes: int
) -> DataFrame:
    """Return the runs of repeated windows (digest, start, count) in ``texts`` (digest, content)."""

    def compute_runs(column):
        runs = leading_digits(TextBatch(column), window_bytes, anchor_range)
        runs_per_text = np.bincount(runs.owners, minlength=len(column))
        int_arrays = {
            "start": runs.starts,
            "count": runs.counts,
            "anchors": runs.anchors,
        }
        arrays = {"digit": runs.digits} | {
            name: v.astype(np.int32) for name, v in int_arrays.items()
        }
        return {
            name: to_list_array(runs_per_text, values)
            for name, values in arrays.items()
        }

    texts = texts.filter(length("content") >= window_bytes)
    fields = ("digit", "start", "count", "anchors")
    runs_schema = (
        "digit array<long>, start array<int>, count array<int>, anchors array<int>"
    )
    distinct_texts = settled(
        map_texts(
            texts.withColumn("size", length("content")),
            compute_runs,
            runs_schema,
            "content",
        )
        .groupBy("digest", "size")
        .agg(count("*").alias("copies"), *(first(name).alias(name) for name in fields))
    )
    runs = distinct_texts.select("digest", inline(arrays_zip(*fields)))
    segments = _find_candidate_segments(texts, runs, window_bytes, bucket_bytes)
    sort_results = settled(_sort_buckets(segments, window_bytes))

    duplicate_text_runs = distinct_texts.filter("copies > 1").select(
        "digest", lit(0).alias("start"), (col("size") - window_bytes + 1).alias("count")
    )
    repeats = duplicate_text_runs.unionByName(
        sort_results.filter("content IS NULL").drop("content")
    )
    representatives = sort_results.filter("content IS NOT NULL").select(
        col("digest").alias("parent"),
        col("start").alias("shift"),
        content_hash("content").alias("digest"),
        "content",
    )
    if representatives.isEmpty():
        return repeats
    next_range = max(anchor_range // _ANCHOR_RANGE_DIVISOR, 1)
    next_repeats = _find_repeated_windows(
        representatives.select("digest", "content"),
        window_bytes,
        next_range,
        bucket_bytes,
    )
    return repeats.unionByName(
        representatives.drop("content")
        .join(next_repeats, "digest")
        .selectExpr("parent AS digest", "shift + start AS start", "count")
    )


def _find_candidate_segments(
    texts: DataFrame, runs: DataFrame, window_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return the runs whose digit is not unique, with their bytes and salted bucket key ``part``."""
    segment_bytes = col("count") + window_bytes - 1
    buckets = (
        runs.groupBy("digit")
        .agg(
            F.sum("anchors").alias("n"),
            ceil(F.sum(segment_bytes) / bucket_bytes).alias("n_parts"),
        )
        .filter("n > 1")
    )
    salted_key = col("digit").bitwiseXOR(pmod(xxhash64("digest", "start"), "n_parts"))
    run = struct(
        salted_key.alias("part"),
        "start",
        "count",
        (col("n_parts") > 1).alias("is_split"),
    )
    candidate_runs = settled(
        runs.join(prepare_for_skew_join(buckets), "digit")
        .groupBy("digest")
        .agg(collect_list(run).alias("runs"))
    )
    return (
        texts.dropDuplicates(["digest"])
        .join(candidate_runs, "digest")
        .select("digest", "content", inline("runs"))
        .withColumn("content", substring("content", col("start") + 1, segment_bytes))
    )


def _sort_buckets(segments: DataFrame, window_bytes: int) -> DataFrame:
    def sort_partition(batches):
        for table in _rebatch_by_part(batches):
            yield from _sort_segments(table, window_bytes)

    return (
        segments.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            sort_partition, "digest binary, start long, count long, content binary"
        )
    )


def _rebatch_by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``part`` into small tables without splitting a part across tables."""
    pending = []
    for batch in split_batches(batches, "content"):
        parts = batch["part"].to_numpy()
        if last_part_start := int(np.searchsorted(parts, parts[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_part_start]])
            pending = []
        pending.append(batch[last_part_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _sort_segments(segments: pa.Table, window_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows, then representative runs with content for the next pass."""
    encoded = pc.dictionary_encode(segments["content"].combine_chunks())
    texts = TextBatch(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    text_starts = texts.bounds[:-1]
    n_windows = texts.sizes - window_bytes + 1
    _, first_rows, copies = np.unique(text_ids, return_index=True, return_counts=True)
    suffixes = concat_ranges(text_starts, n_windows)
    duplicates, group_starts = group_equal_prefixes(texts, suffixes, window_bytes)

    def build_run_batch(
        rows: np.ndarray, mask: np.ndarray, with_content: bool
    ) -> pa.RecordBatch:
        runs = texts.runs_where(mask)
        n_runs = runs.counts()[text_ids[rows]]
        segment_ids = np.repeat(rows, n_runs)
        run_ids = concat_ranges(runs.bounds[text_ids[rows]], n_runs)
        starts = runs.starts[run_ids]
        ends = runs.ends[run_ids]
        content = (
            texts.strings(starts, ends + window_bytes - 1)
            if with_content
            else pa.nulls(len(run_ids))
        )
        return pa.record_batch(
            {
                "digest": segments["digest"].combine_chunks().take(segment_ids),
                "start": segments["start"].to_numpy()[segment_ids]
                + starts
                - text_starts[text_ids[segment_ids]],
                "count": ends - starts,
                "content": content.cast(pa.binary()),
            }
        )

    is_repeated, is_representative = np.zeros((2, len(texts.raw)), bool)
    is_repeated[duplicates] = is_repeated[
        concat_ranges(text_starts[copies > 1], n_windows[copies > 1])
    ] = True
    yield build_run_batch(np.arange(len(segments)), is_repeated, with_content=False)
    is_representative[suffixes] = True
    is_representative[duplicates] = False
    is_representative[np.minimum.reduceat(duplicates, group_starts)] = True
    split_bucket_rows = first_rows[segments["is_split"].to_numpy()[first_rows]]
    yield build_run_batch(split_bucket_rows, is_representative, with_content=True)


def _remove_covered_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in split_batches(batches, "content"):
        removed_ranges, cleaned_texts = [], []
        for content, ranges in zip(
            batch["content"].to_pylist(), batch["covered"].to_pylist()
        ):
            merged_bounds = []
            for start, end in sorted(
                (span["start"], span["end"]) for span in ranges or ()
            ):
                if merged_bounds and start <= merged_bounds[-1]:
                    merged_bounds[-1] = max(merged_bounds[-1], end)
                else:
                    merged_bounds += [start, end]
            gaps = zip([0, *merged_bounds[1::2]], [*merged_bounds[::2], None])
            removed_ranges.append(list(zip(merged_bounds[::2], merged_bounds[1::2])))
            cleaned_texts.append(b"".join(content[start:end] for start, end in gaps))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["content"]).cast(pa.int64()),
                "removed": pa.array(removed_ranges, pa.list_(span_type)),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
