"""Route sorted n-grams from text blocks to model shards, and route lookup results back.

N-grams are shuffled as packed messages. With all-to-all routing, the message count would grow
quadratically with corpus size while messages shrank to single n-grams. Each sender therefore
addresses at most ``fan_out`` shard ranges. If a range spans several shards, a relay merges a bundle
(batch) of its messages and splits the result into subranges. Replies follow the hops in reverse.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from loanlake.llm.arrays import sizes_to_offsets, run_start_mask
from loanlake.llm.corpus import settled
from loanlake.llm.texts import to_list_array
from loanlake.llm.token_blocks import pack, unpack

# A message holds ``size`` n-grams for the range starting at ``shard``. Its reply holds one column
# of codes per n-gram.
MESSAGE_SCHEMA = "sender long, shard long, size long, message binary"
_REPLY_SCHEMA = "sender long, shard long, codes binary"

_LOOKUP_BATCH_SIZE = 1 << 17


class RoutingTable:
    """Maps n-grams to shards. Column ``i`` of ``bounds`` is the lower bound of shard ``i + 1``.

    ``widths`` holds the number of shards per range before the first hop and after each hop. A relay
    merges about ``bundle_ngrams`` n-grams at a time.
    """

    def __init__(self, bounds: np.ndarray, fan_out: int, bundle_ngrams: int):
        self.bounds = bounds
        self.bundle_ngrams = bundle_ngrams
        self.order = len(bounds)
        self.n_shards = bounds.shape[1] + 1
        self.n_hops = next(hops for hops in count(1) if fan_out**hops >= self.n_shards)
        branching_factor = next(
            factor for factor in count(1) if factor**self.n_hops >= self.n_shards
        )
        self.widths = [
            branching_factor**remaining_hops
            for remaining_hops in range(self.n_hops, -1, -1)
        ]

    def messages(
        self, payload: np.ndarray, sender: int = 0, hop: int = 0, first_shard: int = 0
    ) -> pa.RecordBatch:
        """Split a range's sorted n-grams into one message per non-empty subrange.

        Any extra rows of ``payload`` below the n-grams, such as counts, are included.
        """

        def to_sort_keys(ngrams: np.ndarray) -> np.ndarray:
            return (
                np.ascontiguousarray(ngrams.T, ">u8").view(f"S{8 * self.order}").ravel()
            )

        parent_width, width = self.widths[hop : hop + 2]
        lower_bounds = self.bounds[
            :, first_shard + width - 1 : first_shard + parent_width - 1 : width
        ]
        split_indices = np.searchsorted(
            to_sort_keys(payload[: self.order]), to_sort_keys(lower_bounds)
        )
        offsets = np.concatenate([[0], split_indices, [payload.shape[1]]])
        nonempty_ranges = np.flatnonzero(np.diff(offsets))
        packed = [
            pack(payload[:, offsets[i] : offsets[i + 1]]) for i in nonempty_ranges
        ]
        return pa.record_batch(
            {
                "sender": np.full(len(nonempty_ranges), sender),
                "shard": first_shard + width * nonempty_ranges,
                "size": np.diff(offsets)[nonempty_ranges],
                "message": pa.array(packed, pa.binary()),
            }
        )


def route_counts_to_shards(routes: RoutingTable, messages: DataFrame) -> DataFrame:
    """Merge and forward n-gram count ``messages`` until each one targets a single shard."""

    def merge_and_forward(hop: int, batches):
        for bundle in _batch_messages(batches, routes.bundle_ngrams):
            ngram_counts = sum_ngram_counts(unpack_messages(bundle))
            yield routes.messages(
                ngram_counts, hop=hop, first_shard=_first_shard(bundle)
            )

    for hop in range(1, routes.n_hops):
        messages = _partition_by_shard_range(messages).mapInArrow(
            partial(merge_and_forward, hop), MESSAGE_SCHEMA
        )
    return messages


def fetch_replies(
    routes: RoutingTable,
    requests: DataFrame,
    lookup_fn: Callable[[int, np.ndarray], np.ndarray],
    hop: int = 1,
) -> DataFrame:
    """Route ``requests`` to their shards and return one reply per request.

    Each reply has the request's ``sender`` and ``shard``, and the ``codes`` from ``lookup_fn``.
    """

    def handle_requests(batches):
        for bundle in _batch_messages(batches, _LOOKUP_BATCH_SIZE):
            yield _build_replies(
                bundle, lookup_fn(_first_shard(bundle), unpack_messages(bundle))
            )

    def bundle_requests(batches):
        for bundle in _batch_messages(batches, routes.bundle_ngrams):
            yield pa.record_batch(
                {"bundle": to_list_array([len(bundle)], bundle.to_struct_array())}
            )

    def forward_requests(batches):
        for batch in batches:
            for relay_id, stored_bundle in zip(
                batch["relay"].to_pylist(), batch["bundle"]
            ):
                bundle = pa.RecordBatch.from_struct_array(stored_bundle.values)
                yield routes.messages(
                    distinct(unpack_messages(bundle)),
                    relay_id,
                    hop,
                    _first_shard(bundle),
                )

    def route_replies(bundle_table: pa.Table, replies: pa.Table) -> pa.Table:
        bundle = pa.RecordBatch.from_struct_array(bundle_table["bundle"][0].values)
        return pa.table(
            _build_replies(bundle, gather_ngram_codes(unpack_messages(bundle), replies))
        )

    if hop == routes.n_hops:
        return settled(
            _partition_by_shard_range(requests).mapInArrow(
                handle_requests, _REPLY_SCHEMA
            )
        )
    bundles = settled(
        _partition_by_shard_range(requests)
        .mapInArrow(bundle_requests, f"bundle array<struct<{MESSAGE_SCHEMA}>>")
        .withColumn("relay", monotonically_increasing_id())
    )
    replies = fetch_replies(
        routes, bundles.mapInArrow(forward_requests, MESSAGE_SCHEMA), lookup_fn, hop + 1
    )
    return settled(
        bundles.groupBy("relay")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(route_replies, _REPLY_SCHEMA)
    )


def unpack_messages(messages: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Unpack all ``messages`` and concatenate their payloads column-wise."""
    return np.hstack([unpack(message.as_buffer()) for message in messages["message"]])


def argsort_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the n-grams, and a mask of where each run of equal ones starts."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    key_range = 1
    for word_ids in ngrams if ngrams.size else ():
        min_id = int(word_ids.min())
        id_range = int(word_ids.max()) - min_id + 1
        if key_range * id_range >= 1 << 63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            key_range = len(unique_keys)
        keys *= id_range
        keys += word_ids - min_id
        key_range *= id_range
    sort_indices = np.argsort(keys)
    return sort_indices, run_start_mask(keys[sort_indices])


def distinct(ngrams: np.ndarray) -> np.ndarray:
    """Return the distinct n-grams (columns) in sorted order."""
    sort_indices, is_run_start = argsort_ngrams(ngrams)
    return ngrams.take(sort_indices[is_run_start], axis=1)


def sum_ngram_counts(ngram_counts: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct n-grams with their summed counts in the last row."""
    sort_indices, is_run_start = argsort_ngrams(ngram_counts[:-1])
    merged = ngram_counts.take(sort_indices[is_run_start], axis=1)
    merged[-1] = np.add.reduceat(
        ngram_counts[-1][sort_indices], np.flatnonzero(is_run_start)
    )
    return merged


def gather_ngram_codes(ngrams: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Expand the ``replies`` for the distinct n-grams into one column of codes per input n-gram."""
    payloads = replies.sort_by("shard")["codes"]
    codes = np.hstack([unpack(payload.as_buffer(), np.uint8) for payload in payloads])
    sort_indices, is_run_start = argsort_ngrams(ngrams)
    inverse_indices = np.empty(len(sort_indices), np.int64)
    inverse_indices[sort_indices] = np.cumsum(is_run_start) - 1
    return codes.take(inverse_indices, axis=1)


def _partition_by_shard_range(messages: DataFrame) -> DataFrame:
    """Partition and sort messages by shard range; AQE splits skewed ranges across tasks."""
    return messages.hint("rebalance", "shard").sortWithinPartitions("shard")


def _batch_messages(
    batches: Iterable[pa.RecordBatch], target_ngrams: int
) -> Iterator[pa.RecordBatch]:
    """Batch consecutive messages for the same shard range, flushing at ``target_ngrams``."""
    buffer, buffered_ngrams = [], 0
    for message in (message for batch in batches for message in batch.to_pylist()):
        if buffer and (
            buffered_ngrams >= target_ngrams or message["shard"] != buffer[0]["shard"]
        ):
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_ngrams = [], 0
        buffer.append(message)
        buffered_ngrams += message["size"]
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _first_shard(bundle: pa.RecordBatch) -> int:
    return bundle["shard"][0].as_py()


def _build_replies(bundle: pa.RecordBatch, codes: np.ndarray) -> pa.RecordBatch:
    codes_per_message = np.split(
        codes, sizes_to_offsets(bundle["size"].to_numpy())[1:-1], axis=1
    )
    return bundle.select(["sender", "shard"]).append_column(
        "codes", pa.array(map(pack, codes_per_message))
    )
