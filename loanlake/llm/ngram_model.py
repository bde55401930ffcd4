"""A corpus-wide n-gram language model, stored as a sharded Elias-Fano trie.

Smoothing uses interpolated absolute discounting, down to add-one unigrams. No n-grams are pruned.

Sorted n-grams are range-partitioned into shards, so frequent words or phrases cause no skew. Only
contexts at a range boundary can span shards; their totals, a few rows per shard, are aggregated and
joined back between the count and build stages. During scoring, text blocks send their distinct
n-grams to the shards (see ``ngram_routing``) and receive one-byte probability codes.

The tries are never broadcast or collected; only each shard's first n-gram and attempt id are.
"""

import secrets
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, inline, posexplode, struct
from pyspark.sql.pandas.types import from_arrow_schema

from loanlake import storage
from loanlake.llm.arrays import segment_sums
from loanlake.llm.corpus import settled, staged
from loanlake.llm.ngram_routing import (
    MESSAGE_SCHEMA,
    RoutingTable,
    gather_ngram_codes,
    unpack_messages,
    route_counts_to_shards,
    distinct,
    fetch_replies,
    argsort_ngrams,
    sum_ngram_counts,
)
from loanlake.llm.ngram_trie import (
    PROBABILITIES,
    Level,
    look_up_ngrams,
    build_trie_levels,
    open_trie,
    write_trie,
)
from loanlake.llm.texts import to_list_array
from loanlake.llm.token_blocks import (
    Block,
    EncodedCorpus,
    Vocabulary,
    iter_blocks,
    pack,
    unpack,
)
from loanlake.operators.joins import broadcast_if_small, prepare_for_skew_join
from loanlake.operators.ordering import with_global_row_number
from loanlake.workspace import resolve_output_folder

_SAMPLES_PER_SHARD = 128
_BOUNDARY_NODE_TYPE = pa.struct(
    {"ngram": pa.list_(pa.int64()), "count": pa.int64(), "children": pa.int64()}
)
_SHARD_COUNTS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "counts": pa.binary(),
        "edges": pa.list_(_BOUNDARY_NODE_TYPE),
        "rare": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. Shard ``i`` is the file in ``location`` from task attempt ``attempts[i]``."""

    vocabulary: Vocabulary
    routes: RoutingTable
    system: fs.FileSystem
    location: str
    attempts: np.ndarray
    discounts: list[float]

    @property
    def paths(self) -> list[str]:
        return [
            _trie_path(self.location, *shard_attempt)
            for shard_attempt in enumerate(self.attempts)
        ]


def fit_ngram_model(
    corpus: EncodedCorpus,
    *,
    order: int = 3,
    shard_tokens: int = 1 << 20,
    fan_out: int = 4096,
    folder: str | None = None,
) -> NgramModel:
    """Count all n-grams in the corpus's training documents and write the trie to ``folder``.

    ``folder`` defaults to a new subfolder of the shared folder. Each task attempt writes its own
    file, so retries are safe. A block or relay sends at most ``fan_out`` messages; neither that nor
    ``shard_tokens`` affects the scores. With no training data, the model has no shards and its
    vocabulary contains only the unknown token.
    """
    if order < 2 or fan_out < 2:
        raise ValueError("the order and the fan-out must be at least 2")
    spark = corpus.blocks.sparkSession
    filesystem, location = storage.locate_for_tasks(
        spark, resolve_output_folder(spark, folder)
    )
    filesystem.create_dir(location)
    routes = RoutingTable(
        _shard_bounds(corpus.blocks, order, shard_tokens), fan_out, shard_tokens
    )
    with staged(_count_shards(corpus.blocks, routes)) as shard_counts:
        boundary_nodes = shard_counts.select("shard", inline("edges"))
        boundary_totals = settled(_aggregate_boundary_nodes(boundary_nodes))
        discounts = _estimate_discounts(shard_counts, boundary_totals, order)
        totals_by_shard = (
            boundary_nodes.select("shard", "ngram")
            .join(prepare_for_skew_join(boundary_totals), "ngram")
            .groupBy("shard")
            .agg(collect_list(struct(*_BOUNDARY_NODE_TYPE.names)).alias("edges"))
        )

        def write_shards(batches):
            for row in (row for batch in batches for row in batch.to_pylist()):
                attempt_id = secrets.randbits(63)
                levels = _build_smoothed_levels(
                    unpack(row["counts"]), row["edges"], discounts
                )
                write_trie(
                    list(levels),
                    filesystem,
                    _trie_path(location, row["shard"], attempt_id),
                )
                yield pa.record_batch(
                    {"shard": [row["shard"]], "attempt": [attempt_id]}
                )

        manifest = (
            shard_counts.select("shard", "counts")
            .join(
                broadcast_if_small(totals_by_shard, 2 * order * routes.n_shards),
                "shard",
            )
            .mapInArrow(write_shards, "shard long, attempt long")
            .toArrow()
        )
    attempt_ids = manifest.sort_by("shard")["attempt"].to_numpy()
    return NgramModel(
        corpus.vocabulary,
        routes,
        filesystem,
        location,
        attempt_ids,
        discounts[1:].tolist(),
    )


def score_corpus(model: NgramModel, corpus: EncodedCorpus) -> DataFrame:
    """Score a corpus that was encoded with the model's vocabulary.

    Returns one row per document: ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), and
    the text's log10 probability under add-one unigrams (``base_score``) and the model (``score``).
    """
    order = model.routes.order
    unigram_denominator = model.vocabulary.n_tokens + model.vocabulary.n_words + 1

    def score_block(rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(rows, 0)
        unigram_probs = ((block.counts + 1) / unigram_denominator)[block.tokens]
        model_probs = (
            _interpolate_probabilities(block, order, unigram_probs, replies)
            if len(replies)
            else unigram_probs
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_tokens": block.lengths,
                "n_known": segment_sums(block.tokens > 0, block.bounds),
                "base_score": segment_sums(
                    np.log10(unigram_probs), block.bounds, np.float64
                ),
                "score": segment_sums(np.log10(model_probs), block.bounds, np.float64),
            }
        )

    id_type = corpus.blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return (
        corpus.blocks.groupBy("block")
        .cogroup(_look_up_blocks(model, corpus.blocks).groupBy("sender"))
        .applyInArrow(
            score_block,
            f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double",
        )
    )


def _trie_path(location: str, shard: int, attempt_id: int) -> str:
    return f"{location}/trie-{shard:06}-{attempt_id:016x}.arrow"


def _shard_bounds(blocks: DataFrame, order: int, shard_tokens: int) -> np.ndarray:
    """Sample n-grams at a fixed stride to find range boundaries that balance tokens per shard."""
    stride = max(shard_tokens // _SAMPLES_PER_SHARD, 1)

    def sample_ngrams(batches):
        for block in iter_blocks(batches):
            sample = block.ngrams(order)[
                :, np.flatnonzero(block.is_learned())[::stride]
            ]
            ngrams = to_list_array(
                np.full(sample.shape[1], order), block.word_ids[sample.T.ravel()]
            )
            yield pa.record_batch({"ngram": ngrams})

    ranked_samples = with_global_row_number(
        settled(blocks.mapInArrow(sample_ngrams, "ngram array<long>")), ["ngram"], "n"
    )
    split_points = (
        ranked_samples.where(f"n % {shard_tokens // stride} = 0")
        .select("ngram")
        .toArrow()
    )
    word_ids = split_points["ngram"].combine_chunks().flatten().to_numpy()
    # Drop the lowest split point so the first shard is never empty.
    return distinct(word_ids.reshape(-1, order).T)[:, 1:]


def _count_shards(blocks: DataFrame, routes: RoutingTable) -> DataFrame:
    """Count n-grams per shard.

    Returns each shard's packed ``counts``, its boundary nodes (``edges``), and the number of
    interior nodes seen once and twice at each level (``rare``).
    """

    def count_block_ngrams(batches):
        for block in iter_blocks(batches):
            ngrams = block.ngrams(routes.order).compress(block.is_learned(), axis=1)
            sort_indices, is_run_start = argsort_ngrams(ngrams)
            counts = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
            distinct_ngrams = block.word_ids[
                ngrams.take(sort_indices[is_run_start], axis=1)
            ]
            yield routes.messages(np.vstack([distinct_ngrams, counts]))

    def merge_counts(messages: pa.Table) -> pa.Table:
        shard = messages["shard"][0].as_py()
        # Append the next shard's first n-gram with count 0 so its contexts exist in this shard too.
        sentinel = np.pad(routes.bounds[:, shard : shard + 1], ((0, 1), (0, 0)))
        ngram_counts = np.hstack(
            [sum_ngram_counts(unpack_messages(messages)), sentinel]
        )
        boundary_nodes, count_of_counts = _summarize_shard(ngram_counts)
        return pa.table(
            [[shard], [pack(ngram_counts)], [boundary_nodes], [count_of_counts]],
            schema=_SHARD_COUNTS_SCHEMA,
        )

    return (
        route_counts_to_shards(
            routes, blocks.mapInArrow(count_block_ngrams, MESSAGE_SCHEMA)
        )
        .groupBy("shard")
        .applyInArrow(merge_counts, from_arrow_schema(_SHARD_COUNTS_SCHEMA))
    )


def _summarize_shard(ngram_counts: np.ndarray) -> tuple[list[dict], list[int]]:
    """Return each level's first and last node, and how many interior nodes have count 1 and 2."""
    boundary_nodes, count_of_counts = [], []
    levels = list(build_trie_levels(ngram_counts[:-1], ngram_counts[-1]))
    for length, (nodes, child_level) in enumerate(zip(levels, [*levels[1:], None]), 1):
        child_counts = np.diff(child_level.pointers) if child_level else np.zeros(1)
        boundary_nodes += [
            {
                "ngram": ngram_counts[:length, index].tolist(),
                "count": int(nodes.counts[index]),
                "children": int(child_counts[index]),
            }
            for index in (0, -1)[: len(nodes.counts)]
        ]
        count_of_counts += [
            int(np.count_nonzero(nodes.counts[1:-1] == freq)) for freq in (1, 2)
        ]
    return boundary_nodes, count_of_counts


def _aggregate_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Compute global ``count`` and ``children`` totals for boundary nodes, which can span shards."""
    sum_exprs = F.sum("count").alias("count"), F.sum("children").alias("children")
    nodes = boundary_nodes.groupBy("ngram").agg(
        *sum_exprs, count("*").alias("n_shards")
    )
    # Correct for double counting: a node that spans shards is still one child of its parent.
    corrections = nodes.where("size(ngram) > 1").selectExpr(
        "slice(ngram, 1, size(ngram) - 1) AS ngram",
        "0L AS count",
        "1 - n_shards AS children",
    )
    return (
        nodes.drop("n_shards").unionByName(corrections).groupBy("ngram").agg(*sum_exprs)
    )


def _estimate_discounts(
    shard_counts: DataFrame, boundary_totals: DataFrame, order: int
) -> np.ndarray:
    """Compute Ney's discount estimate per level from the number of n-grams seen once and twice."""
    interior_counts = shard_counts.select(posexplode("rare").alias("place", "n"))
    boundary_counts = boundary_totals.where("count IN (1, 2)").selectExpr(
        "2 * (size(ngram) - 1) + count - 1 AS place", "1L AS n"
    )
    count_of_counts = np.ones(2 * order, np.int64)
    for index, n in (
        interior_counts.unionByName(boundary_counts).groupBy("place").sum("n").collect()
    ):
        count_of_counts[index] += n
    n1 = count_of_counts[::2]
    n2 = count_of_counts[1::2]
    return n1 / (n1 + 2 * n2)


def _build_smoothed_levels(
    ngram_counts: np.ndarray, boundary_totals: list[dict], discounts: np.ndarray
) -> Iterator[Level]:
    """Yield a shard's smoothed trie levels, using the global totals for its boundary nodes."""
    totals_by_ngram = {tuple(node["ngram"]): node for node in boundary_totals}
    levels = list(build_trie_levels(ngram_counts[:-1], ngram_counts[-1]))
    for depth, nodes in enumerate(levels):
        boundary_nodes = [
            totals_by_ngram[tuple(ngram_counts[: depth + 1, index].tolist())]
            for index in (0, -1)
        ]
        nodes.counts[[0, -1]] = [node["count"] for node in boundary_nodes]
        probs = backoff_weights = np.zeros(0)
        if depth > 0:
            context_counts = np.repeat(
                levels[depth - 1].counts, np.diff(nodes.pointers)
            )
            probs = (nodes.counts - discounts[depth]) / context_counts
        if depth < len(levels) - 1:
            child_counts = np.diff(levels[depth + 1].pointers)
            child_counts[[0, -1]] = [node["children"] for node in boundary_nodes]
            backoff_weights = discounts[depth + 1] * child_counts / nodes.counts
        yield Level.encode(nodes, probs, backoff_weights)


def _look_up_blocks(model: NgramModel, blocks: DataFrame) -> DataFrame:
    """Look up the ``codes`` of each block's sorted, distinct n-grams, one row per shard range."""
    routes = model.routes
    filesystem = model.system
    location = model.location
    attempt_ids = model.attempts
    trie_cache = {}

    def build_requests(batches):
        for block in iter_blocks(batches):
            ngrams = block.word_ids[distinct(block.ngrams(routes.order))]
            yield routes.messages(ngrams, block.number)

    def query_shard(shard: int, ngrams: np.ndarray) -> np.ndarray:
        if shard not in trie_cache:
            # A task processes its shards sequentially, so cache only the current trie.
            trie_cache.clear()
            trie_cache[shard] = open_trie(
                filesystem, _trie_path(location, shard, attempt_ids[shard])
            )
        return look_up_ngrams(trie_cache[shard], ngrams)

    query_blocks = blocks if len(attempt_ids) else blocks.limit(0)
    return fetch_replies(
        routes, query_blocks.mapInArrow(build_requests, MESSAGE_SCHEMA), query_shard
    )


def _interpolate_probabilities(
    block: Block, order: int, unigram_probs: np.ndarray, replies: pa.Table
) -> np.ndarray:
    """Compute each token's probability by interpolating successively higher n-gram orders."""
    codes = gather_ngram_codes(block.ngrams(order), replies)
    probs = unigram_probs
    for shift, (backoff_codes, prob_codes) in enumerate(zip(codes[::2], codes[1::2])):
        interpolated = PROBABILITIES[np.roll(backoff_codes, shift)] * probs
        interpolated += PROBABILITIES[np.roll(prob_codes, shift)]
        without_context = block.first_tokens(shift)
        interpolated[without_context] = probs[without_context]
        probs = interpolated
    return probs
