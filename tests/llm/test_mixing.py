from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, lit

from loanlake.llm.mixing import cycling_weights, permute_index, plan_mixture
from loanlake.llm.queries import source_mix_usage
from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents in which each word encodes its document ID and position."""
    rows = [
        (
            doc_id,
            " ".join(f"{doc_id}:{position}" for position in range(doc_id % 50)),
            "aaabbc"[doc_id % 6],
        )
        for doc_id in range(1200)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def plan_small_mixture(docs, **options):
    weights = cycling_weights([3, 1, 2])
    return plan_mixture(
        docs, weights, budget=1.2, block_words=16, shard_blocks=50, **options
    )


def test_sources_meet_targets_using_each_document_at_most_twice(spark, corpus, rows_of):
    expected = [
        (doc["doc_id"], doc["source"], len(brute_force.words(doc["text"])))
        for doc in rows_of(corpus, "documents")
    ]
    actual = source_mix_usage(spark, corpus).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    assert_same_rows(((row.doc_id, row.source, row.size) for row in actual), expected)
    for row in actual:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = brute_force.compute_mixture_targets(source_sizes)
    for row in actual:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_sizes[row.source] - row.target) <= 0.5
            and 0 <= row.taken <= 2 * row.size
        )


def test_block_contents_match_planned_usage(docs):
    mixture = plan_small_mixture(docs)
    blocks = mixture.blocks(docs).collect()
    word_counts = Counter()
    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(block.n_words != 16 for block in blocks) <= 2 * 3
    for block in blocks:
        segments = [line.split() for line in block.text.split("\n")]
        assert (
            list(map(len, segments)) == block.doc_words
            and sum(block.doc_words) == block.n_words
        )
        for doc_id, segment in zip(block.doc_ids, segments, strict=True):
            start = int(segment[0].split(":")[1])
            assert segment == [
                f"{doc_id}:{start + offset}" for offset in range(len(segment))
            ]
            assert block.source == "aaabbc"[doc_id % 6]
            word_counts.update(segment)
    for row in mixture.usage().collect():
        usage_counts = [
            word_counts[f"{row.doc_id}:{position}"] for position in range(row.size)
        ]
        epochs = row.target / row.source_size
        assert sum(usage_counts) == row.taken and all(
            np.floor(epochs) <= n <= np.ceil(epochs) for n in usage_counts
        )


def test_source_counts_per_shard_have_multinomial_mean_and_variance(docs):
    slots = plan_small_mixture(docs).slots
    shards = slots.groupBy("shard").agg(
        count("*").alias("n"), count_if(col("source_no") == 0)
    )
    counts = np.array([row[2] for row in shards.filter("n = 50").collect()])
    share = counts.mean() / 50
    assert share == pytest.approx(0.54, abs=0.02)
    assert 0.5 < counts.var() / (50 * share * (1 - share)) < 1.7


def test_mixture_depends_on_seed_but_not_partitioning(docs):
    def collect_blocks(df, seed):
        return sorted(plan_small_mixture(df, seed=seed).blocks(df).collect())

    assert (
        collect_blocks(docs.repartition(7), 0)
        == collect_blocks(docs, 0)
        != collect_blocks(docs, 1)
    )


def test_permute_index_is_bijective_for_any_size(spark):
    indices = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS place"
    )
    rows = indices.select(
        "size", "place", permute_index(col("place"), col("size"), lit(1))
    ).collect()
    assert_same_rows(
        ((size, permuted) for size, _, permuted in rows), (row[:2] for row in rows)
    )
    assert sum(index == permuted for _, index, permuted in rows) < 0.05 * len(rows)
