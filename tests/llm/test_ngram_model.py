import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loanlake.llm.elias_fano import EliasFano
from loanlake.llm.ngram_model import fit_ngram_model, score_corpus
from loanlake.llm.ngram_routing import RoutingTable, unpack_messages
from loanlake.llm.ngram_trie import PROBABILITIES, quantise_probabilities
from loanlake.llm.queries import language_model_scores
from loanlake.llm.token_blocks import encode_corpus, pack, unpack
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, generate_text

integer_lists = st.lists(st.integers(0, 40) | st.integers(0, 2**55), max_size=60)


def test_counts_and_base_scores_match_brute_force(spark, corpus, rows_of):
    docs = rows_of(corpus, "documents")
    held_out_mask = [brute_force.hash_bucket(doc["doc_id"], 7) == 2 for doc in docs]
    reference_model = brute_force.NgramModel(
        (
            doc["text"]
            for doc, is_held_out in zip(docs, held_out_mask)
            if not is_held_out
        ),
        1,
    )
    expected = [
        (doc["doc_id"], is_held_out, *reference_model.scores(doc["text"], [])[:3])
        for doc, is_held_out in zip(docs, held_out_mask)
    ]
    rows = language_model_scores(spark, corpus).collect()
    actual = [(*row[:4], row.base_score) for row in rows]

    def sort_results(results):
        return sorted(results, key=lambda result: (str(result[:4]), result[4]))

    for actual_row, expected_row in zip(
        sort_results(actual), sort_results(expected), strict=True
    ):
        assert actual_row[:4] == expected_row[:4] and actual_row[4] == pytest.approx(
            expected_row[4], rel=1e-9
        )
    assert all(
        row.train_tokens == reference_model.totals[()] and -math.inf < row.score <= 0
        for row in rows
    )


@pytest.mark.parametrize("order", [2, 3, 5])
def test_scores_match_brute_force_regardless_of_trie_sharding(spark, order):
    texts = [generate_text(seed, seed % 40, 12) for seed in range(150)]
    texts += [f"of the {generate_text(seed, 1, 300)} " * 2 for seed in range(300)] + [
        None,
        "of",
        "new one",
    ]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4]
    corpus = encode_corpus(
        make_documents_df(spark, texts), learn_from=col("doc_id") % 4 > 0
    )
    unsharded, sharded = (
        fit_ngram_model(corpus, order=order, shard_tokens=size) for size in (10**6, 60)
    )
    assert (
        len(unsharded.paths) == 1 < 20 < len(sharded.paths)
        and unsharded.discounts == sharded.discounts
    )
    scores = [
        sorted(score_corpus(model, corpus).collect()) for model in (unsharded, sharded)
    ]
    assert scores[0] == scores[1]
    reference_model = brute_force.NgramModel(train_texts, order)
    for row, text in zip(scores[0], texts, strict=True):
        expected = reference_model.scores(
            text,
            unsharded.discounts,
            lambda p: PROBABILITIES[quantise_probabilities(p)],
        )
        assert row[1:] == pytest.approx(expected, rel=1e-9)


def test_multi_hop_routing_does_not_change_scores(spark):
    texts = [generate_text(seed, seed % 60, 15) for seed in range(120)] + [
        "of the " * 400,
        None,
        "new",
    ]
    corpus = encode_corpus(
        make_documents_df(spark, texts, 5), learn_from=col("doc_id") % 4 < 2
    )
    single_hop, multi_hop = (
        fit_ngram_model(corpus, shard_tokens=80, fan_out=n) for n in (100, 4)
    )
    assert (single_hop.routes.n_hops, multi_hop.routes.n_hops) == (1, 3)
    scores = [
        sorted(score_corpus(model, corpus).collect())
        for model in (single_hop, multi_hop)
    ]
    assert scores[0] == scores[1] and single_hop.discounts == multi_hop.discounts


@settings(deadline=None, database=None)
@given(st.integers(1, 130), st.integers(2, 12))
def test_routes_every_ngram_to_its_shard_within_fan_out_limit(n_shards, fan_out):
    routes = RoutingTable(3 * np.arange(1, n_shards)[None], fan_out, bundle_ngrams=100)
    ngrams_by_shard = {0: np.arange(3 * n_shards)[None]}
    for hop in range(routes.n_hops):
        batches = [
            routes.messages(ngrams, hop=hop, first_shard=first_shard)
            for first_shard, ngrams in ngrams_by_shard.items()
        ]
        assert max(map(len, batches)) <= fan_out
        ngrams_by_shard = {
            shard: unpack_messages(messages[i : i + 1])
            for messages in batches
            for i, shard in enumerate(messages["shard"].to_pylist())
        }
    offsets_by_shard = {
        shard: (ngrams[0] - 3 * shard).tolist()
        for shard, ngrams in ngrams_by_shard.items()
    }
    assert offsets_by_shard == dict.fromkeys(range(n_shards), [0, 1, 2])


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, corpora):
    held_out = (
        language_model_scores(spark, corpora["sample"]).filter("held_out").collect()
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.8


def test_scores_new_corpus_with_model_vocabulary(spark):
    model = fit_ngram_model(
        encode_corpus(
            make_documents_df(spark, ["the cat sat down", "the dog sat down"] * 3)
        )
    )
    texts = ["The cat sat down", "down sat cat the", "all new words here"]
    new_corpus = encode_corpus(
        make_documents_df(spark, texts), vocabulary=model.vocabulary
    )
    fluent, shuffled, out_of_vocab = sorted(score_corpus(model, new_corpus).collect())
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > shuffled.score + 3 and (
        fluent.n_known,
        out_of_vocab.n_known,
    ) == (5, 1)


@settings(deadline=None, database=None)
@given(integer_lists, integer_lists)
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets):
    values = np.sort(np.array(values, np.int64))
    sequence = EliasFano.view(EliasFano.encode(values).to_bytes())
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    assert (
        sequence.successors(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_stays_within_space_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 2**30, 2**16))
    assert 8 * len(EliasFano.encode(values).to_bytes()) < len(values) * (2 + 14) + 512


@settings(deadline=None, database=None)
@given(integer_lists)
def test_pack_unpack_round_trip(values):
    rows = np.array([values, values[::-1]], np.int64)
    assert unpack(pack(rows)).tolist() == rows.tolist()


def test_quantisation_error_is_bounded():
    exact = np.geomspace(1e-14, 1, 1000)
    assert (
        np.abs(np.log10(PROBABILITIES[quantise_probabilities(exact)] / exact)).max()
        < 0.06
    )
