import random
from collections import defaultdict

import pyarrow as pa
import pytest

from loanlake.llm import near_duplicates
from loanlake.llm.components import connected_components
from loanlake.llm.minhash import MinHash
from loanlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from loanlake.llm.queries import near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    replace_words,
    make_documents_df,
    generate_text,
)


def groups(spark, texts, minhash, **options):
    rows = find_near_duplicates(
        make_documents_df(spark, texts), minhash, **options
    ).collect()
    return [row.component_id for row in sorted(rows)]


def test_clusters_match_brute_force(spark, corpus, rows_of):
    docs = rows_of(corpus, "documents")
    cluster_ids = brute_force.cluster_by_similarity(
        [doc["text"] for doc in docs], 3, 85
    )
    doc_ids_by_cluster = defaultdict(set)
    for doc, cluster_id in zip(docs, cluster_ids):
        doc_ids_by_cluster[cluster_id].add(doc["doc_id"])
    expected = []
    for doc, cluster_id in zip(docs, cluster_ids):
        min_doc_id = min(doc_ids_by_cluster[cluster_id] - {None}, default=None)
        n_shingles = len(brute_force.shingle_set(doc["text"], 3))
        expected.append(
            (doc["doc_id"], n_shingles, min_doc_id, doc["doc_id"] == min_doc_id)
        )
    assert_same_rows(near_duplicate_groups(spark, corpus).collect(), expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 85),
        make_numbered_text("b", 100),
        make_numbered_text("b", 84),
    ]
    assert groups(spark, texts, MinHash(1, 85)) == [0, 0, 2, 3]


@pytest.mark.parametrize("tile_bytes", [30_000, 1 << 21])
def test_clusters_match_brute_force_with_many_near_threshold_pairs(spark, tile_bytes):
    rng = random.Random(0)
    base_text = generate_text(0, 150)
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randrange(12)), f"e{i}")
        for i in range(600)
    ]
    # Add near misses with their own near duplicates, and a chain diverging from the base text.
    texts += [replace_words(text, {75}, f"r{i}") for i, text in enumerate(texts[:60])]
    texts += [
        replace_words(base_text, range(0, 6 * steps, 2), "drift") for steps in range(20)
    ]
    rng.shuffle(texts)
    expected = brute_force.cluster_by_similarity(texts, 3, 85)
    assert groups(spark, texts, MinHash(3, 85), tile_bytes=tile_bytes) == expected


def test_templated_documents_skip_cross_tile_comparison(spark, monkeypatch):
    cell_counts = []
    original_compare = near_duplicates._compare

    def compare_spy(cells, *args):
        cell_counts.append(cells.count())
        return original_compare(cells, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    base_text = generate_text(0, 150)
    texts = [
        replace_words(base_text, range(10, 150, 140 if i % 2 else 25), f"e{i}")
        for i in range(3000)
    ]
    assert groups(spark, texts, MinHash(3, 85)) == [
        1 if i % 2 else i for i in range(3000)
    ]
    assert cell_counts[1:] == [0]


def test_keeps_one_row_per_cluster_even_with_duplicate_rows(spark):
    base_text = generate_text(0, 200)
    docs = make_documents_df(
        spark,
        [
            base_text,
            replace_words(base_text, {9}, "e"),
            generate_text(1, 50),
            None,
            None,
        ],
    )
    assert sorted(
        row.doc_id for row in drop_near_duplicates(docs.union(docs)).collect()
    ) == [0, 2, 3, 4]


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash(1, 50, n_hashes=2048)
    base_text = " ".join(map(str, range(900)))
    base_signature, edited_signature = minhash.signatures(
        minhash.shingle_sets(
            pa.array([base_text, replace_words(base_text, range(300), "e")])
        )
    )
    assert (base_signature == edited_signature).mean() == pytest.approx(0.5, abs=0.04)


def test_rejects_too_few_hashes_for_low_threshold():
    with pytest.raises(ValueError, match="hashes"):
        MinHash(similarity_percent=10, n_hashes=16)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((599, node) for node in range(300, 600))]
    edges += [(rng.randrange(600, 1000), rng.randrange(600, 1000)) for _ in range(250)]
    roots = connected_components(
        spark.createDataFrame([*edges, (5, None)], "a long, b long")
    )
    expected = enumerate(brute_force.components(1000, edges))
    assert_same_rows(
        roots.collect(), ((node, root) for node, root in expected if node != root)
    )
