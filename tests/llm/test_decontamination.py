import duckdb
import numpy as np

from loanlake.llm.bloom import BloomFilter
from loanlake.llm.decontamination import find_contamination
from loanlake.llm.queries import benchmark_contamination
from loanlake.llm.statements import BENCHMARK_CONTAMINATION
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    replace_words,
    make_documents_df,
    generate_text,
)


def items(spark, texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_contamination_matches_brute_force_and_duckdb(spark, corpus, rows_of):
    expected = brute_force.contamination(
        rows_of(corpus, "documents"), rows_of(corpus, "benchmark")
    )
    actual = benchmark_contamination(spark, corpus).collect()
    assert_same_rows(actual, expected)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        assert_same_rows(actual, conn.execute(BENCHMARK_CONTAMINATION).fetchall())


def test_threshold_is_five_percent_and_windows_do_not_cross_documents(spark):
    words = generate_text(1, 13).split()
    item_text = " ".join(words)
    texts = [
        f"{generate_text(2, 247)} {item_text}",
        f"{item_text} {generate_text(3, 248)}",
    ]
    texts += [" ".join(words[:6]), " ".join(words[6:])]
    actual = (
        find_contamination(
            make_documents_df(spark, texts, 1), items(spark, [item_text])
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.contaminated for row in actual] == [True, False, False, False]
    assert [row.occurrences for row in actual] == [[(247, 260)], [(0, 13)], [], []]


def test_partial_containment_tolerates_one_changed_word_at_any_position(spark):
    item_text = generate_text(1, 13)
    texts = [replace_words(item_text, {position}, "new") for position in range(13)] + [
        replace_words(item_text, {3, 9}, "new")
    ]
    docs = make_documents_df(spark, texts)
    benchmark = items(spark, [item_text])
    actual = (
        find_contamination(docs, benchmark, containment_percent=70)
        .sort("doc_id")
        .collect()
    )
    assert [row.n_hit for row in actual] == [13] * 13 + [0]
    assert find_contamination(docs, benchmark).filter("n_hit > 0").isEmpty()


def test_results_are_unchanged_with_saturated_bloom_filter_and_no_broadcast(
    spark, corpora, rows_of, monkeypatch
):
    monkeypatch.setattr("loanlake.llm.bloom._MAX_BITS", 64)
    monkeypatch.setattr("loanlake.operators.joins.MAX_BROADCAST_ITEMS", 0)
    folder = corpora["awkward"]
    expected = brute_force.contamination(
        rows_of(folder, "documents"), rows_of(folder, "benchmark")
    )
    assert_same_rows(benchmark_contamination(spark, folder).collect(), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).selectExpr("xxhash64(id)", "id")
    values = hashes.sort("id").toArrow()[0].to_numpy().view(np.uint64)
    positive_indices = BloomFilter(hashes.filter("id < 1000").drop("id")).passing(
        values
    )
    assert set(range(1000)) <= set(positive_indices) and len(positive_indices) < 1005
