"""Tests for toxicity scoring. All abusive text in this file is synthetic test data."""

import numpy as np
import pytest

from loanlake.llm import toxicity
from loanlake.llm.queries import toxicity_scores
from tests.llm.corpora import assert_same_rows, make_documents_df, generate_text


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for i in range(900):
        insult, threat = i % 6 == 0, i % 10 == 1
        text = generate_text(i, 30) + f" blockhead{i}" * insult + " or else" * threat
        rows.append(
            (text, int(insult), int(threat), None if i % 7 else int(insult or threat))
        )
    return spark.createDataFrame(rows, "text string, insult int, threat int, toxic int")


def test_scores_every_document_with_valid_probabilities(spark, corpus, rows_of):
    actual = toxicity_scores(spark, corpus).collect()
    assert_same_rows(
        (row[:1] for row in actual),
        ([doc["doc_id"]] for doc in rows_of(corpus, "documents")),
    )
    assert all(0 <= score <= 1 for row in actual for score in row[2:])


def test_recall_and_false_positive_rate_on_holdout_set(spark, corpora):
    docs_df, labels_df = (
        spark.read.parquet(f"{corpora['large']}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_df = toxicity.sample_labelled_docs(
        docs_df, labels_df.filter("doc_id % 4 > 0")
    )
    chain = toxicity.fit_classifier_chain(
        toxicity.with_seeded_categories(train_df), [*toxicity.CATEGORY_SEEDS, "toxic"]
    )
    holdout_df = toxicity.score_toxicity(docs_df, chain).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    flag_rate_by_label = dict(
        holdout_df.selectExpr("toxic", "int(toxic_score >= 0.5) n")
        .groupBy("toxic")
        .avg("n")
        .collect()
    )
    assert flag_rate_by_label[1] > 0.8 and flag_rate_by_label[0] < 0.01


def test_sparsely_labelled_category_learns_from_upstream_classifiers(spark, labelled):
    chain = toxicity.fit_classifier_chain(labelled, ["insult", "threat", "toxic"])
    assert (chain.weights["toxic"][2:4] > 0).all()
    texts = [
        generate_text(1000, 30),
        f"{generate_text(1001, 30)} BLOCKHEADS!",
        f"{generate_text(1002, 30_000)} or else",
        None,
    ]
    scores = sorted(
        toxicity.score_toxicity(make_documents_df(spark, texts), chain).collect()
    )
    predictions = [[round(score) for score in row[1:]] for row in scores]
    assert predictions == [[0, 0, 0], [1, 0, 1], [0, 1, 1], [0, 0, 0]]


def test_distinguishes_high_term_frequency_from_single_mention(spark):
    term_counts = [8 if i % 8 == 0 else int(i % 8 == 1) for i in range(800)]
    rows = [
        (generate_text(seed, 40 - n) + " rats" * n, int(n > 1))
        for seed, n in enumerate(term_counts)
    ]
    chain = toxicity.fit_classifier_chain(
        spark.createDataFrame(rows, "text string, toxic int"), ["toxic"]
    )
    texts = [generate_text(1000, 40 - n) + " rats" * n for n in (1, 8)]
    low_freq_row, high_freq_row = sorted(
        toxicity.score_toxicity(make_documents_df(spark, texts), chain).collect()
    )
    assert low_freq_row.toxic_score < 0.1 and high_freq_row.toxic_score > 0.9


def test_downstream_classifiers_train_on_out_of_fold_predictions(labelled, monkeypatch):
    fit_calls, original_fit = [], toxicity._fit_link

    def fit_spy(matrix, labels, n_terms):
        fit_calls.append((matrix, labels, original_fit(matrix, labels, n_terms)))
        return fit_calls[-1][2]

    monkeypatch.setattr(toxicity, "_fit_link", fit_spy)
    toxicity.fit_classifier_chain(labelled, ["insult", "toxic"], max_documents=500)
    _, *folds, (last_matrix, last_labels, _) = fit_calls
    assert (
        len(last_labels) == 500 == sum(np.isnan(labels).sum() for _, labels, _ in folds)
    )
    for matrix, labels, weights in folds:
        holdout_mask = np.isnan(labels)
        assert (
            last_matrix.dense[-1][holdout_mask]
            == matrix.probabilities(weights)[holdout_mask]
        ).all()


def test_empty_training_set_predicts_non_toxic(spark, labelled):
    chain = toxicity.fit_classifier_chain(labelled.limit(0), ["insult", "toxic"])
    assert (
        toxicity.score_toxicity(make_documents_df(spark, ["blockhead"]), chain)
        .first()
        .toxic_score
        < 0.01
    )
