import random

import numpy as np
import pytest

from loanlake.llm.language_id import fit_language_model, identify_languages
from loanlake.llm.queries import document_languages
from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows, make_documents_df

# Synthetic languages. The last two are deliberately identical, so no model can distinguish them.
SYLLABLES = {
    "ka": "ka ki ku ko",
    "zh": "日 本 語 文",
    "twin": "bel dor min",
    "twain": "bel dor min",
}


def generate_language_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_language_text(language, 60, seed), language)
        for seed, language in enumerate(list(SYLLABLES) * 80)
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus, rows_of):
    docs = rows_of(corpus, "documents")
    predictions = document_languages(spark, corpus).collect()
    expected = [
        (
            doc["doc_id"],
            brute_force.hash_bucket(doc["doc_id"], 5) == 0,
            any(map(str.isalpha, doc["text"] or "")),
        )
        for doc in docs
    ]
    assert_same_rows(
        ((row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions),
        expected,
    )
    assert {row.lang_pred for row in predictions} <= {
        "und",
        *(doc["lang"] for doc in docs),
    } - {None}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_predictions_are_accurate_and_calibrated(spark, corpora, rows_of):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in rows_of(corpora["sample"], "documents")
    }
    predictions = (
        document_languages(spark, corpora["sample"]).filter("held_out").collect()
    )
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in predictions])
    assert accuracy > 0.98
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_rejects_low_confidence_predictions(spark, model):
    texts = [
        generate_language_text(language, 40, 999) for language in ("ka", "zh", "twin")
    ]
    ka_row, zh_row, ambiguous_row = sorted(
        identify_languages(make_documents_df(spark, texts), model).collect()
    )
    assert (ka_row.lang_pred, zh_row.lang_pred) == (
        "ka",
        "zh",
    ) and ambiguous_row.score < 0.8
    assert (ka_row.rejected, zh_row.rejected, ambiguous_row.rejected) == (
        False,
        False,
        True,
    )


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, model):
    texts = [
        "kab",
        generate_language_text("zh", 20_000) + generate_language_text("ka", 200_000),
        "kab",
        "日",
        "kab",
    ]
    predictions = sorted(
        identify_languages(make_documents_df(spark, texts, 1), model).collect()
    )
    assert (
        predictions[1].lang_pred == "ka"
        and predictions[0].score == predictions[2].score == predictions[4].score
    )


def test_model_is_independent_of_partitioning(labelled, model):
    assert np.array_equal(
        fit_language_model(labelled.repartition(5)).embeddings, model.embeddings
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark, labelled):
    predictions = identify_languages(
        make_documents_df(spark, ["words"]), fit_language_model(labelled.limit(0))
    )
    assert predictions.collect() == [(0, "und", 0.0, True)]
