"""All addresses, numbers and credentials in this file are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from loanlake.llm.pii.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from loanlake.llm.pii.examples import generate_synthetic_examples
from loanlake.llm.pii.redaction import (
    find_pii,
    fit_span_model,
    detect_pii_spans,
    redact,
)
from loanlake.llm.queries import personal_data_spans
from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows, make_documents_df


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def redact_texts(spark, model, texts):
    return [
        row.text
        for row in sorted(redact(make_documents_df(spark, texts), model).collect())
    ]


def test_rule_based_spans_match_brute_force(spark, corpus, rows_of):
    expected, spans_by_digest = [], {}
    for doc in rows_of(corpus, "documents"):
        spans = brute_force.find_rule_based_pii_spans(doc["text"])
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        expected.append(
            (doc["doc_id"], *counts, brute_force.sha256(",".join(formatted_spans)))
        )
        spans_by_digest[expected[-1][-1]] = formatted_spans
    actual = personal_data_spans(spark, corpus).collect()
    assert_same_rows((row[:6] for row in actual), expected)
    for row in actual:
        rule_based_spans = spans_by_digest[row.base_sha256]
        assert [
            span for span in row.spans.split(",") if span in rule_based_spans
        ] == rule_based_spans


def test_linear_time_patterns_match_brute_force_on_random_input(spark, model):
    rng = random.Random(0)
    parts = [
        "a",
        "b.c",
        "@",
        "@d.e",
        ".",
        "-",
        "_",
        "+",
        " ",
        "(",
        "😀",
        "1",
        "25",
        "256",
        "007",
    ]
    parts += ["1.2.3", "4111111111111111", "+49 30 1234"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    for doc_id, spans in find_pii(make_documents_df(spark, texts), model).collect():
        rule_based_spans = sorted(span[:3] for span in spans if span.is_certain)
        assert rule_based_spans == sorted(
            brute_force.find_rule_based_pii_spans(texts[doc_id])
        ), texts[doc_id]


def test_high_recall_and_precision_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 1500, seed=1)
    rows = examples.select("spans", detect_pii_spans(col("text"), model)).collect()
    expected, predicted = (
        {(i, *span[:3]) for i, row in enumerate(rows) for span in row[k]}
        for k in (0, 1)
    )
    assert len(expected & predicted) > 0.95 * len(expected) and len(
        expected & predicted
    ) > 0.93 * len(predicted)


def test_context_resolves_ambiguous_formats(spark, model):
    cases = {
        "please call 2025550143 tonight": "please call [PHONE] tonight",
        "your order 2025550143 has left": None,
        "with password=79c0b74e2a7015d6d4 set": "with password=[SECRET] set",
        "see commit 79c0b74e2a7015d6d4 too": None,
        "her number is 219-09-9999.": "her number is [NATIONAL_ID].",
        "ask jo [at] example [dot] org now": "ask [EMAIL] now",
        "we met at noon.Then on 2024-05-17 it cost 1.250.000 euros": None,
        "both 4111111111111111 5500005555555559 work": "both [CARD] [CARD] work",
    }
    assert redact_texts(spark, model, list(cases)) == [
        redacted or text for text, redacted in cases.items()
    ]


def test_redaction_preserves_surrounding_text(spark, model):
    texts = [
        None,
        "",
        "😀é a@b.co﻿😀 1.2.3.4",
        "x 4111111111111111@b.co y",
        "a@b.co " * 20_000,
    ]
    expected = [None, "", "😀é [EMAIL]﻿😀 [IP]", "x [EMAIL] y", "[EMAIL] " * 20_000]
    assert redact_texts(spark, model, texts) == expected


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, corpora, model):
    docs = spark.read.parquet(f"{corpora['sample']}/documents.parquet")
    plan = redact(docs, model)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "Arrow", "Exchange")
    )


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (1000, 4))
    labels = (features[:, 0] > 2) ^ (features[:, 2] > 6)
    trees = BoostedTrees.fit(features[:700], labels[:700], 20)
    assert ((trees.margins(features) > 0) == labels).all()
    df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    margins = [
        margin for (margin,) in df.select(trees.margin(col("features"))).collect()
    ]
    assert margins == pytest.approx(trees.margins(features))


def test_platt_scaling_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 50_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)
