import math
import random
from fractions import Fraction

import pytest

from loanlake.llm import quality
from loanlake.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows, generate_text


def test_quality_metrics_match_brute_force(spark, corpus, rows_of):
    actual = quality_verdicts(spark, corpus).collect()
    expected = [
        (
            doc["doc_id"],
            *brute_force.compute_quality_metrics(doc["text"]),
        )
        for doc in rows_of(corpus, "documents")
    ]
    assert_same_rows((row[:7] for row in actual), expected)
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in actual
    )


def test_quality_filter_agrees_with_held_out_labels(spark, corpora):
    docs, labels = (
        spark.read.parquet(f"{corpora['large']}/{name}.parquet")
        for name in ("documents", "labels")
    )
    results = quality.assess_quality(docs, labels.filter("doc_id % 3 > 0")).filter(
        "NOT base_failed"
    )
    held_out = results.join(labels.filter("doc_id % 3 = 0"), "doc_id").selectExpr(
        "quality", "int(kept) kept"
    )
    pass_rates = dict(held_out.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 200, 1500])
def test_allowed_failures_match_exact_binomial_quantile(trials):
    rate, cdf, expected = Fraction(1, 20), 0, -1
    for failures in range(trials + 1):
        cdf += (
            math.comb(trials, failures)
            * rate**failures
            * (1 - rate) ** (trials - failures)
        )
        if cdf > Fraction(1, 20):
            break
        expected = failures
    assert quality.allowed_failures(trials, 0.05, 0.05) == expected


def test_allowed_failures_approach_normal_quantile():
    expected = 5e7 - 1.6449 * math.sqrt(1e9 * 0.05 * 0.95)
    assert quality.allowed_failures(10**9, 0.05, 0.05) == pytest.approx(expected, abs=3)


def make_labelled_texts(spark, strata):
    """Create high- and low-quality texts per stratum, sampling symbol counts from its ranges."""
    rng, rows = random.Random(0), []
    for stratum, (n_docs, good_symbol_counts, poor_symbol_counts) in strata.items():
        for i in range(n_docs):
            is_good = i % 4 > 0
            symbols = "#" * rng.choice(
                good_symbol_counts if is_good else poor_symbol_counts
            )
            rows.append(
                (
                    len(rows),
                    f"{generate_text(len(rows), 20)} {symbols}",
                    stratum,
                    int(is_good),
                )
            )
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int"
    )


def test_stratum_with_symbol_heavy_good_texts_gets_looser_cutoff(spark):
    strata = {
        "prose": (20_000, range(3), range(20, 90)),
        None: (260, range(60), range(200, 300)),
        "rare": (8, range(3), range(20, 90)),
    }
    docs = make_labelled_texts(spark, strata)
    metrics = quality.measure(docs)
    thresholds = quality.calibrate_thresholds(metrics, docs)
    rows_by_stratum = {row.stratum: row for row in thresholds.strata.collect()}
    assert set(rows_by_stratum) == {"prose", None} and thresholds.pooled_level == 0
    assert all(
        row.n_rejected <= row.n_allowed < 0.05 * row.n_good
        for row in rows_by_stratum.values()
    )
    cutoffs = {
        stratum: thresholds.cutoffs(row.level)["symbols"]
        for stratum, row in rows_by_stratum.items()
    }
    assert cutoffs["prose"] < 0.17 < 0.35 < cutoffs[None]

    results = (
        quality.apply_quality_rules(metrics, thresholds)
        .join(docs, "doc_id")
        .selectExpr("*", "int(kept) AS stays")
    )
    pass_rates = {
        row[:2]: row[2]
        for row in results.groupBy("lang", "quality").avg("stays").collect()
    }
    assert pass_rates["prose", 1] == 1 and pass_rates[None, 1] >= 0.95
    assert (
        pass_rates["prose", 0] == pass_rates[None, 0] == 0
        and pass_rates["rare", 0] == 1
    )


def test_applies_no_cutoff_with_too_few_labels(spark):
    docs = make_labelled_texts(spark, {"prose": (60, range(3), range(20, 90))})
    assert quality.assess_quality(docs, docs).filter("NOT kept").isEmpty()
