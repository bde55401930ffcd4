"""Queries that run each operator on a full corpus table and return a compact per-row summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from loanlake.llm import quality, toxicity
from loanlake.llm.corpus import doc_id_fold, read_corpus_table
from loanlake.llm.decontamination import find_contamination
from loanlake.llm.html_text import extract_main_text
from loanlake.llm.language_id import fit_language_model, identify_languages
from loanlake.llm.minhash import MinHash
from loanlake.llm.mixing import Mixture, cycling_weights, plan_mixture
from loanlake.llm.near_duplicates import find_near_duplicates
from loanlake.llm.ngram_model import fit_ngram_model, score_corpus
from loanlake.llm.pii.candidates import PII_KINDS
from loanlake.llm.pii.examples import generate_synthetic_examples
from loanlake.llm.pii.redaction import find_pii, fit_span_model
from loanlake.llm.repeats import remove_repeated_substrings
from loanlake.llm.token_blocks import encode_corpus


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and verdict under calibrated per-language thresholds."""
    assessed = quality.assess_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return assessed.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", failed_rules
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of those marked ``is_certain``."""
    model = fit_span_model(generate_synthetic_examples(spark))
    detections = find_pii(read_corpus_table(spark, data_dir, "documents"), model)
    certain_spans = F.filter("spans", lambda span: span.is_certain)

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def to_sortable_struct(span: Column) -> Column:
        rank = array_position(lit(list(PII_KINDS)), span.kind)
        text = concat_ws(":", span.kind, span.start, span.end)
        return struct(rank, span.start, span.end, text.alias("text"))

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_struct)).text, ",")

    return detections.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's trigram log10 probability, holding one of seven folds out of training."""
    held_out = doc_id_fold(7).eqNullSafe(2)
    corpus = encode_corpus(
        read_corpus_table(spark, data_dir, "documents"), learn_from=~held_out
    )
    return score_corpus(fit_ngram_model(corpus), corpus).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(corpus.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingles are at least 85% similar."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, MinHash(shingle_words=3, similarity_percent=85))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def standard_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture with cyclic source weights 5, 2, 1, a 150% word budget and a two-epoch cap."""
    return plan_mixture(docs, cycling_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words :func:`standard_mixture` uses from each document, including repeats."""
    return standard_mixture(read_corpus_table(spark, data_dir, "documents")).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document's toxicity, with its insult and contempt scores as extra features."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sample = toxicity.sample_labelled_docs(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    categories = [*toxicity.CATEGORY_SEEDS, "toxic"]
    chain = toxicity.fit_classifier_chain(
        toxicity.with_seeded_categories(sample), categories
    )
    return toxicity.score_toxicity(docs, chain).select(
        "doc_id",
        (col("toxic_score") >= 0.5).alias("toxic"),
        *(f"{name}_score" for name in reversed(categories)),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining text."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = doc_id_fold(5).eqNullSafe(0)
    predicted = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
