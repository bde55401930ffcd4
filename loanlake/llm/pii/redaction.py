"""Detect and redact PII spans.

High-confidence spans are always selected. Candidate spans are scored by boosted trees and selected
if their calibrated probability meets the threshold for their kind. Processing a corpus takes a
single scan using built-in expressions, with no shuffle and no Python UDFs.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    exp,
    explode,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from loanlake.functions.expressions import let, quoted
from loanlake.llm.pii.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from loanlake.llm.pii.candidates import (
    PII_KINDS,
    find_high_confidence_spans,
    features,
    find_candidate_spans,
    prefix_scan,
)


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, Platt scaling parameters and a threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: list[float]

    def probability(self, span: Column) -> Column:
        log_odds = self.slope * self.trees.margin(features(span)) + self.intercept
        return 1 / (1 + exp(-log_odds))


def fit_span_model(
    examples: DataFrame,
    *,
    max_candidates: int = 20_000,
    n_trees: int = 60,
    precision: float = 0.97,
) -> SpanModel:
    """Train a classifier on ``examples`` with ``text`` and labelled ``spans`` (kind, start, end).

    At most ``max_candidates`` candidates are collected to the driver as small integer features.
    Candidates from a quarter of the texts are held out to calibrate the probabilities and to pick,
    for each kind, the lowest threshold of at least 0.5 that achieves the target ``precision``.
    """
    text, span = col("text"), col("span")

    def matches_candidate(gold: Column) -> Column:
        return (
            (gold.kind == _kind_name(span.kind))
            & (gold.start == span.start)
            & (gold.end == span.end)
        )

    rows = (
        examples.withColumn(
            "span", explode(find_candidate_spans(text, text.rlike(r"\d")))
        )
        .select(
            xxhash64(text).alias("lot"),
            features(span).alias("features"),
            coalesce(exists("spans", matches_candidate), lit(False)).alias("truth"),
            span.kind.alias("kind"),
        )
        .orderBy("lot", "features", "truth")
        .limit(max_candidates)
        .collect()
    )
    is_holdout = np.array([row.lot % 4 == 0 for row in rows], bool)
    if is_holdout.all() or not is_holdout.any():
        raise ValueError(
            "the examples hold too few candidates to learn from and to calibrate on"
        )
    _, feature_matrix, labels, kinds = map(np.array, zip(*rows))
    trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout], n_trees)
    margins, labels, kinds = (
        trees.margins(feature_matrix[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = [
        _lowest_threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in range(len(PII_KINDS))
    ]
    return SpanModel(trees, slope, intercept, thresholds)


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return the PII spans (kind, start, end, is_certain, probability), sorted by start offset.

    Offsets are zero-based code points, and the end is exclusive. Spans may overlap, but a span
    predicted by the model is dropped if another span contains it. Null text has no spans.
    """

    def to_sortable_span(span: Column, is_predicted: bool) -> Column:
        probability = model.probability(span) if is_predicted else lit(1.0)
        return struct(
            span.start.alias("start"),
            (-span.end).alias("minus_end"),
            lit(is_predicted).alias("is_added"),
            (1 - probability).alias("doubt"),
            span.kind.alias("kind"),
        )

    def select_spans(has_digit: Column) -> Column:
        high_confidence = transform(
            find_high_confidence_spans(text, has_digit),
            lambda span: to_sortable_span(span, False),
        )
        scored = transform(
            find_candidate_spans(text, has_digit),
            lambda span: to_sortable_span(span, True),
        )
        accepted = F.filter(
            scored, lambda span: 1 - span.doubt >= lit(model.thresholds)[span.kind]
        )
        return sort_array(concat(high_confidence, accepted))

    def drop_nested_predictions(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: ~span.is_added | (-span.minus_end > max_ends[i])
        )

    def to_output_span(span: Column) -> Column:
        return struct(
            _kind_name(span.kind).alias("kind"),
            span.start.alias("start"),
            (-span.minus_end).alias("end"),
            (~span.is_added).alias("is_certain"),
            (1 - span.doubt).alias("probability"),
        )

    def resolve_spans(spans: Column) -> Column:
        max_ends = _running_max_end(transform(spans, lambda span: -span.minus_end))
        return transform(
            let(max_ends, lambda ends: drop_nested_predictions(spans, ends)),
            to_output_span,
        )

    return let(let(text.rlike(r"\d"), select_spans), resolve_spans)


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the :func:`detect_pii_spans` result for ``docs`` (doc_id, text).

    Each row is processed independently, regardless of its id. Other columns are ignored.
    """
    return docs.select("doc_id", detect_pii_spans(col("text"), model).alias("spans"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, using the first span's kind. Null text stays
    null. No rows are added or dropped, and all other columns are unchanged.
    """
    text = docs["text"]
    redacted = let(
        detect_pii_spans(text, model),
        lambda spans: when(size(spans) > 0, _replace_spans(text, spans)).otherwise(
            text
        ),
    )
    return docs.select(
        *(
            redacted.alias(name) if name == "text" else docs[quoted(name)]
            for name in docs.columns
        )
    )


def _kind_name(kind_index: Column) -> Column:
    return lit(list(PII_KINDS))[kind_index]


def _running_max_end(ends: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return array_prepend(prefix_scan(ends, greatest), 0)


def _replace_spans(text: Column, spans: Column) -> Column:
    # Fixed-width UTF-32 can be sliced by offset; UTF-8 would rescan from the start for each slice.
    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        content = substring(utf32, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(b"\x00\x00\xfe\xff"), content), "UTF-32")

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            prefix = slice_text(utf32, max_ends[i], span.start)
            return when(span.start >= max_ends[i], concat(prefix, placeholder))

        suffix = slice_text(utf32, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans.end), lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )


def _lowest_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in [0.5, *np.unique(probs[probs > 0.5])]:
        selected_labels = labels[probs >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return float("inf")
