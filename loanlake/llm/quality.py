"""Quality rules with cutoffs calibrated to bound the false rejection rate ("Learn then Test").

A quarter of the labelled documents is used to fit a proposed cutoff for each rule. These define
strictness levels from 0, which rejects nothing, up to the proposed cutoffs. The remaining labelled
documents form the holdout set: in each stratum, an exact binomial test certifies the levels with an
acceptable false rejection rate. Rejections increase with the level, so fixed-sequence testing needs
no correction within a stratum; a Bonferroni correction is applied across strata.

All labelled rows are used, aggregated into histograms. Texts are read once and never shuffled.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    expr,
    floor,
    lit,
    pmod,
    size,
    struct,
    when,
)

from loanlake.llm.arrays import (
    duplicate_run_mask,
    run_start_mask,
    splitmix64,
    segment_sums,
)
from loanlake.llm.corpus import materialize_lookup, row_key, settled, exclude_by_row_key
from loanlake.llm.texts import (
    NOT_SPACE,
    Spans,
    TextBatch,
    byte_class,
    map_texts,
    hash_shingles,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule is a ratio in [0, 1], given as (numerator, denominator); high values suggest low quality.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_phrases": ("n_repeat_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "overlong_words": ("n_overlong_words", "n_words"),
}

_CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_punctuation": byte_class(rb"[!-/:-@\[-`{-~]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
}
_NOT_NEWLINE = byte_class(rb"[^\n]")
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_PHRASE_WORDS = 5
_OVERLONG_BYTES = 40
# Ratios and cutoffs are in thousandths; _LEVELS is the number of strictness levels above 0.
_WHOLE, _LEVELS = 1000, 100
# Cost of rejecting a good document, relative to keeping a poor one.
_FALSE_REJECTION_COST = 10


@dataclass(frozen=True)
class Thresholds:
    """Calibrated thresholds for the quality rules.

    ``proposed`` maps each useful rule to its strictest cutoff, in thousandths. ``strata`` has one
    row per stratum with enough labels: its ``level``, the number of good holdout documents
    (``n_good``), and the allowed (``n_allowed``) and actual (``n_rejected``) false rejections. All
    other strata are pooled into one test and share ``pooled_level``.
    """

    proposed: dict[str, int]
    strata: DataFrame
    pooled_level: int

    def cutoffs(self, level: int) -> dict[str, float]:
        """Return the ratio above which each rule rejects a document at ``level``."""
        return {
            rule: 1 - (_WHOLE - cutoff) * level / (_WHOLE * _LEVELS)
            for rule, cutoff in self.proposed.items()
        }


def assess_quality(
    docs: DataFrame, labels: DataFrame, *, stratum: str = "lang", **calibration_kwargs
) -> DataFrame:
    """Assess the quality of ``docs`` (doc_id, text, ``stratum``).

    Runs :func:`measure`, :func:`calibrate_thresholds` and :func:`apply_quality_rules`.

    Returns one row per input row. Null or empty text has no words and fails the base rules. A null
    stratum is treated like any other. Rows with a null id are unlabelled; rows with duplicate ids
    are each evaluated on their own text. Other columns are ignored. If there are too few labels to
    certify any level, only the base rules apply.
    """
    metrics = settled(measure(docs, stratum))
    return apply_quality_rules(
        metrics, calibrate_thresholds(metrics, labels, **calibration_kwargs)
    )


def filter_quality(
    docs: DataFrame, labels: DataFrame, *, stratum: str = "lang", **calibration_kwargs
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`assess_quality`, preserving all columns."""
    assessed = assess_quality(docs, labels, stratum=stratum, **calibration_kwargs)
    rejected = assessed.filter("NOT kept").select(
        "row_key", col("stratum").alias(stratum)
    )
    return exclude_by_row_key(docs, rejected, also_by=[stratum])


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``stratum``, the counts the rules use, and ``base_failed``.

    The base rules need no labels: a document fails if it has fewer than 10 words, or if more than
    20% of its words are in repeated five-word phrases.
    """
    count_columns = dict.fromkeys(name for pair in RULES.values() for name in pair)
    keyed_docs = docs.select(
        row_key(docs).alias("row_key"), "doc_id", col(stratum).alias("stratum"), "text"
    )
    too_repetitive = 100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * col("n_words")
    return map_texts(
        keyed_docs,
        _compute_text_counts,
        ", ".join(f"{name} long" for name in count_columns),
    ).withColumn("base_failed", (col("n_words") < _MIN_WORDS) | too_repetitive)


def calibrate_thresholds(
    metrics: DataFrame,
    labels: DataFrame,
    *,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> Thresholds:
    """Calibrate cutoffs from ``labels`` (doc_id, quality: 1 good, 0 poor, null unknown).

    With probability at least ``1 - error_probability``, the false rejection rate among good
    documents that pass the base rules is at most ``max_false_rejection`` in all strata
    simultaneously. This assumes the labelled texts are a random sample. Duplicate texts are counted
    once, and treated as good if any copy is labelled good.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "the rejection rate must lie in (0, 1), the error probability in (0, 0.5)"
        )
    labelled = settled(
        metrics.filter(~col("base_failed"))
        .join(labels.select("doc_id", "quality").dropna(), "doc_id")
        .groupBy(
            "stratum",
            "row_key.text_hash",
            *(_rule_ratio(rule).alias(rule) for rule in RULES),
        )
        .agg((F.max("quality").cast("int") > 0).alias("good"))
    )
    is_train = pmod("text_hash", lit(4)) == 0
    proposed_cutoffs = _propose_cutoffs(labelled.filter(is_train))
    level = _first_rejecting_level(
        {rule: col(rule) for rule in proposed_cutoffs}, proposed_cutoffs
    )
    histogram = (
        labelled.filter(~is_train)
        .groupBy("stratum", level.alias("level"), "good")
        .count()
    )

    good_counts = settled(
        histogram.filter("good").groupBy("stratum").agg(F.sum("count").alias("n"))
    )
    min_samples = math.log(error_probability / (good_counts.count() + 1)) / math.log1p(
        -max_false_rejection
    )
    large_strata = good_counts.filter(col("n") >= min_samples).select(
        struct("stratum").alias("own")
    )
    alpha = error_probability / (large_strata.count() + 1)

    def calibrate_stratum(group: pa.Table) -> pa.Table:
        result = _best_certified_level(group, max_false_rejection, alpha)
        return pa.table(
            {"own": group["own"][:1]} | {name: [n] for name, n in result.items()}
        )

    key_type = large_strata.schema["own"].dataType.simpleString()
    levels = materialize_lookup(
        histogram.join(large_strata, struct("stratum") == col("own"), "left")
        .groupBy("own", "level", "good")
        .agg(F.sum("count").alias("count"))
        .groupBy("own")
        .applyInArrow(
            calibrate_stratum,
            f"own {key_type}, level long, n_good long, n_allowed long, n_rejected long",
        )
    )
    pooled_row = levels.filter("own IS NULL").first()
    strata = levels.filter("own IS NOT NULL").selectExpr(
        "own.stratum", "* EXCEPT (own)"
    )
    return Thresholds(proposed_cutoffs, strata, pooled_row.level if pooled_row else 0)


def apply_quality_rules(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``failed_rules`` and ``kept``, which is true if all base and calibrated rules pass."""
    stratum_levels = thresholds.strata.select(struct("stratum").alias("own"), "level")
    level = coalesce("level", lit(thresholds.pooled_level))
    failed_rules = [
        when(
            _first_rejecting_level({rule: _rule_ratio(rule)}, thresholds.proposed)
            <= level,
            rule,
        )
        for rule in thresholds.proposed
    ]
    return (
        metrics.join(stratum_levels, struct("stratum") == col("own"), "left")
        .withColumn(
            "failed_rules", array_compact(array(*failed_rules)).cast("array<string>")
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("own", "level")
    )


def allowed_failures(trials: int, rate: float, alpha: float) -> int:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= ``alpha``, or -1 if none exists.

    With at most k failures, the exact (Clopper-Pearson) upper bound does not exceed ``rate``.
    """
    mean = trials * rate
    # Terms more than 40 standard deviations below the mean underflow a double.
    k_min = max(0, int(mean - 40 * math.sqrt(mean)))
    first_log_pmf = (
        math.lgamma(trials + 1)
        - math.lgamma(k_min + 1)
        - math.lgamma(trials - k_min + 1)
    ) + (k_min * math.log(rate) + (trials - k_min) * math.log1p(-rate))
    k_values = np.arange(k_min + 1, int(mean) + 1)
    log_ratios = np.log((trials - k_values + 1) / k_values * rate / (1 - rate))
    cdf = np.cumsum(np.exp(np.cumsum(np.append(first_log_pmf, log_ratios))))
    return k_min + int(np.searchsorted(cdf, alpha, "right")) - 1


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return expr(f"{_WHOLE} * {numerator} DIV greatest({denominator}, 1)")


def _first_rejecting_level(
    ratios: dict[str, Column], proposed_cutoffs: dict[str, int]
) -> Column:
    """Return the lowest level at which any ratio exceeds its cutoff, or ``_LEVELS + 1`` if none."""
    levels = [
        floor((_WHOLE - ratio) * _LEVELS / (_WHOLE - proposed_cutoffs[rule])) + 1
        for rule, ratio in ratios.items()
    ]
    return array_min(array(lit(_LEVELS + 1).cast("long"), *levels))


def _median_argmax(gains: np.ndarray) -> int:
    """Return the argmax, breaking ties with the median index to leave a margin on both sides."""
    max_indices = np.flatnonzero(gains == gains.max())
    return int(max_indices[len(max_indices) // 2])


def _propose_cutoffs(labelled: DataFrame) -> dict[str, int]:
    """Return the best cutoff for each rule that has a positive net gain when applied alone."""
    gain = F.sum(when(col("good"), -_FALSE_REJECTION_COST).otherwise(1))
    histogram = labelled.unpivot("good", list(RULES), "rule", "share").groupBy(
        "rule", "share"
    )
    gains = defaultdict(lambda: np.zeros(_WHOLE, np.int64))
    # Safe to collect: at most one row per rule and ratio value (in thousandths).
    for rule, ratio, bin_gain in histogram.agg(gain).collect():
        gains[rule][:ratio] += bin_gain
    return {
        rule: _median_argmax(gains[rule]) for rule in RULES if gains[rule].max() > 0
    }


def _best_certified_level(
    histogram: pa.Table, rate: float, alpha: float
) -> dict[str, int]:
    """Return the certified level with the highest gain, along with its holdout counts.

    The guarantee holds for all certified levels simultaneously, so the same holdout set can be
    used to choose among them.
    """
    level, is_good, count = (
        histogram[name].to_numpy() for name in ("level", "good", "count")
    )
    good_rejected, poor_rejected = (
        np.cumsum(np.bincount(level[mask], count[mask], _LEVELS + 2))
        for mask in (is_good, ~is_good)
    )
    n_allowed = allowed_failures(int(good_rejected[-1]), rate, alpha)
    gains = (poor_rejected - _FALSE_REJECTION_COST * good_rejected)[:-1][
        good_rejected[:-1] <= n_allowed
    ]
    best_level = _median_argmax(gains) if len(gains) else 0
    return {
        "level": best_level,
        "n_good": int(good_rejected[-1]),
        "n_allowed": n_allowed,
        "n_rejected": int(good_rejected[best_level]),
    }


def _compute_text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute all counts for a batch, comparing lines and phrases within a text by 64-bit hash."""
    texts = TextBatch(column)
    words = texts.runs(NOT_SPACE)
    hashes = texts.hashes(words.starts, words.ends) + _salts(words)
    masks = {
        name: texts.mask(char_class) for name, char_class in _CHARACTER_CLASSES.items()
    }
    return {
        **{name: segment_sums(mask, texts.bounds) for name, mask in masks.items()},
        **_count_lines(texts, words),
        "n_words": words.counts(),
        "n_repeat_words": segment_sums(
            _repeated_phrase_mask(hashes, words), words.bounds
        ),
        "n_doubled_words": segment_sums(~run_start_mask(hashes), words.bounds),
        "n_overlong_words": segment_sums(
            words.ends - words.starts > _OVERLONG_BYTES, words.bounds
        ),
    }


def _salts(spans: Spans) -> np.ndarray:
    """Return a per-text hash salt for each span, so spans from different texts do not match."""
    return np.repeat(
        splitmix64(np.arange(len(spans.bounds) - 1, dtype=np.uint64)), spans.counts()
    )


def _count_lines(texts: TextBatch, words: Spans) -> dict[str, np.ndarray]:
    lines = texts.runs(_NOT_NEWLINE)
    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    has_word = first_word < end_word
    _, first_indices = np.unique(
        texts.hashes(lines.starts, lines.ends) + _salts(lines), return_index=True
    )
    is_duplicate = has_word.copy()
    is_duplicate[first_indices] = False
    return {
        "n_lines": segment_sums(has_word, lines.bounds),
        "n_dup_lines": segment_sums(is_duplicate, lines.bounds),
    }


def _repeated_phrase_mask(word_hashes: np.ndarray, words: Spans) -> np.ndarray:
    phrase_hashes, phrase_starts = hash_shingles(word_hashes, words, _PHRASE_WORDS)
    order = np.argsort(phrase_hashes)
    repeated_starts = phrase_starts[
        order[duplicate_run_mask(run_start_mask(phrase_hashes[order]))]
    ]
    in_repeated_phrase = np.zeros(len(word_hashes), bool)
    for offset in range(_PHRASE_WORDS):
        in_repeated_phrase[repeated_starts + offset] = True
    return in_repeated_phrase
