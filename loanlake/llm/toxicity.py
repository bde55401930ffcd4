"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier is a logistic regression on word and prefix counts, text length, and the predicted
probabilities of the preceding categories. It is trained on out-of-fold probabilities, which are as
uncertain as those it sees at inference time. Counts and length are log-scaled, so a classifier can
distinguish a text dense in a term from one that only mentions it.

Spark counts the terms in a bounded sample of labelled documents and selects the significant ones.
Only the sample's sparse matrix over those terms is collected to the driver. Scoring is a single
scan with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    desc,
    first,
    lit,
    log,
    when,
    xxhash64,
)

from loanlake.llm.arrays import HASH_MULTIPLIER
from loanlake.llm.corpus import materialize_lookup, settled
from loanlake.llm.texts import (
    ALPHANUMERIC,
    TextBatch,
    to_list_array,
    map_texts,
    split_batches,
)

# Seed words that assign a category to documents already labelled toxic.
CATEGORY_SEEDS = {
    "insult": (
        "idiot",
        "moron",
        "imbecile",
        "fool",
        "stupid",
        "dumb",
        "loser",
        "clown",
        "jerk",
    ),
    "contempt": (
        "trash",
        "garbage",
        "scum",
        "filth",
        "vermin",
        "worthless",
        "disgusting",
    ),
}

_PREFIX_BYTES = range(3, 9)
_SLOT_BITS = 20
# Threshold on the likelihood-ratio (G-test) statistic, equivalent to a p-value of about 1e-6.
_MIN_SIGNIFICANCE = 24.0
# Lower-lift terms are mostly common words that only indicate the language and bloat the matrix.
_MIN_LIFT = 4
_STEPS, _STEP_SIZE, _L1, _L2 = 200, 2.0, 0.3, 0.02


class _Matrix(NamedTuple):
    """Document-term features in COO format (``rows``, ``columns``, ``values``), plus ``dense`` ones."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
    ) -> "_Matrix":
        dense = np.stack([np.ones(len(sizes)), np.log10(sizes + 1) - 3])
        return cls(rows, columns, 1 + np.log(counts), dense)

    def with_feature(self, values: np.ndarray) -> "_Matrix":
        return self._replace(dense=np.vstack([self.dense, values]))

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        n_dense, n_rows = self.dense.shape
        term_logits = np.bincount(
            self.rows, weights[n_dense:][self.columns] * self.values, n_rows
        )
        return 0.5 + 0.5 * np.tanh((weights[:n_dense] @ self.dense + term_logits) / 2)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted model: sorted hashes of the selected ``terms`` and category ``weights`` in order."""

    terms: np.ndarray
    weights: dict[str, np.ndarray]


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    max_documents: int = 20_000,
) -> DataFrame:
    """Sample up to ``max_documents`` ids by hash and return their text and ``categories`` labels."""
    valid_labels = labels.select("doc_id", *categories).filter(
        col("doc_id").isNotNull()
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), *categories).limit(
        max_documents
    )
    return docs.select("doc_id", "text").join(
        materialize_lookup(sampled_labels), "doc_id"
    )


def with_seeded_categories(
    labelled: DataFrame, seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS
) -> DataFrame:
    """Add a weak label per category, true for ``toxic`` documents containing one of its seeds."""
    is_toxic = col("toxic").cast("int") > 0
    return labelled.withColumns(
        {
            category: is_toxic
            & col("text").rlike(rf"(?i)\b(\Q{r'\E|\Q'.join(words)}\E)\b")
            for category, words in seeds.items()
        }
    )


def fit_classifier_chain(
    labelled: DataFrame,
    categories: Sequence[str],
    *,
    max_documents: int = 20_000,
    max_terms: int = 8192,
    folds: int = 3,
) -> ClassifierChain:
    """Fit one classifier per category, in order, on ``labelled`` (text and 0/1 label columns).

    Uses at most ``max_documents`` distinct texts and ``max_terms`` terms. Texts are deduplicated,
    keeping the maximum of each label. A null label excludes the document from that category's
    classifier only. A category with no positive examples always gets a probability near 0.
    """
    labels = F.array(
        *(F.max(col(name).cast("int") > 0).cast("int") for name in categories)
    )
    sample = settled(
        labelled.groupBy(xxhash64("text").alias("lot")).agg(
            first("text").alias("text"), labels.alias("labels")
        )
    )
    max_hash = (
        sample.select("lot")
        .orderBy("lot")
        .limit(max_documents)
        .agg(F.max("lot"))
        .first()[0]
    )
    sample = sample.filter(col("lot") <= max_hash)
    terms = _select_significant_terms(sample, len(categories), max_terms)

    def extract_features(column):
        texts = TextBatch(column, lower=True)
        rows, columns, counts = _find_terms(texts, terms)
        terms_per_text = np.bincount(rows, minlength=len(texts))
        return {
            "terms": to_list_array(terms_per_text, columns.astype(np.int32)),
            "counts": to_list_array(terms_per_text, counts.astype(np.int32)),
            "size": texts.sizes,
        }

    features = map_texts(
        sample, extract_features, "terms array<int>, counts array<int>, size long"
    )
    table = features.toArrow().sort_by("lot")
    term_ids, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    arrays = (
        term_ids.value_parent_indices(),
        term_ids.flatten(),
        counts.flatten(),
        table["size"],
    )
    matrix = _Matrix.of(*(array.to_numpy() for array in arrays))
    fold_ids = table["lot"].to_numpy() % folds
    weights = {}
    targets = _label_matrix(table["labels"].combine_chunks(), len(categories))
    for name, target in zip(categories, targets):
        weights[name] = _fit_link(matrix, target, len(terms))
        if len(weights) < len(categories):
            out_of_fold = np.zeros(len(target))
            for in_fold in (fold_ids == fold for fold in range(folds)):
                fold_weights = _fit_link(
                    matrix, np.where(in_fold, np.nan, target), len(terms)
                )
                out_of_fold[in_fold] = matrix.probabilities(fold_weights)[in_fold]
            matrix = matrix.with_feature(out_of_fold)
    return ClassifierChain(terms, weights)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score each full text, returning ``doc_id`` and a ``<category>_score`` probability per category.

    Null texts are scored as empty. Rows are scored independently regardless of id, and other
    columns are ignored.
    """

    def predict(column):
        texts = TextBatch(column, lower=True)
        matrix = _Matrix.of(*_find_terms(texts, chain.terms), texts.sizes)
        scores = {}
        for name, weights in chain.weights.items():
            scores[f"{name}_score"] = matrix.probabilities(weights)
            matrix = matrix.with_feature(scores[f"{name}_score"])
        return scores

    scores_schema = ", ".join(f"`{name}_score` double" for name in chain.weights)
    return map_texts(docs.select("doc_id", "text"), predict, scores_schema)


def _iter_term_hashes(texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and term hashes for whole words, then for prefixes of each length."""
    words = texts.runs(ALPHANUMERIC)
    text_ids = words.owners()
    sizes = words.ends - words.starts
    prefixes = texts.eights()[words.starts]
    yield text_ids, texts.hashes(words.starts, words.ends)
    for prefix_bytes in _PREFIX_BYTES:
        long_enough = np.flatnonzero(sizes >= prefix_bytes)
        text_ids = text_ids[long_enough]
        sizes = sizes[long_enough]
        prefixes = prefixes[long_enough]
        yield text_ids, (
            prefixes & np.uint64((1 << 8 * prefix_bytes) - 1)
        ) * HASH_MULTIPLIER


def _count_pairs(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(rows << 32 | columns, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _find_terms(texts: TextBatch, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the text index, index in ``terms`` and count for each term found in each text."""
    shift = np.uint64(64 - _SLOT_BITS)
    is_slot_occupied = np.zeros(1 << _SLOT_BITS, bool)
    is_slot_occupied[terms >> shift] = True
    rows, columns = [], []
    for text_ids, hashes in _iter_term_hashes(texts):
        candidates = np.flatnonzero(is_slot_occupied[(hashes >> shift).view(np.int64)])
        term_ids = np.minimum(
            np.searchsorted(terms, hashes[candidates]), len(terms) - 1
        )
        is_match = terms[term_ids] == hashes[candidates]
        rows.append(text_ids[candidates[is_match]])
        columns.append(term_ids[is_match])
    return _count_pairs(np.concatenate(rows), np.concatenate(columns))


def _label_matrix(labels: pa.Array, n_categories: int) -> np.ndarray:
    """Return the labels as a matrix of 0, 1 or NaN with one row per category."""
    values = labels.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values.reshape(-1, n_categories).T


def _select_significant_terms(
    sample: DataFrame, n_categories: int, max_terms: int
) -> np.ndarray:
    """Return sorted hashes of the most significant terms with sufficient lift for any category."""
    names = [
        f"{kind}_{i}" for kind in ("positive", "negative") for i in range(n_categories)
    ]

    def count_documents(batches):
        for batch in split_batches(batches, "text"):
            text_ids, hashes = map(
                np.concatenate,
                zip(*_iter_term_hashes(TextBatch(batch["text"], lower=True))),
            )
            terms, columns = np.unique(hashes, return_inverse=True)
            rows, columns, _ = _count_pairs(text_ids, columns)
            targets = _label_matrix(batch["labels"], n_categories)
            class_masks = np.vstack([targets == 1, targets == 0])
            counts = [
                np.bincount(columns[mask[rows]], minlength=len(terms))
                for mask in class_masks
            ]
            yield pa.record_batch([terms.view(np.int64), *counts], ["term", *names])

    def compute_g_statistic(category_index: int, prior: float) -> Column:
        positive = col(f"positive_{category_index}")
        negative = col(f"negative_{category_index}")
        total = positive + negative
        contributions = (
            when(count > 0, count * log(count / (total * expected_rate))).otherwise(0)
            for count, expected_rate in ((positive, prior), (negative, 1 - prior))
        )
        return when(
            positive / prior >= _MIN_LIFT * negative / (1 - prior),
            2 * sum(contributions),
        )

    priors = sample.agg(*(avg(col("labels")[i]) for i in range(n_categories))).first()
    statistics = [
        compute_g_statistic(*pair)
        for pair in enumerate(priors)
        if 0 < (pair[1] or 0) < 1
    ]
    selected_terms = (
        sample.mapInArrow(
            count_documents, ", ".join(f"{name} long" for name in ["term", *names])
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in names))
        .select("term", array_max(F.array(lit(0.0), *statistics)).alias("statistic"))
        .filter(col("statistic") >= _MIN_SIGNIFICANCE)
        .orderBy(desc("statistic"), "term")
        .limit(max_terms)
    )
    return np.sort(selected_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _fit_link(matrix: _Matrix, truth: np.ndarray, n_terms: int) -> np.ndarray:
    """Fit an elastic-net logistic regression by proximal AdaGrad, ignoring rows with NaN labels."""
    n_dense = len(matrix.dense)
    is_labelled = ~np.isnan(truth)
    weights = np.zeros(n_dense + n_terms)
    sum_squared_gradients = np.full(n_dense + n_terms, 1.0)
    weights[0] = np.log((np.sum(truth == 1) + 0.001) / (np.sum(truth == 0) + 1))
    penalty_mask = np.arange(len(weights)) > 0
    for _ in range(_STEPS):
        errors = np.where(is_labelled, matrix.probabilities(weights) - truth, 0)
        term_gradient = np.bincount(
            matrix.columns, errors[matrix.rows] * matrix.values, n_terms
        )
        gradient = (
            np.append(matrix.dense @ errors, term_gradient)
            + _L2 * weights * penalty_mask
        )
        sum_squared_gradients += gradient**2
        step_sizes = _STEP_SIZE / np.sqrt(sum_squared_gradients)
        updated = weights - step_sizes * gradient
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * _L1 * penalty_mask, 0
        )
    return weights
