"""Language identification with a linear softmax classifier on averaged, hashed subword embeddings.

Subwords are byte n-grams of length 2 to 4. The model is trained with stochastic gradient descent
on a bounded sample of excerpts, and calibrated on excerpts from held-out documents. Inference is a
single scan over the full texts, without a shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    substring,
    when,
    xxhash64,
)

from loanlake.llm.arrays import segment_sums
from loanlake.llm.texts import BATCH_BYTES, TextBatch, map_texts

UNDETERMINED = "und"

_SUBWORD_BYTES = (2, 3, 4)
_BUCKET_BITS = 17
_DIMENSIONS = 16
_LEARNING_RATE = 2.0
_MIN_UPDATES, _MIN_EPOCHS = 12_000, 2
_EXCERPT_CHARS = (16, 32, 64, 128, 256)
_MAX_EXCERPTS_PER_TEXT = 8
# Normalize tabs and line breaks to spaces, and all digits to "0".
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r123456789", b"     000000000")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, at most a few megabytes in size.

    A text's logits are its mean row of ``embeddings`` times ``weights``. Calibration scales them by
    ``sharpness`` and shrinks them for texts that are short relative to ``half_trust_bytes``.
    Predictions that score below ``min_score`` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust_bytes: float = 0.0
    min_score: float = 0.5

    def logits(self, texts: TextBatch) -> np.ndarray:
        sums = np.zeros((len(self.weights), len(texts)))
        ends = texts.bounds - 1
        for start in range(0, ends[-1], BATCH_BYTES):
            chunk_bounds = np.clip(ends - start, 0, BATCH_BYTES)
            buckets = _subword_buckets(texts, start, start + chunk_bounds[-1])
            for total, dimension in zip(sums, self.embeddings.T):
                total += segment_sums(
                    dimension.take(buckets).sum(axis=0), chunk_bounds, np.float64
                )
        return (sums / (len(_SUBWORD_BYTES) * (texts.sizes + 1))).T @ self.weights

    def probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        length_scale = (sizes + 1) / (sizes + 1 + self.half_trust_bytes)
        return _softmax(logits * (self.sharpness * length_scale)[:, None])


def fit_language_model(
    docs: DataFrame,
    *,
    max_excerpts: int = 16_000,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the ``docs`` (text, lang) that are labelled and contain a letter.

    Collects at most ``max_excerpts`` excerpts of up to 256 characters, balanced across languages
    where the data allows. A fifth of the texts are held out to calibrate the scores and choose the
    lowest score threshold that achieves the target ``precision``. Training is deterministic given
    the rows and ``seed``. If there are no usable rows, the model has no languages.
    """
    sample = _sample_excerpts(docs, max_excerpts, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    is_holdout = sample["calibrates"].to_numpy().copy()
    # If a language has only holdout excerpts, use them for training instead.
    is_holdout &= np.isin(labels, labels[~is_holdout])
    excerpts = sample["excerpt"].combine_chunks()
    params = _train_sgd(
        TextBatch(excerpts.filter(~is_holdout), lower=True),
        labels[~is_holdout],
        len(languages),
        seed,
    )
    model = LanguageModel(tuple(languages), *params)
    if not is_holdout.any():
        return model
    holdout = TextBatch(excerpts.filter(is_holdout), lower=True)
    return _calibrate_model(model, holdout, labels[is_holdout], precision)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the prediction ``lang_pred``, its probability ``score``, and ``rejected``.

    A text that is null or has no letters is rejected as ``und`` with score 0, as is every text if
    the model has no languages. Predictions depend only on the text, with ties broken by language
    name. Rows are processed independently, regardless of id, and other columns are ignored.
    """
    languages = np.array(model.languages or [UNDETERMINED], object)

    def predict(column):
        texts = TextBatch(column, lower=True)
        probabilities = model.probabilities(model.logits(texts), texts.sizes)
        return {
            "best": languages[probabilities.argmax(axis=1)],
            "p": probabilities.max(axis=1),
        }

    inputs = docs.select(
        "doc_id", (_has_letter() & bool(model.languages)).alias("known"), "text"
    )
    return map_texts(inputs, predict, "best string, p double").select(
        "doc_id",
        when(col("known"), col("best")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(col("known"), col("p")).otherwise(0.0).alias("score"),
        (~col("known") | (col("p") < model.min_score)).alias("rejected"),
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _sample_excerpts(docs: DataFrame, max_excerpts: int, seed: int) -> pa.Table:
    labelled = docs.select("lang", "text").filter("lang IS NOT NULL")
    # At most max_excerpts languages can be sampled, which bounds the broadcast size.
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_excerpts)
    )
    languages = counts.toArrow()
    sampling_rate = max_excerpts / max(len(languages), 1) / col("count")
    jitter = pmod("text_hash", lit(1 << 40)) / (1 << 40)
    n_excerpts = least(floor(sampling_rate + jitter), lit(_MAX_EXCERPTS_PER_TEXT)).cast(
        "int"
    )
    length = lit(list(_EXCERPT_CHARS))[pmod("lot", len(_EXCERPT_CHARS))]
    start = 1 + pmod(xxhash64("lot"), greatest(F.length("text") - length + 1, lit(1)))
    return (
        labelled.filter(_has_letter())
        .join(broadcast(docs.sparkSession.createDataFrame(languages)), "lang")
        .withColumn("text_hash", xxhash64("text", lit(seed)))
        .select("*", posexplode(array_repeat(lit(0), n_excerpts)))
        .withColumn("lot", xxhash64("text_hash", "pos"))
        .select(
            "pos",
            "lot",
            "lang",
            (pmod(xxhash64("text_hash"), lit(5)) == 0).alias("calibrates"),
            substring("text", start.cast("int"), length).alias("excerpt"),
        )
        .distinct()
        .orderBy("pos", "lot", "lang")
        .limit(max_excerpts)
        .toArrow()
    )


def _subword_buckets(texts: TextBatch, start: int, end: int) -> np.ndarray:
    """Return the hash bucket for each subword length and byte offset from ``start`` to ``end``.

    A text's subwords include the separators around it. Subwords that extend past a separator map to
    bucket 0, whose embedding stays zero.
    """
    normalized = texts.raw[start : end + 3].translate(_NORMALIZATION_TABLE)
    four_grams = np.ndarray(end - start, "<u4", normalized, strides=(1,)).copy()
    buckets = np.empty((len(_SUBWORD_BYTES), end - start), np.intp)
    for row, size in zip(buckets, _SUBWORD_BYTES):
        hashed = (four_grams & np.uint32((1 << 8 * size) - 1)) * np.uint32(0x9E3779B1)
        row[:] = hashed >> np.uint32(32 - _BUCKET_BITS)
        for offset in range(2, size):
            positions = texts.bounds[1:] - offset - start
            row[positions[(positions >= 0) & (positions < len(row))]] = 0
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    texts: TextBatch, labels: np.ndarray, n_classes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and softmax weights using per-example SGD with learning rate decay."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, 0.5, (_DIMENSIONS, max(n_classes, 1))).astype(np.float32)
    examples = []
    for start, end in zip(texts.bounds[:-1] - 1, texts.bounds[1:] - 1):
        buckets, counts = np.unique(
            _subword_buckets(texts, start, end), return_counts=True
        )
        frequencies = np.where(buckets > 0, counts / counts.sum(), 0)
        examples.append((buckets.astype(np.int32), frequencies.astype(np.float32)))
    epochs = max(_MIN_EPOCHS, min(_MIN_UPDATES // max(len(examples), 1), 100))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        buckets, frequencies = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ weights)
        error[labels[example_index]] -= 1
        error *= _LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = vectors - np.outer(frequencies, weights @ error)
        weights -= np.outer(mean, error)
    # With fewer languages than dimensions, QR decomposition leaves fewer values to sum per subword.
    rotation, reduced_weights = np.linalg.qr(weights)
    return np.asfortranarray(embeddings @ rotation), reduced_weights


def _calibrate_model(
    model: LanguageModel, texts: TextBatch, labels: np.ndarray, precision: float
) -> LanguageModel:
    logits = model.logits(texts)
    rows = np.arange(len(labels))
    # As in Platt scaling, label smoothing prevents overconfidence when the holdout has no errors.
    smoothing = 1 / (len(labels) + 2)

    def loss(candidate: LanguageModel) -> float:
        log_probs = np.log(candidate.probabilities(logits, texts.sizes) + 1e-300)
        return (
            -(1 - smoothing) * log_probs[rows, labels].mean()
            - smoothing * log_probs.mean()
        )

    candidates = (
        replace(model, sharpness=float(sharpness), half_trust_bytes=shrinkage_bytes)
        for sharpness in np.geomspace(1 / 8, 16, 22)
        for shrinkage_bytes in (0.0, 8.0, 32.0, 128.0)
    )
    model = min(candidates, key=loss)
    probabilities = model.probabilities(logits, texts.sizes)
    confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    is_correct = (probabilities.argmax(axis=1) == labels)[confidence_order]
    accepted = confidence_order[np.cumsum(is_correct) >= precision * (rows + 1)]
    threshold = probabilities[accepted[-1]].max() if len(accepted) else np.inf
    return replace(model, min_score=float(threshold))
