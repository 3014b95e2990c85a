"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Spark computes the per-class document frequency of each hashed n-gram over all labelled texts. N-grams that are
significantly more common in toxic texts are scaled by their log-count ratios and used as logistic regression features.
N-grams associated with clean text are excluded so that friendly words cannot offset an insult.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, zeroifnull

from quarterhouse.functions.text import named
from quarterhouse.llm.examples import (
    select_binary_examples,
    collect_sample,
    sigmoid,
    with_prediction,
)
from quarterhouse.llm.texts import (
    Occurrences,
    chunk_texts,
    lower_case,
    apply_text_udf,
    hash_subword_ngrams,
    count_occurrences,
    to_utf8_bytes,
)
from quarterhouse.session import checkpoint_rows

_PSEUDO_COUNT = 2.0
# A feature is the square root of an n-gram's rate per 100 words. Smoothing stops very short texts from inflating it.
_RATE_WORDS = 100
_SMOOTHING_WORDS = 20
_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """The hash buckets selected as features, with their log-count ratios and learned weights."""

    longest_ngram: int
    bucket_bits: int
    buckets: np.ndarray
    is_feature: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def features(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format: text indices, feature indices and scaled values."""
        text_idx, buckets, counts = count_occurrences(
            map(
                self._only_features,
                _extract_ngrams(texts, self.longest_ngram, self.bucket_bits),
            )
        )
        word_counts = np.array([len(text.split()) for text in texts]) + _SMOOTHING_WORDS
        feature_idx = np.searchsorted(self.buckets, buckets)
        return (
            text_idx,
            feature_idx,
            np.sqrt(counts * _RATE_WORDS / word_counts[text_idx])
            * self.ratios[feature_idx],
        )

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic, assuming balanced classes."""
        text_idx, feature_idx, values = self.features(texts)
        return sigmoid(
            np.bincount(text_idx, values * self.weights[feature_idx], len(texts))
            + self.bias
        )

    def _only_features(self, ngrams: Occurrences) -> Occurrences:
        text_idx, buckets = ngrams
        selected = np.flatnonzero(self.is_feature[buckets])
        return text_idx[selected], buckets[selected]


def train_toxicity_model(
    labelled: DataFrame,
    *,
    texts_per_label: int = 10_000,
    bytes_per_label: int = 2**23,
    longest_ngram: int = 8,
    bucket_bits: int = 22,
    min_g_statistic: float = 8.0,
    penalty: float = 1.0,
    label: str = "toxic",
    text: str = "text",
) -> ToxicityModel:
    """Select features from all rows labelled 0 or 1, then fit the weights on a sample capped by the per-label limits.

    Null and other labels are ignored, and null text is treated as empty. Duplicate rows all count towards the ratios
    but are deduplicated in the sample. If either class is missing, the model always predicts the smoothed toxic rate.
    """
    examples = select_binary_examples(labelled, label, text)
    bucket_stats = compute_log_count_ratios(examples, longest_ngram, bucket_bits)
    significant = bucket_stats.where(
        (col("ratio") > 0) & (col("g_statistic") >= min_g_statistic)
    )
    # Collects at most 2 ** bucket_bits rows to the driver.
    buckets, ratios = [
        column.to_numpy()
        for column in significant.select("bucket", "ratio").toArrow().sort_by("bucket")
    ]
    is_feature = np.bincount(buckets, minlength=2**bucket_bits) > 0
    model = ToxicityModel(
        longest_ngram, bucket_bits, buckets, is_feature, ratios, np.zeros(len(buckets))
    )
    labels, texts = collect_sample(examples, texts_per_label, bytes_per_label)
    if len(set(labels)) < 2 or not len(buckets):
        return replace(
            model, bias=np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
    feature_chunks, offset = [], 0
    for chunk in chunk_texts(texts):
        text_idx, feature_idx, values = model.features(chunk)
        feature_chunks.append(
            (
                text_idx.astype(np.int32) + offset,
                feature_idx.astype(np.int32),
                values.astype(np.float32),
            )
        )
        offset += len(chunk)
    params = _fit_logistic_regression(
        *map(np.concatenate, zip(*feature_chunks)), labels, len(buckets), penalty
    )
    return replace(model, weights=params[:-1], bias=params[-1])


def compute_log_count_ratios(
    examples: DataFrame, longest_ngram: int, bucket_bits: int
) -> DataFrame:
    """Compute ``toxic`` and ``clean`` document frequencies, the log-count ``ratio`` and ``g_statistic`` per ``bucket``.

    The pseudo-count is split in proportion to the class totals, so rare n-grams are not biased to the minority class.
    """
    texts = examples.withColumn("text", to_utf8_bytes(col("text")))
    partial_counts = texts.mapInArrow(
        partial(_count_buckets_by_class, longest_ngram, bucket_bits),
        "bucket long, clean long, toxic long",
    )
    counts = checkpoint_rows(
        partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    toxic, clean = col("toxic"), col("clean")
    (toxic_share,) = counts.agg(
        (zeroifnull(F.sum(toxic)) + 1) / (zeroifnull(F.sum(toxic + clean)) + 2)
    ).first()

    def g_test_term(count: Column, expected_share: float) -> Column:
        return count * log(greatest(count, lit(1)) / ((toxic + clean) * expected_share))

    ratio = log(
        (toxic / toxic_share + _PSEUDO_COUNT)
        / (clean / (1 - toxic_share) + _PSEUDO_COUNT)
    )
    g_statistic = 2 * (
        g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)
    )
    return counts.withColumns({"ratio": ratio, "g_statistic": g_statistic})


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Score each full text without a shuffle, adding or replacing ``score`` (0 to 1) and ``predicted`` (1 if >= 0.5).

    Null or empty text has no features, so its score depends only on the bias. Duplicate rows get identical scores, and
    empty input produces empty output.
    """
    return with_prediction(docs, apply_text_udf(model.scores, "double", named(text)))


def _extract_ngrams(
    texts: list[bytes], longest_ngram: int, bucket_bits: int
) -> Iterator[Occurrences]:
    return hash_subword_ngrams([*map(lower_case, texts)], longest_ngram, bucket_bits)


def _count_buckets_by_class(
    longest_ngram: int, bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2**bucket_bits), np.int64)
    for batch in batches:
        for label, label_counts in enumerate(counts):
            for chunk in chunk_texts(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                _, buckets, _ = count_occurrences(
                    _extract_ngrams(chunk, longest_ngram, bucket_bits)
                )
                np.add.at(label_counts, buckets, 1)
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [nonempty_buckets, *counts[:, nonempty_buckets]], ["bucket", "clean", "toxic"]
    )


def _fit_logistic_regression(
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    penalty: float,
) -> np.ndarray:
    """Minimise the class-balanced, L2-regularised log loss and return the weights followed by the bias."""
    sample_weights = (len(labels) / 2 / np.bincount(labels))[labels]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = (
            np.bincount(text_idx, values * weights[feature_idx], len(labels))
            + params[-1]
        )
        errors = (sigmoid(logits) - labels) * sample_weights
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalty / 2 * weights @ weights
        )
        return loss, np.append(
            np.bincount(feature_idx, values * errors[text_idx], num_features)
            + penalty * weights,
            errors.sum(),
        )

    return _minimise_lbfgs(loss_and_gradient, np.zeros(num_features + 1))


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    (loss, gradient), history = loss_and_gradient(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            step = step + delta_x * (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            )
        while (trial := loss_and_gradient(x + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        if loss - trial[0] <= _CONVERGENCE_TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x
