"""Text quality classifier using supervised subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Word unigrams, word bigrams and character n-grams within words are hashed to learned embeddings. Each document is
represented by its mean embedding, which a softmax layer maps to probabilities for the two labels. Case and punctuation
are preserved because they are strong quality signals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from quarterhouse.functions.text import named
from quarterhouse.llm.examples import (
    select_binary_examples,
    collect_sample,
    with_prediction,
)
from quarterhouse.llm.texts import (
    Occurrences,
    extend_hashes,
    apply_text_udf,
    hash_subword_ngrams,
    count_occurrences,
    to_buckets,
)

_MAX_NGRAM_LENGTH = 4
# An immediately repeated word is the same signal regardless of the word, so all such bigrams share one embedding.
_DOUBLED_WORD = np.uint32(1)
# Biases use a lower rate: they are updated on every step, while embedding updates are scaled by feature frequency.
_BIAS_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: one embedding per hash bucket, plus softmax weights and biases for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray


def iter_hashed_features(texts: list[bytes], bucket_bits: int) -> Iterator[Occurrences]:
    """Yield hashed word unigrams, word bigrams and character n-grams in blocks."""
    words = [text.split() for text in texts]
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), [*map(len, words)])
    unigrams = np.fromiter(
        map(crc32, chain.from_iterable(words)), np.uint32, len(text_indices)
    )
    bigram_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    first = unigrams[bigram_starts]
    second = unigrams[bigram_starts + 1]
    bigrams = np.where(first == second, _DOUBLED_WORD, extend_hashes(first, second))
    yield np.concatenate([text_indices, text_indices[bigram_starts]]), to_buckets(
        np.concatenate([unigrams, bigrams]), bucket_bits
    )
    yield from hash_subword_ngrams(texts, _MAX_NGRAM_LENGTH, bucket_bits)


def train_quality_model(
    labelled: DataFrame,
    *,
    texts_per_label: int = 5_000,
    bytes_per_label: int = 2**22,
    steps: int = 10_000,
    learning_rate: float = 2.0,
    dimensions: int = 8,
    bucket_bits: int = 20,
    seed: int = 0,
    label: str = "quality",
    text: str = "text",
) -> QualityModel:
    """Train with stochastic gradient descent on a sample capped by ``texts_per_label`` and ``bytes_per_label``.

    Steps alternate between labels to balance the classes, and the learning rate decays linearly to 0. Rows with a label
    other than 0 or 1 are ignored, null text is treated as empty, and duplicate rows count once. If only one label is
    present, all predictions favour it. With no training rows, every text scores 0.5.
    """
    labels, texts = collect_sample(
        select_binary_examples(labelled, label, text), texts_per_label, bytes_per_label
    )
    examples = [_bag_of_features(sample.as_py(), bucket_bits) for sample in texts]
    rng = np.random.default_rng(seed)
    # Initialise embeddings to zero so that features unseen in training add nothing to the logits.
    embeddings = np.zeros((2**bucket_bits, dimensions), np.float32)
    biases = np.zeros(2, np.float32)
    output_weights = rng.standard_normal((dimensions, 2), np.float32)
    indices_by_label = [
        np.resize(rng.permutation(np.flatnonzero(labels == value)), steps // 2)
        for value in np.unique(labels)
    ]
    training_order = [*chain.from_iterable(zip(*indices_by_label))]
    for idx, rate in zip(
        training_order,
        np.linspace(learning_rate, 0, len(training_order), dtype=np.float32),
    ):
        buckets, frequencies = examples[idx]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        delta = rate * (
            np.eye(2, dtype=np.float32)[labels[idx]]
            - _softmax(doc_embedding @ output_weights + biases)
        )
        embeddings[buckets] = vectors + np.outer(frequencies, output_weights @ delta)
        output_weights += np.outer(doc_embedding, delta)
        biases += delta * _BIAS_LEARNING_RATE
    return QualityModel(embeddings, output_weights, biases)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) using the full text, without a shuffle.

    Text that is null or has no words gets a zero embedding, so its score depends only on the biases. Duplicate rows get
    identical scores. Empty input returns an empty DataFrame.
    """
    # Mean pooling and the output layer are both linear, so tasks only need each bucket's contribution to the logits.
    logits_by_bucket = np.ascontiguousarray((model.embeddings @ model.output).T)
    return with_prediction(
        docs,
        apply_text_udf(
            partial(_score_texts, logits_by_bucket, model.biases), "double", named(text)
        ),
    )


def _score_texts(
    logits_by_bucket: np.ndarray, biases: np.ndarray, texts: list[bytes]
) -> np.ndarray:
    logit_sums = np.zeros((2, len(texts)))
    feature_counts = np.zeros(len(texts))
    for text_indices, buckets in iter_hashed_features(
        texts, logits_by_bucket.shape[1].bit_length() - 1
    ):
        text_indices, buckets = text_indices.astype(np.intp), buckets.astype(np.intp)
        logit_sums += [
            np.bincount(text_indices, logits[buckets], len(texts))
            for logits in logits_by_bucket
        ]
        feature_counts += np.bincount(text_indices, minlength=len(texts))
    return _softmax((logit_sums / np.maximum(feature_counts, 1)).T + biases)[:, 1]


def _bag_of_features(text: bytes, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    _, buckets, counts = count_occurrences(iter_hashed_features([text], bucket_bits))
    return buckets.astype(np.uint32), (counts / max(counts.sum(), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
