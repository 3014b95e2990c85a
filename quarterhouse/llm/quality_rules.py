"""Rule-based quality filtering using repetition counts and perplexity bands around each language's median.

Perplexity far above the language median indicates noise, markup or keyword lists; far below it indicates filler.
Perplexity is normalised by the number of words with a letter or digit, so symbols add to the loss but not the length.
"""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, median, sqrt, struct, xxhash64

from quarterhouse.functions.text import named
from quarterhouse.llm.frames import settled, anti_join_keys
from quarterhouse.llm.kneser_ney import KneserNeyModel
from quarterhouse.llm.texts import WHITESPACE, apply_text_udf
from quarterhouse.operators.skew import lookup_join

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
_WINDOW_WORDS = 5
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Band limits are multiples of the language's median bits per word (log2 perplexity).

    Per-word averages are noisy for short texts, so each limit's distance from the median is scaled by
    ``sqrt(1 + uncertain_words / words)``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    lower_band: float = 0.5
    upper_band: float = 1.25
    uncertain_words: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
    *,
    doc_id: str = "doc_id",
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Return text statistics, perplexity and a pass/fail flag per row. By default, the model is trained on ``docs``.

    The output columns are ``doc_id``, ``lang``, ``text_hash`` and:

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words and ``#*$%&|<>`` characters;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by a 5-gram that occurs more than once;
    - ``base_failed``: true if there are too few words or too many repeated words;
    - ``perplexity``, ``min_perplexity``, ``max_perplexity``: the perplexity and its allowed range;
    - ``kept``: true if the base checks pass and the perplexity is within range.

    Null text is treated as empty and fails. Null languages form their own group, and bounds are inclusive. Medians are
    accurate to 0.01 bits and use distinct texts that pass the base checks, so duplicates do not skew them. Duplicate
    rows are preserved and other columns are ignored. Empty input returns an empty DataFrame.
    """
    model = model or KneserNeyModel.train(docs, named(text), leave_one_out=True)
    counts = apply_text_udf(
        _compute_batch_stats,
        f"struct<{', '.join(f'{name} long' for name in (*COUNT_COLUMNS, 'n_spoken'))}>",
        named(text),
    )
    metrics_df = model.with_bits(
        docs,
        named(text),
        *_document_key_columns(doc_id, lang, text),
        counts.alias("counts"),
    )
    n_words = col("counts.n_words")
    n_lexical_words = greatest("counts.n_spoken", lit(1))
    base_failed = (n_words < rules.min_words) | (
        100 * col("counts.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    metrics_df = settled(
        metrics_df.withColumns(
            {
                "base_failed": base_failed,
                "bits": col("bits") / n_lexical_words,
                "language": struct("lang"),
            }
        )
    )
    valid_df = metrics_df.where(~col("base_failed")).select(
        "language", "text_hash", F.round("bits", 2).alias("bits")
    )
    medians_df = settled(
        valid_df.distinct().groupBy("language").agg(median("bits").alias("median"))
    )
    min_bits, max_bits = [
        col("median")
        * (1 + (band - 1) * sqrt(1 + rules.uncertain_words / n_lexical_words))
        for band in (rules.lower_band, rules.upper_band)
    ]
    return lookup_join(metrics_df, medians_df, ["language"]).select(
        "doc_id",
        "lang",
        "text_hash",
        *[f"counts.{name}" for name in COUNT_COLUMNS],
        "base_failed",
        F.pow(2.0, "bits").alias("perplexity"),
        F.pow(2.0, min_bits).alias("min_perplexity"),
        F.pow(2.0, max_bits).alias("max_perplexity"),
        (~col("base_failed") & col("bits").between(min_bits, max_bits)).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
    *,
    doc_id: str = "doc_id",
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, unchanged."""
    rejected_df = evaluate_quality(
        docs, rules, model, doc_id=doc_id, lang=lang, text=text
    ).where(~col("kept"))
    rejected_keys_df = rejected_df.select(
        struct("doc_id", "lang", "text_hash").alias("key")
    )
    return anti_join_keys(
        docs, struct(*_document_key_columns(doc_id, lang, text)), rejected_keys_df
    )


def _document_key_columns(doc_id: str, lang: str, text: str) -> list[Column]:
    return [
        named(doc_id).alias("doc_id"),
        named(lang).alias("lang"),
        xxhash64(named(text)).alias("text_hash"),
    ]


def _compute_batch_stats(texts: list[bytes]) -> list[tuple[int, ...]]:
    return [*map(_compute_text_stats, texts)]


def _compute_text_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITESPACE + _UTF8_CONTINUATIONS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(text.translate(None, _PUNCTUATION).split()),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = [*zip(*[words[start:] for start in range(_WINDOW_WORDS)])]
    if len(set(ngrams)) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS, np.int8)))
