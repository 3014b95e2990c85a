"""Test the Kneser-Ney model against a reference implementation, and the quality rules on synthetic texts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from quarterhouse.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    VOCAB_SIZE,
    KneserNeyModel,
    discounts,
    normalize_and_pad,
)
from quarterhouse.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, rows_of


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    padded = [normalize_and_pad((text or "").encode(), order) for text in texts]
    return Counter(
        symbols[i : i + order]
        for symbols in padded
        for i in range(len(symbols) - order + 1)
    )


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney smoothing, implemented directly from its recursive definition."""

    def __init__(self, counts: Counter, order: int):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            self.discounts[length] = [0, *discounts(Counter(counts.values()))]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / VOCAB_SIZE
        counts = self.following.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        order_discounts = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        backoff_mass = sum(order_discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - order_discounts[min(ngram_count, 3)]
            + backoff_mass * backoff_prob
        ) / sum(counts.values())

    def bits(self, text: str | None) -> float:
        counts = count_ngrams([text], self.order)
        return -sum(
            count * math.log2(self.probability(ngram))
            for ngram, count in counts.items()
        )


def test_estimates_discounts_from_counts_of_counts():
    assert discounts(Counter({1: 100, 2: 50, 3: 20, 4: 10})) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert (
        discounts(Counter({1: 100, 2: 50}))
        == discounts(Counter({1: 9, 2: 1, 3: 9, 4: 1}))
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(("order", "copied_ngrams"), [(6, 10**6), (3, 20)])
def test_seen_and_unseen_text_bits_match_reference_for_any_frequent_ngram_limit(
    spark, order, copied_ngrams
):
    rng = random.Random(17)
    train_texts = [generate_text(rng, 60) for _ in range(20)] + EDGE_CASE_TEXTS
    texts = [*train_texts, generate_text(rng, 60), generate_text(rng, 20, "east")]
    reference = ReferenceKneserNeyModel(count_ngrams(train_texts, order), order)
    assert sum(
        reference.probability(b"ka" + bytes([byte])) for byte in range(1, 256)
    ) == pytest.approx(1)
    model = KneserNeyModel.train(
        documents(spark, train_texts),
        col("text"),
        order=order,
        copied_ngrams=copied_ngrams,
        shard_size=300,
    )
    assert 0 < len(model.frequent.hashes) <= copied_ngrams
    result = rows_of(
        model.with_bits(documents(spark, texts), col("text"), col("doc_id"))
    )
    assert [bits for _, bits in result] == pytest.approx(
        [*map(reference.bits, texts)], rel=1e-5
    )


def test_leave_one_out_matches_refitting_without_each_occurrence(spark):
    texts = [generate_text(random.Random(seed), 12) for seed in range(6)] + ["qwxz jv"]
    counts = count_ngrams(texts, 4)

    def compute_held_out_bits(ngram: bytes) -> float:
        reference = ReferenceKneserNeyModel(counts - Counter([ngram]), 4)
        reference.discounts = ReferenceKneserNeyModel(counts, 4).discounts
        return -math.log2(reference.probability(ngram))

    docs = documents(spark, texts)
    model = KneserNeyModel.train(docs, col("text"), order=4, leave_one_out=True)
    result = [
        bits for _, bits in rows_of(model.with_bits(docs, col("text"), col("doc_id")))
    ]
    assert result == pytest.approx(
        [
            sum(map(compute_held_out_bits, count_ngrams([text], 4).elements()))
            for text in texts
        ],
        rel=1e-5,
    )


def test_counts_words_symbols_lines_and_repetitions(spark):
    unique_words = " ".join(f"w{i:02}" for i in range(40))
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "é😀\xa0x #*$%&|<>@": (2, 13, 8, 0, 0, True),
        "a\n \na\na \n \na\r\n\n\na": (5, 5, 0, 2, 0, True),
        "a b c d e f g h i j": (10, 10, 0, 0, 0, False),
        "x x x x x x y z y z": (10, 10, 0, 0, 6, True),
        f"a b c d e {unique_words} a b\nc d e": (50, 130, 0, 0, 10, False),
        f"a b c d e {unique_words[4:]} a b c d e": (49, 127, 0, 0, 10, True),
        f"a b c d e {unique_words} A b c d e": (50, 130, 0, 0, 0, False),
        "long " * 200_000: (200_000, 800_000, 0, 0, 200_000, True),
    }
    result = rows_of(
        evaluate_quality(documents(spark, expected)),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
    )
    assert [row[1:] for row in result] == [*expected.values()]


def test_quality_bands_are_per_language_and_unaffected_by_duplicates(spark):
    rng = random.Random(18)

    def generate_noise(num_words: int) -> str:
        return " ".join(
            "".join(rng.choices("bcdfghjpqvwxyz", k=7)) for _ in range(num_words)
        )

    valid_docs = [
        (generate_text(rng, rng.randint(15, 200)), "north") for _ in range(120)
    ]
    valid_docs += [(generate_noise(80), None) for _ in range(9)]
    numeric_text = " ".join(str(number) for number in range(100, 300))
    invalid_docs = [
        (generate_noise(80), "north"),
        (numeric_text, "north"),
        (None, "north"),
        ("too short", "south"),
    ]
    rows = [
        (doc_id, *row, None) for doc_id, row in enumerate(valid_docs + invalid_docs)
    ]
    docs = with_clashing_columns(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [*rows, rows[0], *[(None, numeric_text, "north", None)] * 200],
        )
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df, "doc_id") == [*zip([0, *range(len(valid_docs))])]


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).isEmpty()
