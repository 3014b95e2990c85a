"""Test SimHash fingerprints and near-duplicate clusters against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import explode

from quarterhouse.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_fingerprints,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    min_reachable_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, rows_of


def signed(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_clusters_match_brute_force(spark):
    rng, texts = random.Random(4), [*EDGE_CASE_TEXTS, "two  WORDS", "a tie of four"]
    for _ in range(6):
        words = generate_text(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "edited"
            texts += [" ".join(words)] * rng.randint(1, 2)
    fingerprints = [*map(fingerprint_by_hand, texts)]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    cluster_ids = min_reachable_ids(range(len(texts)), edges)
    assert any(
        (fingerprints[i] ^ fingerprints[cluster_id]).bit_count() > 3
        for i, cluster_id in cluster_ids.items()
    )
    result_df = cluster_near_duplicates(with_clashing_columns(documents(spark, texts)))
    assert rows_of(result_df.drop("text_hash")) == [
        (i, signed(bits), cluster_ids[i]) for i, bits in enumerate(fingerprints)
    ]


@pytest.mark.parametrize(
    ("distance", "segments", "block_size"),
    [(3, 2, 1024), (3, 2, 4), (4, 3, 16), (2, 5, 16)],
)
def test_index_finds_exactly_the_pairs_within_hamming_distance_in_skewed_buckets(
    spark, distance, segments, block_size
):
    rng = random.Random(5)
    bits = [0, 1, 5, 20, 21, 31, 32, 33, 42, 50, 62, 63]
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(7)))
        for _ in range(200)
    }
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    adjacency_df = find_similar_fingerprints(
        make_df(spark, "node long", zip(map(signed, fingerprints))),
        distance,
        segments,
        block_size,
    )
    actual_pairs = rows_of(adjacency_df.select("node", explode("neighbours")))
    assert {*map(frozenset, actual_pairs)} == {
        frozenset(map(signed, pair)) for pair in expected_pairs
    }


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    texts = {
        5: "a b c d",
        3: "A  B c d",
        9: None,
        8: "",
        None: "a b c d",
        7: "something else",
    }
    rows = [(doc_id, text, None, None) for doc_id, text in texts.items()]
    docs_df = with_clashing_columns(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [*rows, *rows[:2], (None, "no id at all", None, None)],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (None, "no id at all"),
        (3, "A  B c d"),
        (7, "something else"),
        (8, ""),
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
