"""Test spherical-cap filters and embedding clusters against brute-force search."""

from itertools import product

import numpy as np
import pytest

from quarterhouse.llm import embedding_dedup
from quarterhouse.llm.cap_filters import MIN_FILTERS, ProductCode, normalize_vectors
from quarterhouse.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpus import min_reachable_ids, with_clashing_columns
from tests.support import make_df, sort_rows, rows_of

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_to_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_all_directions_above_cap_height():
    code = ProductCode(12, 9, cap_height=0.45)
    vectors = normalize_vectors(np.random.default_rng(1).standard_normal((50, 12)))
    dot_products = vectors @ np.array([sum(parts) for parts in product(*code.parts)]).T
    rows, filters = code.decode(vectors)
    match_counts = (dot_products >= 0.45).sum(axis=1)
    assert match_counts.min() < MIN_FILTERS and match_counts.max() > 4 * MIN_FILTERS
    for row, count in enumerate(np.maximum(match_counts, MIN_FILTERS)):
        assert [*filters[rows == row]] == sorted(np.argsort(dot_products[row])[-count:])


@pytest.mark.parametrize("dimension", [1, 2, 3, 8])
def test_low_dimensional_code_bounds_filter_count_when_recall_is_trivially_met(
    dimension,
):
    vectors = normalize_vectors(
        np.random.default_rng(5).standard_normal((200, dimension))
    )
    rows, _ = ProductCode.for_recall(dimension, 1.0, 0.99, 1024, 0).decode(vectors)
    assert MIN_FILTERS <= len(rows) / len(vectors) <= 200


@pytest.mark.parametrize("dimension", [2, 5, 64, 300])
def test_matches_pairs_just_above_threshold_but_not_below(spark, dimension):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.standard_normal((400, dimension)))
    rotated = np.concatenate(
        [
            rotate_to_cosine(rng, originals[:300], 0.980001),
            rotate_to_cosine(rng, originals[300:], 0.979999),
        ]
    )
    rows = [
        (i, vector.tolist(), i % 400)
        for i, vector in enumerate([*originals, *rotated * 7])
    ]
    duplicates = rows_of(
        cluster_embeddings(make_df(spark, VECTOR_SCHEMA, rows)).where("not kept"),
        "vec_id",
        "component_id",
    )
    assert {*duplicates} <= {(i + 400, i) for i in range(300)}
    assert len(duplicates) >= 0.97 * 300


@pytest.mark.parametrize("block_size", [512, 16])
def test_dense_clusters_chains_and_duplicates_match_brute_force(spark, block_size):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = np.random.default_rng(3)
    centers = normalize_vectors(rng.standard_normal((60, 32)))
    chain = [centers[:1]]
    for _ in range(20):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.9895))
    core = rotate_to_cosine(rng, centers[[1] * 90], 0.999)
    border = rotate_to_cosine(rng, centers[[1] * 40], 0.9895)
    vectors = np.concatenate(
        [centers, *chain, core, border, core[:10], centers[[2] * 40]]
    )
    labels = (np.arange(len(vectors)) % 13 == 12).astype(int)
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = min_reachable_ids(range(len(vectors)), zip(*np.nonzero(adjacency)))
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    result = cluster_embeddings(df, recall=1, codewords=32, block_size=block_size)
    assert rows_of(result) == [
        (i, adjacency[i].sum() - 1, min_id, i == min_id)
        for i, min_id in component_ids.items()
    ]


def test_counts_dense_near_duplicates_without_pairwise_comparison(spark, monkeypatch):
    original_tiles = embedding_dedup._tiles
    tile_dfs = []
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    near_duplicates = rotate_to_cosine(
        np.random.default_rng(4), normalize_vectors(np.ones((3000, 32))), 0.997
    )
    result = cluster_embeddings(
        make_df(
            spark,
            VECTOR_SCHEMA,
            [(i, vector, 1) for i, vector in enumerate(near_duplicates.tolist())],
        )
    )
    assert rows_of(result, "n_links", "component_id") == [(2999, 0)] * 3000
    assert tile_dfs[0].where("high_block > 0").isEmpty()


def test_invalid_and_incomparable_vectors_remain_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 1.0], None)] * 2
        + [([1.0, 1.0, 0.0], 1), ([-1.0], 1)]
    )
    duplicates = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
        (None, [2.0, 2.0]),
    ]
    rows = [(i, *row) for i, row in enumerate(singletons)] + [
        (*row, 1) for row in [*duplicates, (30, [1.0]), (31, [5.0])]
    ]
    expected = [(i, 0, i, True) for i in range(len(singletons))] + [
        (vec_id, 4, 20, vec_id == 20) for vec_id, _ in duplicates
    ]
    result = cluster_embeddings(
        with_clashing_columns(make_df(spark, VECTOR_SCHEMA, rows))
    )
    assert rows_of(result) == sort_rows(
        [*expected, (30, 1, 30, True), (31, 1, 30, False)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(make_df(spark, VECTOR_SCHEMA, []), label=None).isEmpty()
