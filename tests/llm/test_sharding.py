"""Test that k-d tree sharding balances shards by byte size and co-locates rows with similar metadata."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from quarterhouse.llm.sharding import KdTree, with_slots
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, get_physical_plan, rows_of

POINT_SCHEMA = "id bigint, x double, source string, bytes bigint"


def fit_kd_tree(df, **options) -> KdTree:
    return KdTree.fit(df, [col("x"), col("source")], col("bytes"), col("id"), **options)


def test_splits_at_byte_weighted_median(spark):
    df = make_df(
        spark,
        POINT_SCHEMA,
        [(i, float(i), "a", size) for i, size in enumerate([1, 1, 1, 1, 1, 5])],
    )
    assert rows_of(fit_kd_tree(df, shards=2).assign(df), "id", "shard") == [
        *zip(range(6), [0, 0, 0, 0, 0, 1])
    ]


def test_splits_widest_dimension_until_leaves_reach_target_size(spark):
    grid = spark.range(64).selectExpr("id", "id div 8 AS x", "id % 8 * 1000 AS y")
    tree = KdTree.fit(grid, [col("x"), col("y")], lit(10), col("id"), target_bytes=160)
    assert rows_of(tree.assign(grid), "id", "shard") == [
        (i, i // 32 * 2 + i % 8 // 4) for i in range(64)
    ]
    assert "Exchange" not in get_physical_plan(tree.assign(grid))


def test_shards_stay_balanced_and_slots_contiguous_with_skew_nulls_and_duplicates(
    spark,
):
    rng = random.Random(3)
    edge_case_values = [7.0, 7.0, 7.0, None, float("nan"), float("-inf"), 1e308, -1e308]
    sources = ["hot", "hot", None, "b"]
    rows = [
        (i, rng.choice(edge_case_values), rng.choice(sources), rng.randint(1, 50))
        for i in range(900)
    ]
    rows += [rows[0], (None, None, None, 1)]
    df = with_clashing_columns(make_df(spark, POINT_SCHEMA, rows))
    tree = fit_kd_tree(df, shards=7)
    shards = defaultdict(list)
    for shard, slot, size in rows_of(
        with_slots(tree.assign(df), col("id")), "shard", "slot", "bytes"
    ):
        assert slot == len(shards[shard])
        shards[shard].append(size)
    assert list(shards) == list(range(7))
    assert all(
        abs(sum(sizes) - sum(row[3] for row in rows) / 7) <= 50
        for sizes in shards.values()
    )
    assert fit_kd_tree(df.repartition(3), shards=7).splits == tree.splits


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_handles_fewer_rows_than_shards(spark, rows):
    df = make_df(spark, POINT_SCHEMA, rows)
    assert rows_of(
        with_slots(fit_kd_tree(df, shards=3).assign(df), col("id")), "slot"
    ) == [(0,)] * len(rows)


def test_write_partitions_output_by_shard(spark, tmp_path):
    df = make_df(spark, POINT_SCHEMA, [(i, float(i), "a", 1) for i in range(4)])
    fit_kd_tree(df, shards=2).write(df, f"{tmp_path}/shards")
    assert rows_of(spark.read.parquet(f"{tmp_path}/shards/shard=1"), "id") == [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}]
)
def test_requires_exactly_one_positive_shard_count_or_target_size(spark, options):
    with pytest.raises(ValueError, match="target_bytes"):
        fit_kd_tree(make_df(spark, POINT_SCHEMA, []), **options)
