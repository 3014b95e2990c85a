"""Near-duplicate embedding detection: vectors that share a spherical-cap filter are compared by exact cosine similarity.

Identical vectors are deduplicated first. Only ids are shuffled to find shared buckets (filters), and buckets with the
same members are merged. An oversized bucket is split into blocks, and each block pair is a tile that one task verifies
with one matrix multiplication. A tile emits one row per vector (its link count and star centre), never one per pair.

An oversized bucket's core is the set of vectors within half the threshold angle of its centroid. By the triangle
inequality they all match each other, so they are only counted and dense clusters skip pairwise comparison.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl2,
    pmod,
    posexplode,
    signum,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quarterhouse.functions.text import named
from quarterhouse.llm.cap_filters import ProductCode, normalize_vectors
from quarterhouse.llm.components import assign_component_ids, find_star_centres
from quarterhouse.llm.texts import batch_by_size
from quarterhouse.operators.columns import with_columns_evaluated_once
from quarterhouse.operators.skew import lookup_join
from quarterhouse.session import checkpoint_rows, get_shuffle_partitions

_VECTORS_PER_BATCH = 128
_VERIFIED_ROWS_PER_BATCH = 10_000
_TILE_KEY = ("bucket", "dimension", "low_block", "high_block")
_STAR_SCHEMA = "node long, centre long, links long"
_ROUNDING_MARGIN = 1e-9


def cluster_embeddings(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.98,
    recall: float = 0.99,
    codewords: int = 1024,
    block_size: int = 512,
    seed: int = 0,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the minimum reachable id) and ``kept`` for each input row.

    Rows match if their labels are equal and their double-precision cosine similarity is at least ``threshold``. Pairs
    at the threshold are found with probability ``recall``, closer pairs with higher probability, and pairs below it
    never match. There are up to ``codewords ** 3`` filters; keep that above the number of vectors per label. With
    ``label=None``, all rows are compared.

    A row has no matches if its label is null, or its vector is null, empty, zero or has a null or non-finite
    component. Vectors of different dimensions never match. Duplicate rows match each other and all appear in the output.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a cosine above 0 and at most 1.")
    group = lit(0) if label is None else named(label)
    input_df = vectors_df.select(
        named(vec_id).alias("vec_id"),
        group.alias("group"),
        named(embedding).alias("vector"),
    )
    join_key = struct(
        xxhash64("group", "vector").alias("high"),
        xxhash64(lit(1), "vector", "group").alias("low"),
    )
    is_valid = col("group").isNotNull() & _is_finite_nonzero(col("vector"))
    grouped = input_df.where(is_valid).groupBy("group", "vector")
    distinct_df = grouped.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    distinct_df = checkpoint_rows(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )
    dimensions = [
        dimension
        for (dimension,) in distinct_df.select(size("vector")).distinct().collect()
    ]
    codes = {
        dimension: ProductCode.for_recall(dimension, threshold, recall, codewords, seed)
        for dimension in dimensions
    }

    members = _assign_bucket_cores(
        distinct_df.join(_find_shared_buckets(distinct_df, codes), "node"),
        threshold,
        block_size,
    )
    tiles_df = _tiles(members, block_size).repartition(
        get_shuffle_partitions(vectors_df.sparkSession), *_TILE_KEY
    )
    tile_edges_df = tiles_df.sortWithinPartitions(*_TILE_KEY).mapInArrow(
        partial(_verify_candidates, threshold), _STAR_SCHEMA
    )
    edges_df = checkpoint_rows(tile_edges_df.unionByName(_build_core_edges(members)))
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = distinct_df.join(link_counts_df, "node", "left").select(
        "node",
        "id",
        join_key.alias("key"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    components_df = assign_component_ids(
        nodes_df.where(col("n_links") > 0),
        edges_df.withColumn("neighbours", array("centre")),
    )
    keyed_df = input_df.select("vec_id", when(is_valid, join_key).alias("key"))
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        keyed_df, checkpoint_rows(components_df.drop("node", "id")), ["key"]
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return is_finite & exists(vector, lambda component: component != 0)


def _find_shared_buckets(
    distinct_df: DataFrame, codes: dict[int, ProductCode]
) -> DataFrame:
    """Return each ``node`` with its shared ``buckets`` as (size, bucket) structs. A bucket is a filter within a label."""
    labelled_df = distinct_df.select(
        "node", xxhash64("group", size("vector")).alias("group"), "vector"
    )
    decoded_df = checkpoint_rows(
        labelled_df.mapInArrow(
            partial(_decode, codes), "node long, group long, filters array<long>"
        )
    )
    postings_df = decoded_df.select("node", "group", explode("filters").alias("filter"))
    postings_df = postings_df.select(
        "node", xxhash64("group", "filter").alias("bucket")
    )
    shared_buckets_df = (
        postings_df.groupBy("bucket")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("members"))
        .where(col("size") > 1)
        .groupBy("members", "size")
        .agg(F.min("bucket").alias("bucket"))
    )
    memberships_df = lookup_join(
        postings_df,
        checkpoint_rows(shared_buckets_df.drop("members")),
        ["bucket"],
        "inner",
    )
    return memberships_df.groupBy("node").agg(
        collect_list(struct("size", "bucket")).alias("buckets")
    )


def _assign_bucket_cores(
    members: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Add ``crowd`` (a vector's largest bucket, if above ``block_size``) and ``core`` (the same id, if in its core)."""
    largest_bucket = array_max("buckets")
    oversized_bucket = when(
        largest_bucket["size"] > block_size, largest_bucket["bucket"]
    ).alias("crowd")
    members = checkpoint_rows(
        members.select(
            "node",
            "copies",
            "vector",
            col("buckets.bucket").alias("buckets"),
            oversized_bucket,
        )
    )
    oversized_df = members.where(col("crowd").isNotNull())
    oversized_df = with_columns_evaluated_once(
        oversized_df,
        scale=array_max(transform("vector", lambda x: F.abs(x))).cast("double"),
    )
    oversized_df = with_columns_evaluated_once(
        oversized_df,
        scaled=transform("vector", lambda component: component / col("scale")),
    )
    sums_df = (
        oversized_df.select("crowd", posexplode("scaled"))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids_df = sums_df.groupBy("crowd").agg(
        array_sort(collect_list(struct("pos", "total")))["total"].alias("mean")
    )
    half_angle_cosine = np.sqrt((1 + threshold) / 2).item() + _ROUNDING_MARGIN
    is_in_core = _dot("scaled", "mean") > half_angle_cosine * sqrt(
        _dot("scaled", "scaled") * _dot("mean", "mean")
    )
    assigned_df = lookup_join(oversized_df, checkpoint_rows(centroids_df), ["crowd"])
    assigned_df = checkpoint_rows(
        assigned_df.select(
            *members.columns, when(is_in_core, col("crowd")).alias("core")
        )
    )
    return assigned_df.unionByName(
        members.where(col("crowd").isNull()), allowMissingColumns=True
    )


def _dot(vector: str, other: str) -> Column:
    return aggregate(
        zip_with(vector, other, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _build_core_edges(members: DataFrame) -> DataFrame:
    core_members_df = members.where(col("core").isNotNull()).select(
        "node", "copies", "core"
    )
    cores_df = core_members_df.groupBy("core").agg(
        F.min("node").alias("centre"), F.sum("copies").alias("rows")
    )
    link_count = (col("rows") - col("copies")).alias("links")
    return lookup_join(core_members_df, checkpoint_rows(cores_df), ["core"]).select(
        "node", "centre", link_count
    )


def _tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Return one row per vector and tile. ``earlier`` holds its core and lower bucket ids, used to deduplicate pairs.

    The largest core in an oversized bucket gets its own blocks, which are paired only with blocks outside that core.
    """
    postings_df = members.withColumn("bucket", explode("buckets"))
    core = col("core")
    main_core = F.max(when(core.isNotNull(), struct("count", core)))
    bucket_stats_df = (
        postings_df.where(col("crowd").isNotNull())
        .groupBy("bucket", core)
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("size"), main_core.alias("main"))
        .where(col("size") > block_size)
    )
    core_size = zeroifnull("main.count")
    num_core_blocks = ceil(core_size / block_size)
    num_other_blocks = ceil((coalesce("size", lit(1)) - core_size) / block_size)
    is_in_main_core = core == col("main.core")
    node_hash = xxhash64("node")
    block = when(
        is_in_main_core, num_other_blocks + pmod(node_hash, num_core_blocks)
    ).otherwise(pmod(node_hash, num_other_blocks))
    num_paired_blocks = (
        when(is_in_main_core, num_other_blocks)
        .otherwise(num_other_blocks + num_core_blocks)
        .cast("int")
    )
    joined_df = lookup_join(postings_df, checkpoint_rows(bucket_stats_df), ["bucket"])
    earlier_buckets = F.filter("buckets", lambda bucket: bucket < col("bucket"))
    return joined_df.select(
        "*",
        posexplode(array_repeat(lit(0), num_paired_blocks)).alias("other", "unused"),
    ).select(
        "node",
        "copies",
        "vector",
        "bucket",
        size("vector").alias("dimension"),
        least(block, "other").alias("low_block"),
        greatest(block, "other").alias("high_block"),
        signum(block - col("other")).cast("tinyint").alias("side"),
        nvl2(
            core, array_append(earlier_buckets, xxhash64(core)), earlier_buckets
        ).alias("earlier"),
    )


def _decode(
    codes: dict[int, ProductCode], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            dimension_batch = batch.filter(dimensions == dimension)
            for start in range(0, dimension_batch.num_rows, _VECTORS_PER_BATCH):
                chunk = dimension_batch.slice(start, _VECTORS_PER_BATCH)
                row_indices, filter_ids = codes[dimension].decode(
                    _extract_unit_vectors(chunk)
                )
                filter_lists = pa.ListArray.from_arrays(
                    np.searchsorted(row_indices, np.arange(chunk.num_rows + 1)),
                    filter_ids,
                )
                yield chunk.select(["node", "group"]).append_column(
                    "filters", filter_lists
                )


def _extract_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return normalize_vectors(
        batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
    )


def _verify_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in batch_by_size(
        _iter_complete_tiles(batches), len, _VERIFIED_ROWS_PER_BATCH
    ):
        columns = zip(*[_find_tile_edges(tile, threshold) for tile in tiles])
        yield pa.record_batch(
            [*map(np.concatenate, columns)], ["node", "centre", "links"]
        )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted batches at tile boundaries, reassembling tiles that span multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = np.stack([combined[name].to_numpy() for name in _TILE_KEY])
        offsets = [0, *np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1]
        yield from (
            combined.slice(start, end - start) for start, end in pairwise(offsets)
        )
        pending = [combined.slice(offsets[-1])]
    yield from filter(len, pending)


def _find_tile_edges(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's matched nodes, their star centres, and the number of newly matched rows per node.

    A pair that shares multiple buckets is counted only in the one with the lowest id.
    """
    nodes, copy_counts, sides = [
        tile[name].to_numpy() for name in ("node", "copies", "side")
    ]
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    unit_vectors = _extract_unit_vectors(tile)
    earlier_buckets, bucket_indices = np.unique(
        tile["earlier"].flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(nodes), len(earlier_buckets)), np.float32)
    membership[
        np.repeat(np.arange(len(nodes)), tile["earlier"].value_lengths().to_numpy()),
        bucket_indices,
    ] = 1
    is_new_match = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        membership[left] @ membership[right].T == 0
    )
    left_matches, right_matches = np.nonzero(
        is_new_match if sides.any() else np.triu(is_new_match, 1)
    )
    sources = left[left_matches]
    targets = right[right_matches]
    link_counts = np.bincount(sources, copy_counts[targets], len(nodes)) + np.bincount(
        targets, copy_counts[sources], len(nodes)
    )
    matched_indices, centre_indices = find_star_centres(sources, targets)
    return (
        nodes[matched_indices],
        nodes[centre_indices],
        link_counts[matched_indices].astype(np.int64),
    )
