"""Connected components for graphs of any size and shape, using iterative contraction within partitions.

In each iteration, a task contracts its local components into stars. A node seen by multiple tasks creates edges between
their centres, and those edges form the next, smaller graph. Centres are re-randomized every iteration, so even a long
chain shrinks by a constant factor, and a high-degree node emits one row per task or per million edges, not per edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    size,
    sort_array,
)

from quarterhouse.llm.texts import batch_by_size, splitmix64_mix
from quarterhouse.operators.skew import lookup_join
from quarterhouse.session import checkpoint_rows, checkpoint_and_count

_EDGES_PER_BATCH = 2**20


def assign_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id`` to each node: the minimum ``id`` in its connected component, including its own.

    ``nodes_df`` has a unique bigint ``node`` and an ``id``; ``edges_df`` has ``node`` and an array of ``neighbours``.
    """
    labelled_df = checkpoint_rows(
        nodes_df.join(_label_components(edges_df), "node", "left")
    )
    has_edges = col("label").isNotNull()
    component_ids_df = checkpoint_rows(
        labelled_df.where(has_edges)
        .groupBy("label")
        .agg(F.min("id").alias("component_id"))
    )
    isolated_df = labelled_df.where(~has_edges).withColumn("component_id", col("id"))
    return (
        lookup_join(labelled_df.where(has_edges), component_ids_df, ["label"])
        .unionByName(isolated_df)
        .drop("label")
    )


def find_star_centres(
    sources: np.ndarray, targets: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and each node's component centre, the member with the lowest seeded hash."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    hash_order = np.argsort(splitmix64_mix(splitmix64_mix(nodes) ^ seed))
    left, right = np.argsort(hash_order)[endpoints].reshape(2, -1)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return nodes[hash_order], nodes[hash_order][parents]


def _label_components(edges_df: DataFrame) -> DataFrame:
    """Return every ``node`` that has an edge, with a ``label`` that uniquely identifies its component."""
    contractions = []
    for seed in count():
        # Sort so that a retried task contracts the same edges and stays consistent with output already consumed.
        sorted_df = edges_df.select(
            "node", sort_array("neighbours").alias("neighbours")
        )
        sorted_df = sorted_df.sortWithinPartitions("node", "neighbours")
        stars_df = sorted_df.mapInArrow(
            partial(_contract_edges, seed), "node long, centre long"
        )
        centres_df = stars_df.groupBy("node").agg(
            collect_set("centre").alias("centres")
        )
        centres_df, shared_node_count = checkpoint_and_count(
            centres_df, size("centres") > 1
        )
        contractions.append(
            centres_df.select("node", array_min("centres").alias("label"))
        )
        if not shared_node_count:
            break
        edges_df = _build_symmetric_edges(centres_df)
    labels_df = contractions.pop()
    for contraction_df in reversed(contractions):
        joined_df = lookup_join(
            contraction_df, labels_df.toDF("label", "coarser"), ["label"]
        )
        labels_df = checkpoint_rows(
            joined_df.select("node", coalesce("coarser", "label").alias("label"))
        )
    return labels_df


def _build_symmetric_edges(centres_df: DataFrame) -> DataFrame:
    """Build symmetric edges between centres. Range partitioning co-locates a node's edges but splits hubs evenly."""
    edges_df = centres_df.select(
        array_min("centres").alias("one"), explode("centres").alias("other")
    )
    edges_df = edges_df.where(col("one") != col("other"))
    symmetric_df = (
        edges_df.union(edges_df.select("other", "one"))
        .distinct()
        .repartitionByRange("one", "other")
    )
    return symmetric_df.select(
        col("one").alias("node"), array("other").alias("neighbours")
    )


def _contract_edges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_group in batch_by_size(
        batches, lambda batch: len(batch["neighbours"].values), _EDGES_PER_BATCH
    ):
        edges = pa.concat_batches(batch_group)
        sources = np.repeat(
            edges["node"].to_numpy(), edges["neighbours"].value_lengths().to_numpy()
        )
        nodes, centres = find_star_centres(
            sources, edges["neighbours"].flatten().to_numpy(), seed
        )
        yield pa.record_batch({"node": nodes, "centre": centres})
