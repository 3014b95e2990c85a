"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in at least one of their ``m``
segments. For each distinct fingerprint, the search enumerates the Hamming ball around each segment, probes the index
for candidates, and filters them by full Hamming distance. There are no false negatives.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from quarterhouse.functions.text import named
from quarterhouse.llm.components import assign_component_ids
from quarterhouse.llm.frames import (
    complex_literal,
    pack_rows,
    unpack_rows,
    anti_join_keys,
)
from quarterhouse.llm.texts import block_slices, apply_text_udf, limit_arrow_batch_size
from quarterhouse.operators.columns import with_columns_evaluated_once
from quarterhouse.operators.skew import lookup_join
from quarterhouse.session import checkpoint_rows

_HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in the XXH64 hash of more than half of the shingles.

    Shingles are space-joined word n-grams with ASCII letters lowercased; duplicates are counted. Text with fewer than
    ``shingle_words`` words forms a single shingle. Text that is null or has no words gets fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long", text)


def find_similar_fingerprints(
    nodes_df: DataFrame, max_distance: int, segments: int, block_size: int
) -> DataFrame:
    """Return adjacency lists linking distinct fingerprints (``node``) to ``neighbours`` within ``max_distance`` bits.

    Each edge appears in at least one direction. Index buckets with more than ``block_size`` fingerprints are salted
    into blocks of about that size to spread the search across tasks.
    """
    if not 2 <= segments <= 64 or max_distance < 0:
        raise ValueError(
            "A fingerprint has 2 to 64 segments, and a distance is not negative."
        )
    node = col("node")
    slot = col("slot")
    flip = col("flip")
    hamming_balls = complex_literal(
        _build_hamming_balls(max_distance, segments),
        "array<struct<mask long, flips array<long>>>",
    )
    segments_df = nodes_df.select(node, inline(hamming_balls)).withColumn(
        "slot", node.bitwiseAND(col("mask"))
    )
    hot_keys_df = segments_df.groupBy("mask", "slot").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    hot_keys_df = checkpoint_rows(hot_keys_df.where(col("blocks") > 1))
    n_blocks = coalesce("blocks", lit(1))
    index_df = (
        lookup_join(segments_df, hot_keys_df, ["mask", "slot"])
        .groupBy("mask", "slot", pmod(xxhash64(node), n_blocks).alias("block"))
        .agg(collect_list(node).alias("filed"))
    )
    # Hamming distance is symmetric, so only probe buckets with an equal or smaller key.
    probes_df = segments_df.select(
        node, "mask", slot, explode("flips").alias("flip")
    ).where(slot.bitwiseXOR(flip) <= slot)
    probes_df = lookup_join(
        probes_df.withColumn("slot", slot.bitwiseXOR(flip)),
        hot_keys_df,
        ["mask", "slot"],
    )
    probes_df = probes_df.select(
        node, "mask", slot, explode(sequence(lit(0), n_blocks - 1)).alias("block")
    )
    matches = F.filter(
        "filed",
        lambda candidate: bit_count(candidate.bitwiseXOR(node)).between(
            1, max_distance
        ),
    )
    adjacency_df = with_columns_evaluated_once(
        probes_df.join(index_df, ["mask", "slot", "block"]), neighbours=matches
    )
    return adjacency_df.where(size("neighbours") > 0).select(node, "neighbours")


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
    block_size: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` per input row.

    ``component_id`` is the minimum id in the row's connected component, including its own, and is null only if all of
    those ids are null. Texts with no words share fingerprint 0 and are clustered like any others. Identical
    fingerprints are deduplicated before the search, but duplicate rows are preserved in the output. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    fingerprints_df = docs.select(
        named(doc_id).alias("doc_id"),
        xxhash64(named(text)).alias("text_hash"),
        fingerprint(named(text), shingle_words).alias("node"),
    )
    with limit_arrow_batch_size(docs.sparkSession):
        fingerprints_df = checkpoint_rows(fingerprints_df)
    nodes_df = checkpoint_rows(
        fingerprints_df.groupBy("node").agg(
            F.min("doc_id").alias("id"), count("*").alias("rows")
        )
    )
    components_df = assign_component_ids(
        nodes_df,
        find_similar_fingerprints(nodes_df, max_distance, segments, block_size),
    )
    duplicate_nodes_df = components_df.where(
        (col("rows") > 1) | ~col("id").eqNullSafe(col("component_id"))
    )
    return lookup_join(
        fingerprints_df,
        checkpoint_rows(duplicate_nodes_df.select("node", "component_id")),
        ["node"],
    ).select(
        "doc_id",
        "text_hash",
        col("node").alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Return the documents with the minimum id in each cluster, unchanged and deduplicated by id and text."""
    clusters_df = cluster_near_duplicates(docs, doc_id=doc_id, text=text, **options)
    join_key = struct(
        named(doc_id).alias("doc_id"), xxhash64(named(text)).alias("text_hash")
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    has_duplicates = col("count") > 1
    key_counts_df = clusters_df.groupBy(
        struct("doc_id", "text_hash").alias("key"), is_canonical.alias("leads")
    ).count()
    duplicate_keys_df = checkpoint_rows(
        key_counts_df.where(~col("leads") | has_duplicates)
    )
    unique_df = anti_join_keys(docs, join_key, duplicate_keys_df)
    duplicate_canonical_keys_df = duplicate_keys_df.where("leads").select("key")
    if duplicate_canonical_keys_df.isEmpty():
        return unique_df
    duplicates_df = lookup_join(
        pack_rows(docs, key=join_key), duplicate_canonical_keys_df, ["key"], "left_semi"
    )
    return unique_df.unionByName(unpack_rows(duplicates_df.dropDuplicates(["key"])))


def _build_hamming_balls(max_distance: int, segments: int) -> list[dict]:
    """Return each segment's bit ``mask`` and the XOR masks (``flips``) that enumerate its Hamming ball.

    If the first ``remainder + 1`` segments all differed by more than ``radius`` bits and the rest by at least
    ``radius``, the total would exceed ``max_distance``. The remaining segments therefore only need ``radius - 1``.
    """

    def to_signed_mask(bits: Sequence[int]) -> int:
        return sum(-(2**bit) if bit == 63 else 2**bit for bit in bits)

    radius, remainder = divmod(max_distance, segments)
    hamming_balls = []
    for segment in range(segments):
        bits = range(64 * segment // segments, 64 * (segment + 1) // segments)
        distances = range(radius + 1 if segment <= remainder else radius)
        hamming_balls.append(
            {
                "mask": to_signed_mask(bits),
                "flips": [
                    to_signed_mask(subset)
                    for n in distances
                    for subset in combinations(bits, n)
                ],
            }
        )
    return hamming_balls


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> np.ndarray:
    majority_bits = np.zeros((len(texts), 64), bool)
    for idx, text in enumerate(texts):
        if words := text.lower().split():
            shingles = map(
                b" ".join,
                zip(
                    *[
                        islice(words, offset, None)
                        for offset in range(min(shingle_words, len(words)))
                    ]
                ),
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
            )
            bit_blocks = (
                np.unpackbits(hashes[block].view(np.uint8)).reshape(-1, 64)
                for block in block_slices(len(hashes))
            )
            majority_bits[idx] = (
                sum(bits.sum(axis=0, dtype=np.uint32) for bits in bit_blocks)
                > len(hashes) // 2
            )
    return np.packbits(majority_bits).view("<i8")
