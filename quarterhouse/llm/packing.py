"""Pack token chunks into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Open sequences are counted by gap (remaining capacity). Each chunk is placed to minimise the sum of the squared counts.
This keeps many gap sizes available, so most sequences end up exactly full. The algorithm opens extra sequences in
anticipation of future chunks, so that behaviour is disabled once there are enough sequences for all input tokens.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from quarterhouse.functions.text import named
from quarterhouse.llm.frames import pack_rows, unpack_rows
from quarterhouse.llm.texts import limit_arrow_batch_size
from quarterhouse.llm.tokenizing import tokenize_into_chunks
from quarterhouse.session import checkpoint_and_count

_FALLBACK_PENALTY = 1e18


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int, enough_bins: float = np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item a bin and an offset, in input order. Ties prefer the smallest gap, with a new bin last.

    Once ``enough_bins`` bins have been opened, a new bin is opened only if the item fits in no existing bin.
    """
    bins_by_gap = [[] for _ in range(capacity)]
    # Change in the sum of squares when a gap's bin count falls or rises by one. Full and unopened bins are not counted.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0

    def update_costs(gap: int) -> None:
        bin_count = len(bins_by_gap[gap])
        remove_cost[gap] = 1 - 2 * bin_count if bin_count else np.inf
        add_cost[gap] = 1 + 2 * bin_count

    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    num_opened = 0
    for i, length in enumerate(lengths.tolist()):
        gap = length + int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        if gap == capacity:
            bin_id, num_opened = num_opened, num_opened + 1
            remove_cost[capacity] = (
                _FALLBACK_PENALTY if num_opened >= enough_bins else 0
            )
        else:
            bin_id = bins_by_gap[gap].pop()
            update_costs(gap)
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            update_costs(gap - length)
        bins[i], offsets[i] = bin_id, capacity - gap
    return bins, offsets


def pack_pieces(
    chunks: DataFrame, capacity: int, *, length: str = "length", group_size: int = 2**14
) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and ``offset``. Chunks in a sequence are contiguous from offset 0.

    Chunks are distributed evenly into groups of about ``group_size``, regardless of id or source. Each group is packed
    by one task, longest chunk first. Ties preserve input order, and duplicate rows are packed individually. Chunks
    whose length is null or outside 1 to ``capacity`` get nulls. Empty input returns an empty result.
    """
    is_valid = coalesce(col("length").between(1, capacity), lit(False))
    indexed_df = pack_rows(
        chunks, length=named(length).cast("long"), row_no=monotonically_increasing_id()
    )
    with limit_arrow_batch_size(chunks.sparkSession):
        indexed_df, num_valid = checkpoint_and_count(indexed_df, is_valid)
    num_groups = max(1, -(-num_valid // group_size))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("row_no", "ascending")])
        lengths = group["length"].to_numpy()
        bins, offsets = place_by_sum_of_squares(
            lengths, capacity, enough_bins=lengths.sum() / capacity
        )
        sequence_ids = bins * num_groups + group["group"].to_numpy()
        return group.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    valid_df = indexed_df.where(is_valid).withColumn(
        "group", pmod(xxhash64("row_no"), num_groups).cast("int")
    )
    schema = StructType(
        [*valid_df.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    packed_df = (
        valid_df.repartitionById(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )
    result_df = packed_df.unionByName(
        indexed_df.where(~is_valid), allowMissingColumns=True
    )
    return unpack_rows(result_df, sequence_id=col("sequence_id"), offset=col("offset"))


def build_packing_plan(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's position with a checksum in place of its token ids."""
    chunks = tokenize_into_chunks(docs, tokenizer_file, capacity, end_id=end_id)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed token chunks into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = (
        packed_df.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences_df.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
