"""Skew-aware joins that keep tasks balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from quarterhouse.config import Settings
from quarterhouse.functions.text import named
from quarterhouse.session import checkpoint_rows

_SAMPLED_ROWS_PER_HOT_KEY = 100
# A key outside the top 1,000 holds at most 0.1% of the rows and needs no skew handling.
_MAX_HOT_KEYS = 1000
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


def build_hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    Hot keys are estimated from a sample. The estimate only affects partitioning, never which rows are kept.
    """
    threshold = Settings(rows.sparkSession).hot_key_rows
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = xxhash64(*[col(key).cast("string") for key in keys])
    key_counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
    )
    hot_keys = (
        key_counts.where(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the DataFrame to estimate its size and return whether it is within the broadcast threshold."""
    row_bytes = sum(
        map(_estimate_field_bytes, rows.schema), lit(_ROW_OVERHEAD_BYTES).cast("bigint")
    )
    (total_bytes,) = rows.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= Settings(rows.sparkSession).broadcast_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the broadcast threshold; otherwise return it unchanged."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame that grows with the input.

    Spark estimates size from compressed files, so it could otherwise broadcast data that is many times larger in memory.
    """
    return rows.hint("merge")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a lookup table of any size.

    A small lookup is broadcast. A large one is shuffle-joined for non-hot keys, while hot keys are joined
    separately, broadcasting their lookup rows if they fit. Adaptive query execution (AQE) cannot do this
    for us: it does not split a skewed join whose other side comes directly from an aggregation.

    ``how`` is inner, left, left_semi or left_anti.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), on, how)
    is_hot = build_hot_key_filter(facts, on)
    if is_hot is None:
        return facts.join(lookup, on, how)
    non_hot_joined = facts.where(~is_hot).join(lookup, on, how)
    return non_hot_joined.unionByName(
        facts.where(is_hot).join(broadcast_if_small(lookup.where(is_hot)), on, how)
    )


def fan_out_join(rows: DataFrame, details: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to ``details``, where the join keys in ``details`` may be skewed.

    AQE never splits the right side of a left join. Hot keys are therefore joined separately, broadcasting
    their left-side rows if they fit, to avoid shuffling their details.
    """
    on = list(on)
    is_hot = build_hot_key_filter(details, on)
    if is_hot is None:
        return rows.join(details, on, "left")
    rows = checkpoint_rows(rows)
    hot_details = details.where(is_hot)
    remaining_rows = rows.join(
        broadcast_if_small(hot_details.select(*on).distinct()), on, "left_anti"
    )
    return remaining_rows.join(details.where(~is_hot), on, "left").unionByName(
        broadcast_if_small(rows.where(is_hot)).join(hot_details, on)
    )


def _estimate_field_bytes(field: StructField) -> Column:
    value = named(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(_FIELD_BYTES)
    return coalesce(octet_length(value), lit(0)) + _FIELD_BYTES
