"""Mix sources to target weights using systematic sampling.

Within a source, documents get consecutive intervals whose lengths are their expected copy counts, all shifted by one
random offset. A document is emitted once for each integer in its interval. Because documents are sorted by size, a
source's sampled size differs from its target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from quarterhouse.functions.text import named
from quarterhouse.llm.frames import (
    complex_literal,
    pack_rows,
    unpack_rows,
    with_running_total,
)
from quarterhouse.llm.texts import word_count
from quarterhouse.operators.skew import lookup_join
from quarterhouse.session import checkpoint_rows

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so the result does not depend on how rows are partitioned.
_COPIES_TYPE = "decimal(20, 12)"


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Return a transform that assigns weights by source name. Unlisted and null sources get ``default``."""
    weight_map = complex_literal(dict(weights), "map<string, double>")
    weight = coalesce(
        try_element_at(weight_map, col("source").cast("string")), lit(default)
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Return a transform that assigns weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source = col("source")
        ranked_df = with_running_total(
            sources, "rank", lit(1), lit(0), [source.isNull(), source]
        )
        return ranked_df.withColumn(
            "weight",
            complex_literal(list(weights), "array<double>")[col("rank") % len(weights)],
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_copies: float
) -> DataFrame:
    """Add a ``target`` size to each source, given its ``source_size`` and ``weight``.

    The budget, ``budget_share`` of the total size, is allocated by weight. Each target is capped at ``max_copies`` times
    the source size, and the excess is redistributed until no cap is exceeded. Null or non-positive weights get 0.
    """
    sources = checkpoint_rows(
        sources.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum("source_size") * budget_share - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        (next_scale,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_copies: float = 3.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add or replace ``size`` (word count), ``source_size``, the source's ``target`` and the number of ``copies``.

    Null is treated as a separate source. Null or empty texts have size 0 and are sampled normally unless their entire
    source is empty. Rows with the same id, source and text are all counted and get the same number of copies. Results
    are deterministic for a given input and ``seed``. Empty input returns an empty result.
    """
    doc_key = struct(
        named(doc_id).alias("id"), xxhash64(named(text)).alias("text_hash")
    )
    keyed_df = pack_rows(
        docs,
        origin=struct(named(source).alias("source")),
        key=doc_key,
        words=word_count(named(text)),
    )
    sizes = keyed_df.groupBy("origin", "key", col("words").alias("size")).agg(
        count("*").alias("rows")
    )
    sizes = checkpoint_rows(sizes)
    sources = sizes.groupBy("origin", "origin.source").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )
    targets = compute_source_targets(weights(sources), budget_share, max_copies).select(
        "origin", "source_size", "target"
    )
    expected_copies = zeroifnull(try_divide("target", "source_size")).cast(_COPIES_TYPE)
    sort_keys = [col("size") * col("rows"), xxhash64(lit(seed), "key"), col("key")]
    intervals = with_running_total(
        lookup_join(sizes, targets, ["origin"]),
        "start",
        expected_copies,
        col("origin"),
        sort_keys,
    )
    start = col("start") + _random_offset(col("origin"), seed)
    plan_df = intervals.withColumn(
        "copies", (floor(start + expected_copies) - floor(start)).cast("int")
    ).drop("start", "rows")
    joined_df = lookup_join(keyed_df, checkpoint_rows(plan_df), ["origin", "key"])
    return unpack_rows(
        joined_df,
        **{name: col(name) for name in ("size", "source_size", "target", "copies")},
    )


def mix_documents(docs: DataFrame, weights: Weights, **options: object) -> DataFrame:
    """Emit each document, unchanged, once per copy assigned by :func:`plan_mix` with the given options."""
    input_cols = {
        name: named(options.pop(name, name)) for name in ("doc_id", "source", "text")
    }
    plan_df = plan_mix(pack_rows(docs, **input_cols), weights, **options)
    return unpack_rows(plan_df.select("row", explode(array_repeat(lit(0), "copies"))))


def _random_offset(source_key: Column, seed: int) -> Column:
    return (pmod(xxhash64(lit(seed), source_key), 2**32) / 2**32).cast(_COPIES_TYPE)
