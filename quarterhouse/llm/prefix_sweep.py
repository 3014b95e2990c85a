"""A sort-merge range join that matches keys to their prefixes, using only built-in Spark functions.

In byte order, the keys that start with a prefix form one interval, and any two such intervals are nested or disjoint.
A sweep over the sorted keys and interval endpoints therefore needs only a stack: a prefix is pushed at its nesting
depth when its interval starts, and counts as popped once the sweep passes the interval's end.

The key space is range-partitioned by row count, with one task per range. A prefix is replicated to every range that
its interval overlaps, and skewed keys are split across several ranges. Only the range boundaries are broadcast.
"""

from base64 import b64encode

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    get,
    last,
    lit,
    sequence,
    struct,
    when,
)

from quarterhouse.llm.frames import complex_literal, pack_rows, unpack_rows
from quarterhouse.operators.columns import with_columns_evaluated_once
from quarterhouse.session import checkpoint_rows, get_shuffle_partitions

# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"
_MIN_TIE_BREAKER = -(2**63)
_SAMPLED_ROWS_PER_RANGE = 32


def with_prefix_stack(
    df: DataFrame, key: Column, tie_breaker: Column, prefixes: DataFrame
) -> DataFrame:
    """Add ``stack``, an array with the ``value`` of every ``prefix`` that matches the row's ``key``, longest last.

    Keys and prefixes must be non-null strings, and prefixes must be unique. ``tie_breaker`` is a bigint that is unique
    among rows with the same key. ``df`` is scanned three times, so it should be cheap to compute or materialised.
    """
    points = pack_rows(df, at=key.cast("binary"), tie=tie_breaker)
    start = col("prefix").cast("binary")
    intervals = prefixes.select(
        start.alias("at"), concat(start, lit(_MAX_KEY_SENTINEL)).alias("end"), "value"
    )
    boundaries = _sample_range_boundaries(
        points.select("at", "tie").union(intervals.select("at", lit(_MIN_TIE_BREAKER)))
    )
    range_ids = sequence(
        *[
            _find_range_index(col(endpoint), lit(_MIN_TIE_BREAKER), boundaries)
            for endpoint in ("at", "end")
        ]
    )
    push_events = checkpoint_rows(
        _with_stack_heights(intervals.withColumn("range", explode(range_ids)))
    )
    (max_height,) = push_events.agg(F.max("height")).first()

    points = with_columns_evaluated_once(points, at=col("at")).withColumn(
        "range", _find_range_index(col("at"), col("tie"), boundaries)
    )
    events = points.drop("tie").unionByName(push_events, allowMissingColumns=True)
    is_point = col("height").isNull()
    sweep_window = (
        Window.partitionBy("range")
        .orderBy("at", is_point)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_pushed = [
        last(
            when(col("height") == height, struct("end", "value")), ignorenulls=True
        ).over(sweep_window)
        for height in range(1, (max_height or 1) + 1)
    ]
    candidates_df = events.withColumn("pushed", array(*last_pushed)).where(is_point)
    return unpack_rows(
        candidates_df,
        stack=F.filter("pushed", lambda interval: col("at") < interval["end"])["value"],
    )


def _with_stack_heights(intervals: DataFrame) -> DataFrame:
    """Add the stack ``height`` after each interval is pushed, computed as a running count of starts minus ends."""
    starts = intervals.withColumn("step", lit(1))
    ends = intervals.select("range", col("end").alias("at"), lit(-1).alias("step"))
    height = F.sum("step").over(Window.partitionBy("range").orderBy("at"))
    endpoints = starts.unionByName(ends, allowMissingColumns=True).withColumn(
        "height", height
    )
    return endpoints.where(col("step") == 1).drop("step")


def _sample_range_boundaries(positions: DataFrame) -> list[dict]:
    """Return sorted boundaries for about one range per shuffle partition. Sampling affects load balance, not results."""
    num_ranges = get_shuffle_partitions(positions.sparkSession)
    fraction = min(
        1.0, _SAMPLED_ROWS_PER_RANGE * num_ranges / max(positions.count(), 1)
    )
    sample = sorted(positions.sample(fraction, seed=0).collect())
    step = max(1, len(sample) // num_ranges)
    return [
        {"at": b64encode(key).decode(), "tie": tie_breaker}
        for key, tie_breaker in sample[step::step]
    ]


def _find_range_index(
    key: Column, tie_breaker: Column, boundaries: list[dict]
) -> Column:
    """Return the number of boundaries less than or equal to ``(key, tie_breaker)``, using binary search."""
    position = struct(key.alias("at"), tie_breaker.alias("tie"))
    sorted_boundaries = complex_literal(
        boundaries, "array<struct<at binary, tie long>>"
    )
    strides = complex_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_boundaries, index + stride - 1) <= position, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
