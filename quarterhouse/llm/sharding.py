"""K-d tree sharding: shards are balanced by byte size, and each covers one bounding box in metadata space.

The tree is built level by level. Each node is split along its widest dimension at the exact byte-weighted median,
found by iterative histogram refinement. Only partial aggregates are shuffled, and one row per node is collected.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from quarterhouse.llm.frames import complex_literal, with_running_total
from quarterhouse.operators.columns import with_columns_evaluated_once
from quarterhouse.session import checkpoint_rows

# A row's split key packs its relative position in the node's range (high bits) with a tie-breaker hash (low bits).
_POSITION_BITS = 30
_TIE_BREAKER_BITS = 32
_KEY_LIMIT = 2 ** (_POSITION_BITS + _TIE_BREAKER_BITS)
_HISTOGRAM_BINS = 4096


@dataclass(frozen=True)
class Split:
    """Split rule: rows go left if their key on ``dimension``, scaled over ``[low, low + width]``, is below ``cut``."""

    dimension: int = 0
    low: float = 0.0
    width: float = 0.0
    cut: int = _KEY_LIMIT


class KdTree:
    """A fitted k-d tree that partitions the metadata space into ``shards`` bounding boxes.

    Each node covers a contiguous range of shard ids. Its node id is the midpoint of that range (the first shard of its
    right subtree). ``splits`` is indexed by node id.
    """

    def __init__(self, point: Column, tie: Column, shards: int):
        self._point, self._tie = point, tie
        self.shards = shards
        self.splits = [Split()] * shards
        self.depth = 0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        dimensions: Sequence[Column],
        size: Column,
        row_id: Column,
        *,
        target_bytes: int | None = None,
        shards: int | None = None,
    ) -> "KdTree":
        """Fit a tree with either about ``target_bytes`` per leaf or exactly ``shards`` leaves.

        A shard's size deviates from the mean by at most roughly its largest row, even on skewed data, because ties are
        broken by the hash of ``row_id``. Rows with the same id and metadata share a shard. Numeric dimensions are
        normalised by their global range, with null, NaN and infinity sorted lowest. Other types are ordered by hash,
        with null as a regular value. Null sizes and sizes below 1 count as 1. With too few rows, some shards are empty.
        """
        if (
            (target_bytes is None) == (shards is None)
            or (shards or target_bytes or 0) < 1
            or not dimensions
        ):
            raise ValueError(
                "Give at least one dimension, and either a positive target_bytes or number of shards."
            )
        data_types = [field.dataType for field in df.select(*dimensions).schema]
        point = array(*map(_coordinate, dimensions, data_types))
        tie = shiftrightunsigned(xxhash64(row_id), 64 - _TIE_BREAKER_BITS)
        weight = greatest(size, lit(1))
        points_df = checkpoint_rows(
            df.select(
                point.alias("point"),
                tie.alias("tie"),
                weight.cast("long").alias("size"),
            )
        )
        if shards is None:
            shards = max(
                1, -(-(points_df.agg(F.sum("size")).first()[0] or 0) // target_bytes)
            )
        tree, root_widths = cls(point, tie, shards), None
        while 2**tree.depth < shards:
            node_points_df = tree._in_open_nodes(points_df)
            boxes = _collect_bounding_boxes(node_points_df, len(dimensions))
            root_widths = root_widths or next((box.widths for box in boxes), None)
            for box in boxes:
                relative_widths = [
                    width / (root_width or 1)
                    for width, root_width in zip(box.widths, root_widths)
                ]
                widest_dim = relative_widths.index(max(relative_widths))
                tree.splits[box.node] = Split(
                    widest_dim, box.lows[widest_dim], box.widths[widest_dim]
                )
            keyed_df = node_points_df.withColumn(
                "key", _split_key(col("point"), col("tie"), tree._split_of(col("node")))
            )
            left_bytes = {
                box.node: box.bytes * (box.leaves // 2) // box.leaves for box in boxes
            }
            for node_id, split_point in _find_weighted_split_points(
                keyed_df, left_bytes
            ).items():
                tree.splits[node_id] = replace(tree.splits[node_id], cut=split_point)
            tree.depth += 1
        return tree

    def assign(self, df: DataFrame) -> DataFrame:
        """Add or replace ``shard`` without a shuffle. Rows unseen during fitting go to the nearest bounding box."""
        return df.withColumn("shard", self._descend(self._point, self._tie)["first"])

    def write(self, df: DataFrame, path: str) -> None:
        """Write Parquet to a new directory, partitioned by ``shard``. Large shards are written by multiple tasks."""
        self.assign(df).hint("rebalance", "shard").write.partitionBy("shard").parquet(
            path
        )

    def _split_of(self, node_id: Column) -> Column:
        split_type = "array<struct<dimension int, low double, width double, cut long>>"
        return complex_literal([asdict(split) for split in self.splits], split_type)[
            node_id
        ]

    def _descend(self, point: Column, tie: Column) -> Column:
        """Return the ``first`` shard and number of ``leaves`` of the node a row reaches at the current depth."""

        def make_node(first_shard: Column, n_leaves: Column) -> Column:
            return struct(first_shard.alias("first"), n_leaves.alias("leaves"))

        def select_child(node: Column, _: Column) -> Column:
            first_shard = node["first"]
            n_leaves = node["leaves"]
            n_left = shiftright(node["leaves"], 1)
            split = self._split_of(first_shard + n_left)
            goes_left = (n_left > 0) & (_split_key(point, tie, split) < split["cut"])
            return when(goes_left, make_node(first_shard, n_left)).otherwise(
                make_node(first_shard + n_left, n_leaves - n_left)
            )

        return aggregate(
            array_repeat(lit(0), self.depth),
            make_node(lit(0), lit(self.shards)),
            select_child,
        )

    def _in_open_nodes(self, points_df: DataFrame) -> DataFrame:
        assigned_df = with_columns_evaluated_once(
            points_df, at=self._descend(col("point"), col("tie"))
        )
        node_id = col("at.first") + shiftright("at.leaves", 1)
        return assigned_df.where(col("at.leaves") > 1).select(
            *points_df.columns, node_id.alias("node"), "at.leaves"
        )


def with_slots(sharded_df: DataFrame, row_id: Column) -> DataFrame:
    """Add or replace ``slot``, a zero-based row number within each ``shard``, in deterministic pseudorandom order."""
    return with_running_total(
        sharded_df, "slot", lit(1), col("shard"), [xxhash64(row_id), row_id]
    )


def _coordinate(value: Column, data_type: object) -> Column:
    if not isinstance(data_type, NumericType):
        return xxhash64(value).cast("double")
    # Halve the values so that the difference between two finite values cannot overflow.
    return when(F.abs(value.cast("double")) < float("inf"), value.cast("double") / 2)


def _split_key(point: Column, tie: Column, split: Column) -> Column:
    fraction = zeroifnull(
        try_divide(point[split["dimension"]] - split["low"], split["width"])
    )
    position = (
        least(greatest(fraction, lit(0.0)), lit(1.0)) * (2**_POSITION_BITS - 1)
    ).cast("long")
    return shiftleft(position, _TIE_BREAKER_BITS) + tie


def _collect_bounding_boxes(node_points_df: DataFrame, n_dimensions: int) -> list[Row]:
    coords = [col("point")[dim] for dim in range(n_dimensions)]
    lower_bounds = array(*[zeroifnull(F.min(coord)) for coord in coords])
    widths = array(*[zeroifnull(F.max(coord) - F.min(coord)) for coord in coords])
    grouped = node_points_df.groupBy("node", "leaves")
    return grouped.agg(
        F.sum("size").alias("bytes"), lower_bounds.alias("lows"), widths.alias("widths")
    ).collect()


def _find_weighted_split_points(
    keyed_df: DataFrame, left_bytes: dict[int, int]
) -> dict[int, int]:
    """Find the split key for each node such that the total size of rows below it is closest to ``left_bytes``."""
    searches = {
        node_id: {"low": 0, "high": _KEY_LIMIT, "wanted": target}
        for node_id, target in left_bytes.items()
    }
    key = col("key")
    low = col("search.low")
    high = col("search.high")
    split_points = {}
    while searches:
        searches_by_node = [
            searches.get(node_id) for node_id in range(max(searches) + 1)
        ]
        search = get(
            complex_literal(
                searches_by_node, "array<struct<low long, high long, wanted long>>"
            ),
            "node",
        )
        bin_idx = floor((key - low) / (high - low + 1) * _HISTOGRAM_BINS)
        histogram_df = (
            keyed_df.withColumn("search", search)
            .where(key.between(low, high))
            .groupBy("node", "search.wanted", bin_idx.alias("bin"))
            .agg(
                F.sum("size").alias("bytes"),
                F.min(key).alias("low"),
                F.max(key).alias("high"),
            )
        )
        preceding_bytes = F.sum("bytes").over(
            Window.partitionBy("node").orderBy("bin")
        ) - col("bytes")
        remaining_df = histogram_df.withColumn(
            "wanted", col("wanted") - preceding_bytes
        )
        searches = {}
        for target_bin in remaining_df.where(
            col("wanted").between(0, col("bytes") - 1)
        ).collect():
            if target_bin.low == target_bin.high:
                split_points[target_bin.node] = target_bin.low + (
                    2 * target_bin.wanted >= target_bin.bytes
                )
            else:
                searches[target_bin.node] = {
                    "low": target_bin.low,
                    "high": target_bin.high,
                    "wanted": target_bin.wanted,
                }
    return split_points
