"""Skew-tolerant ordered window functions.

A standard window sorts all rows of a key in one task. A timeline range-partitions each hot key into
consecutive slices, evaluates the window within each slice, and joins in one row that aggregates the
preceding slices. All other keys use a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from quarterhouse.operators.skew import broadcast_if_small, build_hot_key_filter
from quarterhouse.session import checkpoint_rows, get_shuffle_partitions

_SLICE, _BEYOND = "_slice", "_beyond"


@dataclass(frozen=True)
class Fold:
    """An aggregate of ``value`` over a key's preceding rows that can be merged across slices.

    ``combine`` merges the partial result from a row's own slice with the result carried over from other slices.
    A ``positional`` fold depends on row order; a ``next_door`` fold reads only the adjacent row (lag or lead).
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    positional: bool = False
    next_door: bool = False
    looks_ahead: bool = False

    def ahead(self) -> "Fold":
        """Return the same fold over the following rows."""
        return replace(self, looks_ahead=True)

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Build the window expression for this fold."""
        window = Window.partitionBy(*partition_by)
        if self.next_door:
            return lag(self.value, -1 if self.looks_ahead else 1).over(
                window.orderBy(*order_by)
            )
        ordered_window = window.orderBy(
            *map(desc if self.looks_ahead else asc, order_by)
        )
        return self.aggregate(self.value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        """Build the partial aggregate for a whole slice."""
        if not self.positional:
            return self.aggregate(self.value)
        select_nearest = min_by if self.looks_ahead else max_by
        return select_nearest(
            self.value, when(self.value.isNotNull(), struct(*order_by))
        )


def nearest_non_null(value: Column) -> Fold:
    """Build a fold that returns the nearest non-null value."""
    return Fold(
        value, lambda values: last(values, ignorenulls=True), coalesce, positional=True
    )


def adjacent_value(value: Column) -> Fold:
    """Build a fold that returns the adjacent row's value, which must be non-null. Looking ahead needs no extra sort."""
    return replace(nearest_non_null(value), next_door=True)


def running_max(value: Column) -> Fold:
    """Build a fold that returns the running maximum."""
    return Fold(value, F.max, greatest)


def running_count(condition: Column) -> Fold:
    """Build a fold that counts the rows matching ``condition``."""
    return Fold(
        condition.cast("bigint"),
        F.sum,
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. ``sliced`` holds the rows of hot keys, if any, and ``ordinary`` holds the rest."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        approx_keys_df: DataFrame | None = None,
    ) -> "Timeline":
        """Order the rows of each key, nulls first. Keys must be non-null, and only duplicates may tie in ``order``.

        If ``df`` is expensive to compute, pass a cheaper ``approx_keys_df`` for hot key detection.
        """
        is_hot = build_hot_key_filter(
            df if approx_keys_df is None else approx_keys_df, keys
        )
        if is_hot is None:
            return cls(keys, order, df)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        # Use the source partition ID as a tiebreaker so that even large runs of duplicates are split.
        hot_df = df.where(is_hot).withColumn(_SLICE, spark_partition_id())
        hot_df = hot_df.repartitionByRange(
            num_partitions, *keys, *order, _SLICE
        ).withColumn(_SLICE, spark_partition_id())
        # Range bounds are sampled, so checkpoint to give every consumer the same slices. Repartition by slice ID,
        # because hash partitioning would put several slices in the same partition.
        return cls(
            keys,
            order,
            df.where(~is_hot),
            checkpoint_rows(hot_df).repartitionById(num_partitions, _SLICE),
        )

    def scan(self, **folds: Fold) -> "Timeline":
        """Add one column per fold. A fold that depends on another's output must go in a later scan."""
        window_cols = {
            name: fold.combine(fold.over(self.keys, self.order), lit(None))
            for name, fold in folds.items()
        }
        sliced = None if self.sliced is None else self._scan_slices(folds)
        return replace(
            self, ordinary=self.ordinary.withColumns(window_cols), sliced=sliced
        )

    def where(self, condition: Column) -> "Timeline":
        """Filter rows by ``condition``."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE))
        )

    def _scan_slices(self, folds: Mapping[str, Fold]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        summaries = self.sliced.groupBy(*slice_keys).agg(
            *[fold.summary(self.order).alias(name) for name, fold in folds.items()]
        )
        # A key has at most one slice per shuffle partition, so this window is small.
        carry_cols = {
            name: replace(fold, value=col(name)).over(self.keys, [_SLICE])
            for name, fold in folds.items()
        }
        carry_df = checkpoint_rows(
            summaries.withColumns(carry_cols).select(
                *slice_keys, struct(*folds).alias(_BEYOND)
            )
        )
        local_df = self.sliced.withColumns(
            {name: fold.over(slice_keys, self.order) for name, fold in folds.items()}
        )
        combined_cols = {
            name: fold.combine(col(name), col(_BEYOND)[name])
            for name, fold in folds.items()
        }
        return (
            local_df.join(broadcast_if_small(carry_df), slice_keys, "left")
            .withColumns(combined_cols)
            .drop(_BEYOND)
        )
