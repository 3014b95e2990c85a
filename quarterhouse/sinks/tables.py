"""Append-only Parquet tables.

Every write goes to a new subfolder and is committed once Spark creates its ``_SUCCESS`` marker there.
An incomplete write is never read, the previous table version stays readable, and nothing is deleted.
A commit may carry a label, such as a batch number, which makes an append or upsert idempotent.

A table may keep each file sorted. Key lookups then push range predicates down to the scan, so that Parquet
skips the row groups and pages that contain none of the requested keys.
"""

import math
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, array_min, col, count, lit, struct
from pyspark.sql.types import LongType, StructField, StructType

from quarterhouse.operators.ranking import latest_per_group
from quarterhouse.operators.skew import broadcast_if_small, lookup_join
from quarterhouse.session import checkpoint_rows, checkpoint_and_count
from quarterhouse.sinks.storage import Folder, escape_glob

_FULL, _PART = "full", "part"
_LABEL_PATTERN = r"[\w.]*"
_FOLDER_NAME_PATTERN = re.compile(rf"(\d+)-({_FULL}|{_PART})-({_LABEL_PATTERN})-\w+")
_WRITE_NO_COLUMN = "_write_no"
_PARTS_BEFORE_COMPACTION = 8
_MAX_LEADING_VALUES = 64
# Spark also evaluates the ranges on every scanned row, in one method that the JVM will not JIT-compile if too long.
_MAX_PUSHDOWN_RANGES = 5


class Commit(NamedTuple):
    """A completed write: either a full snapshot of the table or an incremental part."""

    number: int
    kind: str
    label: str
    path: str


class Table:
    """A table that supports full overwrites and appends."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.sorted_by = list(sorted_by)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )

    def writes(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list_commits(self.spark, self.location)

    def live_writes(self, as_of: Commit | None = None) -> list[Commit]:
        """Return the latest full snapshot and the incremental commits after it, optionally as of a given commit."""
        commits = [
            commit for commit in self.writes() if as_of is None or commit <= as_of
        ]
        return commits[len(superseded(commits)) :]

    def labels(self) -> set[str]:
        """Return the labels of all commits."""
        return {commit.label for commit in self.writes() if commit.label}

    def read(
        self, matching: DataFrame | None = None, as_of: Commit | None = None
    ) -> DataFrame:
        """Read the table, optionally semi-joined on all columns of ``matching``, whose rows must be distinct."""
        commits = self.live_writes(as_of)
        if commits and matching is not None:
            return self._looked_up(commits, checkpoint_rows(matching))
        return self.rows_of(*commits)

    def touched_by(self, commit: Commit, *columns: str) -> DataFrame:
        """Return the table rows that match any row of the commit on the given columns."""
        is_only_commit = self.writes() == [commit]
        return self.read(
            None if is_only_commit else self.rows_of(commit).select(*columns).distinct()
        )

    def rows_of(self, *commits: Commit) -> DataFrame:
        """Read the rows written by the given commits."""
        return self._scan(commits, self.schema)

    def replace(self, df: DataFrame, label: str = "") -> Commit:
        """Replace the table's contents with a new full snapshot."""
        return self._write(df, _FULL, label, self.writes())

    def append(self, df: DataFrame, label: str = "") -> Commit:
        """Append the rows, unless a commit with the same label already exists."""
        commits = self.writes()
        existing = [commit for commit in commits if label and commit.label == label]
        return existing[0] if existing else self._write(df, _PART, label, commits)

    def compact_if_due(self, read_rows: Callable[[], DataFrame] | None = None) -> None:
        """Compact the table once enough incremental commits exist and total at least half the size of the base commit.

        This keeps the rewrite cost proportional to the rows added. ``read_rows``, if given, supplies the new snapshot.
        """
        commits = self.live_writes()
        if len(commits) > _PARTS_BEFORE_COMPACTION and 2 * self._size(
            commits[1:]
        ) >= self._size(commits[:1]):
            self.replace((read_rows or self.read)().hint("rebalance"))

    def _looked_up(self, commits: Sequence[Commit], matching: DataFrame) -> DataFrame:
        """Look up the rows for ``matching``, which is evaluated several times and so should be checkpointed."""
        return self._restricted(self.rows_of(*commits), matching)

    def _restricted(self, df: DataFrame, matching: DataFrame) -> DataFrame:
        if sort_columns := [
            name for name in self.sorted_by if name in matching.columns
        ]:
            df = df.where(_build_key_range_filter(matching, sort_columns))
        return self._agreeing(df, matching).select(*df.columns)

    def _agreeing(self, df: DataFrame, matching: DataFrame) -> DataFrame:
        return lookup_join(df, matching, matching.columns, "left_semi")

    def _size(self, commits: Sequence[Commit]) -> int:
        return sum(Folder(self.spark, commit.path).size_bytes() for commit in commits)

    def _scan(self, commits: Sequence[Commit], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[escape_glob(commit.path) for commit in commits]
        )

    def _stored_form(self, df: DataFrame, commit_number: int) -> DataFrame:
        return df.to(self.schema)

    def _write(
        self, df: DataFrame, kind: str, label: str, previous_commits: Sequence[Commit]
    ) -> Commit:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label may hold letters, digits, underscores and dots, not {label!r}."
            )
        commit_number = (
            max((commit.number for commit in previous_commits), default=0) + 1
        )
        path = f"{self.location}/{commit_number:08d}-{kind}-{label}-{uuid.uuid4().hex[:12]}"
        output_df = self._stored_form(df, commit_number)
        writer = (
            output_df.sortWithinPartitions(*self.sorted_by)
            if self.sorted_by
            else output_df
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )
        return Commit(commit_number, kind, label, path)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads take each key from the latest commit that contains it, and upserts are compacted periodically.
    Keys must not be null. Files are sorted by key, so lead with a column that has low cardinality within a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        super().__init__(spark, location, schema, sorted_by=key)
        self.key = list(key)

    def read(
        self, matching: DataFrame | None = None, as_of: Commit | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally limited to the keys that match a row of ``matching``.

        ``matching`` has some or all of the key columns.
        """
        commits = self.live_writes(as_of)
        if len(commits) <= 1 or matching is not None:
            return super().read(matching, as_of)
        upserts_df = self._numbered(commits[1:])
        # If both sides of the union had the same partitioning, Spark 4.1 would rely on it in a later join, and fail
        # when reusing one of their shuffles.
        latest_df = self._newest(upserts_df).hint("rebalance")
        return latest_df.unionByName(
            self.rows_of(commits[0]).join(upserts_df, self.key, "left_anti")
        )

    def upsert(self, df: DataFrame, label: str = "") -> Commit:
        """Insert rows with new keys and replace rows with existing keys. Keys must be unique in ``df``."""
        commit = self.append(df, label)
        self.compact_if_due()
        return commit

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
    ) -> Commit | None:
        """Apply ``combine`` to the incoming rows and any stored rows with the same keys, then upsert the result.

        After the table's first commit, an empty batch returns None without reading or writing the table.
        """
        if (commits := self.live_writes()) and label not in self.labels():
            df, row_count = checkpoint_and_count(df, lit(True))
            if not row_count:
                return None
            df = combine(df, self._looked_up(commits, df.select(*self.key)))
        return self.upsert(df, label)

    def _looked_up(self, commits: Sequence[Commit], matching: DataFrame) -> DataFrame:
        if len(commits) == 1:
            return super()._looked_up(commits, matching)
        return self._newest(self._restricted(self._numbered(commits), matching))

    def _agreeing(self, df: DataFrame, matching: DataFrame) -> DataFrame:
        if set(matching.columns) != set(self.key):
            return super()._agreeing(df, matching)
        # A full key has at most one row per commit, so there is no need to scan the table for skewed keys.
        return df.join(broadcast_if_small(matching), self.key, "left_semi")

    def _numbered(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(
            commits,
            StructType([*self.schema, StructField(_WRITE_NO_COLUMN, LongType())]),
        )

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return latest_per_group(versioned_df, self.key, [_WRITE_NO_COLUMN]).drop(
            _WRITE_NO_COLUMN
        )

    def _stored_form(self, df: DataFrame, commit_number: int) -> DataFrame:
        return (
            super()
            ._stored_form(df, commit_number)
            .withColumn(_WRITE_NO_COLUMN, lit(commit_number).cast("bigint"))
        )


def list_commits(spark: SparkSession, location: str) -> list[Commit]:
    """List the commits of the table at ``location``, oldest first."""
    matches = map(
        _FOLDER_NAME_PATTERN.fullmatch,
        Folder(spark, location).subfolders_with("_SUCCESS"),
    )
    return sorted(
        Commit(int(match[1]), match[2], match[3], f"{location}/{match[0]}")
        for match in matches
        if match
    )


def superseded(commits: Sequence[Commit]) -> Sequence[Commit]:
    """Return the commits superseded by a later full snapshot. ``commits`` must be ordered oldest first."""
    return commits[
        : max(
            (index for index, commit in enumerate(commits) if commit.kind == _FULL),
            default=0,
        )
    ]


def superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the superseded commit folders of all tables directly under ``folder``."""
    locations = [
        f"{folder}/{name}" for name in sorted(Folder(spark, folder).subfolders())
    ]
    return [
        commit.path
        for location in locations
        for commit in superseded(list_commits(spark, location))
    ]


def _build_key_range_filter(keys_df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a range predicate that covers all the keys and can be pushed down to Parquet.

    If the leading column has low cardinality, each group of adjacent values gets its own ranges for the other columns.
    A series that is restated for all years then does not widen the ranges for years in which nothing else changed.
    """
    min_max = struct(
        *[array(F.min(name), F.max(name)).alias(name) for name in columns]
    ).alias("extremes")
    aggregates = [min_max, count("*").alias("key_count")]
    ranges = (
        keys_df.groupBy(columns[0])
        .agg(*aggregates)
        .orderBy(columns[0])
        .take(_MAX_LEADING_VALUES + 1)
    )
    if len(ranges) > _MAX_LEADING_VALUES:
        ranges = keys_df.agg(*aggregates).collect()

    def in_range(group: Sequence[Row], name: str) -> Column:
        bounds = lit(
            [bound for key_range in group for bound in key_range.extremes[name]]
        )
        return col(name).between(array_min(bounds), array_max(bounds))

    filters = [
        reduce(and_, [in_range(group, name) for name in columns])
        for group in _group_adjacent_ranges(ranges)
    ]
    return reduce(or_, filters, lit(False))


def _group_adjacent_ranges(ranges: Sequence[Row]) -> list[Sequence[Row]]:
    """Split the ranges into at most ``_MAX_PUSHDOWN_RANGES`` contiguous groups where ``key_count`` changes most."""
    splits = sorted(
        range(1, len(ranges)),
        key=lambda i: -abs(math.log(ranges[i].key_count / ranges[i - 1].key_count)),
    )
    bounds = sorted({0, *splits[: _MAX_PUSHDOWN_RANGES - 1], len(ranges)})
    return [ranges[start:stop] for start, stop in pairwise(bounds)]
