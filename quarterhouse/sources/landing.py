"""Landing area that stores downloaded files byte for byte under their source paths.

A manifest inside the area records each file's size, hash and provenance. Its entries are reconciled with storage before
deciding what to write, so unchanged files are never rewritten and missing or modified files are detected.
"""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    md5,
    regexp_replace,
    sequence,
    struct,
    substr,
    url_decode,
    url_encode,
    zeroifnull,
)
from pyspark.sql.types import StructType

from quarterhouse.config import MEBIBYTE, Settings
from quarterhouse.functions.paths import kind_of
from quarterhouse.functions.text import byte_size
from quarterhouse.operators.columns import tagged_union, union_all
from quarterhouse.operators.skew import broadcast_if_small
from quarterhouse.session import checkpoint_rows, checkpoint_and_count, overridden
from quarterhouse.sinks.storage import Folder, escape_glob
from quarterhouse.sinks.tables import KeyedTable
from quarterhouse.sources import landing_tasks
from quarterhouse.sources.flat_files import FlatFiles, as_single_split, is_of_kind
from quarterhouse.sources.inputs import file_stream_options

cloudpickle.register_pickle_by_value(landing_tasks)

DIRECTORY, POPULATION = "directory", "population"

_BYTES_PER_TASK = 128 * MEBIBYTE
_FILES_PER_TASK = 2000
_DISTRIBUTED_LISTING_LEVELS = 4
_LISTING_SCHEMA = "stored_path string, length bigint"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# File provenance: the source download and the last seen hash of the file's snapshot row.
_ORIGIN_SCHEMA = "response_id bigint, snapshot_md5 string"
_ENTRY_SCHEMA = f"file_path string, size_bytes bigint, md5 string, modified_ns bigint, error string, {_ORIGIN_SCHEMA}"


class _Load(NamedTuple):
    tasks: int
    has_large_files: bool


class LandingArea:
    """File storage for a single source. The root folder is created if it does not exist."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._piece_bytes = Settings(spark).whole_file_bytes
        self._root = Folder(spark, root)
        self._root.create()
        self._entries = KeyedTable(
            spark, f"{root}/_manifest", _ENTRY_SCHEMA, ["file_path"]
        )

    def __str__(self) -> str:
        return self._root.path

    @classmethod
    def of_source(
        cls, spark: SparkSession, source: str, landing_root: str | None = None
    ) -> "LandingArea":
        """Return the source's landing area under ``landing_root``, which defaults to the configured root."""
        return cls(spark, f"{landing_root or Settings(spark).landing_root}/{source}")

    def is_new(self) -> bool:
        """Return whether the manifest has never been written to."""
        return not self._entries.writes()

    def store(self, files: DataFrame) -> DataFrame | None:
        """Atomically write each row's ``content`` to its ``file_path``, skipping unchanged files.

        Optional ``response_id`` and ``snapshot_md5`` columns are recorded in the manifest. A failed write does not block
        other files. Returns the failed files with their ``error``, or None if there were no failures.
        """
        return self._land(files, may_replace=lit(True))

    def restore(
        self, snapshot: DataFrame, content_col: str = "content"
    ) -> "LandingArea":
        """Restore files from a snapshot table if they are missing or their snapshot row changed since last seen.

        Other files are left untouched, so an unchanged snapshot never overwrites a download.
        """
        files = snapshot.select(
            "file_path",
            col(content_col).alias("content"),
            md5(content_col).alias("snapshot_md5"),
        )
        is_outdated = (col("snapshot_md5") != col("landed.snapshot_md5")) | col(
            "landed.error"
        ).isNotNull()
        if (failed_writes := self._land(files, may_replace=is_outdated)) is not None:
            raise OSError(
                "Could not restore {file_path}: {error}".format(
                    **failed_writes.first().asDict()
                )
            )
        return self

    def manifest(self) -> DataFrame:
        """Return each file's ``size_bytes`` and ``md5`` as of its last write or check."""
        return _filter_existing_files(self._entries.read())

    def check(self, paths: DataFrame) -> DataFrame:
        """Return up-to-date manifest entries for the paths that exist. ``file_path`` values must be distinct."""
        return _filter_existing_files(self._checked(paths))

    def documents(self) -> DataFrame:
        """Read every non-empty file as a row of ``file_path`` and ``body``."""
        files = self._files()
        return self._whole(files, self._measure(files).tasks).withColumnRenamed(
            "content", "body"
        )

    def flat_files(self, *kinds: str, numbered: bool = False) -> FlatFiles:
        """Read tab-separated files of the given kinds: small files whole, large files as parallel splits.

        Large files only get a ``line_no`` when ``numbered`` is set, which requires an extra pass.
        """
        return self._opened(self._files().where(is_of_kind(*kinds)), kinds, numbered)

    def inventory(self, *kinds: str) -> DataFrame:
        """Return the current ``file_path``, ``length`` and ``md5`` of non-empty files of the given kinds."""
        files = self._files().where(is_of_kind(*kinds))
        return files.join(self.check(files).drop("size_bytes"), "file_path")

    def chosen_files(self, inventory: DataFrame, *kinds: str) -> FlatFiles:
        """Read only the files in the given subset of :meth:`inventory`."""
        return self._opened(inventory, kinds, numbered=False)

    def arrivals(self, *kinds: str) -> DataFrame:
        """Return a stream with one row per file of the given kinds. Pass its batches to :meth:`arrived_files`."""
        reader = self.spark.readStream.options(
            **file_stream_options(self.spark), **_recursive_read_options(kinds)
        )
        files = self._with_paths(
            reader.load(escape_glob(self._root.path), "binaryFile", _FILE_SCHEMA)
        )
        files = files.where(is_of_kind(*kinds))
        is_small = col("length") <= self._piece_bytes
        return files.where(is_small).unionByName(
            files.where(~is_small).drop("content"), allowMissingColumns=True
        )

    def arrived_files(self, batch_df: DataFrame) -> FlatFiles:
        """Read the files in one micro-batch of :meth:`arrivals`, with line numbers."""
        splits = self._pieces(batch_df, self._measure(batch_df), numbered=True)
        return FlatFiles.of_pieces(splits.withColumn("file_kind", kind_of("file_path")))

    def listing_per_core(self) -> AbstractContextManager:
        """Return a context manager in which Spark lists files with one task per core instead of one per folder."""
        return overridden(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": self._cores},
        )

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _checked(self, paths: DataFrame) -> DataFrame:
        """Return an entry per path, reconciled with storage, and upsert any corrections into the manifest."""
        entries = paths.select("file_path").join(
            self._entries.read(), "file_path", "left"
        )
        entries = entries.withColumn("stale", lit(False)).repartition(
            self._cores, "file_path"
        )
        reconciled = entries.mapInArrow(
            partial(landing_tasks.check_files, self._root.uri),
            entries.schema.toNullable(),
        )
        reconciled, stale_count = checkpoint_and_count(reconciled, col("stale"))
        if stale_count:
            self._entries.upsert(reconciled.where("stale"))
        return reconciled.drop("stale")

    def _land(self, files: DataFrame, may_replace: Column) -> DataFrame | None:
        """Write missing files, and overwrite changed files whose ``landed`` entry satisfies ``may_replace``."""
        missing_fields = [
            field
            for field in StructType.fromDDL(_ORIGIN_SCHEMA)
            if field.name not in files.columns
        ]
        files = files.withColumns(
            {"size_bytes": byte_size("content"), "md5": md5("content")}
        )
        files = files.select(
            "*",
            *[
                lit(None).cast(field.dataType).alias(field.name)
                for field in missing_fields
            ],
        )
        if self._root.is_empty():
            return self._write(files)
        incoming = checkpoint_rows(files.select("file_path", "md5", "snapshot_md5"))
        joined = incoming.join(
            self._checked(incoming).select("file_path", struct("*").alias("landed")),
            "file_path",
        )
        needs_write = col("landed.md5").isNull() | (
            (col("md5") != col("landed.md5")) & may_replace
        ).eqNullSafe(True)
        snapshot_md5 = coalesce("snapshot_md5", "landed.snapshot_md5")
        changed = joined.where(
            needs_write | ~snapshot_md5.eqNullSafe(col("landed.snapshot_md5"))
        )
        changed = checkpoint_rows(
            changed.select(
                col("landed").withField("snapshot_md5", snapshot_md5), needs_write
            )
        )
        to_write, metadata_only = [
            changed.toDF("entry", "due").where(cond).select("entry.*")
            for cond in ("due", "not due")
        ]
        if not metadata_only.isEmpty():
            self._entries.upsert(metadata_only)
        if to_write.isEmpty():
            return None
        to_write = broadcast_if_small(to_write.select("file_path", "snapshot_md5"))
        return self._write(files.drop("snapshot_md5").join(to_write, "file_path"))

    def _write(self, files: DataFrame) -> DataFrame | None:
        # Each write blocks on I/O, so repartition for parallelism unless the scan already has enough partitions.
        if files.rdd.getNumPartitions() <= 2 * self._cores:
            files = files.repartition(self._cores, "file_path")
        schema = StructType(
            [
                *files.drop("content").schema,
                *StructType.fromDDL("modified_ns bigint, error string"),
            ]
        )
        results = files.mapInArrow(
            partial(landing_tasks.write_files, self._root.uri), schema.toNullable()
        )
        metrics = Observation()
        commit = self._entries.upsert(
            results.observe(metrics, count("error").alias("failures"))
        )
        if not metrics.get["failures"]:
            return None
        failed_writes = self._entries.rows_of(commit).where(col("error").isNotNull())
        self._checked(failed_writes)
        return failed_writes

    def _files(self) -> DataFrame:
        """List the ``stored_path``, ``length`` and ``file_path`` of every non-empty file currently in storage.

        Executors list folders breadth-first and checkpoint each level, so the listing is never collected to the driver.
        """
        # Seed from an RDD, whose size Spark treats as unknown. Any plan built on a literal row would look broadcastable.
        folders = self.spark.createDataFrame(
            self.spark.sparkContext.parallelize([("",)], 1), "stored_path string"
        )
        levels, is_folder = [], col("length").isNull()
        for depth in range(_DISTRIBUTED_LISTING_LEVELS + 1):
            list_level = partial(
                landing_tasks.list_folders,
                self._root.uri,
                depth == _DISTRIBUTED_LISTING_LEVELS,
            )
            entries, num_subfolders = checkpoint_and_count(
                folders.mapInArrow(list_level, _LISTING_SCHEMA), is_folder
            )
            levels.append(entries)
            if not num_subfolders:
                break
            num_tasks = max(
                min(self._cores, num_subfolders),
                math.ceil(num_subfolders / _FILES_PER_TASK),
            )
            folders = entries.where(is_folder).repartition(num_tasks)
        return (
            union_all(levels)
            .where(col("length") > 0)
            .withColumn("file_path", _unescape_path(col("stored_path")))
        )

    def _with_paths(self, files: DataFrame) -> DataFrame:
        """Add each file's root-relative ``stored_path`` and its unescaped ``file_path``."""
        stored_path = substr("path", lit(len(self._root.path) + 2))
        return files.withColumns(
            {"stored_path": stored_path, "file_path": _unescape_path(stored_path)}
        )

    def _measure(self, files: DataFrame) -> _Load:
        """Estimate the task count from file count and total size, and check whether any file needs splitting."""
        size_aggs = [zeroifnull(F.sum("length")), zeroifnull(F.max("length"))]
        num_files, total_bytes, max_bytes = (
            files.select("length")
            .coalesce(self._cores)
            .agg(count("*"), *size_aggs)
            .first()
        )
        num_tasks = max(
            self._cores,
            math.ceil(num_files / _FILES_PER_TASK + total_bytes / _BYTES_PER_TASK),
        )
        return _Load(num_tasks, has_large_files=max_bytes > self._piece_bytes)

    def _opened(
        self, files: DataFrame, kinds: tuple[str, ...], numbered: bool
    ) -> FlatFiles:
        workload = self._measure(files)
        # Use one union branch per kind, so a filter on the kind prunes the other branches without reading their files.
        splits_by_kind = {
            kind: self._pieces(files.where(is_of_kind(kind)), workload, numbered)
            for kind in kinds
        }
        return FlatFiles.of_pieces(tagged_union("file_kind", **splits_by_kind))

    def _whole(self, files: DataFrame, num_tasks: int) -> DataFrame:
        """Return each ``file_path`` with its full ``content``. Rows from a stream already include the content."""
        if "content" in files.columns:
            return files.select("file_path", _content_as_text()).coalesce(num_tasks)
        paths = files.select("file_path", "stored_path").repartition(num_tasks)
        return self._extended(landing_tasks.read_files, paths, "content binary").select(
            "file_path", _content_as_text()
        )

    def _pieces(self, files: DataFrame, workload: _Load, numbered: bool) -> DataFrame:
        is_small = col("length") <= self._piece_bytes
        small_files = as_single_split(
            self._whole(files.where(is_small), workload.tasks)
        )
        if not workload.has_large_files:
            return small_files
        return small_files.unionByName(
            self._read_in_tasks(files.where(~is_small), workload.tasks, numbered)
        )

    def _read_in_tasks(
        self, files: DataFrame, num_tasks: int, numbered: bool
    ) -> DataFrame:
        """Read files as parallel byte-range splits. If ``numbered``, first compute each split's line offset."""
        start = explode(
            sequence(lit(0), col("length") - 1, lit(self._piece_bytes))
        ).alias("start")
        splits = files.select(
            "file_path",
            "stored_path",
            start,
            lit(None).cast("int").alias("skipped_lines"),
        )
        splits = splits.withColumn("stop", col("start") + self._piece_bytes)
        if numbered:
            line_counts = self._extended(
                landing_tasks.count_lines,
                splits.repartition(num_tasks),
                "line_count bigint",
            )
            running_total = F.sum("line_count").over(
                Window.partitionBy("stored_path").orderBy("start")
            )
            splits = line_counts.withColumn(
                "skipped_lines", running_total - col("line_count")
            )
        contents = self._extended(
            landing_tasks.read_pieces, splits.repartition(num_tasks), "content binary"
        )
        return contents.select(
            "file_path", "start", "skipped_lines", _content_as_text()
        )

    def _extended(
        self, add_column: Callable, df: DataFrame, column_ddl: str
    ) -> DataFrame:
        schema = StructType([*df.schema, *StructType.fromDDL(column_ddl)])
        return df.mapInArrow(partial(add_column, self._root.uri), schema)


def _recursive_read_options(kinds: tuple[str, ...]) -> dict[str, str]:
    """Return options to recursively read files whose names contain one of ``kinds``, or all files if it is empty."""
    return {"recursiveFileLookup": "true", "pathGlobFilter": f"*{{{','.join(kinds)}}}*"}


def _filter_existing_files(entries: DataFrame) -> DataFrame:
    return entries.where(col("modified_ns").isNotNull()).select(
        "file_path", "size_bytes", "md5"
    )


def _content_as_text() -> Column:
    return col("content").cast("string")


def _unescape_path(stored_path: Column) -> Column:
    """Reverse the escaping that :func:`landing_tasks.stored_name` applies to each path segment."""
    encoded = url_encode(regexp_replace(stored_path, r"~(?=/|\z)", ""))
    return url_decode(regexp_replace(encoded, "%7E([0-7][0-9A-F])", "%$1"))
