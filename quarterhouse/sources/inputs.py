"""Readers for the input tables, each stored in a data folder as a file or folder named ``<name>.parquet``."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, least, lit

from quarterhouse.config import Settings
from quarterhouse.session import clone_session, get_shuffle_partitions
from quarterhouse.sinks.storage import Folder

# Tables whose schema is fixed by the loader. The series metadata and lookup tables are excluded
# because their columns depend on what the publisher sent.
SCHEMAS = {
    "raw_observations": (
        "line_id bigint, series_id string, year string, period string, value string, footnote_codes string, "
        "delivery_id bigint, released_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "expected_columns": "file_kind string, schema_version int, column_no int, column_name string, required boolean",
    "landed_files": "file_path string, modified_at timestamp_ntz, content string",
    "listing_pages": (
        "listing_id bigint, folder string, url string, fetched_at timestamp_ntz, http_status int, html string"
    ),
    "file_responses": (
        "response_id bigint, listing_id bigint, file_path string, fetched_at timestamp_ntz, "
        "head_status int, content_length string, get_status int, body string"
    ),
    "population_documents": "file_path string, modified_at timestamp_ntz, body string",
    "population_responses": (
        "response_id bigint, file_path string, fetched_at timestamp_ntz, http_status int, body string"
    ),
}
_MIN_STORED_BYTES_PER_TASK = 200_000
# Rows are several times larger in a shuffle than in Parquet. Adaptive execution coalesces excess partitions.
_SHUFFLE_PARTITIONS_PER_SPLIT = 4
_MAX_FILES_PER_SPLIT = 16
# Every task that shares a row group decodes all of it.
_MAX_TASKS_PER_ROW_GROUP = 8
# Adjacent rows mostly belong to one series, so keeping them together allows partial aggregation before the shuffle.
_ROUND_ROBIN_BLOCK_ROWS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def size_session_for_table(
    spark: SparkSession, data_dir: str, name: str
) -> SparkSession:
    """Return a session for grouping or sorting a whole input table, with parallelism scaled to the table's size.

    By default, Spark grows one split per core up to 128 MB, and that much Parquet can hold twenty million
    observations. If the table is small enough, the given session is returned. That session is never modified.
    """
    return _size_session_for_path(spark, f"{data_dir}/{name}.parquet")


def read_for_grouping(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for a full aggregation or sort, using the session from :func:`size_session_for_table`."""
    df = read_table(size_session_for_table(spark, data_dir, name), data_dir, name)
    return _split_large_row_groups(df, f"{data_dir}/{name}.parquet")


def read_for_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current observations if configured, else all raw ones. Both hold each observation's latest release."""
    if path := Settings(spark).current_observations:
        return _split_large_row_groups(
            _size_session_for_path(spark, path).read.parquet(path), path
        )
    return read_for_grouping(spark, data_dir, "raw_observations")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of whole pages, files or documents, partitioned for parsing every row.

    The text compresses so well that Spark would assign seconds of parsing to a single task. A small table is
    therefore repartitioned by its id, the first column. A table with more splits than cores is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores:
        return df
    num_tasks = min(
        num_cores,
        Folder(spark, f"{data_dir}/{name}.parquet").size_bytes()
        // _MIN_STORED_BYTES_PER_TASK,
    )
    return df.repartition(num_tasks, df.columns[0]) if num_tasks > 2 else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Stream the files added to an input table, regardless of their age. ``schema`` overrides the default schema."""
    return (
        spark.readStream.schema(schema or SCHEMAS[name]).options(
            **file_stream_options(spark)
        )
        # A streaming path must be a folder or a glob; the braces let the table be a single file too.
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return options that limit micro-batch size and keep Spark from ignoring files that are over a week old."""
    return {
        "maxBytesPerTrigger": str(Settings(spark).batch_bytes),
        "maxFileAge": "36500d",
    }


def _size_session_for_path(spark: SparkSession, path: str) -> SparkSession:
    task_bytes = Settings(spark).task_bytes
    num_splits = math.ceil(Folder(spark, path).matched_bytes() / task_bytes)
    if num_splits <= spark.sparkContext.defaultParallelism:
        return spark
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // _MAX_FILES_PER_SPLIT,
        "spark.sql.shuffle.partitions": max(
            get_shuffle_partitions(spark), _SHUFFLE_PARTITIONS_PER_SPLIT * num_splits
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        # If every partition on one side of a join is this small, a shuffled hash join avoids sorting the other side.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": task_bytes,
    }
    return clone_session(spark, conf_overrides)


def _split_large_row_groups(scan_df: DataFrame, path: str) -> DataFrame:
    """Return all rows of a Parquet scan, distributing each oversized row group round-robin across several tasks.

    However small the splits are, Spark assigns a whole row group to one task, and it writes groups of up to 128 MB.
    """
    task_bytes = Settings(scan_df.sparkSession).task_bytes
    if Folder(scan_df.sparkSession, path).matched_bytes() < 2 * task_bytes:
        return scan_df
    ideal_tasks = floor(col("_metadata.file_size") / task_bytes)
    max_tasks = min(
        _estimate_max_split_bytes(scan_df.where(ideal_tasks > 1)) // task_bytes,
        _MAX_TASKS_PER_ROW_GROUP,
    )
    if max_tasks < 2:
        return scan_df
    num_tasks = greatest(lit(1), least(ideal_tasks, lit(max_tasks)))
    task_index = floor(col("_metadata.row_index") / _ROUND_ROBIN_BLOCK_ROWS) % num_tasks
    # Spark uses the first predicate for file pruning, so a small file is still read only once.
    return reduce(
        DataFrame.union,
        [scan_df.where((num_tasks > i) & (task_index == i)) for i in range(max_tasks)],
    )


def _estimate_max_split_bytes(scan_df: DataFrame) -> int:
    """Estimate the on-disk bytes that the largest split actually reads, from its share of its file's row blocks."""
    sample_df = scan_df.where(col("_metadata.row_index") % _ROUND_ROBIN_BLOCK_ROWS == 0)
    splits_df = sample_df.groupBy(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"
    ).count()
    max_split_bytes = ceil(F.max("count") / F.sum("count") * col("file_size"))
    files_df = splits_df.groupBy("file_path", "file_size").agg(
        max_split_bytes.alias("bytes")
    )
    return files_df.agg(F.max("bytes")).first()[0] or 0
