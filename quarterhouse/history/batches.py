"""Incremental, exactly-once loading of a growing table into a store, batched by arrival time range.

Progress is tracked per input file, with one streaming checkpoint per time range. The ranges are only filters: a file
added later is picked up regardless of its row timestamps, and a processed file is never read again.
"""

from collections.abc import Callable, Iterable
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quarterhouse.streaming.runner import process_available_batches

# Half-open [start, end) range of arrival times; None means unbounded.
TimeRange = tuple[datetime | None, datetime | None]


def split_time_ranges(years: Iterable[int]) -> list[TimeRange]:
    """Return contiguous time ranges split at the start of each given year. The first and last are open-ended."""
    return list(
        pairwise([None, *[datetime(year, 1, 1) for year in sorted(set(years))], None])
    )


def filter_landed_between(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows where ``start <= landed_at < end``. A bound of None is ignored."""
    if start is not None:
        df = df.where(col("landed_at") >= _timestamp_literal(start))
    if end is not None:
        df = df.where(col("landed_at") < _timestamp_literal(end))
    return df


def process_new_rows(
    df: DataFrame,
    bounds: TimeRange,
    folder: str,
    merge: Callable[[DataFrame, str], object],
    skip_empty: bool = True,
) -> None:
    """Pass the rows from unprocessed files that landed within ``bounds`` to ``merge``, in labelled batches.

    After a restart, an unfinished batch is replayed with the same rows and label. Skipping empty batches costs
    a scan of all new files outside the range, so disable ``skip_empty`` if ``merge`` already skips them.
    """
    name = "landed_" + "_to_".join(
        "any" if bound is None else f"{bound:%Y%m%d}" for bound in bounds
    )

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        if not (skip_empty and batch_df.isEmpty()):
            merge(batch_df, f"{name}.{batch_label}")

    process_available_batches(
        filter_landed_between(df, *bounds), f"{folder}/{name}", merge_batch, once=True
    )


def _timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
