"""Build a slowly changing dimension (SCD) Type 2 history from a log of states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from quarterhouse.operators.timeline import Timeline, adjacent_value, running_count


def versions(state_log: Timeline, tracked_cols: Sequence[str]) -> DataFrame:
    """Return one row per version of a key. A version starts at the key's first row and whenever ``tracked_cols`` change.

    Returns the key, ``version_no``, the tracked columns, ``valid_from``, ``valid_to`` and ``is_current``. The
    log's first order column is the effective time. Comparisons are null-safe, and NaN equals NaN.
    """
    state = struct(*tracked_cols)
    effective_time = col(state_log.order[0])
    version_starts = (
        state_log.scan(previous=adjacent_value(state))
        .where(~state.eqNullSafe(col("previous")))
        .scan(
            earlier_versions=running_count(lit(True)),
            valid_to=adjacent_value(effective_time).ahead(),
        )
    )
    return version_starts.rows().select(
        *state_log.keys,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        *tracked_cols,
        effective_time.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
