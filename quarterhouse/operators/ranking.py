"""Select the top N rows per group.

Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle. Each map task
therefore shuffles only its local top N rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

_RANK_COLUMN = "_place"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row of each group."""
    return top_per_group(df, keys, order_by, 1, _RANK_COLUMN).drop(_RANK_COLUMN)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row of each group, ranked by the ``order_by`` columns in descending order."""
    return first_per_group(df, keys, [desc(name) for name in order_by])
