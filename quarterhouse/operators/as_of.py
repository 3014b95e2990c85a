"""As-of join: match each row to the latest lookup row at or before it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from quarterhouse.operators.skew import lookup_join
from quarterhouse.operators.timeline import Timeline, nearest_non_null
from quarterhouse.session import checkpoint_rows


def as_of_join(df: DataFrame, lookup: DataFrame, on: str, output_col: str) -> DataFrame:
    """Add the struct ``output_col``: the ``lookup`` row with the greatest ``on`` <= the row's value, or null if none.

    The join key ``on`` must be non-null, and unique in ``lookup``. Matching runs on distinct key values only, so a
    hot key costs no more than any other.
    """
    lookup_structs = lookup.select(on, struct(*lookup.columns).alias(output_col))
    all_keys = checkpoint_rows(
        df.select(on)
        .distinct()
        .join(lookup_structs, on, "full")
        .withColumn("axis", lit(0))
    )
    forward_filled = (
        Timeline.of(all_keys, ["axis"], [on])
        .scan(earlier=nearest_non_null(col(output_col)))
        .rows()
    )
    latest_matches = checkpoint_rows(
        forward_filled.select(on, coalesce(output_col, "earlier").alias(output_col))
    )
    return lookup_join(df, latest_matches, [on]).select(*df.columns, output_col)
