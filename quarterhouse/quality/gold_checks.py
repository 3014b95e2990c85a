"""Gold table checks: DataFrame/SQL parity, and best years distorted by duplicate raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, zeroifnull

from quarterhouse.layers import current, gold, silver
from quarterhouse.operators.columns import tagged_union

# Floating-point tolerances: sums and means vary with task completion order by at most about this much.
_ABSOLUTE_ERROR, _RELATIVE_ERROR = 1e-6, 1e-9


def compare_tables(
    first_df: DataFrame, second_df: DataFrame, approx_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row with each table's row count and the number of row groups that differ.

    Rows are grouped by all columns except ``approx_cols``, which are compared within a floating-point tolerance.
    Row and column order are ignored, but duplicate counts must match.
    """
    exact_cols = [name for name in first_df.columns if name not in approx_cols]
    is_first = col("side") == "first"
    first_count = count_if(is_first)
    second_count = count_if(~is_first)
    is_match = first_count == second_count
    for name in approx_cols:
        low, high = F.min(name), F.max(name)
        is_close = high - low < _ABSOLUTE_ERROR + _RELATIVE_ERROR * least(
            F.abs(low), F.abs(high)
        )
        is_match &= count(name).isin(0, count("*")) & (low.eqNullSafe(high) | is_close)
    groups = tagged_union("side", first=first_df, second=second_df).groupBy(*exact_cols)
    groups = groups.agg(
        first_count.alias("first_rows"),
        second_count.alias("second_rows"),
        is_match.alias("agrees"),
    )
    return groups.agg(
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("first_rows", "second_rows")
        ],
        count_if(~col("agrees")).alias("differences"),
    )


def find_distorted_best_years(raw_df: DataFrame) -> DataFrame:
    """Return series whose best year in gold differs from the one computed from the latest finite values.

    Gold sums every delivered row, so it favors years that were restated often or contain a NaN.
    """
    gold_df = gold.best_years(gold.yearly_totals(silver.observations(raw_df))).toDF(
        "series_id", "gold_year", "gold_total"
    )
    current_df = gold.best_years(
        current.pivot_latest_by_year(raw_df).where(col("quarter_count") > 0)
    ).select(
        "series_id",
        col("year").alias("current_year"),
        col("total_value").alias("current_total"),
    )
    return gold_df.join(current_df, "series_id", "left").where(
        ~col("gold_year").eqNullSafe(col("current_year"))
    )
