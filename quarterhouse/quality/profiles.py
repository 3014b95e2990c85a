"""Data profiling of raw observations to inform new cleaning and plausibility rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    percentile_approx,
    trim,
    when,
    xxhash64,
)

from quarterhouse.functions.numbers import is_double, is_finite, is_int
from quarterhouse.functions.periods import is_quarter, month_label, month_of
from quarterhouse.layers import bronze, current
from quarterhouse.operators.skew import lookup_join

# 2**14 registers give a standard error of 0.8 percent and use at most 16 KiB.
_SKETCH_PRECISION = 14
# The maximum rank error is the group size divided by this value.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (1, 25, 50, 75, 99)


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts and maximum length per raw column and landing month."""
    with_month_df = raw_df.withColumn("month", month_of("landed_at"))
    unpivoted_df = with_month_df.unpivot(
        "month", list(bronze.DATA_COLUMNS), "column_name", "text"
    )
    # Pre-aggregate by value to get an exact distinct count and evaluate each distinct value only once.
    value_counts_df = unpivoted_df.groupBy("month", "column_name", "text").agg(
        count("*").alias("rows")
    )
    text, trimmed = col("text"), trim("text")
    conditions = {
        "null_count": text.isNull(),
        "blank_count": trimmed == "",
        "padded_count": (trimmed != "") & (trimmed != text),
    }
    profile_df = value_counts_df.groupBy("month", "column_name").agg(
        F.sum("rows").alias("row_count"),
        *[
            F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ],
        count(text).alias("distinct_count"),
        F.max(length(text)).alias("max_length"),
    )
    return profile_df.withColumn("month", month_label("month")).withColumnRenamed(
        "month", "landed_month"
    )


def find_frequent_invalid_values(
    raw_df: DataFrame, min_percent: float = 2
) -> DataFrame:
    """Return exact counts of the strings that make up at least ``min_percent`` of unparseable years or values."""
    validators = {"year": is_int, "value": is_double}
    invalid_df = raw_df.select(
        *[
            when(~is_valid(col(name)), trim(name)).alias(name)
            for name, is_valid in validators.items()
        ]
    )
    unpivoted_df = invalid_df.unpivot(
        [], list(validators), "column_name", "bad_text"
    ).dropna()
    counts_df = unpivoted_df.groupBy("column_name", "bad_text").agg(
        count("*").alias("row_estimate")
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("row_estimate").alias("bad_total")
    )
    # The totals are safe to broadcast: at most two rows, one per column.
    joined_df = counts_df.join(broadcast(totals_df), "column_name")
    return joined_df.where(col("row_estimate") * 100 >= col("bad_total") * min_percent)


def build_monthly_series_sketches(raw_df: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog ``sketch`` of series ids for each landing ``month``."""
    # Sketches ignore empty strings, so hash the ids to make sure an empty id is counted.
    sketch = hll_sketch_agg(xxhash64(trim("series_id")), _SKETCH_PRECISION)
    by_month = raw_df.dropna(subset=["series_id"]).groupBy(
        month_of("landed_at").alias("month")
    )
    return by_month.agg(count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_series_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct series per month, per year and overall."""
    spans = array(month_label("month"), date_format("month", "yyyy"), lit("all"))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    by_span = sketches_df.withColumn("span", explode(spans)).groupBy("span")
    return by_span.agg(
        F.sum("row_count").alias("row_count"), estimate.alias("series_estimate")
    )


def estimate_value_quantiles(
    observations_df: DataFrame, raw_series_df: DataFrame
) -> DataFrame:
    """Estimate quantiles of finite quarterly values per measure and unit, using mergeable summaries."""
    values_df = observations_df.where(is_quarter() & is_finite("value")).select(
        "series_id", "value"
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in _PERCENTILES], _QUANTILE_ACCURACY
    )
    codes_df = current.entries(raw_series_df, "measure_code", "duration_code").dropna()
    return (
        lookup_join(values_df, codes_df, ["series_id"], "inner")
        .groupBy("measure_code", "duration_code")
        .agg(
            count("*").alias("value_count"),
            *[
                quantiles[i].alias(f"p{percentile:02d}")
                for i, percentile in enumerate(_PERCENTILES)
            ],
        )
    )
