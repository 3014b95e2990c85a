"""Audit silver for issues that silently distort gold: duplicate keys, orphan keys, gaps and unit errors."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    median,
    try_divide,
    when,
    zeroifnull,
)

from quarterhouse.functions.numbers import round_to_six_decimals, read_int
from quarterhouse.functions.periods import (
    ANNUAL_AVERAGE,
    QUARTER_COLUMNS,
    is_quarter,
    period_of_index,
    quarter_index,
    year_of_index,
)
from quarterhouse.layers import current
from quarterhouse.operators.columns import tagged_union

# The upper quartile of the standard normal distribution, which makes a MAD-based score comparable to a z-score.
_NORMAL_QUARTILE = 0.6745


def count_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of how many keys are duplicated and how many of those have conflicting values."""

    def has_conflict(name: str) -> Column:
        return count(name).between(1, count("*") - 1) | ~F.min(name).eqNullSafe(
            F.max(name)
        )

    key_stats = df.groupBy(*key_columns).agg(
        count("*").alias("rows"),
        reduce(or_, map(has_conflict, value_columns)).alias("conflicting"),
    )
    return key_stats.agg(
        zeroifnull(F.sum("rows")).alias("row_count"),
        count("*").alias("key_count"),
        count_if(col("rows") > 1).alias("repeated_keys"),
        count_if("conflicting").alias("conflicting_keys"),
        zeroifnull(F.max("rows")).alias("max_rows_per_key"),
    )


def find_orphan_keys(
    observations: DataFrame, series: DataFrame, sectors: DataFrame, measures: DataFrame
) -> DataFrame:
    """Return IDs and codes with no match in the related table. Rows are pre-aggregated by key to avoid join skew."""

    def count_by_key(
        df: DataFrame, key_column: str, count_column: str = "row_count"
    ) -> DataFrame:
        return (
            df.select(col(key_column).alias("code"))
            .dropna()
            .groupBy("code")
            .agg(count("*").alias(count_column))
        )

    def find_unmatched(key_column: str, lookup: DataFrame) -> DataFrame:
        return count_by_key(series, key_column).join(
            lookup.select(col(key_column).alias("code")), "code", "left_anti"
        )

    series_ids = count_by_key(observations, "series_id", "observed").join(
        count_by_key(series, "series_id", "listed"), "code", "full"
    )
    finding = when(col("listed").isNull(), "UNKNOWN_SERIES").when(
        col("observed").isNull(), "UNUSED_SERIES"
    )
    series_ids = series_ids.select(
        finding.alias("finding"),
        "code",
        coalesce("observed", "listed").alias("row_count"),
    ).dropna()
    unmatched_codes = {
        "UNKNOWN_SECTOR": find_unmatched("sector_code", sectors),
        "UNKNOWN_MEASURE": find_unmatched("measure_code", measures),
    }
    return series_ids.unionByName(tagged_union("finding", **unmatched_codes))


def audit_year_coverage(observations: DataFrame, raw_series: DataFrame) -> DataFrame:
    """Compare each series' declared year range with the years present in its observations."""
    declared = current.entries(raw_series, "begin_year", "end_year").select(
        "series_id",
        read_int(col("begin_year")).alias("declared_begin"),
        read_int(col("end_year")).alias("declared_end"),
    )
    observed = observations.groupBy("series_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        count_distinct("year").alias("years_seen"),
    )
    begin = col("declared_begin")
    end = col("declared_end")
    year_count = col("years_seen")
    status = (
        when(year_count == 0, "NO_DATA")
        .when(begin.isNull() | end.isNull(), "UNDECLARED")
        .when((col("first_year") < begin) | (col("last_year") > end), "OUTSIDE")
        .when(year_count <= end.cast("bigint") - begin, "INCOMPLETE")
        .otherwise("COMPLETE")
    )
    return (
        declared.join(observed, "series_id", "left")
        .fillna(0, ["years_seen"])
        .withColumn("status", status)
    )


def reconcile_annual_averages(
    raw_observations: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare each published annual average with the mean of its four quarters, using the latest values."""
    pivoted = current.pivot_latest_by_year(
        raw_observations, {**QUARTER_COLUMNS, ANNUAL_AVERAGE: "published"}
    ).dropna(subset=["published"])
    mean = when(col("quarter_count") == 4, col("total_value") / 4)
    difference = round_to_six_decimals(col("published") - mean)
    status = (
        when(mean.isNull(), "INCOMPLETE")
        .when(F.abs(difference) > tolerance, "MISMATCH")
        .otherwise("MATCH")
    )
    return pivoted.select(
        "series_id",
        "year",
        "published",
        "quarter_count",
        round_to_six_decimals(mean).alias("quarter_mean"),
        difference.alias("difference"),
        status.alias("status"),
    )


def find_gaps(observations: DataFrame) -> DataFrame:
    """Return one row per run of missing quarters between two observed quarters."""
    quarter_columns = list(QUARTER_COLUMNS.values())
    grouped = (
        observations.where(is_quarter())
        .withColumn("index", quarter_index())
        .groupBy("series_id", "year")
    )
    period, index = col("period"), col("index")
    index_aggs = [
        F.max(when(period == quarter, index)).alias(name)
        for quarter, name in QUARTER_COLUMNS.items()
    ]
    last_index_before_year = lag(greatest(*quarter_columns)).over(
        Window.partitionBy("series_id").orderBy("year")
    )
    pivoted = grouped.agg(*index_aggs).withColumn("earlier", last_index_before_year)
    quarters = current.unpivot_quarters(
        pivoted,
        lambda i: {"previous": coalesce(*reversed(quarter_columns[:i]), "earlier")},
    )
    previous_index = col("previous")
    gap_size = col("value") - previous_index - 1
    return quarters.where(gap_size > 0).select(
        "series_id",
        year_of_index(previous_index).alias("after_year"),
        period_of_index(previous_index).alias("after_period"),
        col("year").alias("before_year"),
        col("period").alias("before_period"),
        gap_size.alias("missing_quarters"),
    )


def find_outliers(
    pivoted_years: DataFrame, min_values: int = 12, threshold: float = 3.5
) -> DataFrame:
    """Return the latest quarterly values whose absolute modified z-score, using exact medians, exceeds the threshold."""
    series_window = Window.partitionBy("series_id")
    deviation = col("value") - col("series_median")
    scored = (
        current.unpivot_quarters(pivoted_years.repartition("series_id"))
        .withColumns(
            {
                "values": count("*").over(series_window),
                "series_median": median("value").over(series_window),
            }
        )
        .where(col("values") >= min_values)
        .withColumn("series_mad", median(F.abs(deviation)).over(series_window))
        .withColumn("score", try_divide(_NORMAL_QUARTILE * deviation, "series_mad"))
    )
    # Rounding is expensive, so pre-filter to the few scores near or above the threshold.
    candidates = scored.where(F.abs("score") > threshold - 1)
    return candidates.where(round_to_six_decimals(F.abs("score")) > threshold).drop(
        "values"
    )
