"""Per-series least-squares regressions and correlations, using built-ins that support partial aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    regr_intercept,
    regr_r2,
    regr_slope,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from quarterhouse.analytics.population import MILLION
from quarterhouse.functions.periods import quarter_index
from quarterhouse.operators.skew import lookup_join


def trends(
    quarterly_df: DataFrame, origin_year: int = 2017, min_values: int = 8
) -> DataFrame:
    """Fit a linear trend per series: slope per year, level at the start of the origin year and R-squared."""
    trends_df = _fit_linear_regression(
        quarterly_df, quarter_index() / 4 - origin_year, min_values
    )
    return trends_df.withColumnsRenamed(
        {"pair_count": "value_count", "intercept": f"level_{origin_year}"}
    )


def regress_on_population(
    values_df: DataFrame, national_df: DataFrame, min_pairs: int = 5
) -> DataFrame:
    """Regress each series' values on the national population (in millions) of the same year."""
    return _fit_linear_regression(
        lookup_join(values_df, national_df, ["year"], "inner"),
        col("population") / MILLION,
        min_pairs,
    )


def compute_correlations(
    quarterly_df: DataFrame, target_df: DataFrame, min_pairs: int = 8
) -> DataFrame:
    """Compute each series' Pearson correlation with a single target series, pairing values by quarter."""
    target_df = target_df.select("year", "period", col("value").alias("target"))
    joined_df = lookup_join(quarterly_df, target_df, ["year", "period"])
    x = col("target")
    y = when(col("target").isNotNull(), col("value"))
    # Spark's built-in corr raises an error on a constant series in ANSI mode.
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    is_defined = (count(x) >= min_pairs) & _has_variance(x) & _has_variance(y)
    return joined_df.groupBy("series_id").agg(
        count(x).alias("pair_count"), when(is_defined, clamped).alias("correlation")
    )


def _fit_linear_regression(df: DataFrame, x: Column, min_pairs: int) -> DataFrame:
    """Regress ``value`` on ``x`` for each series with at least ``min_pairs`` rows and a non-constant ``x``."""
    y = col("value")
    regression_df = df.groupBy("series_id").agg(
        count("*").alias("pair_count"),
        when(_has_variance(y), regr_slope(y, x)).otherwise(0.0).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
        when(_has_variance(y), regr_r2(y, x)).alias("r_squared"),
        _has_variance(x).alias("has_spread"),
    )
    return regression_df.where(
        col("has_spread") & (col("pair_count") >= min_pairs)
    ).drop("has_spread")


def _has_variance(column: Column) -> Column:
    return F.min(column) < F.max(column)
