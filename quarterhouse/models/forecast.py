"""Forecast the four quarters of the next year.

A forecast is the last observed value plus a weighted sum of features derived from the series' history.
Features are scaled by the series' typical within-year variation so that weights can be shared across
series. One ridge regression is fitted per forecast year, quarter and series type, using earlier years
only. Spark aggregates the normal equations in one pass; only those sums are collected to the driver.
"""

from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    nanvl,
    posexplode,
    rint,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from quarterhouse.functions.numbers import finite_or_null
from quarterhouse.functions.periods import QUARTER_COLUMNS, QUARTERS
from quarterhouse.session import checkpoint_rows

FORECAST_FEATURES = ("to_usual_level", "to_year_level", "season", "drift")

_HISTORY_YEARS = 12
# Series above this ratio of absolute mean to scale are treated as non-stationary levels, others as mean-reverting rates.
_LEVEL_TO_SCALE_RATIO = 10
# Clip changes so that outliers, such as a misplaced decimal point, cannot dominate the weights or a forecast.
_MAX_SCALED_CHANGE = 5.0
# Changes are quantised to integer hundredths so that the weights do not depend on summation order.
_QUANTISATION_FACTOR = 100
_RIDGE_PENALTY = 10.0
_PRODUCT_INDEX_PAIRS = list(
    combinations_with_replacement(range(len(FORECAST_FEATURES) + 1), 2)
)


def backtest_forecasts(
    yearly_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Forecast each year in the inclusive range for every series whose previous year is complete.

    ``yearly_df`` holds the current values, with one row per series and year.
    """
    examples = checkpoint_rows(
        _build_examples(yearly_df.where(col("year") <= last_year)).where(
            col("year") <= last_year
        )
    )
    weights = _fit_weights(examples, range(first_year, last_year + 1))
    scaled_change = (
        sum(col("weights")[i] * col(name) for i, name in enumerate(FORECAST_FEATURES))
        / _QUANTISATION_FACTOR
    )
    forecast = coalesce(
        finite_or_null(col("baseline") + col("swing") * scaled_change), "baseline"
    )
    # Safe to broadcast: eight rows per forecast year, regardless of the number of series.
    with_weights = examples.join(broadcast(weights), ["year", "period", "is_level"])
    return with_weights.select(
        "series_id", "year", "period", forecast.alias("forecast"), "baseline", "actual"
    )


def _build_examples(yearly_df: DataFrame) -> DataFrame:
    """Build one row per quarter following a complete year, with point-in-time features and the target ``outcome``."""
    quarters = [col(name) for name in QUARTER_COLUMNS.values()]
    last_quarter = quarters[-1]
    level = sum(quarters) / 4
    yearly_scale = sum(F.abs(quarter - level) for quarter in quarters) / 2
    series_window = Window.partitionBy("series_id").orderBy("year")
    history_window = series_window.rowsBetween(1 - _HISTORY_YEARS, 0)
    next_year_values = when(
        lead("year").over(series_window) == col("year") + 1,
        lead(array(*quarters)).over(series_window),
    )

    def shrunk_mean(values: Column) -> Column:
        return F.sum(values).over(history_window) / (
            count(values).over(history_window) + 2
        )

    forecast_origins = yearly_df.select(
        "series_id",
        (col("year") + 1).alias("year"),
        last_quarter.alias("baseline"),
        level.alias("level"),
        avg(yearly_scale).over(history_window).alias("swing"),
        avg(level).over(history_window).alias("usual_level"),
        shrunk_mean(level - lag(level).over(series_window)).alias("yearly_drift"),
        array(*[shrunk_mean(quarter - level) for quarter in quarters]).alias("pattern"),
        next_year_values.alias("actuals"),
    ).where(col("level").isNotNull())
    quarter_idx = col("no")
    q4_seasonality = col("pattern")[3]
    adjusted_baseline = col("baseline") - q4_seasonality
    features = {
        "to_usual_level": col("usual_level") - adjusted_baseline,
        "to_year_level": col("level") - adjusted_baseline,
        "season": col("pattern")[quarter_idx] - q4_seasonality,
        "drift": col("yearly_drift"),
    }
    return forecast_origins.select(
        "*", posexplode(lit(list(QUARTERS))).alias("no", "period")
    ).select(
        "series_id",
        "year",
        "period",
        "baseline",
        "swing",
        col("actuals")[quarter_idx].alias("actual"),
        (F.abs("usual_level") > _LEVEL_TO_SCALE_RATIO * col("swing")).alias("is_level"),
        *[
            zeroifnull(_quantise_change(features[name])).alias(name)
            for name in FORECAST_FEATURES
        ],
        _quantise_change(col("actuals")[quarter_idx] - col("baseline")).alias(
            "outcome"
        ),
    )


def _quantise_change(change: Column) -> Column:
    scaled = nanvl(try_divide(change, "swing"), lit(None))
    return rint(
        signum(scaled)
        * least(F.abs(scaled), lit(_MAX_SCALED_CHANGE))
        * _QUANTISATION_FACTOR
    ).cast("int")


def _fit_weights(examples: DataFrame, forecast_years: range) -> DataFrame:
    """Fit ``weights`` for each forecast year, quarter and series type, giving eight rows per year."""
    terms = [col(name) for name in (*FORECAST_FEATURES, "outcome")]
    # Years before the first forecast are in every training set, so group them to bound the number of sums collected.
    year = greatest("year", lit(forecast_years.start - 1)).alias("year")
    groups = examples.where(col("outcome").isNotNull()).groupBy(
        year, "period", "is_level"
    )
    sums = groups.agg(
        array(*[F.sum(terms[i] * terms[j]) for i, j in _PRODUCT_INDEX_PAIRS]).alias(
            "products"
        )
    ).collect()
    weights = [
        (
            year,
            *segment,
            _solve_ridge(
                [
                    row
                    for row in sums
                    if row.year < year and (row.period, row.is_level) == segment
                ]
            ),
        )
        for year, segment in product(forecast_years, product(QUARTERS, (False, True)))
    ]
    table = pa.table(
        list(zip(*weights)), names=["year", "period", "is_level", "weights"]
    )
    return examples.sparkSession.createDataFrame(
        table, "year int, period string, is_level boolean, weights array<double>"
    )


def _solve_ridge(sums: list[Row]) -> list[float]:
    """Solve for ridge weights from cross-product sums. Empty input gives zero weights, i.e. the baseline forecast."""
    moments = np.zeros((len(FORECAST_FEATURES) + 1, len(FORECAST_FEATURES) + 1))
    for pair_idx, (i, j) in enumerate(_PRODUCT_INDEX_PAIRS):
        moments[i, j] = moments[j, i] = (
            sum(row.products[pair_idx] for row in sums) / _QUANTISATION_FACTOR**2
        )
    return np.linalg.solve(
        moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(FORECAST_FEATURES)),
        moments[:-1, -1],
    ).tolist()
