"""Quarterly time series transformations.

The input holds current values with one row per series and year, so each window partition is bounded by the
number of years. The output has one row per quarter. Missing values are never forward-filled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lead, try_divide, when

from quarterhouse.functions.periods import QUARTER_COLUMNS
from quarterhouse.layers.current import unpivot_quarters

_MIN_GROWTH_BASE = 0.000001
_TREND_WEIGHTS = (1, 2, 2, 2, 1)


def compute_growth_rates(yearly_df: DataFrame) -> DataFrame:
    """Compute each value's quarter-over-quarter change, year-over-year change and trailing four-quarter mean."""
    values = _unpack_quarters("year_before") + _current_year_quarters()

    def build_growth_columns(quarter_idx: int) -> dict[str, Column]:
        prev_year_value, *trailing_values = values[quarter_idx : quarter_idx + 5]
        value = trailing_values[-1]
        return {
            "quarter_change": value - trailing_values[-2],
            "year_change": value - prev_year_value,
            "year_change_pct": try_divide(
                100 * (value - prev_year_value), F.abs(prev_year_value)
            ),
            "four_quarter_mean": sum(trailing_values) / 4,
        }

    return unpivot_quarters(
        yearly_df.withColumn("year_before", _adjacent_year_quarters(-1)),
        build_growth_columns,
    )


def rebased(yearly_df: DataFrame, base_year: int) -> DataFrame:
    """Add each series' base-year mean and express each value as a percentage of it. Requires a complete base year."""
    base_mean = when(col("year") == base_year, sum(_current_year_quarters()) / 4)
    with_base_df = yearly_df.withColumn(
        "base_value", F.max(base_mean).over(Window.partitionBy("series_id"))
    )
    base = col("base_value")
    divisor = when(base >= _MIN_GROWTH_BASE, base)
    return unpivot_quarters(
        with_base_df,
        lambda i: {
            "base_value": base,
            "rebased": 100 * _current_year_quarters()[i] / divisor,
        },
    )


def apply_seasonal_adjustment(yearly_df: DataFrame) -> DataFrame:
    """Apply classical additive decomposition, adding ``trend``, ``seasonal_part`` and ``adjusted`` columns.

    The trend is a centred, weighted five-quarter moving average. Each quarter's seasonal effect is its mean
    detrended value, shifted so that the four effects sum to zero.
    """
    current_year_values = _current_year_quarters()
    trends = _unpack_quarters("trends")
    effects = _unpack_quarters("effects")
    values = (
        _unpack_quarters("year_before")[2:]
        + current_year_values
        + _unpack_quarters("year_after")[:2]
    )
    weighted_sums = [
        sum(weight * value for weight, value in zip(_TREND_WEIGHTS, values[i:]))
        for i in range(4)
    ]
    series_window = Window.partitionBy("series_id")
    decomposed_df = (
        yearly_df.withColumns(
            {
                "year_before": _adjacent_year_quarters(-1),
                "year_after": _adjacent_year_quarters(1),
            }
        )
        .withColumn(
            "trends", array(*[total / sum(_TREND_WEIGHTS) for total in weighted_sums])
        )
        .withColumn(
            "effects",
            array(
                *[
                    avg(value - trend).over(series_window)
                    for value, trend in zip(current_year_values, trends)
                ]
            ),
        )
    )

    def build_component_columns(quarter_idx: int) -> dict[str, Column]:
        seasonal_part = effects[quarter_idx] - sum(effects) / 4
        return {
            "trend": trends[quarter_idx],
            "seasonal_part": seasonal_part,
            "adjusted": current_year_values[quarter_idx] - seasonal_part,
        }

    return unpivot_quarters(decomposed_df, build_component_columns)


def _current_year_quarters() -> list[Column]:
    return [col(name) for name in QUARTER_COLUMNS.values()]


def _unpack_quarters(array_col: str) -> list[Column]:
    return [col(array_col)[i] for i in range(4)]


def _adjacent_year_quarters(offset: int) -> Column:
    """Return the four quarterly values of the next (1) or previous (-1) calendar year, or null if it is missing."""
    series_window = Window.partitionBy("series_id").orderBy("year")
    is_adjacent = (
        lead("year", offset).over(series_window) == col("year").cast("bigint") + offset
    )
    return when(
        is_adjacent, lead(array(*_current_year_quarters()), offset).over(series_window)
    )
