"""The current view of silver: the latest release of every observation and the latest metadata of every series.

A series has at most four current quarters per year, regardless of how often it is revised. All grouping,
sorting and joining by series starts from this view, which keeps group sizes bounded.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline_outer,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from quarterhouse.functions.numbers import finite_or_null
from quarterhouse.functions.periods import FIRST_QUARTER, QUARTER_COLUMNS, QUARTERS
from quarterhouse.layers import silver
from quarterhouse.operators.ranking import latest_per_group

OBSERVATION_KEY = ("series_id", "year", "period")
RELEASE_ORDER = ("released_at", "line_id")


def get_releases(
    raw: DataFrame, *extra_cols: str, periods: Collection[str] | None = None
) -> DataFrame:
    """Return cleaned observations with their release ordering columns, optionally filtered to ``periods``.

    Input that is already typed comes from a stored clean table and is not cleaned again.
    """
    # Spark evaluates predicates in the order given, so apply the cheap filter before cleaning.
    period_filter = (
        col("period").isNotNull() if periods is None else trim("period").isin(*periods)
    )
    clean = silver.observations if ("year", "string") in raw.dtypes else silver.typed
    return clean(raw.where(period_filter), *RELEASE_ORDER, *extra_cols)


def latest_finite_value(predicate: Column, *other_predicates: Column) -> Column:
    """Aggregate to the value of the latest release matching any predicate, or null if that value is not finite.

    Spark buffers and shuffles one release per predicate, regardless of how many aggregate columns use it.
    """
    latest_releases = [
        F.max(when(condition, struct(*RELEASE_ORDER, "value")))
        for condition in (predicate, *other_predicates)
    ]
    return finite_or_null(
        (greatest(*latest_releases) if other_predicates else latest_releases[0]).value
    )


def pivot_latest_by_year(
    raw: DataFrame, period_cols: Mapping[str, str] = QUARTER_COLUMNS
) -> DataFrame:
    """Pivot to one row per series and year, with a column for each period's latest value (null if not finite).

    ``quarter_count`` counts the non-null quarters, possibly 0, and ``total_value`` sums them. The wide format has
    a quarter as many rows to shuffle and sort as the long format. Also supports streaming DataFrames.
    """
    latest_values = [
        latest_finite_value(col("period") == period).alias(name)
        for period, name in period_cols.items()
    ]
    wide = (
        get_releases(raw, periods=period_cols)
        .groupBy("series_id", "year")
        .agg(*latest_values)
    )
    return wide.withColumns(
        {
            "total_value": sum(zeroifnull(name) for name in QUARTER_COLUMNS.values()),
            "quarter_count": sum(
                col(name).isNotNull().cast("int") for name in QUARTER_COLUMNS.values()
            ),
        }
    )


def get_complete_years(raw: DataFrame) -> DataFrame:
    """Return the rows of :func:`pivot_latest_by_year` that have all four quarters."""
    return pivot_latest_by_year(raw).where(col("quarter_count") == len(QUARTERS))


def unpivot_quarters(
    wide: DataFrame,
    get_extra_cols: Callable[[int], Mapping[str, Column]] = lambda index: {},
) -> DataFrame:
    """Unpivot :func:`pivot_latest_by_year`-style rows to one ``period`` and ``value`` row per non-null quarter.

    ``get_extra_cols`` returns additional columns for a quarter index from 0 to 3.
    """

    def build_quarter_struct(index: int, period: str) -> Column:
        columns = {
            "period": lit(period),
            "value": col(QUARTER_COLUMNS[period]),
            **get_extra_cols(index),
        }
        return struct(*[column.alias(name) for name, column in columns.items()])

    quarter_structs = array(
        *[build_quarter_struct(index, period) for index, period in enumerate(QUARTERS)]
    )
    return wide.select("series_id", "year", inline_outer(quarter_structs)).where(
        col("value").isNotNull()
    )


def get_first_quarters(raw: DataFrame) -> DataFrame:
    """Return the latest first-quarter ``value`` per series and year, dropping rows where it is not finite."""
    by_series_year = get_releases(raw, periods=[FIRST_QUARTER]).groupBy(
        "series_id", "year"
    )
    return by_series_year.agg(latest_finite_value(lit(True)).alias("value")).where(
        col("value").isNotNull()
    )


def entries(raw_series: DataFrame, *columns: str) -> DataFrame:
    """Return the trimmed ``columns`` from each series' latest metadata entry."""
    return latest_per_group(
        silver.series(raw_series), ["series_id"], ["entry_id"]
    ).select("series_id", *columns)


def join_series_codes(
    df: DataFrame, raw_series: DataFrame, *code_cols: str
) -> DataFrame:
    """Join ``code_cols`` from the latest metadata to yearly or quarterly rows, dropping series missing any code."""
    return df.join(entries(raw_series, *code_cols).dropna(), "series_id")


def filter_by_series_code(
    df: DataFrame, raw_series: DataFrame, code_col: str, code: str
) -> DataFrame:
    """Filter yearly or quarterly rows to the series whose latest metadata has ``code`` in ``code_col``.

    Spark may push a semi join below the upstream aggregation and then shuffle all releases of a series into one
    task. An inner join is not pushed down, and returns the same rows because each series has one latest entry.
    """
    return (
        join_series_codes(df, raw_series, code_col)
        .where(col(code_col) == code)
        .drop(code_col)
    )
