"""Gold layer: the three analytical tables, computed from silver.

Inputs are not deduplicated: duplicates and revisions are all included, and duplicate join keys multiply rows.
The audits in :mod:`quarterhouse.quality` report where that happens.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, concat_ws, lit, stddev_samp, when

from quarterhouse.functions.numbers import round_to_six_decimals
from quarterhouse.functions.periods import FIRST_QUARTER, is_quarter
from quarterhouse.operators.ranking import first_per_group
from quarterhouse.operators.skew import fan_out_join, lookup_join, never_broadcast

# Inclusive year range for the population statistics.
STATISTICS_YEARS = (2013, 2018)
TITLE_SEPARATOR = " - "


def population_stats(
    population: DataFrame, year_range: tuple[int, int] = STATISTICS_YEARS
) -> DataFrame:
    """Return one row with the mean and sample standard deviation of the population values in ``year_range``."""
    return population.where(col("year").between(*year_range)).agg(
        *population_stat_columns(col("population"))
    )


def population_stat_columns(population: Column) -> list[Column]:
    """Return the ``mean_population`` and ``stddev_population`` aggregate expressions."""
    return [
        avg(population).alias("mean_population"),
        stddev_samp(population).alias("stddev_population"),
    ]


def yearly_totals(observations: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the quarterly values per series and year. Map-side aggregation mitigates skew from hot series."""
    by_series_year = observations.where(is_quarter()).groupBy(
        *scope_cols, "series_id", "year"
    )
    return by_series_year.agg(F.sum("value").alias("total_value"))


def highest_total_first(tie_breaker: str = "year") -> list[Column]:
    """Return the sort order: total rounded to six decimals descending (NaN first), then ``tie_breaker`` ascending."""
    return [round_to_six_decimals("total_value").desc(), asc(tie_breaker)]


def best_years(totals: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Return each series' row with the highest ``total_value``, breaking ties by earliest year."""
    return first_per_group(totals, [*scope_cols, "series_id"], highest_total_first())


def series_title() -> Column:
    """Concatenate the ``industry`` and ``measure`` labels, skipping nulls."""
    return concat_ws(TITLE_SEPARATOR, "industry", "measure")


def build_labelled_best_years(
    observations: DataFrame,
    series: DataFrame,
    sectors: DataFrame,
    measures: DataFrame,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each series' best year with its labels. IDs and codes are only meaningful within ``scope_cols``.

    For a single publication, Spark broadcasts the lookup tables if their files are small, and otherwise splits
    skewed partitions adaptively. Scoped lookup tables grow with the number of publications, so they are shuffled.
    """
    best = best_years(yearly_totals(observations, scope_cols), scope_cols)
    codes = series.select(
        *scope_cols,
        "series_id",
        "sector_code",
        "measure_code",
        lit(True).alias("listed")
    )
    measures = measures.select(
        *scope_cols, "measure_code", col("measure_text").alias("measure")
    )
    sectors = sectors.select(
        *scope_cols, "sector_code", col("sector_name").alias("industry")
    )
    if scope_cols:
        codes, measures, sectors = map(never_broadcast, (codes, measures, sectors))
    return (
        fan_out_join(best, codes, [*scope_cols, "series_id"])
        .join(measures, [*scope_cols, "measure_code"], "left")
        .join(sectors, [*scope_cols, "sector_code"], "left")
        .select(
            *best.columns,
            "measure",
            "industry",
            when(col("listed"), series_title()).alias("series_title")
        )
    )


def get_national_population(population: DataFrame, document_path: str) -> DataFrame:
    """Return the year and population of each record in the national document."""
    return population.where(col("file_path") == document_path).select(
        "year", "population"
    )


def join_first_quarters_with_population(
    observations: DataFrame,
    population: DataFrame,
    series_id: str,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Left join one series' first-quarter observations to all population records for the same year."""
    first_quarters = observations.where(col("series_id") == series_id).where(
        col("period") == FIRST_QUARTER
    )
    joined = lookup_join(first_quarters, population, ["year"])
    return joined.select(
        *scope_cols,
        "year",
        "series_id",
        "period",
        "value",
        "footnote_codes",
        "population"
    )
