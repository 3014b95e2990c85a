"""Analytics jobs. Each takes a Spark session and the input table directory.

A "current" value is the latest release for a quarter, provided that it is finite.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from quarterhouse.analytics import dimensions, fits, population, quarterly, totals
from quarterhouse.config import Settings
from quarterhouse.layers import current, silver
from quarterhouse.session import checkpoint_rows, parses_documents
from quarterhouse.sinks.warehouse import TableSpec, Warehouse
from quarterhouse.sources.inputs import (
    read_for_current_values,
    read_for_parsing,
    read_table,
    read_tables,
)

# Series metadata codes for the index-level unit and for series that are not seasonally adjusted.
INDEX_LEVEL = "3"
UNADJUSTED = "U"

SERIES_LABELS = TableSpec(
    "gold_series_labels", "Exactly one row per series, with its codes and its title."
)


def series_label_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a dimension table with exactly one readable title per series, safe to join without fan-out.

    Codes come from each series' latest metadata entry. If a code has several labels, the minimum is used and the
    series is flagged as ``ambiguous``.
    """
    raw_series, raw_sectors, raw_measures = read_tables(
        spark, data_dir, "raw_series", "raw_sectors", "raw_measures"
    )
    labels_df = dimensions.labels(
        raw_series, silver.sectors(raw_sectors), silver.measures(raw_measures)
    )
    return Warehouse(spark).replace(SERIES_LABELS, labels_df)


def series_successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each discontinued series to its final successor, flagging cycles and dangling references.

    The ``outcome`` is CURRENT if there is no successor, REPLACED if the chain ends at a known series, UNKNOWN if it
    ends at an ID without metadata, and LOOP if it runs into a cycle.
    """
    return dimensions.resolve_final_successors(
        read_table(spark, data_dir, "raw_series")
    )


def yearly_totals_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly totals underlying the best-year table, pivoted to one column per quarter.

    As in the gold layer, duplicates and revisions are included. ``row_count`` is the number of rows in each total.
    """
    return totals.pivot_by_quarter(
        silver.observations(read_table(spark, data_dir, "raw_observations"))
    )


def top_complete_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' top three complete years, using current values to avoid double-counting revisions.

    Only years with all four quarters are ranked. Ties are broken by earliest year.
    """
    return totals.get_top_years(
        current.get_complete_years(read_for_current_values(spark, data_dir))
    )


def top_series_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five series with the highest totals for each sector, unit and year.

    Totals use current values from complete years only. Ties are broken by lowest series ID.
    """
    raw_df = read_for_current_values(spark, data_dir)
    raw_series = read_table(spark, data_dir, "raw_series")
    return totals.get_top_series(current.get_complete_years(raw_df), raw_series)


def sector_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current values by sector, by measure, by both and overall, for each unit and year.

    ``grain`` identifies each row's grouping set. Code columns outside that grouping set are set to ALL.
    """
    raw_df = read_for_current_values(spark, data_dir)
    raw_series = read_table(spark, data_dir, "raw_series")
    return totals.summarize_by_sector_and_measure(
        current.pivot_latest_by_year(raw_df), raw_series
    )


def sector_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll current values up the sector hierarchy, so that each sector includes all of its descendants.

    Returns one row per sector, unit and year. A series is counted once per ancestor sector, even if the hierarchy
    has cycles or multiple paths to the same ancestor.
    """
    raw_series, raw_sectors = read_tables(spark, data_dir, "raw_series", "raw_sectors")
    return totals.roll_up_sectors(
        current.pivot_latest_by_year(read_for_current_values(spark, data_dir)),
        raw_series,
        raw_sectors,
    )


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-over-quarter change, year-over-year change and moving average for each current value.

    The average covers the trailing four quarters. A metric is null if any quarter it depends on is missing.
    """
    return quarterly.compute_growth_rates(
        current.pivot_latest_by_year(read_for_current_values(spark, data_dir))
    )


def index_rebase(
    spark: SparkSession, data_dir: str, base_year: int = 2017
) -> DataFrame:
    """Rebase all index series to 100 in a common base year, so that their levels are comparable.

    The base value is the mean of that year's four current values. If one of them is missing, or the base is below a
    small positive threshold, the series keeps its rows and ``rebased`` is null.
    """
    raw_df = read_for_current_values(spark, data_dir)
    raw_series = read_table(spark, data_dir, "raw_series")
    index_df = current.filter_by_series_code(
        current.pivot_latest_by_year(raw_df), raw_series, "duration_code", INDEX_LEVEL
    )
    return quarterly.rebased(index_df, base_year)


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and remove quarterly seasonality from series that are published unadjusted.

    Each current value gets a centred ``trend``, its quarter's ``seasonal_part`` and a seasonally ``adjusted`` value.
    """
    raw_df = read_for_current_values(spark, data_dir)
    raw_series = read_table(spark, data_dir, "raw_series")
    return quarterly.apply_seasonal_adjustment(
        current.filter_by_series_code(
            current.pivot_latest_by_year(raw_df), raw_series, "seasonal", UNADJUSTED
        )
    )


@parses_documents
def population_stats_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each nation's population from 2013 to 2018.

    Nations with no records in that range are included with a count of 0.
    """
    return population.stats_by_nation(_load_population(spark, data_dir))


@parses_documents
def population_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to three years in each nation's population and compute year-over-year growth.

    Duplicate years use the maximum count. Linearly interpolated years are flagged as ``filled``.
    """
    return population.interpolate_gaps(_load_population(spark, data_dir))


@parses_documents
def all_series_q1_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each series' current Q1 values to the last known national population.

    ``population_year`` is the latest year with a population count, up to and including the observation year.
    """
    return population.with_last_known_population(
        *_load_q1_and_national_population(spark, data_dir)
    )


@parses_documents
def series_population_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each series' current Q1 values on the national population of the same year.

    Population is in millions. A series needs at least five years with population counts, which must not all be equal.
    """
    return fits.regress_on_population(
        *_load_q1_and_national_population(spark, data_dir)
    )


def series_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series and return its slope per year and R-squared.

    A series needs at least eight current values. ``level_2017`` is the fitted value for Q1 2017.
    """
    return fits.trends(
        current.unpivot_quarters(
            current.pivot_latest_by_year(read_for_current_values(spark, data_dir))
        )
    )


def correlation_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between the headline series and every other series.

    Current values are paired by quarter. The correlation is null if there are fewer than eight pairs or if
    either series is constant.
    """
    raw_df = read_for_current_values(spark, data_dir)
    headline_id = Settings(spark).headline_series
    target_df = checkpoint_rows(
        current.pivot_latest_by_year(silver.filter_raw_by_series(raw_df, headline_id))
    )
    other_series_df = current.pivot_latest_by_year(
        raw_df.where(trim("series_id") != headline_id)
    )
    return fits.compute_correlations(
        current.unpivot_quarters(other_series_df), current.unpivot_quarters(target_df)
    )


def _load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_population_documents(
        read_for_parsing(spark, data_dir, "population_documents")
    )


def _load_q1_and_national_population(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    q1_df = current.get_first_quarters(read_for_current_values(spark, data_dir))
    return q1_df, population.get_national_population_by_year(
        _load_population(spark, data_dir), Settings(spark).national_document
    )
