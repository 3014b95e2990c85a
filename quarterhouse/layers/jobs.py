"""Jobs that build a single bronze, silver or gold table and return the stored result.

Each job takes a SparkSession and the input table directory, and overwrites its table in the configured schema.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.config import Settings
from quarterhouse.layers import bronze, gold, gold_statements, silver, tables
from quarterhouse.operators.columns import tagged_union
from quarterhouse.session import parses_documents
from quarterhouse.sinks.warehouse import Warehouse
from quarterhouse.sources.flat_files import (
    DATA,
    MEASURE,
    SECTOR,
    SERIES,
    FlatFiles,
    is_of_kind,
)
from quarterhouse.sources.inputs import read_for_parsing, read_table
from quarterhouse.sources.landing import DIRECTORY, POPULATION, LandingArea


def bronze_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed data files into bronze as strings, regardless of header padding and column order.

    Every non-blank line after the header becomes a row with its ``file_path``. Columns missing from a file are null.
    """
    files = _load_landed_flat_files(spark, data_dir, DATA)
    return Warehouse(spark).replace(
        tables.BRONZE_DATA_FILES, bronze.parse_data_files(files)
    )


def bronze_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed series metadata files into bronze as strings, regardless of column order."""
    files = _load_landed_flat_files(spark, data_dir, SERIES)
    return Warehouse(spark).replace(
        tables.BRONZE_SERIES_FILES, bronze.parse_series_files(files)
    )


def bronze_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed sector and measure files into separate bronze tables, by column position.

    The label column's name varies between publications, but the code is always first and the label second.
    Returns the union of both tables, tagged with ``lookup_kind``.
    """
    files = _load_landed_flat_files(spark, data_dir, SECTOR, MEASURE)
    specs = {SECTOR: tables.BRONZE_SECTOR_FILES, MEASURE: tables.BRONZE_MEASURE_FILES}
    stored_tables = Warehouse(spark).replace_all(
        {spec: bronze.parse_lookup_files(files, kind) for kind, spec in specs.items()}
    )
    lookups_df = tagged_union(
        "lookup_kind", **{kind: stored_tables[spec] for kind, spec in specs.items()}
    )
    return lookups_df.select("file_path", "lookup_kind", "code", "label")


@parses_documents
def bronze_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the data array of every landed population document into bronze.

    Malformed JSON documents produce no rows, and fields of the wrong type become null.
    """
    landing_area = LandingArea.of_source(spark, POPULATION)
    landing_area.restore(read_table(spark, data_dir, "population_documents"), "body")
    stored_df = Warehouse(spark).replace(
        tables.BRONZE_POPULATION,
        bronze.parse_population_documents(landing_area.documents()),
    )
    return stored_df.select("file_path", *bronze.POPULATION_COLUMNS)


def silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the observations, dropping rows without an id or a parseable year and value.

    Only spaces are trimmed. Duplicates, revisions, blank ids, null periods, NaN and infinities are all retained.
    """
    return Warehouse(spark).replace(
        tables.SILVER_OBSERVATIONS, _load_observations(spark, data_dir)
    )


def silver_observations_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the observations strictly, so whitespace-padded ids match their series and NaN values are dropped.

    This is an alternative to the standard cleaning and does not write a table.
    """
    cleaned_df = silver.clean_observations_strict(
        read_table(spark, data_dir, "raw_observations"), "line_id"
    )
    return cleaned_df.select("line_id", *bronze.DATA_COLUMNS)


def silver_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every string column of the series metadata and drop the rows without an id.

    Nothing is cast, so codes keep their leading zeros. Series are not deduplicated.
    """
    return Warehouse(spark).replace(
        tables.SILVER_SERIES, silver.series(read_table(spark, data_dir, "raw_series"))
    )


def silver_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the sector and measure lookups to trimmed (code, label) pairs.

    Rows are not filtered or deduplicated. Returns the union of both tables, tagged with ``lookup_kind``.
    """
    lookups = dict(
        zip(
            (tables.SILVER_SECTORS, tables.SILVER_MEASURES),
            _load_lookups(spark, data_dir),
        )
    )
    sectors_df, measures_df = (
        df.toDF("code", "label")
        for df in Warehouse(spark).replace_all(lookups).values()
    )
    return tagged_union("lookup_kind", sector=sectors_df, measure=measures_df)


@parses_documents
def silver_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the population records, dropping rows without a year or a count.

    Fractional numbers are truncated, and quoted integers are accepted.
    """
    return Warehouse(spark).replace(
        tables.SILVER_POPULATION, _load_population(spark, data_dir)
    )


@parses_documents
def gold_population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of population for 2013 to 2018.

    Returns a single row aggregated across all documents and nations.
    """
    return Warehouse(spark).replace(
        tables.GOLD_POPULATION_STATS,
        gold.population_stats(_load_population(spark, data_dir)),
    )


@parses_documents
def gold_population_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the population statistics with SQL."""
    stats_df = gold_statements.population_stats(_load_population(spark, data_dir))
    return Warehouse(spark).replace(tables.GOLD_POPULATION_STATS_SQL, stats_df)


def gold_best_year_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year with the highest sum of quarterly values for each series and add descriptive labels.

    All rows for the four quarters are summed, including duplicates and revisions. Ties go to the earliest year. Each
    series gets one row per matching metadata and label combination, or one unlabelled row if it has no metadata.
    """
    best_years_df = gold.build_labelled_best_years(
        *_load_best_year_inputs(spark, data_dir)
    )
    return Warehouse(spark).replace(tables.GOLD_BEST_YEAR, best_years_df)


def gold_best_year_per_series_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled best years with SQL."""
    best_years_df = gold_statements.labelled_best_years(
        *_load_best_year_inputs(spark, data_dir)
    )
    return Warehouse(spark).replace(tables.GOLD_BEST_YEAR_SQL, best_years_df)


@parses_documents
def gold_target_q1_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the headline series' first-quarter values to the national population by year.

    Years without a population record get a null population. Years with multiple records produce one row per match.
    """
    headline_series = Settings(spark).headline_series
    national_document = Settings(spark).national_document
    population_df = gold.get_national_population(
        _load_population(spark, data_dir, read_table), national_document
    )
    joined_df = gold.join_first_quarters_with_population(
        _load_observations(spark, data_dir, headline_series),
        population_df,
        headline_series,
    )
    return Warehouse(spark).replace(tables.GOLD_TARGET_Q1, joined_df)


@parses_documents
def gold_target_q1_population_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the headline series' first-quarter values to the national population with SQL."""
    headline_series = Settings(spark).headline_series
    national_document = Settings(spark).national_document
    inputs = _load_observations(spark, data_dir, headline_series), _load_population(
        spark, data_dir, read_table
    )
    joined_df = gold_statements.first_quarters_with_population(
        *inputs, headline_series, national_document
    )
    return Warehouse(spark).replace(tables.GOLD_TARGET_Q1_SQL, joined_df)


def _load_landed_flat_files(
    spark: SparkSession, data_dir: str, *kinds: str
) -> FlatFiles:
    """Return the landed files of the given kinds, first restoring missing or changed files from the snapshot."""
    snapshot_df = read_table(spark, data_dir, "landed_files").where(is_of_kind(*kinds))
    return (
        LandingArea.of_source(spark, DIRECTORY).restore(snapshot_df).flat_files(*kinds)
    )


def _load_observations(
    spark: SparkSession, data_dir: str, series_id: str | None = None
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "raw_observations")
    return silver.observations(
        raw_df if series_id is None else silver.filter_raw_by_series(raw_df, series_id)
    )


def _load_population(
    spark: SparkSession,
    data_dir: str,
    reader: Callable[..., DataFrame] = read_for_parsing,
) -> DataFrame:
    return silver.clean_population_documents(
        reader(spark, data_dir, "population_documents")
    )


def _load_lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sectors_df = silver.sectors(read_table(spark, data_dir, "raw_sectors"))
    return sectors_df, silver.measures(read_table(spark, data_dir, "raw_measures"))


def _load_best_year_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    series_df = silver.series(read_table(spark, data_dir, "raw_series"))
    return (
        _load_observations(spark, data_dir),
        series_df,
        *_load_lookups(spark, data_dir),
    )
