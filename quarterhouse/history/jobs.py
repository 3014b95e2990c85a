"""Revision history and incremental load jobs. Each takes a Spark session and the input table directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterhouse.config import Settings
from quarterhouse.history import file_changes, population, revisions
from quarterhouse.history.backfill import ObservationsByYear
from quarterhouse.history.batches import (
    filter_landed_between,
    split_time_ranges,
    process_new_rows,
)
from quarterhouse.history.stores import BestYears, CurrentObservations, SeriesHistory
from quarterhouse.layers import silver
from quarterhouse.session import parses_documents
from quarterhouse.sinks.warehouse import TableSpec, Warehouse
from quarterhouse.sources.inputs import (
    read_for_grouping,
    read_for_parsing,
    read_table,
    read_tables,
    size_session_for_table,
    stream_table,
)

REVISION_HISTORY = TableSpec(
    "silver_observation_history", "Every version of each observation and when it held."
)
POPULATION_HISTORY = TableSpec(
    "silver_population_history",
    "Every version of each population count and when it held.",
)


def observation_upsert(
    spark: SparkSession, data_dir: str, cuts: Sequence[int] = (2023, 2024)
) -> DataFrame:
    """Upsert deliveries into the current observations table, so that revisions replace older values.

    Unprocessed input files are merged in batches, split by arrival time at the start of each year in ``cuts``.
    A late-arriving older release never overwrites a newer one.
    """
    spark = size_session_for_table(spark, data_dir, "raw_observations")
    raw = stream_table(spark, data_dir, "raw_observations")
    folder = Settings(spark).state_folder("observation_upsert")
    store = CurrentObservations(spark, folder)
    for time_range in split_time_ranges(cuts):
        process_new_rows(raw, time_range, folder, store.merge, skip_empty=False)
    return store.read()


def observation_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each observation, with a validity interval per published value.

    Releases are ordered by publication time rather than arrival time. Repeating the current value does not create a
    new version, but reverting to an earlier value does.
    """
    history = revisions.build_revision_history(
        read_table(spark, data_dir, "raw_observations")
    )
    return Warehouse(spark).replace(REVISION_HISTORY, history)


def series_dimension_history(
    spark: SparkSession, data_dir: str, cut: int = 2022
) -> DataFrame:
    """Track each series' sector and measure assignments as an SCD Type 2 dimension.

    Within the unprocessed input files, entries that landed before the year ``cut`` are loaded first.
    Each ``cut`` uses a separate store.
    """
    folder = Settings(spark).state_folder(f"series_dimension_history_{cut}")
    history = SeriesHistory(spark, folder)
    raw_series = stream_table(spark, data_dir, "raw_series", history.ENTRIES)
    for time_range in split_time_ranges([cut]):
        process_new_rows(raw_series, time_range, folder, history.merge)
    return history.read()


def best_year_incremental_refresh(
    spark: SparkSession, data_dir: str, cut: int = 2024
) -> DataFrame:
    """Incrementally refresh the stored best years and report which series changed.

    The baseline is built from the rows that landed before the year ``cut``, and each ``cut`` uses a separate store.
    Each run reads only the input files added since the previous run, and its result matches a full rebuild.
    """
    raw = stream_table(spark, data_dir, "raw_observations")
    clean_df = silver.observations(raw, "landed_at").drop("footnote_codes")
    folder = Settings(spark).state_folder(f"best_year_incremental_refresh_{cut}")
    baseline = BestYears(spark, f"{folder}_first_state")
    latest = BestYears(spark, folder)
    before_cut, after_cut = split_time_ranges([cut])
    process_new_rows(
        clean_df,
        before_cut,
        folder,
        lambda df, label: latest.add_totals(baseline.add(df, label), label),
    )
    process_new_rows(clean_df, after_cut, folder, latest.add)
    return revisions.diff_best_years(baseline.read(), latest.read())


def best_year_vintages(
    spark: SparkSession,
    data_dir: str,
    vintages: Sequence[int] = (2022, 2023, 2024, 2025),
) -> DataFrame:
    """Compute each series' best year as of the start of each vintage year, without look-ahead bias.

    Each vintage uses the latest release of each quarter among the rows that had landed by then.
    """
    return revisions.get_best_years_as_of(
        read_for_grouping(spark, data_dir, "raw_observations"), vintages
    )


def revision_size_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and magnitude of revisions to initial estimates, per measure and year.

    A revision is a quarter's last value minus its first. Means and the maximum cover revised quarters only.
    """
    return revisions.summarize_revisions_by_measure(
        *read_tables(spark, data_dir, "raw_observations", "raw_series")
    )


def outdated_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving deliveries that would overwrite newer releases if loaded in arrival order.

    ``outdated_rows`` counts the cleaned rows for which a newer release had already landed.
    """
    return revisions.find_outdated_arrivals(
        read_table(spark, data_dir, "raw_observations")
    )


@parses_documents
def population_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of the population counts reported for each nation and year."""
    history = population.build_population_history(
        read_for_parsing(spark, data_dir, "population_responses")
    )
    return Warehouse(spark).replace(POPULATION_HISTORY, history)


@parses_documents
def population_download_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify population downloads by whether they change records, change only formatting or drop all records.

    Returns one row per response that replaces a document, with an ``effect`` of CHANGED, NONE or ALL_LOST.
    """
    inputs = (
        read_for_parsing(spark, data_dir, name)
        for name in ("population_responses", "population_documents")
    )
    return population.compute_download_changes(*inputs)


def data_file_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observations inserted, updated or deleted by the latest snapshot of each data file.

    Publishers replace entire files. Comparing cleaned values ignores changes to padding, footnotes and column order.
    """
    return file_changes.compute_row_changes(
        *read_tables(spark, data_dir, "landed_files", "file_responses")
    )


def year_backfill(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2021, 2022),
    cut: int = 2024,
) -> DataFrame:
    """Backfill the given ``years`` of the year-partitioned silver table and summarize every partition.

    An empty table is first seeded with the rows that landed before the year ``cut``.
    """
    raw = read_table(spark, data_dir, "raw_observations")
    table = ObservationsByYear(spark, Settings(spark).state_folder("year_backfill"))
    if table.is_empty():
        table.load(filter_landed_between(raw, *split_time_ranges([cut])[0]))
    table.load(raw, years)
    return table.summary().withColumn("reloaded", col("year").isin(*years))
