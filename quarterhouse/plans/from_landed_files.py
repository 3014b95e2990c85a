"""Refresh plan that builds thirteen tables from the files in the landing area.

Each folder is an independent publication: its series IDs and codes are scoped to that folder.
"""

from functools import partial

from pyspark.sql import DataFrame

from quarterhouse.config import Settings
from quarterhouse.functions.paths import folder_of
from quarterhouse.layers import bronze, gold, silver, tables
from quarterhouse.plans.refresh import Refresh, Tables
from quarterhouse.session import run_concurrently
from quarterhouse.sinks.warehouse import TableSpec, Warehouse
from quarterhouse.sources.flat_files import FILE_KINDS, FlatFiles
from quarterhouse.sources.landing import LandingArea


def _by_folder(spec: TableSpec) -> TableSpec:
    return TableSpec(
        f"{spec.name}_by_folder",
        f"{spec.comment} From the landed files of each folder.",
    )


SILVER_OBSERVATIONS = _by_folder(tables.SILVER_OBSERVATIONS)
SILVER_SERIES = _by_folder(tables.SILVER_SERIES)
SILVER_SECTORS = _by_folder(tables.SILVER_SECTORS)
SILVER_MEASURES = _by_folder(tables.SILVER_MEASURES)
GOLD_BEST_YEAR = _by_folder(tables.GOLD_BEST_YEAR)
GOLD_TARGET_Q1 = _by_folder(tables.GOLD_TARGET_Q1)
_SCOPE_COLUMNS = ("folder",)


def refresh_of(
    warehouse: Warehouse, directories: LandingArea, population: LandingArea
) -> Refresh:
    """Create a warehouse refresh from the landed files of both sources."""

    def load_bronze(_: Tables) -> Tables:
        listing_tasks = {
            "files": partial(directories.flat_files, *FILE_KINDS),
            "bodies": population.documents,
        }
        return build_bronze_layer(**run_concurrently(warehouse.spark, listing_tasks))

    return Refresh(warehouse, str(directories), [load_bronze, silver_layer, gold_layer])


def build_silver_by_folder(bronze_tables: Tables) -> Tables:
    """Build the silver tables for the four flat file kinds, each with a ``folder`` column."""
    transforms = {
        SILVER_OBSERVATIONS: (silver.observations, tables.BRONZE_DATA_FILES),
        SILVER_SERIES: (silver.series, tables.BRONZE_SERIES_FILES),
        SILVER_SECTORS: (silver.sectors, tables.BRONZE_SECTOR_FILES),
        SILVER_MEASURES: (silver.measures, tables.BRONZE_MEASURE_FILES),
    }
    return {
        spec: transform(
            bronze_tables[source]
            .withColumn("folder", folder_of("file_path"))
            .drop("file_path"),
            "folder",
        )
        for spec, (transform, source) in transforms.items()
    }


def build_best_years_by_folder(silver_tables: Tables) -> DataFrame:
    """Return the best year of each series, labelled from the lookup files in the same folder."""
    input_specs = (SILVER_OBSERVATIONS, SILVER_SERIES, SILVER_SECTORS, SILVER_MEASURES)
    return gold.build_labelled_best_years(
        *[silver_tables[spec] for spec in input_specs], _SCOPE_COLUMNS
    )


def build_bronze_layer(files: FlatFiles, bodies: DataFrame) -> Tables:
    """Build the five bronze tables from flat files and population documents."""
    return {
        **bronze.build_flat_file_tables(files),
        tables.BRONZE_POPULATION: bronze.parse_population_documents(bodies),
    }


def silver_layer(stored: Tables) -> Tables:
    """Build the five silver tables."""
    return {
        **build_silver_by_folder(stored),
        tables.SILVER_POPULATION: silver.population(stored[tables.BRONZE_POPULATION]),
    }


def gold_layer(stored: Tables) -> Tables:
    """Build the three gold tables."""
    observations = stored[SILVER_OBSERVATIONS]
    population = stored[tables.SILVER_POPULATION]
    settings = Settings(observations.sparkSession)
    national_population = gold.get_national_population(
        population, settings.national_document
    )
    return {
        tables.GOLD_POPULATION_STATS: gold.population_stats(population),
        GOLD_BEST_YEAR: build_best_years_by_folder(stored),
        GOLD_TARGET_Q1: gold.join_first_quarters_with_population(
            observations, national_population, settings.headline_series, _SCOPE_COLUMNS
        ),
    }
