"""Refresh plan that builds the sixteen tables from the raw input tables."""

from functools import partial

from pyspark.sql import SparkSession

from quarterhouse.config import Settings
from quarterhouse.layers import bronze, gold, gold_statements, silver, tables
from quarterhouse.plans.refresh import Layer, Refresh, Tables
from quarterhouse.session import checkpoint_rows
from quarterhouse.sinks.warehouse import Warehouse
from quarterhouse.sources.inputs import read_table


def refresh_of(warehouse: Warehouse, data_dir: str) -> Refresh:
    """Create a warehouse refresh from the input tables in ``data_dir``."""
    spark = warehouse.spark
    return Refresh(
        warehouse,
        data_dir,
        [partial(_build_bronze, spark, data_dir), *build_silver_and_gold_layers(spark)],
    )


def build_silver_and_gold_layers(spark: SparkSession) -> list[Layer]:
    """Return the silver and gold layers, which run downstream of the five bronze tables."""
    return [_build_silver, partial(_build_gold, Settings(spark))]


def build_unpublished_gold(spark: SparkSession, data_dir: str) -> Tables:
    """Build the six gold tables directly from the input tables, checkpointing only the population records."""
    silver_tables = _build_silver(_build_bronze(spark, data_dir, {}))
    population = checkpoint_rows(silver_tables[tables.SILVER_POPULATION])
    return _build_gold(
        Settings(spark), {**silver_tables, tables.SILVER_POPULATION: population}
    )


def _build_bronze(spark: SparkSession, data_dir: str, _: Tables) -> Tables:
    read = partial(read_table, spark, data_dir)
    return {
        tables.BRONZE_OBSERVATIONS: read("raw_observations"),
        tables.BRONZE_SERIES: read("raw_series"),
        tables.BRONZE_SECTORS: read("raw_sectors"),
        tables.BRONZE_MEASURES: read("raw_measures"),
        tables.BRONZE_POPULATION: bronze.parse_population_documents(
            read("population_documents")
        ),
    }


def _build_silver(stored: Tables) -> Tables:
    return {
        tables.SILVER_OBSERVATIONS: silver.observations(
            stored[tables.BRONZE_OBSERVATIONS]
        ),
        tables.SILVER_SERIES: silver.series(stored[tables.BRONZE_SERIES]),
        tables.SILVER_SECTORS: silver.sectors(stored[tables.BRONZE_SECTORS]),
        tables.SILVER_MEASURES: silver.measures(stored[tables.BRONZE_MEASURES]),
        tables.SILVER_POPULATION: silver.population(stored[tables.BRONZE_POPULATION]),
    }


def _build_gold(settings: Settings, stored: Tables) -> Tables:
    observations = stored[tables.SILVER_OBSERVATIONS]
    population = stored[tables.SILVER_POPULATION]
    lookup_tables = (
        stored[tables.SILVER_SERIES],
        stored[tables.SILVER_SECTORS],
        stored[tables.SILVER_MEASURES],
    )
    headline_series = settings.headline_series
    document_path = settings.national_document
    national_population = gold.get_national_population(population, document_path)
    return {
        tables.GOLD_POPULATION_STATS: gold.population_stats(population),
        tables.GOLD_BEST_YEAR: gold.build_labelled_best_years(
            observations, *lookup_tables
        ),
        tables.GOLD_TARGET_Q1: gold.join_first_quarters_with_population(
            observations, national_population, headline_series
        ),
        tables.GOLD_POPULATION_STATS_SQL: gold_statements.population_stats(population),
        tables.GOLD_BEST_YEAR_SQL: gold_statements.labelled_best_years(
            observations, *lookup_tables
        ),
        tables.GOLD_TARGET_Q1_SQL: gold_statements.first_quarters_with_population(
            observations, population, headline_series, document_path
        ),
    }
