"""Refresh plan that builds the sixteen tables from the five files of one publication, preserving all source columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterhouse.config import Settings
from quarterhouse.layers import bronze, tables
from quarterhouse.operators.columns import collect_column_names
from quarterhouse.plans.from_raw_tables import build_silver_and_gold_layers
from quarterhouse.plans.refresh import Refresh, Tables
from quarterhouse.sinks.storage import escape_glob
from quarterhouse.sinks.warehouse import Warehouse
from quarterhouse.sources import documents
from quarterhouse.sources.as_published import read_documents, read_tsv

# The publisher names each file <folder name><suffix>.
FILE_SUFFIXES = {
    tables.BRONZE_OBSERVATIONS: ".data.1.AllData",
    tables.BRONZE_SERIES: ".series",
    tables.BRONZE_SECTORS: ".sector",
    tables.BRONZE_MEASURES: ".measure",
}


def refresh_of(warehouse: Warehouse, root: str, folder: str) -> Refresh:
    """Create a warehouse refresh from one folder and the national population document, both under ``root``."""
    layers = [
        partial(_build_bronze, warehouse.spark, root, folder),
        *build_silver_and_gold_layers(warehouse.spark),
    ]
    return Refresh(warehouse, f"{root}/{folder}", layers)


def parse_population_with_all_keys(bodies: DataFrame) -> DataFrame:
    """Parse the standard bronze population columns, plus a string column for each extra key found in any record."""
    records = documents.records(bodies, documents.ANY_RECORD_TYPE)
    parsed = bronze.select_population_fields(records, "file_path", "record")
    standard_names = {name.lower() for name in parsed.drop("record").columns}
    record_keys = {
        name.lower(): name
        for name in collect_column_names(records, documents.sanitized_record_keys())
    }
    extra_columns = [
        documents.get_field_as_text(name).alias(name)
        for lower_name, name in record_keys.items()
        if lower_name not in standard_names
    ]
    return parsed.select(*parsed.drop("record").columns, *extra_columns)


def _build_bronze(spark: SparkSession, root: str, folder: str, _: Tables) -> Tables:
    path_prefix = escape_glob(f"{root}/{folder}/{folder}")
    document_path = Settings(spark).national_document
    bodies = read_documents(spark, escape_glob(f"{root}/{document_path}")).withColumn(
        "file_path", lit(document_path)
    )
    flat_file_tables = {
        spec: read_tsv(spark, path_prefix + suffix)
        for spec, suffix in FILE_SUFFIXES.items()
    }
    return {
        **flat_file_tables,
        tables.BRONZE_POPULATION: parse_population_with_all_keys(bodies),
    }
