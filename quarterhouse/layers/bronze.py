"""Bronze layer: parse landed files into rows with storage-safe column names, without cleaning or merging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quarterhouse.functions.json_values import extract_number_text, truncate_to_bigint
from quarterhouse.layers import tables
from quarterhouse.operators.columns import with_columns_evaluated_once
from quarterhouse.sinks.warehouse import TableSpec
from quarterhouse.sources import documents
from quarterhouse.sources.flat_files import DATA, MEASURE, SECTOR, SERIES, FlatFiles

# The columns of the publisher's data files and series files.
DATA_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes")
SERIES_COLUMNS = (
    "series_id",
    "sector_code",
    "class_code",
    "measure_code",
    "duration_code",
    "seasonal",
    "base_year",
    "footnote_codes",
    "begin_year",
    "begin_period",
    "end_year",
    "end_period",
    "successor_id",
)
POPULATION_COLUMNS = ("Nation_ID", "Nation", "Year", "Population")


def parse_data_files(files: FlatFiles, *extra_cols: str) -> DataFrame:
    """Parse the data files into rows, resolving columns by each file's header."""
    return (
        files.of_kind(DATA)
        .records_by_name(DATA_COLUMNS)
        .select("file_path", *extra_cols, *DATA_COLUMNS)
    )


def parse_series_files(files: FlatFiles) -> DataFrame:
    """Parse the series files into rows, resolving columns by each file's header."""
    return (
        files.of_kind(SERIES)
        .records_by_name(SERIES_COLUMNS)
        .select("file_path", *SERIES_COLUMNS)
    )


def parse_lookup_files(files: FlatFiles, kind: str) -> DataFrame:
    """Parse code and label from the sector or measure files by position, since label column names vary."""
    return (
        files.of_kind(kind)
        .records_by_position(["code", "label"])
        .select("file_path", "code", "label")
    )


def build_flat_file_tables(files: FlatFiles) -> dict[TableSpec, DataFrame]:
    """Build the bronze table for each kind of flat file."""
    return {
        tables.BRONZE_DATA_FILES: parse_data_files(files),
        tables.BRONZE_SERIES_FILES: parse_series_files(files),
        tables.BRONZE_SECTOR_FILES: parse_lookup_files(files, SECTOR),
        tables.BRONZE_MEASURE_FILES: parse_lookup_files(files, MEASURE),
    }


def parse_population_documents(
    bodies: DataFrame, extra_cols: tuple[str, ...] = ("file_path",)
) -> DataFrame:
    """Explode the data array in each ``body`` into one row per element, with ``extra_cols`` first.

    ``Population_exact`` also stores the population as a bigint, because a double loses precision above 2**53.
    ``extra_cols`` may include ``record_no``, the element's position in its array.
    """
    return select_population_fields(documents.records(bodies), *extra_cols)


def select_population_fields(
    records: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Select ``extra_cols`` and the ``record`` fields required by the silver layer."""
    record = col("record")
    year_text = col("year_text")
    population_text = col("count_text")
    text_cols = {
        "year_text": extract_number_text(record["Year"]),
        "count_text": extract_number_text(record["Population"]),
    }
    return with_columns_evaluated_once(records, **text_cols).select(
        *extra_cols,
        record["Nation ID"].cast("string").alias("Nation_ID"),
        record["Nation"].cast("string").alias("Nation"),
        year_text.try_cast("double").alias("Year"),
        population_text.try_cast("double").alias("Population"),
        truncate_to_bigint(population_text).alias("Population_exact"),
    )
