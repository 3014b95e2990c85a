"""Refresh plan with schema evolution: every column and JSON key in the landed files becomes a table column.

Source column names are sanitized and lowercased, and their values remain strings. Each table also starts with a metadata
struct, named to avoid collisions, that holds the file path and the fields silver reads by position or by JSON type.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    lower,
    nvl2,
    posexplode,
    struct,
    transform,
    when,
)

from quarterhouse.functions.text import named
from quarterhouse.layers import bronze, silver, tables
from quarterhouse.operators.columns import collect_column_names, tagged_union
from quarterhouse.plans import from_landed_files
from quarterhouse.plans.refresh import Refresh, Tables
from quarterhouse.session import run_concurrently
from quarterhouse.sinks.warehouse import Warehouse
from quarterhouse.sources import documents, flat_files
from quarterhouse.sources.flat_files import FlatFiles
from quarterhouse.sources.landing import LandingArea

_FILE_KIND_BY_TABLE = {
    tables.BRONZE_OBSERVATIONS: flat_files.DATA,
    tables.BRONZE_SERIES: flat_files.SERIES,
    tables.BRONZE_SECTORS: flat_files.SECTOR,
    tables.BRONZE_MEASURES: flat_files.MEASURE,
}
_WIDE_TABLES = (*_FILE_KIND_BY_TABLE, tables.BRONZE_POPULATION, tables.SILVER_SERIES)


def refresh_of(
    warehouse: Warehouse, directories: LandingArea, population: LandingArea
) -> Refresh:
    """Create a warehouse refresh from the landed files of both sources, preserving all source columns."""
    layers = [
        partial(_build_bronze, directories, population),
        _build_silver,
        from_landed_files.gold_layer,
    ]
    return Refresh(warehouse, f"{directories} (all columns)", layers)


def build_column_report(stored: Tables) -> DataFrame:
    """Return row, non-null and distinct value counts for each source column of the six wide tables.

    Distinct counts are null for the population table, as JSON values of different types can have the same string form.
    """
    report = tagged_union(
        "table_name",
        **{spec.name: _compute_column_counts(stored[spec]) for spec in _WIDE_TABLES},
    )
    is_flat_file_table = col("table_name") != tables.BRONZE_POPULATION.name
    return report.withColumn(
        "distinct_values", when(is_flat_file_table, col("distinct_values"))
    )


def _build_bronze(
    directories: LandingArea, population: LandingArea, _: Tables
) -> Tables:
    files = directories.flat_files(*_FILE_KIND_BY_TABLE.values())
    tasks = {
        spec: partial(_parse_flat_files, files, kind)
        for spec, kind in _FILE_KIND_BY_TABLE.items()
    }
    tasks[tables.BRONZE_POPULATION] = partial(
        _parse_population_records, population.documents()
    )
    return run_concurrently(directories.spark, tasks)


def _parse_flat_files(files: FlatFiles, kind: str) -> DataFrame:
    files = files.of_kind(kind)
    names = collect_column_names(files.headers(), flat_files.normalised_header_names())
    positional_fields = {
        name: flat_files.position_if_present(i)
        for i, name in enumerate(["code", "label"])
    }
    records = files.records(
        positional_fields
        | {f"field_{i}": flat_files.position_of(name) for i, name in enumerate(names)}
    )
    metadata = struct(
        "file_path",
        *(positional_fields if kind in (flat_files.SECTOR, flat_files.MEASURE) else ()),
    )
    return _to_wide_table(
        records, metadata, {name: col(f"field_{i}") for i, name in enumerate(names)}
    )


def _parse_population_records(bodies: DataFrame) -> DataFrame:
    records = documents.records(bodies, documents.ANY_RECORD_TYPE)
    names = collect_column_names(
        records, transform(documents.sanitized_record_keys(), lower)
    )
    parsed = bronze.select_population_fields(records, "file_path", "record")
    return _to_wide_table(
        parsed,
        struct(*parsed.drop("record").columns),
        {name: documents.get_field_as_text(name) for name in names},
    )


def _to_wide_table(
    df: DataFrame, metadata: Column, source_columns: dict[str, Column]
) -> DataFrame:
    metadata_name = "_source"
    while metadata_name in source_columns:
        metadata_name += "_"
    return df.select(
        metadata.alias(metadata_name),
        *[value.alias(name) for name, value in source_columns.items()],
    )


def _build_silver(stored: Tables) -> Tables:
    narrow_tables = {
        tables.BRONZE_DATA_FILES: _to_narrow_table(
            stored[tables.BRONZE_OBSERVATIONS], *bronze.DATA_COLUMNS
        ),
        tables.BRONZE_SERIES_FILES: _to_narrow_table(
            stored[tables.BRONZE_SERIES], *bronze.SERIES_COLUMNS
        ),
        tables.BRONZE_SECTOR_FILES: _to_narrow_table(stored[tables.BRONZE_SECTORS]),
        tables.BRONZE_MEASURE_FILES: _to_narrow_table(stored[tables.BRONZE_MEASURES]),
        tables.BRONZE_POPULATION: _to_narrow_table(stored[tables.BRONZE_POPULATION]),
    }
    series = stored[tables.BRONZE_SERIES]
    cleaned = (
        silver.series(series)
        if "series_id" in series.columns
        else series.where(lit(False))
    )
    return {
        **from_landed_files.silver_layer(narrow_tables),
        tables.SILVER_SERIES: cleaned.select(*map(named, series.columns)),
    }


def _to_narrow_table(wide_df: DataFrame, *names: str) -> DataFrame:
    """Select the metadata struct's fields and the given columns, filling missing columns with nulls."""
    columns = [
        (col(name) if name in wide_df.columns else lit(None).cast("string")).alias(name)
        for name in names
    ]
    return wide_df.select(f"{wide_df.columns[0]}.*", *columns)


def _compute_column_counts(wide_df: DataFrame) -> DataFrame:
    """Compute per-column counts. Partial aggregation means a skewed value is shuffled only once per task."""
    names, value = wide_df.columns[1:], col("value")

    def unpivot_values(df: DataFrame, values: list[Column], weight: int) -> DataFrame:
        exploded = posexplode(array(*values).cast("array<string>")).alias(
            "position", "value"
        )
        return df.select(exploded, lit(weight).alias("rows"))

    # Zero-weight placeholder rows ensure that an empty table still reports counts of 0.
    placeholders = unpivot_values(
        wide_df.sparkSession.range(1, numPartitions=1), [lit(None)] * len(names), 0
    )
    value_counts = (
        unpivot_values(wide_df, [*map(named, names)], 1)
        .union(placeholders)
        .groupBy("position", value)
        .agg(F.sum("rows"))
    )
    column_name = lit(names).cast("array<string>")[col("position")].alias("column_name")
    return (
        value_counts.toDF("position", "value", "rows")
        .groupBy(column_name)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(nvl2(value, "rows", lit(0))).alias("filled_rows"),
            count(value).alias("distinct_values"),
        )
    )
