"""The names and comments of the bronze, silver and gold tables."""

from quarterhouse.sinks.warehouse import TableSpec

BRONZE_OBSERVATIONS = TableSpec(
    "bronze_observations", "Every delivered line of series values, unchanged."
)
BRONZE_SERIES = TableSpec(
    "bronze_series", "Every delivered line of series metadata, unchanged."
)
BRONZE_SECTORS = TableSpec("bronze_sectors", "The delivered sector lookup, unchanged.")
BRONZE_MEASURES = TableSpec(
    "bronze_measures", "The delivered measure lookup, unchanged."
)
BRONZE_POPULATION = TableSpec(
    "bronze_population", "One row per record of the landed population documents."
)

BRONZE_DATA_FILES = TableSpec(
    "bronze_data_files", "The lines of the landed data files, as text."
)
BRONZE_SERIES_FILES = TableSpec(
    "bronze_series_files", "The lines of the landed series files, as text."
)
BRONZE_SECTOR_FILES = TableSpec(
    "bronze_sector_files", "Code and label of the landed sector files, as text."
)
BRONZE_MEASURE_FILES = TableSpec(
    "bronze_measure_files", "Code and label of the landed measure files, as text."
)

SILVER_OBSERVATIONS = TableSpec(
    "silver_observations",
    "Trimmed, typed observations that pass the hard rules.",
    sorted_by=("series_id",),
)
SILVER_SERIES = TableSpec("silver_series", "Trimmed series metadata that has an id.")
SILVER_SECTORS = TableSpec("silver_sectors", "Trimmed sector codes and names.")
SILVER_MEASURES = TableSpec("silver_measures", "Trimmed measure codes and texts.")
SILVER_POPULATION = TableSpec(
    "silver_population", "Typed population records that have a year and a count."
)

GOLD_POPULATION_STATS = TableSpec(
    "gold_population_stats", "Population mean and sample deviation, 2013 to 2018."
)
GOLD_BEST_YEAR = TableSpec(
    "gold_best_year_per_series", "Each series' year with the highest total, labelled."
)
GOLD_TARGET_Q1 = TableSpec(
    "gold_target_q1_population", "The headline series' first quarters with population."
)


def _make_sql_variant(spec: TableSpec) -> TableSpec:
    return TableSpec(f"{spec.name}_sql", f"{spec.comment} Built with SQL.")


GOLD_POPULATION_STATS_SQL = _make_sql_variant(GOLD_POPULATION_STATS)
GOLD_BEST_YEAR_SQL = _make_sql_variant(GOLD_BEST_YEAR)
GOLD_TARGET_Q1_SQL = _make_sql_variant(GOLD_TARGET_Q1)
