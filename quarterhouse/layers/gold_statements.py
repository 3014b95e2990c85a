"""The gold tables as Spark SQL queries over the silver tables, for SQL users.

``{name}`` placeholders refer to silver tables and ``:name`` markers to parameters. The functions bind them
without modifying the session's views.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quarterhouse.layers.gold import STATISTICS_YEARS
from quarterhouse.operators.skew import broadcast_if_small, build_hot_key_filter

POPULATION_STATS = """
SELECT avg(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM {silver_population}
WHERE year BETWEEN :first_year AND :last_year
"""

BEST_YEAR_PER_SERIES = """
WITH totals AS (
    SELECT series_id, year, sum(value) AS total_value
    FROM {silver_observations}
    WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
    GROUP BY ALL
),
winners AS (
    SELECT series_id, max_by(struct(year, total_value), struct(round(total_value, 6), -bigint(year))) AS best
    FROM totals
    GROUP BY ALL
),
-- The metadata rows of a crowded series stay where they are, and its one best year is sent to them.
described AS (
    SELECT series_id, best, listed, sector_code, measure_code
    FROM (SELECT /*+ BROADCAST(crowded) */ * FROM winners ANTI JOIN {crowded_ids} AS crowded USING (series_id))
    LEFT JOIN (
        SELECT /*+ BROADCAST(crowded) */ series_id, true AS listed, sector_code, measure_code
        FROM {silver_series} ANTI JOIN {crowded_ids} AS crowded USING (series_id)
    ) USING (series_id)
    UNION ALL
    SELECT /*+ BROADCAST(few) */ series_id, best, true, sector_code, measure_code
    FROM (SELECT /*+ BROADCAST(crowded) */ * FROM winners SEMI JOIN {crowded_ids} AS crowded USING (series_id)) AS few
    JOIN (SELECT series_id, sector_code, measure_code FROM {silver_series}) USING (series_id)
)
SELECT
    series_id,
    best.year,
    best.total_value,
    measure_text AS measure,
    sector_name AS industry,
    nvl2(listed, concat_ws(' - ', sector_name, measure_text), NULL) AS series_title
FROM described
LEFT JOIN {silver_sectors} USING (sector_code)
LEFT JOIN {silver_measures} USING (measure_code)
"""

FIRST_QUARTERS_WITH_POPULATION = """
SELECT series_id, year, period, value, footnote_codes, population
FROM {silver_observations}
LEFT JOIN (SELECT year, population FROM {silver_population} WHERE file_path = :document) USING (year)
WHERE series_id = :series_id AND period = 'Q01'
"""


def population_stats(
    population: DataFrame, year_range: tuple[int, int] = STATISTICS_YEARS
) -> DataFrame:
    """Run :data:`POPULATION_STATS`."""
    parameters = {"first_year": year_range[0], "last_year": year_range[1]}
    return population.sparkSession.sql(
        POPULATION_STATS, parameters, silver_population=population
    )


def labelled_best_years(
    observations: DataFrame, series: DataFrame, sectors: DataFrame, measures: DataFrame
) -> DataFrame:
    """Run :data:`BEST_YEAR_PER_SERIES`. The hot keys in ``crowded_ids`` (at most 1,000) only affect join strategy."""
    hot_key_filter = build_hot_key_filter(series, ["series_id"])
    return observations.sparkSession.sql(
        BEST_YEAR_PER_SERIES,
        crowded_ids=series.where(
            lit(False) if hot_key_filter is None else hot_key_filter
        )
        .select("series_id")
        .distinct(),
        silver_observations=observations,
        silver_series=series,
        silver_sectors=sectors,
        silver_measures=measures,
    )


def first_quarters_with_population(
    observations: DataFrame, population: DataFrame, series_id: str, document_path: str
) -> DataFrame:
    """Run :data:`FIRST_QUARTERS_WITH_POPULATION`.

    The national records are broadcast if small enough, to avoid shuffling the series on the low-cardinality year key.
    """
    national_population = population.where(col("file_path") == document_path).select(
        "file_path", "year", "population"
    )
    return observations.sparkSession.sql(
        FIRST_QUARTERS_WITH_POPULATION,
        {"series_id": series_id, "document": document_path},
        silver_observations=observations,
        silver_population=broadcast_if_small(national_population),
    )
