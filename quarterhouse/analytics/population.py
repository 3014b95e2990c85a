"""Population statistics by nation, and joins between series values and the national population."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from quarterhouse.layers import gold
from quarterhouse.operators.as_of import as_of_join

MILLION = 1_000_000


def stats_by_nation(
    population_df: DataFrame, year_range: tuple[int, int] = gold.STATISTICS_YEARS
) -> DataFrame:
    """Compute each nation's mean and sample standard deviation in the year range, even if it has no records there."""
    in_range = col("year").between(*year_range)
    by_nation = population_df.dropna(subset=["nation_id"]).groupBy("nation_id")
    return by_nation.agg(
        count_if(in_range).alias("record_count"),
        count_distinct(when(in_range, col("year"))).alias("year_count"),
        *gold.population_stat_columns(when(in_range, col("population"))),
    )


def interpolate_gaps(population_df: DataFrame, max_gap_years: int = 3) -> DataFrame:
    """Linearly interpolate short gaps in each nation's yearly population and add year-over-year growth."""
    valid_df = population_df.where(
        col("nation_id").isNotNull() & (col("population") > 0)
    )
    deduped_df = valid_df.groupBy("nation_id", "year").agg(
        F.max("population").alias("count")
    )
    nation_window = Window.partitionBy("nation_id").orderBy("year")
    year = col("year").cast("bigint")
    offset = col("offset")
    span = col("span")
    years_to_next = lead(year).over(nation_window) - year
    spans_df = deduped_df.withColumns(
        {
            "span": when(years_to_next <= max_gap_years + 1, years_to_next).otherwise(
                1
            ),
            "rise": zeroifnull(lead("count").over(nation_window) - col("count")).cast(
                "double"
            ),
        }
    )
    filled_df = spans_df.withColumn(
        "offset", explode(sequence(lit(0), span - 1))
    ).select(
        "nation_id",
        (year + offset).cast("int").alias("year"),
        (col("count") + col("rise") * offset / span).alias("population"),
        (offset > 0).alias("filled"),
    )
    prev_population = when(
        lag(year).over(nation_window) == year - 1, lag("population").over(nation_window)
    )
    return filled_df.withColumn(
        "growth_pct", 100 * (col("population") - prev_population) / prev_population
    )


def get_national_population_by_year(
    population_df: DataFrame, document_path: str
) -> DataFrame:
    """Return the maximum population count per year from the national document."""
    return (
        gold.get_national_population(population_df, document_path)
        .groupBy("year")
        .agg(F.max("population").alias("population"))
    )


def with_last_known_population(
    values_df: DataFrame, national_df: DataFrame
) -> DataFrame:
    """As-of join each value to the latest population count from the same year or earlier."""
    population = col("known.population")
    return as_of_join(values_df, national_df, "year", "known").select(
        "series_id",
        "year",
        "value",
        col("known.year").alias("population_year"),
        population,
        when(population > 0, col("value") / (population / MILLION)).alias(
            "value_per_million"
        ),
    )
