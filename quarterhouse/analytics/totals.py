"""Yearly totals, rankings and rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    least,
    lit,
    when,
)

from quarterhouse.analytics.dimensions import get_sector_ancestors
from quarterhouse.functions.periods import QUARTER_COLUMNS, is_quarter
from quarterhouse.layers import current, gold
from quarterhouse.operators.ranking import top_per_group
from quarterhouse.operators.skew import lookup_join

ALL_CODES = "ALL"


def pivot_by_quarter(observations: DataFrame) -> DataFrame:
    """Compute quarterly sums and the overall total per series and year, including duplicates and revisions."""
    period, value = col("period"), col("value")
    by_series_year = observations.where(is_quarter()).groupBy("series_id", "year")
    return by_series_year.agg(
        *[
            F.sum(when(period == quarter, value)).alias(name)
            for quarter, name in QUARTER_COLUMNS.items()
        ],
        F.sum(value).alias("total_value"),
        count("*").alias("row_count"),
    )


def get_top_years(complete_years: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` complete years by total value for each series."""
    ranked_df = top_per_group(
        complete_years, ["series_id"], gold.highest_total_first(), top_n
    )
    return ranked_df.select("series_id", "place", "year", "total_value")


def get_top_series(
    complete_years: DataFrame, raw_series: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` series by total value for each sector, unit and year."""
    group_cols = ["sector_code", "duration_code", "year"]
    joined_df = current.join_series_codes(
        complete_years, raw_series, "sector_code", "duration_code"
    )
    ranked_df = top_per_group(
        joined_df, group_cols, gold.highest_total_first("series_id"), top_n
    )
    return ranked_df.select(*group_cols, "place", "series_id", "total_value")


def summarize_by_sector_and_measure(
    yearly_df: DataFrame, raw_series: DataFrame
) -> DataFrame:
    """Aggregate current values per unit and year at four grains: by sector, by measure, by both and overall.

    Each series has one row per year and one pair of codes, so the row count equals the distinct series count.
    """
    code_cols = ["sector_code", "measure_code"]
    base_cols = ["duration_code", "year"]
    joined_df = current.join_series_codes(
        yearly_df.where(col("quarter_count") > 0),
        raw_series,
        *code_cols,
        "duration_code",
    )
    grouping_sets = [
        base_cols + code_cols,
        base_cols + code_cols[:1],
        base_cols + code_cols[1:],
        base_cols,
    ]
    grain = lit(["sector_measure", "sector", "measure", "all"])[
        grouping_id().cast("int")
    ]
    summary_df = joined_df.groupingSets(grouping_sets, *base_cols, *code_cols).agg(
        grain.alias("grain"),
        count("*").alias("series_count"),
        F.sum("quarter_count").alias("value_count"),
        (F.sum("total_value") / F.sum("quarter_count")).alias("mean_value"),
        F.min(least(*QUARTER_COLUMNS.values())).alias("min_value"),
        F.max(greatest(*QUARTER_COLUMNS.values())).alias("max_value"),
    )
    stat_cols = ["series_count", "value_count", "mean_value", "min_value", "max_value"]
    return summary_df.fillna(ALL_CODES, code_cols).select(
        *base_cols, "grain", *code_cols, *stat_cols
    )


def roll_up_sectors(
    yearly_df: DataFrame, raw_series: DataFrame, raw_sectors: DataFrame
) -> DataFrame:
    """Compute totals per sector, unit and year, including all descendant sectors.

    Series are pre-aggregated by sector, so only the subtotals are joined to the ancestor sectors.
    """
    group_cols = ["sector_code", "duration_code", "year"]
    joined_df = current.join_series_codes(
        yearly_df.where(col("quarter_count") > 0),
        raw_series,
        "sector_code",
        "duration_code",
    )
    subtotals_df = joined_df.groupBy(*group_cols).agg(
        count("*").alias("series_count"),
        F.sum("quarter_count").alias("value_count"),
        F.sum("total_value").alias("total_value"),
    )
    with_ancestors_df = lookup_join(
        subtotals_df, get_sector_ancestors(raw_sectors), ["sector_code"]
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in subtotals_df.columns
        if name not in group_cols
    ]
    return (
        with_ancestors_df.withColumn(
            "sector_code", coalesce("covering_code", "sector_code")
        )
        .groupBy(*group_cols)
        .agg(*sum_exprs)
    )
