"""Modelling jobs. Each takes a SparkSession and the directory containing the input tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.layers import current, silver
from quarterhouse.models import forecast, revision_risk, shapes
from quarterhouse.sources.inputs import read_for_current_values, read_tables


def quarterly_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025, backtest_years: int = 10
) -> DataFrame:
    """Forecast the four quarters of ``year`` for every series, and backtest on the preceding years.

    ``baseline`` is the naive benchmark forecast: the last observed value carried forward.
    """
    yearly_df = current.pivot_latest_by_year(read_for_current_values(spark, data_dir))
    return forecast.backtest_forecasts(yearly_df, year - backtest_years, year)


def series_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = (2020, 2024),
    clusters: int = 6,
) -> DataFrame:
    """Cluster series by the shape of their recent quarterly values, regardless of level and unit.

    Only non-constant series with every quarter in the ``years`` range are included. ``distance`` is the Euclidean
    distance from a series' shape to its cluster centroid.
    """
    recent_df = silver.filter_raw_since_year(
        read_for_current_values(spark, data_dir), years[0]
    )
    return shapes.cluster_shapes(
        shapes.compute_shapes(current.get_complete_years(recent_df), *years), clusters
    )


def revision_risk_model(
    spark: SparkSession, data_dir: str, training_years: tuple[int, int] = (2021, 2022)
) -> DataFrame:
    """Train on past revisions and predict the probability that each later quarterly value is revised.

    ``risk`` uses only features known when the quarter was first published; ``revised`` is the observed outcome.
    """
    return revision_risk.predict_revision_risk(
        *read_tables(spark, data_dir, "raw_observations", "raw_series"), training_years
    )
