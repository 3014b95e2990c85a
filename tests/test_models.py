"""Evaluate the models on held-out rows and check for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from quarterhouse.layers import current
from quarterhouse.models import forecast, jobs, revision_risk
from quarterhouse.session import checkpoint_and_count
from quarterhouse.sources.inputs import read_table, read_tables
from tests.inputs import full_year_observations, series
from tests.support import assert_same_rows, run_reference_query, rows_of, supplied


def test_forecasts_beat_naive_baseline(spark):
    forecasts = jobs.quarterly_forecast(spark, supplied("sf0.01")).toArrow()
    assert_same_rows(
        forecasts.drop_columns("forecast"),
        run_reference_query("quarters_to_forecast", supplied("sf0.01")),
    )
    labeled_pdf = forecasts.to_pandas().dropna(subset="actual")
    assert (labeled_pdf.forecast - labeled_pdf.actual).abs().median() <= 0.97 * (
        labeled_pdf.baseline - labeled_pdf.actual
    ).abs().median()


def test_forecasts_are_finite_for_edge_case_series(spark, odd_dir):
    forecasts = jobs.quarterly_forecast(spark, odd_dir).toArrow()
    assert_same_rows(
        forecasts.drop_columns("forecast"),
        run_reference_query("quarters_to_forecast", odd_dir),
    )
    assert np.isfinite(forecasts["forecast"].to_numpy()).all()


def test_forecasts_are_finite_for_extreme_values(spark, inputs):
    magnitudes = {"HUGE": 1.7e308, "TINY": 5e-324}
    years = (2014, 2015, 2016)
    rows = [
        full_year_observations(series_id, year, [value, -value, value, value])
        for series_id, value in magnitudes.items()
        for year in years
    ]
    forecasts = jobs.quarterly_forecast(
        spark, inputs.add(raw_observations=sum(rows, []))
    ).toArrow()["forecast"]
    assert len(forecasts) == 24
    assert np.isfinite(forecasts.to_numpy()).all()


def test_forecast_has_no_leakage_from_target_year_or_later(spark):
    raw_df = read_table(spark, supplied("sf0.001"), "raw_observations")
    is_holdout = col("year").try_cast("int") >= 2019
    perturbed_df = raw_df.withColumn(
        "value",
        when(is_holdout, F.hash("line_id").cast("string")).otherwise(col("value")),
    )
    before, after = (
        rows_of(
            forecast.backtest_forecasts(current.pivot_latest_by_year(df), 2015, 2025)
            .where("year <= 2019")
            .drop("actual")
        )
        for df in (raw_df, perturbed_df)
    )
    assert before == after != []


def test_clusters_converge_with_lower_inertia_than_single_cluster(spark):
    trajectories = run_reference_query("recent_paths", supplied("sf0.01")).sort_by(
        "series_id"
    )
    assignments = (
        jobs.series_shape_clusters(spark, supplied("sf0.01"))
        .toArrow()
        .sort_by("series_id")
    )
    assert assignments["series_id"] == trajectories["series_id"]
    values = np.array(trajectories["path"].to_pylist())
    labels = assignments["cluster"].to_numpy()
    z_scores = (values - values.mean(axis=1, keepdims=True)) / values.std(
        axis=1, keepdims=True
    )
    centroids = np.array(
        [z_scores[labels == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    assigned_distances = np.linalg.norm(z_scores - centroids[labels], axis=1)
    nearest_distances = np.linalg.norm(z_scores[:, None] - centroids, axis=2).min(
        axis=1
    )
    assert np.allclose(assignments["distance"].to_numpy(), assigned_distances)
    assert np.mean(assigned_distances - nearest_distances <= 1e-6) >= 0.98
    assert np.sum(assigned_distances**2) <= 0.7 * np.sum(
        (z_scores - z_scores.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("scales", [[], [1], [1e-200, 3, 1e200]])
def test_series_with_same_shape_share_a_cluster(spark, inputs, scales):
    rows = []
    for year in range(2020, 2025):
        rows += full_year_observations("FLAT", year, [1] * 4)
        for scale in scales:
            rows += full_year_observations(
                f"S{scale}", year, [scale * value for value in (1, 3, 2, year)]
            )
    distances = rows_of(
        jobs.series_shape_clusters(spark, inputs.add(raw_observations=rows)), "distance"
    )
    assert distances == [(pytest.approx(0, abs=1e-9),)] * len(scales)


def test_revision_risk_meets_auc_and_calibration_thresholds_on_holdout_year(spark):
    risks = jobs.revision_risk_model(spark, supplied("sf0.01")).toArrow()
    assert_same_rows(
        risks.drop_columns("risk"),
        run_reference_query("recent_revisions", supplied("sf0.01")),
    )
    holdout_pdf: pd.DataFrame = risks.to_pandas().query("year == 2023")
    num_revised = holdout_pdf.revised.sum()
    num_unrevised = (~holdout_pdf.revised).sum()
    auc = (
        holdout_pdf.risk.rank()[holdout_pdf.revised].sum()
        - num_revised * (num_revised + 1) / 2
    ) / (num_revised * num_unrevised)
    assert auc >= 0.7
    assert abs(holdout_pdf.risk.mean() - holdout_pdf.revised.mean()) <= 0.08


def test_revision_risk_has_no_leakage_from_later_releases(spark):
    raw_df, series_df = read_tables(
        spark, supplied("sf0.001"), "raw_observations", "raw_series"
    )
    restated_df = raw_df.where(
        (col("year").try_cast("int") >= 2023)
        & (F.abs(col("value").try_cast("double")) < 1e9)
    )
    revision_columns = {
        "released_at": expr("TIMESTAMP_NTZ '2030-01-01'"),
        "value": lit("1234"),
        "footnote_codes": lit("R"),
    }
    before_df, after_df = (
        revision_risk.predict_revision_risk(df, series_df, (2021, 2022)).drop("revised")
        for df in (raw_df, raw_df.union(restated_df.withColumns(revision_columns)))
    )
    assert_same_rows(after_df, before_df)


@pytest.mark.parametrize(
    ("restated_to", "low", "high"), [(None, 0.5, 0.5), (1, 0, 0.5), (2, 0.5, 1)]
)
def test_revision_risk_handles_empty_or_single_class_training_data(
    spark, inputs, restated_to, low, high
):
    training_rows = (
        full_year_observations("A", 2021, [1])
        + full_year_observations("A", 2021, [restated_to])
        if restated_to
        else []
    )
    input_dir = inputs.add(
        raw_observations=training_rows + full_year_observations("A", 2023, [1])
    )
    assert low <= jobs.revision_risk_model(spark, input_dir).first().risk <= high


def test_revision_risk_uses_every_measure_code_at_high_cardinality(spark, inputs):
    codes, rows = [f"{i:03}" for i in range(500)], []
    for code in codes:
        initial_values = [1] * 4
        latest_values = [1 + int(code) % 2] * 4
        rows += full_year_observations(
            code, 2021, initial_values
        ) + full_year_observations(code, 2021, latest_values, released="2022-01-01")
        rows += full_year_observations(code, 2023, [1])
    inputs.add(
        raw_observations=rows, raw_series=[series(code, measure=code) for code in codes]
    )
    risks = [
        risk
        for _, risk in rows_of(
            jobs.revision_risk_model(spark, inputs.path), "series_id", "risk"
        )
    ]
    assert max(risks[0::2]) < 0.25 and min(risks[1::2]) > 0.75


def test_revision_risk_can_be_scored_in_session_with_observed_metrics(spark, inputs):
    checkpoint_and_count(spark.range(1), lit(True))
    inputs.add(
        raw_observations=full_year_observations("A", 2021, [1, 1])
        + full_year_observations("A", 2021, [2])
        + full_year_observations("A", 2023, [1, 1])
    )
    (_, revised_quarter_risk), (_, unrevised_quarter_risk) = rows_of(
        jobs.revision_risk_model(spark, inputs.path), "period", "risk"
    )
    assert unrevised_quarter_risk < 0.5 < revised_quarter_risk
