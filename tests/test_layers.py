"""Tests for the silver and gold layers on a small dataset with hand-calculated expected results."""

import math

import pytest

from quarterhouse.layers import jobs, tables
from quarterhouse.sinks.warehouse import Warehouse
from tests import worked_example
from tests.inputs import (
    NATIONAL_PATH,
    document,
    full_year_observations,
    landed,
    measure,
    observation,
    record,
    sector,
    series,
)
from tests.support import configure, rows_of

parametrize_best_year_jobs = pytest.mark.parametrize(
    "job", [jobs.gold_best_year_per_series, jobs.gold_best_year_per_series_sql]
)
parametrize_population_stats_jobs = pytest.mark.parametrize(
    "job", [jobs.gold_population_stats, jobs.gold_population_stats_sql]
)
parametrize_q1_population_jobs = pytest.mark.parametrize(
    "job", [jobs.gold_target_q1_population, jobs.gold_target_q1_population_sql]
)


@pytest.fixture
def example(inputs):
    return inputs.add(**worked_example.tables())


@parametrize_best_year_jobs
def test_best_years_with_labels(spark, example, job):
    assert rows_of(job(spark, example)) == worked_example.EXPECTED_BEST_YEARS


@parametrize_best_year_jobs
def test_nan_ranks_highest_and_duplicate_lookup_keys_fan_out(spark, inputs, job):
    input_dir = inputs.add(
        raw_observations=full_year_observations("A", 2000, ["Infinity"])
        + full_year_observations("A", 2001, [1, "NaN"]),
        raw_series=[series("A", "1", "1"), series("A", None, None)],
        raw_sectors=[sector("1", "One"), sector("1 ", "Uno"), sector(None, "None")],
        raw_measures=[measure("01", "Other")],
    )
    best_years_df = job(spark, input_dir)
    assert rows_of(best_years_df, "year", "series_title") == [
        (2001, ""),
        (2001, "One"),
        (2001, "Uno"),
    ]
    assert math.isnan(best_years_df.first().total_value)


@parametrize_population_stats_jobs
def test_population_statistics(spark, example, job):
    assert rows_of(job(spark, example)) == [worked_example.EXPECTED_POPULATION_STATS]


@parametrize_population_stats_jobs
def test_standard_deviation_is_null_for_single_record(spark, inputs, job):
    input_dir = inputs.add(
        population_documents=[landed(NATIONAL_PATH, document(record(2018, 7)))]
    )
    assert rows_of(job(spark, input_dir)) == [(7.0, None)]


@parametrize_q1_population_jobs
def test_q1_values_are_joined_with_population(spark, example, job):
    assert (
        rows_of(job(spark, example), "year", "value", "population")
        == worked_example.EXPECTED_Q1_POPULATION
    )


@parametrize_q1_population_jobs
def test_headline_series_and_national_document_are_configurable(spark, inputs, job):
    configure(spark, headlineSeries="it's", nationalDocument="home.json")
    input_dir = inputs.add(
        raw_observations=full_year_observations("it's", 2013, [1, 2])
        + full_year_observations("it's not", 2013, [3]),
        population_documents=[
            landed("home.json", document(record(2013, 5), record(2013, 6, "N2")))
        ],
    )
    assert rows_of(job(spark, input_dir), "value", "population") == [(1.0, 5), (1.0, 6)]


def test_default_cleaning_keeps_rows_that_strict_cleaning_normalizes_or_drops(
    spark, inputs
):
    rows = [("A\t", "1"), ("  ", "2"), ("B", "NaN"), ("C", "\xa04"), (None, "5")]
    input_dir = inputs.add(
        raw_observations=[
            observation(series_id, 2000, "Q01", value) for series_id, value in rows
        ]
    )
    assert rows_of(jobs.silver_observations(spark, input_dir), "series_id") == [
        ("",),
        ("A\t",),
        ("B",),
    ]
    assert rows_of(
        jobs.silver_observations_strict(spark, input_dir), "series_id", "value"
    ) == [("A", 1.0), ("C", 4.0)]


def test_lookups_are_published_with_table_specific_column_names(spark, example):
    jobs.silver_lookups(spark, example)
    assert Warehouse(spark).read(tables.SILVER_SECTORS).columns == [
        "sector_code",
        "sector_name",
    ]
    assert Warehouse(spark).read(tables.SILVER_MEASURES).columns == [
        "measure_code",
        "measure_text",
    ]


def test_bronze_reads_files_under_landing_root(spark, inputs, tmp_path):
    (tmp_path / "landing/directory/ip").mkdir(parents=True)
    (tmp_path / "landing/directory/ip/ip.AllData").write_text(
        "value\tseries_id\n 1 \tA\n"
    )
    jobs.bronze_data_files(spark, inputs.path)
    assert rows_of(Warehouse(spark).read(tables.BRONZE_DATA_FILES)) == [
        ("ip/ip.AllData", "A", None, None, " 1 ", None)
    ]
