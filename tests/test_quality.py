"""Tests for the data quality jobs: output tables, logging, thresholds and approximation accuracy."""

import logging
import math
from bisect import bisect_left, bisect_right

import pytest

from quarterhouse import definitions
from quarterhouse.layers import tables
from quarterhouse.quality import gold_checks, jobs, profiles
from quarterhouse.quality.file_schemas import UnknownSchemaError
from quarterhouse.quality.payloads import QUARANTINED_RESPONSES
from quarterhouse.sinks.warehouse import Warehouse
from tests import odd_inputs
from tests.inputs import (
    population_response,
    document,
    landed,
    observation,
    record,
    schema_version,
)
from tests.support import (
    assert_same_rows,
    configure,
    make_df,
    run_duckdb_query,
    rows_of,
    supplied,
)


@pytest.fixture(params=["odd", "supplied"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else supplied("sf0.01")


def test_every_observation_is_written_to_silver_or_quarantine(spark, odd_dir):
    jobs.observation_quarantine(spark, odd_dir)
    output_specs = tables.SILVER_OBSERVATIONS, jobs.QUARANTINED_OBSERVATIONS
    row_counts = [Warehouse(spark).read(spec).count() for spec in output_specs]
    assert sum(row_counts) == len(odd_inputs.tables()["raw_observations"])
    assert all(row_counts)


def test_only_unambiguous_values_are_repaired(spark, inputs):
    repairable = [
        ("2O15", "1"),
        ("2015", " 1,204.5"),
        ("2015", "\N{MINUS SIGN}2.5(r)"),
        ("2015", "\xa03"),
    ]
    ambiguous = [
        ("FY15", "1"),
        ("2015", "1,204"),
        ("2015", "12,04.5"),
        ("2015", "(r)"),
        ("2015", "-"),
    ]
    rows = [
        observation("A", year, "Q01", value)
        for year, value in [*repairable, *ambiguous, ("2015", "9")]
    ]
    repaired_df = jobs.observation_repairs(spark, inputs.add(raw_observations=rows))
    assert rows_of(repaired_df, "year", "value") == [
        (2015, -2.5),
        (2015, 1.0),
        (2015, 3.0),
        (2015, 1204.5),
    ]


def test_soft_rules_log_flagged_row_counts(spark, inputs, caplog):
    input_dir = inputs.add(
        raw_observations=[
            observation("A", 2022, "Q01", 1),
            observation("A", 1899, "Q05", 1),
        ]
    )
    with caplog.at_level(logging.INFO, "quarterhouse"):
        jobs.soft_rule_flags(spark, input_dir)
    assert {
        "Soft rule odd_year flagged 2 rows",
        "Soft rule odd_period flagged 0 rows",
    } <= set(caplog.messages)


def test_delivery_is_audited_once_and_alerts_only_above_five_percent(
    spark, inputs, caplog
):
    for delivery_id, valid_count in ((1, 19), (2, 18)):
        rows = [
            observation("A", 2020, "Q01", value, delivery_id=delivery_id)
            for value in ["-"] + [1] * valid_count
        ]
        jobs.delivery_audit_log(spark, inputs.add(raw_observations=rows))
    assert rows_of(
        Warehouse(spark).read(jobs.DELIVERY_METRICS), "delivery_id", "alert"
    ) == [(1, False), (2, True)]
    assert caplog.messages == ["Alerts in audit_deliveries: 1"]


def test_replayed_lines_are_counted_for_boundary_ids(spark, inputs):
    line_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    input_dir = inputs.add(
        raw_observations=[
            observation("A", 2020, "Q01", 1, line_id=line_id)
            for line_id in line_ids + line_ids[::2]
        ]
    )
    assert rows_of(
        jobs.delivery_audit_log(spark, input_dir), "rows_read", "replayed_rows"
    ) == [(12, 4)]


def test_rule_metrics_are_appended_across_runs(spark, odd_dir):
    for _ in range(2):
        assert jobs.hard_rule_metrics(spark, odd_dir).count() == 6
    assert Warehouse(spark).read(jobs.RULE_METRICS).count() == 12


@pytest.fixture
def drifted(inputs):
    return inputs.add(
        expected_columns=schema_version("AllData", 1, "series_id!", "value!"),
        landed_files=[
            landed("known.AllData", "SERIES_ID \tvalue\nA\t1"),
            landed("swapped.AllData", "value\tseries_id\n2\tB"),
        ],
    )


def test_schema_gate_loads_matching_files_and_quarantines_drifted_files(spark, drifted):
    jobs.bronze_schema_gate(spark, drifted)
    assert rows_of(Warehouse(spark).read(tables.BRONZE_DATA_FILES), "series_id") == [
        ("A",)
    ]
    assert rows_of(Warehouse(spark).read(jobs.QUARANTINED_FILES), "file_path") == [
        ("swapped.AllData",)
    ]


def test_strict_schema_gate_fails_before_writing_bronze(spark, drifted):
    with pytest.raises(UnknownSchemaError):
        jobs.bronze_schema_gate(configure(spark, strictSchemaGate=True), drifted)
    assert Warehouse(spark).read(jobs.QUARANTINED_FILES).count() == 1
    assert Warehouse(spark).last_write(tables.BRONZE_DATA_FILES) is None


def test_only_responses_matching_payload_contract_are_accepted(spark, inputs):
    bodies = {
        "whole": document(record(2015.0, 1e3)),
        "quoted": document(record("2015", 1)),
        "empty": document(),
    }
    jobs.payload_contract_validation(
        spark,
        inputs.add(
            population_responses=[population_response(*item) for item in bodies.items()]
        ),
    )
    assert rows_of(Warehouse(spark).read(jobs.ACCEPTED_RESPONSES), "body") == [
        (bodies["whole"],)
    ]
    assert rows_of(Warehouse(spark).read(QUARANTINED_RESPONSES), "verdict") == [
        ("BAD_RECORDS",),
        ("EMPTY",),
    ]


def test_compare_tables_counts_duplicates_and_tolerates_rounding(spark):
    left_rows = [
        ("close", 1e9),
        ("nan", math.nan),
        ("far", 1.0),
        ("null", None),
        ("twice", 1.0),
        ("twice", 1.0),
    ]
    right_rows = [
        ("close", 1e9 + 1e-4),
        ("nan", math.nan),
        ("far", 1.001),
        ("null", 0.0),
        ("twice", 1.0),
    ]
    dfs = [
        make_df(spark, "name string, total double", rows)
        for rows in (left_rows, right_rows)
    ]
    assert rows_of(gold_checks.compare_tables(*dfs, ("total",))) == [(6, 5, 3)]


def test_approx_series_counts_are_within_tolerance_and_match_stored_sketches(
    spark, data_dir
):
    estimated_df = jobs.approx_series_counts(spark, data_dir)
    exact_rows = rows_of(
        run_duckdb_query(definitions.statement("exact_series_counts"), data_dir)
    )
    assert rows_of(estimated_df, "span", "row_count") == [row[:2] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(rows_of(estimated_df), exact_rows):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
    assert_same_rows(
        profiles.estimate_series_counts(Warehouse(spark).read(jobs.SERIES_SKETCHES)),
        estimated_df,
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    estimated_rows = rows_of(jobs.approx_value_quantiles(spark, data_dir))
    exact_rows = rows_of(
        run_duckdb_query(definitions.statement("sorted_values_by_measure"), data_dir)
    )
    assert [row[:3] for row in estimated_rows] == [
        (measure, unit, len(values)) for measure, unit, values in exact_rows
    ]
    for (_, _, count, *quantiles), (*_, values) in zip(estimated_rows, exact_rows):
        for percentile, quantile in zip((1, 25, 50, 75, 99), quantiles, strict=True):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
            )
