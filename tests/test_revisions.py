"""Tests for the revision history jobs, using small inputs and hand-computed results."""

from quarterhouse.history import jobs
from tests.inputs import (
    DATA_HEADER,
    NATIONAL_PATH,
    population_response,
    at,
    document,
    landed,
    observation,
    file_response,
    record,
    series,
)
from tests.support import assert_rows

JANUARY = "2021-01-01"
MARCH = "2021-03-01"
JUNE = "2021-06-01"
NEXT_YEAR = "2022-01-01"


def test_reverted_value_creates_version_but_unchanged_value_does_not(spark, inputs):
    releases = [(1, JUNE), (1, JANUARY), ("1.0", MARCH), (2, MARCH), (3, MARCH)]
    inputs.add(
        raw_observations=[
            observation("A", 2000, "Q01", *release) for release in releases
        ]
    )
    assert_rows(
        jobs.observation_revision_history(spark, inputs.path).drop(
            "series_id", "year", "period"
        ),
        [
            (1, 1, at(JANUARY), at(MARCH), False),
            (2, 2, at(MARCH), at(MARCH), False),
            (3, 3, at(MARCH), at(JUNE), False),
            (4, 1, at(JUNE), None, True),
        ],
    )


def test_series_dimension_creates_version_only_on_code_change(spark, inputs):
    series_rows = [
        series("A", "1"),
        series("A", " 1", landed=JUNE, seasonal="U"),
        series("A", None, landed=NEXT_YEAR),
    ]
    expected = [
        ("A", 1, "1", None, at(JANUARY), at(NEXT_YEAR), False),
        ("A", 2, None, None, at(NEXT_YEAR), None, True),
    ]
    assert_rows(
        jobs.series_dimension_history(spark, inputs.add(raw_series=series_rows)),
        expected,
    )


def test_vintage_excludes_rows_landed_exactly_at_year_start(spark, inputs):
    inputs.add(
        raw_observations=[
            observation("A", 2000, "Q01", 1),
            observation("A", 2001, "Q01", 2, JUNE, NEXT_YEAR),
        ]
    )
    later_vintages = [(vintage, "A", 2001, 2, 1) for vintage in (2023, 2024, 2025)]
    assert_rows(
        jobs.best_year_vintages(spark, inputs.path),
        [(2022, "A", 2000, 1, 1), *later_vintages],
    )


def test_vintage_uses_latest_release_landed_before_cutoff(spark, inputs):
    # Synthetic rows: a late-arriving older release, a revision to NaN, and four rows with a null field.
    releases = [
        ("Q01", 1, JUNE),
        ("Q01", 9, MARCH, NEXT_YEAR),
        ("Q02", 2, JUNE),
        ("Q02", "NaN", "2023-02-01"),
    ]
    invalid_rows = [
        (None, 2000, "Q03", 9),
        ("A", None, "Q03", 9),
        ("A", 2000, None, 9),
        ("A", 2000, "Q03", None),
    ]
    rows = [observation("A", 2000, *release) for release in releases] + [
        observation(*row) for row in invalid_rows
    ]
    assert_rows(jobs.best_year_vintages(spark, inputs.path), [])
    inputs.add(raw_observations=rows)
    inputs.add(
        raw_observations=[*rows[::2], observation("A", 2001, "Q01", 3, NEXT_YEAR)]
    )
    result_df = jobs.best_year_vintages(
        spark, inputs.path, vintages=(2025, 2022, 2020, 2023, 2022)
    )
    assert_rows(
        result_df,
        [(2022, "A", 2000, 3, 2), (2023, "A", 2000, 3, 2), (2025, "A", 2001, 3, 1)],
    )


def test_reverted_value_counts_as_unrevised(spark, inputs):
    values_by_period = {
        "Q01": [1, 5, 1],
        "Q02": [1, 2],
        "Q03": [4, 1],
        "Q04": [7, "NaN"],
    }
    rows = [
        observation("A", 2000, period, value)
        for period in values_by_period
        for value in values_by_period[period]
    ]
    inputs.add(raw_observations=rows, raw_series=[series("A", measure="01")])
    assert_rows(
        jobs.revision_size_by_measure(spark, inputs.path),
        [("01", 2000, 4, 2, -1, 2, 3)],
    )


def test_only_late_arriving_older_release_is_outdated(spark, inputs):
    arrivals = {1: (MARCH, MARCH), 2: (JANUARY, JUNE), 3: (MARCH, JUNE)}
    rows = [
        observation("A", 2000, "Q01", 1, *timestamps, delivery_id=delivery_id)
        for delivery_id, timestamps in arrivals.items()
    ]
    assert_rows(
        jobs.outdated_arrivals(spark, inputs.add(raw_observations=rows)), [(2, 1, 1)]
    )


def test_population_jobs_distinguish_reformatting_value_changes_and_data_loss(
    spark, inputs
):
    bodies = [
        document(record(2000, 5)),
        document(record(2000, 5), indent=1),
        document(record(2000, 6)),
        "<html>",
    ]
    responses = [
        population_response(NATIONAL_PATH, body, minute) | {"response_id": minute}
        for minute, body in enumerate(bodies)
    ]
    inputs.add(
        population_documents=[landed(NATIONAL_PATH, bodies[0])],
        population_responses=responses,
    )
    expected_versions = [
        ("N1", 2000, 1, 5, at(0), at(2), False),
        ("N1", 2000, 2, 6, at(2), None, True),
    ]
    assert_rows(jobs.population_revision_history(spark, inputs.path), expected_versions)
    expected_effects = [(1, 1, 1, "NONE"), (2, 1, 1, "CHANGED"), (3, 1, 0, "ALL_LOST")]
    assert_rows(
        jobs.population_download_effects(spark, inputs.path).drop("file_path"),
        expected_effects,
    )


def test_row_changes_ignore_formatting_and_use_last_line_per_key(spark, inputs):
    old_content = f"{DATA_HEADER}\nA\t2000\tQ01\t1\nA\t2000\tQ02\t2\nA\t2000\tQ03\t3"
    new_content = "value\tseries_id\tyear\tperiod\n 1.0\tA \t2000\tQ01\n2\tA\t2000\tQ02\n5\tA\t2000\tQ02\n4\tA\t2000\tQ04"
    responses = [
        file_response(1, "a.AllData", new_content, 2),
        file_response(1, "a.AllData", old_content, 1),
    ]
    responses.append(file_response(1, "a.AllData", "", 3, get_status=500))
    inputs.add(
        landed_files=[
            landed("a.AllData", old_content),
            landed("unasked.AllData", old_content),
        ],
        file_responses=responses,
    )
    result_df = jobs.data_file_row_changes(spark, inputs.path).drop(
        "file_path", "series_id", "year"
    )
    assert_rows(
        result_df,
        [
            ("Q02", "UPDATED", 2, 5),
            ("Q03", "DELETED", 3, None),
            ("Q04", "INSERTED", None, 4),
        ],
    )
