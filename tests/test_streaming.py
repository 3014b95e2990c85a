"""Streaming jobs produce the same tables regardless of input batching, ordering and interruptions."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from quarterhouse.cli import get_area_jobs
from quarterhouse.session import get_shuffle_partitions
from quarterhouse.sinks.tables import Table
from quarterhouse.streaming import jobs
from tests import odd_inputs
from tests.inputs import (
    population_response,
    at,
    document,
    full_year_observations,
    landed,
    listing,
    observation,
    file_response,
    record,
    sector,
    series,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_rows,
    assert_same_rows,
    configure,
    run_reference_query,
    get_physical_plan,
    rows_of,
)

STREAMING_TABLES = (
    "raw_observations",
    "listing_pages",
    "file_responses",
    "population_responses",
)


@pytest.fixture
def stop_after_next_write(monkeypatch):
    """Return a callable that injects a failure after the next state table write, before the batch is committed."""
    original_write = Table._write
    pending_failures = []

    def write_then_fail(table, *args):
        result = original_write(table, *args)
        if pending_failures and "/state/" in table.location:
            pending_failures.clear()
            raise InterruptedError("stopped by the test")
        return result

    monkeypatch.setattr(Table, "_write", write_then_fail)
    return lambda: pending_failures.append(True)


@pytest.mark.parametrize("name", get_area_jobs("streaming"))
def test_matches_reference_after_out_of_order_batches_and_restart(
    spark, inputs, stop_after_next_write, name
):
    job = get_area_jobs("streaming")[name]
    static_tables = odd_inputs.tables()
    rng = random.Random(12)
    streamed_tables = (
        ["landed_files"] if job is jobs.stream_bronze_file_load else STREAMING_TABLES
    )
    shuffled = {
        table: sorted(static_tables.pop(table), key=lambda _: rng.random())
        for table in streamed_tables
    }
    batch_1, batch_2, batch_3 = (
        {table: rows[i::3] for table, rows in shuffled.items()} for i in range(3)
    )

    job(spark, inputs.add(**static_tables, **batch_1))
    stop_after_next_write()
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, inputs.add(**batch_2))
    assert_same_rows(
        job(spark, inputs.add(**batch_3)), run_reference_query(name, inputs.path)
    )
    stop_after_next_write()
    assert_same_rows(job(spark, inputs.path), run_reference_query(name, inputs.path))


def test_best_year_applies_revisions_and_ignores_stale_releases(spark, inputs):
    configure(spark, batchBytes=1)
    inputs.add(
        raw_observations=full_year_observations("A", 2000, [5])
        + full_year_observations("A", 2001, [4])
        + full_year_observations("B", 2000, [1])
    )
    revisions = [("A", [3]), ("B", ["NaN"])]
    inputs.add(
        raw_observations=[
            full_year_observations(series_id, 2000, values, released="2022-01-01")[0]
            for series_id, values in revisions
        ]
    )
    inputs.add(
        raw_observations=full_year_observations(
            "A", 2000, [9], released="2021-06-01", landed="2025-01-01"
        )
    )
    assert rows_of(jobs.stream_best_year(spark, inputs.path)) == [("A", 2001, 4.0, 1)]


@pytest.mark.parametrize("sizes", [{}, {"taskBytes": 1}])
def test_stream_with_trigger_interval_processes_input_until_stopped(
    spark, inputs, sizes
):
    configure(spark, streamInterval="100 milliseconds", **sizes)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(jobs.stream_replay_removal, spark, inputs.path)
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for rows in [full_year_observations("A", 2000, [1, 2])] * 2:
                inputs.add(raw_observations=rows)
                query.processAllAvailable()
        finally:
            query.stop()
    assert rows_of(future.result(), "value") == [("1",), ("2",)]


@pytest.fixture
def appended(monkeypatch):
    """Capture every DataFrame passed to Table.append."""
    original_append, dfs = Table.append, []
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, df, label: dfs.append(df) or original_append(table, df, label),
    )
    return dfs


def test_replay_removal_sorts_after_single_shuffle_that_scales_with_input(
    spark, inputs, appended
):
    jobs.stream_replay_removal(
        spark, inputs.add(raw_observations=full_year_observations("A", 2000, [1, 2]))
    )
    configure(spark, taskBytes=2000 // spark.sparkContext.defaultParallelism)
    jobs.stream_replay_removal(
        spark, inputs.add(raw_observations=full_year_observations("A", 2001, [3, 4]))
    )
    operators = [
        re.findall(r"\n\(\d+\) (Exchange|Sort)\b", get_physical_plan(df))
        for df in appended
    ]
    assert operators == [["Exchange", "Sort"]] * 2
    assert get_shuffle_partitions(appended[1].sparkSession) > get_shuffle_partitions(
        spark
    )


def test_replay_removal_deduplicates_hot_keys_before_shuffle(spark, inputs, appended):
    rows = (
        full_year_observations("A", 2000, [1]) * 50
        + full_year_observations("A", 2001, [2, 3]) * 2
    )
    result = jobs.stream_replay_removal(
        configure(spark, hotKeyRows=10), inputs.add(raw_observations=rows)
    )
    assert rows_of(result, "value") == [("1",), ("2",), ("3",)]
    assert "row_number(), 1, Partial" in get_physical_plan(appended[0])


@pytest.mark.parametrize("limits", [{}, LARGE_SCALE_SETTINGS])
def test_replay_removal_deduplicates_edge_case_rows_and_preserves_values(
    spark, inputs, limits
):
    assert jobs.stream_replay_removal(configure(spark, **limits), inputs.path).isEmpty()
    # Synthetic rows with boundary line IDs and null or blank observation fields.
    line_ids = [None, -(2**63), -1, 0, 1023, 1024, 2**63 - 2, 2**63 - 1]
    rows = [observation(None, None, " ", "", line_id=line_id) for line_id in line_ids]
    jobs.stream_replay_removal(spark, inputs.add(raw_observations=rows[::2] * 3))
    result = jobs.stream_replay_removal(
        spark, inputs.add(raw_observations=rows[1:] + rows[1:4] * 2)
    )
    assert rows_of(result, "line_id", "series_id", "period", "value") == [
        (line_id, None, " ", "") for line_id in line_ids
    ]


def test_silver_split_counts_row_under_first_failed_rule(spark, inputs):
    fields = [(None, "x", "x"), ("A", "x", "x"), ("A", 2000, "-"), (" ", 2000, "NaN")]
    inputs.add(
        raw_observations=[
            observation(series_id, year, "Q01", value)
            for series_id, year, value in fields
        ]
    )
    outcomes = ["null_series_id", "bad_year", "bad_value", "kept"]
    assert_rows(
        jobs.stream_silver_split(spark, inputs.path),
        [("2021-01", outcome, 1) for outcome in outcomes],
    )


def test_window_does_not_alert_at_exactly_two_percent_failure_rate(spark, inputs):
    rows = [observation("A", 2000, "Q01", "-", "2021-01-07")] + [
        observation("A", 2000, "Q01", 1, "2021-01-08")
    ] * 49
    result = jobs.stream_rule_failure_windows(spark, inputs.add(raw_observations=rows))
    expected_metrics = [(1, 1, 1, True), *[(50, 1, 0.02, False)] * 6, (49, 0, 0, False)]
    assert_rows(
        result,
        [
            (at(f"2021-01-{day:02}"), at(f"2021-01-{day + 7:02}"), *row)
            for day, row in enumerate(expected_metrics, 1)
        ],
    )


def test_row_is_late_only_when_delay_exceeds_one_day(spark, inputs):
    arrivals = [("A", "2021-01-02"), ("A", "2021-01-02 00:00:01"), ("B", "2021-01-01")]
    inputs.add(
        raw_observations=[
            observation(series_id, 2000, "Q01", 1, landed=landed_at)
            for series_id, landed_at in arrivals
        ],
        raw_series=[series("A", "1")],
        raw_sectors=[sector("1", "Steel"), sector("1", "Mining")],
    )
    expected = [("2021-01", "(unknown)", 1, 0), ("2021-01", "Mining", 2, 1)]
    assert_rows(jobs.stream_sector_activity(spark, inputs.path), expected)


def test_size_sync_reads_response_history_only_for_late_responses(
    spark, inputs, monkeypatch
):
    original_read, read_locations = Table.read, []
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, *args, **kwargs: read_locations.append(table.location)
        or original_read(table, *args, **kwargs),
    )
    inputs.add(landed_files=[landed("f", "a"), landed("unasked", "a")])
    for body, minute, expected in [
        ("b", 1, (1, 0, 0, 1)),
        ("c", 3, (2, 0, 0, 1)),
        ("dd", 2, (1, 2, 0, 1)),
    ]:
        result = jobs.stream_size_sync(
            spark, inputs.add(file_responses=[file_response(1, "f", body, minute)])
        )
        assert_rows(result.drop("file_path", "md5"), [expected])
        assert any(location.endswith("file_offers") for location in read_locations) == (
            minute == 2
        )


def test_responses_match_zero_to_ten_minutes_after_listing_inclusive(spark, inputs):
    responses = [
        file_response(1, "a", "", minute, head_status=429 if minute == 0 else 200)
        for minute in (-0.1, 0, 10, 10.1)
    ]
    jobs.stream_listing_response_match(spark, inputs.add(file_responses=responses))
    inputs.add(listing_pages=[listing(1, "pr", ""), listing(2, "ec", None)])
    result = jobs.stream_listing_response_match(spark, inputs.path)
    assert_rows(result, [(1, "pr", 2, 1, 1, at(10)), (2, "ec", 0, 0, 0, None)])


def test_population_upsert_keeps_last_record_of_latest_response_and_never_deletes(
    spark, inputs
):
    bodies = {
        2: document(record(2000, 7), record(2000, 6)),
        1: document(record(2000, 9), record(2001, 8)),
        3: "{",
    }
    inputs.add(
        population_responses=[
            population_response(f"page_{minute}", body, minute)
            for minute, body in bodies.items()
        ]
    )
    result = jobs.stream_population_upsert(spark, inputs.path).select(
        "year", "population", "fetched_at"
    )
    assert_rows(result, [(2000, 6, at(2)), (2001, 8, at(1))])
