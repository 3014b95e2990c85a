"""Tests for incrementally loaded tables, including out-of-order and replayed batches."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from quarterhouse.cli import get_all_jobs
from quarterhouse.history import jobs
from quarterhouse.history.stores import BestYears, CurrentObservations, SeriesHistory
from quarterhouse.layers import silver
from quarterhouse.sinks.tables import KeyedTable
from quarterhouse.sources.inputs import read_table
from tests.inputs import full_year_observations, observation, series
from tests.support import assert_same_rows, configure, run_reference_query, rows_of


def test_observation_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    raw_df = read_table(spark, odd_dir, "raw_observations")
    store = CurrentObservations(spark, str(tmp_path))
    for year_filter in ("> 2023", "< 2023", "> 2023", "= 2023"):
        store.merge(raw_df.where(f"year(landed_at) {year_filter}"))
    assert_same_rows(store.read(), run_reference_query("observation_upsert", odd_dir))
    assert store.table.rows_of(store.table.writes()[2]).isEmpty()


def test_incremental_upsert_merges_only_newly_landed_rows(spark, inputs, tmp_path):
    jobs.observation_upsert(
        spark,
        inputs.add(
            raw_observations=full_year_observations(
                "A", 2000, [1, 1], released="2024-05-01"
            )
        ),
    )
    late_rows = full_year_observations(
        "A", 2000, [2], released="2024-04-01", landed="2024-06-01"
    )
    inputs.add(
        raw_observations=late_rows
        + full_year_observations("A", 2000, [None, 3], released="2024-06-01")
    )
    for _ in range(2):
        assert rows_of(
            jobs.observation_upsert(spark, inputs.path), "period", "value"
        ) == [("Q01", 1.0), ("Q02", 3.0)]
    assert (
        len(
            CurrentObservations(
                spark, f"{tmp_path}/state/observation_upsert"
            ).table.writes()
        )
        == 2
    )


def test_merge_into_existing_table_scans_input_files_once(spark, inputs, monkeypatch):
    jobs.observation_upsert(
        spark, inputs.add(raw_observations=full_year_observations("A", 2000, [1]))
    )
    for year in (2022, 2023, 2024):
        inputs.add(
            raw_observations=full_year_observations(
                "A", 2000, [year], released=f"{year}-05-01"
            )
        )
    original_stop = StreamingQuery.stop
    input_row_counts = []

    def record_and_stop(query):
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_and_stop)
    assert rows_of(jobs.observation_upsert(spark, inputs.path), "value") == [(2024.0,)]
    assert 0 < max(input_row_counts) <= 3


def test_merge_checkpoints_batch_once(spark, inputs, tmp_path, monkeypatch):
    raw_df = read_table(
        spark,
        inputs.add(raw_observations=full_year_observations("A", 2000, [1, 2, 3])),
        "raw_observations",
    )
    store = CurrentObservations(spark, f"{tmp_path}/store")
    original_checkpoint = type(raw_df).checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(
        type(raw_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    for period in ("Q01", "Q02", "Q03"):
        store.merge(raw_df.where(raw_df.period == period))
    assert rows_of(store.read(), "value") == [(1.0,), (2.0,), (3.0,)]
    assert len(checkpointed_dfs) == 2


def test_upsert_ignores_empty_batches_invalid_rows_and_duplicates(spark, inputs):
    assert jobs.observation_upsert(spark, inputs.path).isEmpty()
    # Synthetic rows, each with one missing or unparseable field.
    field_values = [
        (None, 2000, "Q01", 9),
        ("A", None, "Q01", 9),
        ("A", 2000, None, 9),
        ("A", 2000, "Q01", "-"),
    ]
    invalid_rows = [
        observation(*row, released)
        for row in field_values
        for released in ("2022-05-01", "2024-05-01")
    ]
    rows = (
        invalid_rows + full_year_observations("A", 2000, [1], released="2023-05-01") * 2
    )
    for _ in range(2):
        result_df = jobs.observation_upsert(spark, inputs.add(raw_observations=rows))
        assert rows_of(result_df, "series_id", "year", "period", "value") == [
            ("A", 2000, "Q01", 1.0)
        ]


@pytest.mark.parametrize(
    "name",
    ["observation_upsert", "best_year_incremental_refresh", "series_dimension_history"],
)
def test_new_rows_with_equal_or_earlier_arrival_time_are_processed_once(
    spark, inputs, tmp_path, name
):
    def add_batch(series_id: str, year: int, landed_at: str) -> str:
        rows = full_year_observations(series_id, year, [year], landed=landed_at)
        return inputs.add(
            raw_observations=rows,
            raw_series=[series(series_id, str(year), landed=landed_at)],
        )

    job = getattr(jobs, name)
    job(spark, add_batch("A", 2000, "2024-05-01"))
    processed_files = [*Path(inputs.path).glob("raw_*/part-1.parquet")]
    add_batch("B", 2000, "2024-05-01")
    expected = run_reference_query(name, add_batch("A", 2001, "2021-05-01"))
    for file in processed_files:
        file.write_text("Opening a file that has been taken would now fail.")
    assert_same_rows(job(spark, inputs.path), expected)

    state_files = set(tmp_path.glob("state/**/*.parquet"))
    assert_same_rows(job(spark, inputs.path), expected)
    assert set(tmp_path.glob("state/**/*.parquet")) == state_files


def test_analyses_can_read_materialized_current_table_instead_of_raw_rows(
    spark, odd_dir, inputs, tmp_path
):
    jobs.observation_upsert(spark, odd_dir).write.parquet(f"{tmp_path}/current")
    configure(spark, currentObservations=tmp_path / "current")
    for name in (
        "quarterly_growth",
        "correlation_with_target",
        "annual_average_reconciliation",
    ):
        assert_same_rows(
            get_all_jobs()[name](spark, inputs.path), run_reference_query(name, odd_dir)
        )


def test_series_history_merge_is_order_independent(spark, odd_dir, tmp_path):
    series_df = read_table(spark, odd_dir, "raw_series")
    history = SeriesHistory(spark, str(tmp_path))
    for batch_id in random.Random(11).sample(range(3), 3) + [0]:
        history.merge(series_df.where(f"entry_id % 3 = {batch_id}"), f"load_{batch_id}")
    assert_same_rows(
        history.read(), run_reference_query("series_dimension_history", odd_dir)
    )


def test_replayed_batch_is_not_double_counted(spark, inputs, tmp_path):
    raw_df = read_table(
        spark,
        inputs.add(raw_observations=full_year_observations("A", 2000, [1, 2])),
        "raw_observations",
    )
    store = BestYears(spark, f"{tmp_path}/store")
    for batch_id in ("first", "second", "second"):
        store.add(silver.observations(raw_df), batch_id)
    assert rows_of(store.read()) == [("A", 2000, 6.0, 4, 4)]


def test_batch_without_quarterly_rows_leaves_best_years_unchanged(
    spark, inputs, tmp_path
):
    rows = [observation("A", 2000, "Q01", 1), observation("A", 2001, "Q05", 9)]
    silver_df = silver.observations(
        read_table(spark, inputs.add(raw_observations=rows), "raw_observations")
    )
    store = BestYears(spark, f"{tmp_path}/store")
    for period in ("Q01", "Q05"):
        store.add(silver_df.where(silver_df.period == period), period)
    assert rows_of(store.read()) == [("A", 2000, 1.0, 1, 1)]


@pytest.fixture
def first_deliveries(inputs):
    series_years = [
        ("A", 2000, [5]),
        ("A", 2001, [4]),
        ("B", 2000, [1]),
        ("C", 2000, [1]),
    ]
    return inputs.add(
        raw_observations=[
            row
            for series_year in series_years
            for row in full_year_observations(*series_year)
        ]
    )


def add_later_batches(inputs) -> list[tuple]:
    """Add rows that landed in 2024 and return the expected best-year changes."""
    series_years = [("A", 2000, [None, -2]), ("B", 2001, [0.5]), ("D", 2000, [7])]
    inputs.add(
        raw_observations=[
            row
            for series_year in series_years
            for row in full_year_observations(*series_year, landed="2024-03-01")
        ]
    )
    return [
        ("A", 2000, 5.0, 2001, 4.0, "MOVED"),
        ("B", 2000, 1.0, 2000, 1.0, "TOUCHED"),
        ("C", 2000, 1.0, 2000, 1.0, "UNTOUCHED"),
        ("D", None, None, 2000, 7.0, "NEW"),
    ]


def test_incremental_refresh_is_idempotent_and_needs_no_earlier_input(
    spark, inputs, first_deliveries
):
    jobs.best_year_incremental_refresh(spark, first_deliveries)
    for file in Path(first_deliveries, "raw_observations.parquet").iterdir():
        file.unlink()
    expected = add_later_batches(inputs)
    for _ in range(2):
        assert (
            rows_of(jobs.best_year_incremental_refresh(spark, inputs.path)) == expected
        )


def test_incremental_refresh_recovers_from_failure_between_table_writes(
    spark, inputs, first_deliveries, monkeypatch
):
    jobs.best_year_incremental_refresh(spark, first_deliveries)
    expected = add_later_batches(inputs)
    original_upsert = KeyedTable.upsert

    def upsert_totals_or_fail(table, *args):
        if not table.location.endswith("yearly_totals"):
            raise InterruptedError
        return original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_totals_or_fail)
        jobs.best_year_incremental_refresh(spark, inputs.path)
    assert rows_of(jobs.best_year_incremental_refresh(spark, inputs.path)) == expected


def test_backfill_overwrites_only_target_year_partitions(spark, inputs, tmp_path):
    def list_partition_files(year: int) -> set[Path]:
        return set(tmp_path.glob(f"state/year_backfill/*/year={year}/*.parquet"))

    jobs.year_backfill(
        spark,
        inputs.add(
            raw_observations=full_year_observations("A", 2020, [1])
            + full_year_observations("A", 2021, [1])
        ),
    )
    untouched_files = list_partition_files(2020)
    replaced_files = list_partition_files(2021)
    for year in (2020, 2021):
        inputs.add(
            raw_observations=full_year_observations("B", year, [1], landed="2024-02-01")
        )
    assert rows_of(jobs.year_backfill(spark, inputs.path), "year", "row_count") == [
        (2020, 1),
        (2021, 2),
    ]
    assert untouched_files and list_partition_files(2020) == untouched_files
    assert list_partition_files(2021).isdisjoint(replaced_files)
