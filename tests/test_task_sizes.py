"""Jobs that group or sort all observations scale by increasing task count rather than task size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quarterhouse.cli import get_all_jobs
from quarterhouse.session import get_shuffle_partitions
from quarterhouse.sources.inputs import read_for_current_values, read_table
from tests.inputs import full_year_observations, series
from tests.support import (
    assert_same_rows,
    configure,
    run_reference_query,
    get_physical_plan,
)

JOB_NAMES = [
    "observation_upsert",
    "annual_average_reconciliation",
    "best_year_distortion",
    "best_year_vintages",
    "sector_tree_totals",
    "correlation_with_target",
    "key_uniqueness_audit",
    "index_rebase",
    "seasonal_adjustment",
    "stream_replay_removal",
]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_large_table_uses_more_tasks_and_matches_reference(spark, odd_dir, name):
    table_bytes = sum(
        file.stat().st_size for file in Path(odd_dir).glob("raw_observations.parquet/*")
    )
    min_tasks = spark.sparkContext.defaultParallelism + get_shuffle_partitions(spark)
    conf_before = configure(spark, taskBytes=table_bytes // min_tasks).conf.getAll
    result = get_all_jobs()[name](spark, odd_dir)
    assert_same_rows(result, run_reference_query(name, odd_dir))
    assert (
        read_table(
            result.sparkSession, odd_dir, "raw_observations"
        ).rdd.getNumPartitions()
        >= min_tasks
    )
    assert get_shuffle_partitions(result.sparkSession) >= min_tasks
    assert spark.conf.getAll == conf_before


@pytest.fixture
def large_file(spark, inputs) -> Path:
    """Write 16,384 synthetic observations as one row group sized for four tasks, plus a small file of revisions."""
    series_ids = [f"S{i}" for i in range(256)]
    rows = [
        row
        for i, series_id in enumerate(series_ids)
        for year in range(2000, 2016)
        for row in full_year_observations(series_id, year, [i, year, i + year, 1])
    ]
    inputs.add(
        raw_observations=rows,
        raw_series=[series(series_id, seasonal="U") for series_id in series_ids],
    )
    inputs.add(raw_observations=full_year_observations("S0", 2001, [5, 6, 7, 8]) * 2)
    largest_file = max(
        Path(inputs.path).glob("raw_observations.parquet/*"),
        key=lambda path: path.stat().st_size,
    )
    configure(spark, taskBytes=largest_file.stat().st_size // 4)
    return largest_file


def get_max_partition_row_count(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("is_stored", [False, True])
def test_large_row_group_is_split_across_tasks_without_loss_or_duplication(
    spark, inputs, large_file, is_stored
):
    configure(spark, currentObservations=large_file.parent if is_stored else "")
    df = read_for_current_values(spark, inputs.path)
    assert_same_rows(df, read_table(spark, inputs.path, "raw_observations"))
    assert get_max_partition_row_count(df) <= 16_384 // 4 + 8


def test_seasonal_adjustment_splits_large_row_group_for_sorting(
    spark, inputs, large_file
):
    result = get_all_jobs()["seasonal_adjustment"](spark, inputs.path)
    assert get_physical_plan(result).count("ReadSchema: struct<line_id") == 4
    assert_same_rows(result, run_reference_query("seasonal_adjustment", inputs.path))


def test_large_file_with_small_row_groups_is_scanned_once(spark, inputs, large_file):
    spark.conf.set("spark.sql.files.maxPartitionBytes", large_file.stat().st_size // 4)
    pq.write_table(pq.read_table(large_file), large_file, row_group_size=1024)
    assert (
        get_physical_plan(read_for_current_values(spark, inputs.path)).count(
            "ReadSchema"
        )
        == 1
    )
