"""Check that refreshes list the landing area on the executors, since it may hold millions of files."""

import re
import threading

import pytest
from pyspark.sql import DataFrameReader

from quarterhouse.plans import jobs
from quarterhouse.quality.payloads import QUARANTINED_RESPONSES
from quarterhouse.sinks.tables import Table
from quarterhouse.sinks.warehouse import Warehouse
from tests.inputs import (
    DATA_HEADER,
    NATIONAL_PATH,
    population_response,
    document,
    landed,
    listing,
    file_response,
    directory_page,
    record,
    schema_version,
)
from tests.support import get_physical_plan, rows_of

FOLDERS = [f"survey_{i:02}" for i in range(40)]


@pytest.fixture
def surveys(inputs) -> str:
    """Create input tables with one data file per folder and a single population document."""
    files = [
        landed(f"{folder}/a.AllData", f"{DATA_HEADER}\nA\t2015\tQ01\t1\t")
        for folder in FOLDERS
    ]
    return inputs.add(
        landed_files=files,
        population_documents=[landed(NATIONAL_PATH, document(record(2015, 7)))],
    )


@pytest.fixture
def gathered(monkeypatch) -> list[str]:
    """Record the files that Spark's file source lists on the driver."""
    original_load = DataFrameReader.load
    listed_files = []

    def load_and_record(reader, *args, **options):
        df = original_load(reader, *args, **options)
        listed_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "load", load_and_record)
    return listed_files


@pytest.fixture
def broadcast_columns(spark, monkeypatch) -> set[str]:
    """Record the columns broadcast in the physical plan of any table write or checkpoint."""
    dataframe_cls = type(spark.range(0))
    columns = set()
    stdout_lock = threading.Lock()
    original_checkpoint = dataframe_cls.checkpoint
    original_write = Table._write

    def record_broadcasts(df):
        # Tables are written concurrently and their threads share stdout, so capture one plan at a time.
        with stdout_lock:
            broadcast_inputs = re.findall(
                r"\) BroadcastExchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
            )
        columns.update(re.findall(r"(\w+)#", " ".join(broadcast_inputs)))
        return df

    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: original_checkpoint(record_broadcasts(df)),
    )
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df, *args: original_write(table, record_broadcasts(df), *args),
    )
    return columns


def test_evolving_schema_refresh_does_not_list_files_on_driver(
    spark, surveys, gathered
):
    counts = rows_of(
        jobs.evolving_schema_refresh(spark, surveys), "table_name", "row_count"
    )
    assert set(counts) == {
        ("bronze_observations", len(FOLDERS)),
        ("bronze_population", 1),
    }
    assert gathered == []


def test_sync_and_refresh_does_not_list_files_on_driver(spark, surveys, gathered):
    assert rows_of(jobs.sync_and_refresh(spark, surveys), "folder", "year") == [
        (folder, 2015) for folder in FOLDERS
    ]
    assert gathered == []


def test_guarded_refresh_does_not_list_files_on_driver(
    spark, inputs, surveys, gathered
):
    inputs.add(expected_columns=schema_version("AllData", 1, "series_id!", "value!"))
    rows = rows_of(jobs.guarded_refresh(spark, surveys), "folder", "mean_population")
    assert rows == [(None, 7.0), *[(folder, None) for folder in FOLDERS]]
    assert gathered == []


def test_sync_and_refresh_changed_does_not_list_files_on_driver(
    spark, surveys, gathered
):
    rows = rows_of(jobs.sync_and_refresh_changed(spark, surveys), "folder", "rebuilt")
    assert rows == [(folder, False) for folder in FOLDERS]
    assert gathered == []


def test_sync_and_refresh_does_not_broadcast_paths_hashes_or_labels(
    spark, inputs, surveys, broadcast_columns
):
    updated_folder, *unchanged_folders = FOLDERS
    for listing_id, folder in enumerate(("added", updated_folder)):
        response = file_response(
            listing_id, f"{folder}/a.AllData", f"{DATA_HEADER}\nA\t2016\tQ01\t22\t"
        )
        inputs.add(
            listing_pages=[listing(listing_id, folder, directory_page("a.AllData"))],
            file_responses=[response],
        )
    rows = rows_of(jobs.sync_and_refresh(spark, surveys), "folder", "year")
    assert rows == [
        ("added", 2016),
        (updated_folder, 2016),
        *[(folder, 2015) for folder in unchanged_folders],
    ]
    assert broadcast_columns == {"response_id", "year", "population"}


def test_guarded_refresh_does_not_broadcast_paths_or_validation_results(
    spark, inputs, surveys, broadcast_columns
):
    valid_response = population_response(NATIONAL_PATH, document(record(2015, 9)))
    empty_response = population_response(NATIONAL_PATH, document(), when=1)
    inputs.add(
        expected_columns=schema_version("AllData", 1, "value!"),
        population_responses=[valid_response, empty_response],
    )
    assert set(rows_of(jobs.guarded_refresh(spark, surveys), "mean_population")) == {
        (None,),
        (9.0,),
    }
    assert rows_of(Warehouse(spark).read(QUARANTINED_RESPONSES)) == [
        (*empty_response.values(), "EMPTY", 0, 0)
    ]
    schema_version_columns = {"file_kind", "versions", "_extract_names"}
    assert broadcast_columns == {
        "response_id",
        "year",
        "population",
        *schema_version_columns,
    }
