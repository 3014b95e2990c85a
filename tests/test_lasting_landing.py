"""Check that a landing area persisted across runs matches job reports and that unchanged content is never rewritten."""

import hashlib
from pathlib import Path

import pytest

from quarterhouse.ingestion import jobs as ingestion
from quarterhouse.layers import jobs as layers
from quarterhouse.plans import jobs as plans
from tests.inputs import (
    DATA_HEADER,
    NATIONAL_PATH,
    InputFolder,
    population_response,
    document,
    landed,
    listing,
    file_response,
    directory_page,
    record,
)
from tests.support import rows_of

DATA_FILE = "pr/pr.data.1.AllData"
OLD = f"{DATA_HEADER}\nA\t2000\tQ01\t1"
NEW = f"{DATA_HEADER}\nA\t2001\tQ01\t10"


def get_modification_times(directory: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


@pytest.fixture
def downloaded(inputs):
    """Create a snapshot of 2000 data, plus responses with 2001 data, an extra file and a new population document."""
    return inputs.add(
        landed_files=[landed(DATA_FILE, OLD)],
        listing_pages=[listing(1, "pr", directory_page(DATA_FILE, "notes"))],
        file_responses=[
            file_response(1, DATA_FILE, NEW),
            file_response(1, "pr/notes", ""),
        ],
        population_responses=[population_response(NATIONAL_PATH, document())],
    )


def test_landed_files_match_merge_report_after_newer_listing(
    spark, inputs, downloaded, tmp_path
):
    assert rows_of(plans.sync_and_refresh(spark, downloaded), "year") == [(2001,)]
    inputs.add(
        listing_pages=[listing(2, "pr", directory_page(DATA_FILE), when=9)],
        file_responses=[file_response(2, DATA_FILE, OLD)],
    )
    report_rows = rows_of(ingestion.landing_merge(spark, inputs.path))
    assert [row[1:3] for row in report_rows] == [
        ("pr/notes", "KEPT"),
        (DATA_FILE, "KEPT"),
        (NATIONAL_PATH, "ADDED"),
    ]
    for source, path, _, size, md5 in report_rows:
        content = (tmp_path / "landing" / source / path).read_bytes()
        assert (size, md5) == (len(content), hashlib.md5(content).hexdigest())
    assert rows_of(plans.sync_and_refresh(spark, inputs.path), "year") == [(2000,)]


def test_identical_rerun_skips_file_writes_and_folder_rebuilds(
    spark, downloaded, tmp_path
):
    assert rows_of(
        plans.sync_and_refresh_changed(spark, downloaded), "year", "rebuilt"
    ) == [(2001, True)]
    counts = rows_of(ingestion.ingestion_run(spark, downloaded))
    mtimes_before = get_modification_times(tmp_path)
    assert rows_of(
        plans.sync_and_refresh_changed(spark, downloaded), "year", "rebuilt"
    ) == [(2001, False)]
    assert rows_of(ingestion.ingestion_run(spark, downloaded)) == counts
    assert get_modification_times(tmp_path) == mtimes_before


def test_bronze_job_does_not_revert_downloaded_file(spark, downloaded):
    ingestion.directory_sync(spark, downloaded)
    assert rows_of(layers.bronze_data_files(spark, downloaded), "year") == [("2001",)]


def test_snapshot_changes_propagate_to_all_four_bronze_jobs(spark, tmp_path):
    for year in ("2000", "2024"):
        files = {
            DATA_FILE: f"year\n{year}",
            "pr/pr.series": f"base_year\n{year}",
            "pr/pr.sector": f"code\n{year}",
        }
        input_dir = InputFolder(tmp_path / year).add(
            landed_files=[landed(*file) for file in files.items()],
            population_documents=[
                landed(NATIONAL_PATH, document(record(int(year), 5)))
            ],
        )
        assert rows_of(layers.bronze_data_files(spark, input_dir), "year") == [(year,)]
        assert rows_of(layers.bronze_series_files(spark, input_dir), "base_year") == [
            (year,)
        ]
        assert rows_of(layers.bronze_lookup_files(spark, input_dir), "code") == [
            (year,)
        ]
        assert rows_of(layers.bronze_population(spark, input_dir), "Year") == [
            (float(year),)
        ]


def test_reruns_skip_downloaded_files_but_refetch_missing_or_modified_ones(
    spark, downloaded, tmp_path
):
    def run_and_get_statuses(**options) -> list[tuple]:
        return rows_of(
            ingestion.repeated_ingestion(spark, downloaded, **options),
            "file_path",
            "run_no",
            "status",
        )

    # The empty notes file is treated as having an unknown size, so it is downloaded on every run.
    downloaded_once = ["DOWNLOADED", "SKIPPED", "SKIPPED"]
    always_downloaded = ["DOWNLOADED"] * 3
    expected = {
        NATIONAL_PATH: downloaded_once,
        "pr/notes": always_downloaded,
        DATA_FILE: downloaded_once,
    }
    assert run_and_get_statuses() == [
        (path, *run)
        for path, statuses in expected.items()
        for run in enumerate(statuses, 1)
    ]

    (tmp_path / "landing/directory" / DATA_FILE).unlink()
    (tmp_path / "landing/population" / NATIONAL_PATH).write_text("edited by hand")
    assert run_and_get_statuses(runs=[None]) == [
        (path, 1, "DOWNLOADED") for path in expected
    ]
    assert (tmp_path / "landing/directory" / DATA_FILE).read_text() == NEW
    assert (tmp_path / "landing/population" / NATIONAL_PATH).read_text() == document()
