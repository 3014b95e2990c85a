"""Tests for sync change detection, file writes and status reporting."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest

from quarterhouse.ingestion import changes, jobs, sync
from quarterhouse.sinks.warehouse import Warehouse
from quarterhouse.sources.inputs import read_tables
from tests.inputs import (
    NATIONAL_PATH,
    BASE_URL,
    population_response,
    at,
    landed,
    listing,
    file_response,
    directory_page,
)
from tests.odd_inputs import ERROR_PAGE
from tests.support import configure, rows_of


def read_file_contents(directory: Path) -> dict[str, str]:
    files = [
        file
        for file in directory.rglob("*")
        if file.is_file() and "_manifest" not in file.parts
    ]
    return {str(file.relative_to(directory)): file.read_text() for file in files}


@pytest.fixture
def logs(inputs):
    file_names = [
        "new",
        "same",
        "edited",
        "grown",
        "unsized",
        "refused",
        "unasked",
        "error_page",
    ]
    return inputs.add(
        landed_files=[
            landed(f"pr/{name}", "old") for name in [*file_names[1:], "unlisted"]
        ],
        listing_pages=[
            listing(1, "down", None, status=503),
            listing(2, "pr", directory_page(*file_names)),
        ],
        file_responses=[
            file_response(2, "pr/new", None, head_status=429, get_status=429),
            file_response(2, "pr/new", "new", head_status=405),
            file_response(2, "pr/same", "old"),
            file_response(2, "pr/edited", "odd"),
            file_response(2, "pr/grown", "older"),
            file_response(2, "pr/unsized", "any", content_length="0"),
            file_response(2, "pr/refused", "denied", head_status=403, get_status=403),
            file_response(2, "pr/error_page", ERROR_PAGE),
        ],
        population_documents=[
            landed(NATIONAL_PATH, "first"),
            landed("population/quiet.json", "quiet"),
        ],
        population_responses=[
            population_response(NATIONAL_PATH, "third", when=3),
            population_response(NATIONAL_PATH, "first", when=1),
            population_response(NATIONAL_PATH, "second", when=2),
            population_response(NATIONAL_PATH, "busy", when=4, status=503),
            population_response("population/never.json", None, status=None),
        ],
    )


def test_ingestion_writes_only_changed_files(spark, logs, tmp_path):
    expected_counts = [("DOWNLOADED", 6), ("FAILED", 4), ("SKIPPED", 3)]
    assert rows_of(jobs.ingestion_run(spark, logs)) == expected_counts
    unchanged_names = ["same", "edited", "refused", "unasked", "unlisted"]
    downloaded_contents = {
        "new": "new",
        "grown": "older",
        "unsized": "any",
        "error_page": ERROR_PAGE,
    }
    directory = tmp_path / "landing/directory/pr"
    first_run_contents = read_file_contents(tmp_path / "landing")
    assert (
        read_file_contents(directory)
        == dict.fromkeys(unchanged_names, "old") | downloaded_contents
    )
    assert read_file_contents(tmp_path / "landing/population") == {
        NATIONAL_PATH: "third",
        "population/quiet.json": "quiet",
    }

    mtimes_before = [(directory / name).stat().st_mtime_ns for name in unchanged_names]
    (directory / "grown").write_text("old")
    assert rows_of(jobs.ingestion_run(spark, logs)) == expected_counts
    assert read_file_contents(tmp_path / "landing") == first_run_contents
    assert [
        (directory / name).stat().st_mtime_ns for name in unchanged_names
    ] == mtimes_before


def test_ingestion_records_status_counts_and_failures(spark, logs):
    counts = rows_of(jobs.ingestion_run(spark, logs))
    assert rows_of(Warehouse(spark).read(sync.COUNTS), "status", "item_count") == counts
    assert rows_of(
        Warehouse(spark).read(sync.FAILURES), "item_kind", "target", "reason"
    ) == [
        ("file", "pr/refused", "size probe failed"),
        ("file", "pr/unasked", "no response"),
        ("listing", "down", "request failed"),
        ("population", "population/never.json", "request failed"),
        ("population", NATIONAL_PATH, "request failed"),
    ]


def test_guarded_sync_does_not_overwrite_file_with_error_page(spark, logs, tmp_path):
    assert ("pr/error_page", 2, "FAILED") in rows_of(
        jobs.guarded_directory_sync(spark, logs)
    )
    assert (tmp_path / "landing/directory/pr/error_page").read_text() == "old"


def test_write_error_marks_download_as_failed(spark, inputs):
    file_names = ["fine", "x" * 300]
    responses = [file_response(1, f"pr/{name}", "content") for name in file_names]
    inputs.add(
        listing_pages=[listing(1, "pr", directory_page(*file_names))],
        file_responses=responses,
    )
    assert rows_of(jobs.directory_sync(spark, inputs.path), "status") == [
        ("DOWNLOADED",),
        ("FAILED",),
    ]
    assert rows_of(jobs.landing_merge(spark, inputs.path), "file_path", "action") == [
        ("pr/fine", "ADDED")
    ]


def test_listing_file_names_excludes_navigation_links(spark, inputs):
    page = (
        '<a href="/elsewhere/">[To Parent&#32;Directory]</a><a href="?C=N">Name</a><a>x</a><a href="/">x</a>'
        '<a href="/pub/time.series/pr/">x</a><a href="/pub/time.series/pr/pr.series">x</a><A HREF=pr.series>x</A>'
        '<!-- <a href="hidden">x</a> --><a href="PR">x</a><a href="a%20b&amp;c">x</a>'
    )
    file_names_df = jobs.listing_file_names(
        spark,
        inputs.add(listing_pages=[listing(1, "pr", page, url=f"{BASE_URL}/pr/index")]),
    )
    expected = ["PR", "a%20b&c", "pr.series"]
    assert rows_of(file_names_df) == [
        (1, name, position, f"{BASE_URL}/pr/{name}")
        for position, name in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("hot_key_rows", [20, 10**6])
def test_replay_size_rule_matches_sequential_reference(spark, inputs, hot_key_rows):
    configure(spark, hotKeyRows=hot_key_rows)
    rng = random.Random(10)
    paths = ["hot"] * 12 + [f"p{i}" for i in range(24)]
    content_by_path = {path: "xx" for path in paths[::2]}
    inputs.add(landed_files=[landed(*file) for file in content_by_path.items()])
    responses, expected_counts = [], Counter()
    for i in range(600):
        path, length = rng.choice(paths), rng.choice(["1", "2", "3", "0", None, "many"])
        body = rng.choice([None, *(rng.choice("ab") * size for size in range(4))])
        responses.append(
            file_response(1, path, body, when=i // 3, content_length=length)
        )
        if (
            path in content_by_path
            and content_by_path[path]
            and length == str(len(content_by_path[path]))
        ):
            expected_counts[path, changes.SKIPPED] += 1
        elif length == "many" or body is None:
            expected_counts[path, changes.FAILED] += 1
        else:
            expected_counts[path, changes.DOWNLOADED] += 1
            content_by_path[path] = body
    responses_df, files_df = read_tables(
        spark,
        inputs.add(file_responses=responses[::-1]),
        "file_responses",
        "landed_files",
    )
    initial_manifest_df = changes.manifest(files_df).select(
        "file_path", "size_bytes", "md5"
    )
    replayed_df = changes.replay_size_rule(
        changes.extract_response_metadata(responses_df).unionByName(
            initial_manifest_df, allowMissingColumns=True
        )
    )
    assert rows_of(replayed_df.drop("size_bytes")) == [
        (
            path,
            *[expected_counts[path, status] for status in changes.STATUSES],
            hashlib.md5(content_by_path[path].encode()).hexdigest(),
        )
        for path in sorted(set(paths))
    ]


def test_alert_is_recorded_once_and_updated_on_recovery(spark, inputs):
    jobs.ingestion_failure_alerts(
        spark, inputs.add(listing_pages=[listing(i, "pr", None, i) for i in range(3)])
    )
    later_listings = [
        listing(3, "pr", "", when=3, status=404),
        listing(4, "pr", "", when=4),
    ]
    jobs.ingestion_failure_alerts(spark, inputs.add(listing_pages=later_listings))
    assert rows_of(Warehouse(spark).read(jobs.FAILURE_ALERTS)) == [
        ("listing", 0, "pr", at(0), at(3), 4, at(4))
    ]


def test_sync_by_content_downloads_modified_file_of_same_size(spark, logs, tmp_path):
    statuses = dict(
        rows_of(jobs.directory_sync_by_content(spark, logs), "file_path", "status")
    )
    assert (statuses["pr/same"], statuses["pr/edited"]) == ("SKIPPED", "DOWNLOADED")
    assert (tmp_path / "landing/directory/pr/edited").read_text() == "odd"
