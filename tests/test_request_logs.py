"""Tests for the listing and response log jobs, using small inputs and hand-computed results."""

from quarterhouse.ingestion import jobs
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
from tests.support import assert_rows

MD5_OF_NOTHING = "d41d8cd98f00b204e9800998ecf8427e"
MD5_OF_A = "0cc175b9c0f1b6a831c399e269772661"


def test_population_sync_downloads_reverted_body(spark, inputs):
    responses = [
        population_response(NATIONAL_PATH, body, minute) | {"response_id": minute}
        for minute, body in enumerate(["a", "", None, "a"])
    ]
    inputs.add(
        population_documents=[landed(NATIONAL_PATH, "a")],
        population_responses=responses,
    )
    statuses = ["SKIPPED", "DOWNLOADED", "FAILED", "DOWNLOADED"]
    stored_hashes = [MD5_OF_A, *[MD5_OF_NOTHING] * 2, MD5_OF_A]
    assert_rows(
        jobs.population_sync(spark, inputs.path).drop("file_path"),
        [*zip(range(4), statuses, stored_hashes)],
    )


def test_failed_listing_does_not_mark_files_removed_or_stale(spark, inputs):
    pages = [
        directory_page("kept", "gone"),
        None,
        directory_page("new", "kept", "kept"),
        None,
    ]
    inputs.add(
        listing_pages=[listing(i, "pr", page, when=i) for i, page in enumerate(pages)],
        landed_files=[
            landed(path, "é")
            for path in ("pr/kept", "pr/gone", "pr/never", "unvisited/x")
        ],
    )
    expected_changes = [
        (2, "gone", "pr", at(2), "REMOVED"),
        (2, "new", "pr", at(2), "ADDED"),
    ]
    assert_rows(jobs.listing_changes(spark, inputs.path), expected_changes)
    assert_rows(
        jobs.stale_landed_files(spark, inputs.path),
        [("pr/gone", at(0), 2), ("pr/never", None, 2)],
    )


def test_crawl_traverses_only_logged_pages_and_picks_min_parent_url(spark, inputs):
    root = "/pub/time.series/"
    links = {
        root: ["/b/", "/a/", "/unlogged/"],
        "/a/": ["/c/", root],
        "/b/": ["/c/", "/d"],
        "/c/": [],
        "/d/": ["/a/"],
    }
    inputs.add(
        listing_pages=[
            listing(i, "x", directory_page(*links[url]), url=BASE_URL + url)
            for i, url in enumerate(links)
        ]
    )
    crawl_nodes = [
        (root, 0, None),
        ("/a/", 1, root),
        ("/b/", 1, root),
        ("/c/", 2, "/a/"),
        ("/d/", None, None),
    ]
    expected = [
        (BASE_URL + url, depth, parent and BASE_URL + parent)
        for url, depth, parent in crawl_nodes
    ]
    assert_rows(jobs.directory_crawl_depth(spark, inputs.path), expected)


def test_manifest_includes_empty_files(spark, inputs):
    inputs.add(
        landed_files=[landed("x/y/z", "")], population_documents=[landed("top", "a")]
    )
    expected = [
        ("directory", "x/y/z", "z", 0, MD5_OF_NOTHING),
        ("population", "top", "top", 1, MD5_OF_A),
    ]
    assert_rows(
        jobs.landed_file_manifest(spark, inputs.path).drop("modified_at"), expected
    )


def test_size_versus_hash_reports_missed_changes_and_needless_downloads(spark, inputs):
    responses = [
        file_response(1, "edited", "b"),
        file_response(1, "unsized", "a", content_length="0"),
        file_response(1, "new", "a"),
    ]
    inputs.add(
        landed_files=[landed("edited", "a"), landed("unsized", "a")],
        file_responses=responses,
    )
    result_df = jobs.size_versus_hash_changes(spark, inputs.path).select(
        "file_path", "finding"
    )
    assert_rows(
        result_df,
        [
            ("edited", "MISSED_CHANGE"),
            ("new", "AGREE"),
            ("unsized", "NEEDLESS_DOWNLOAD"),
        ],
    )


def test_response_validation_assigns_first_matching_verdict(spark, inputs):
    cases = {
        "NO_ANSWER": (None, "1", None),
        "HTML_PAGE": (" <HTML>", "x", 7),
        "EMPTY": ("", "5", 0),
        "BAD_LENGTH": ("a", "1.0", 1),
        "LENGTH_MISMATCH": ("é", "1", 2),
        "OK": ("é", "-1", 2),
    }
    inputs.add(
        file_responses=[
            file_response(1, verdict, case[0], content_length=case[1])
            for verdict, case in cases.items()
        ]
    )
    result_df = jobs.file_response_validation(spark, inputs.path).drop("response_id")
    assert_rows(
        result_df, [(verdict, case[2], verdict) for verdict, case in cases.items()]
    )


def test_retry_outcomes_and_request_pacing_at_half_second_boundary(spark, inputs):
    attempts = [
        ("a", 429, 0),
        ("a", 503, 0.5),
        ("a", 200, 0.75),
        ("b", 429, 9),
        ("c", 404, 20),
    ]
    responses = [
        file_response(1, path, "x", seconds / 60, get_status=status)
        for path, status, seconds in attempts
    ]
    assert_rows(
        jobs.retry_outcomes(spark, inputs.add(file_responses=responses)),
        [(429, 2, 1, 1, 3)],
    )
    assert_rows(jobs.request_pacing(spark, inputs.path), [(1, 5, 0.25, 1)])
