"""Ingestion jobs. Each takes a SparkSession and the directory containing the input tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quarterhouse.config import Settings
from quarterhouse.ingestion import changes, listings, monitoring, sync
from quarterhouse.operators.columns import tagged_union, union_all
from quarterhouse.session import run_concurrently
from quarterhouse.sinks.alerts import log_alerts
from quarterhouse.sinks.warehouse import TableSpec, Warehouse
from quarterhouse.sources.inputs import read_for_parsing, read_table, read_tables
from quarterhouse.sources.landing import DIRECTORY, POPULATION, LandingArea

FAILURE_ALERTS = TableSpec(
    "audit_failure_alerts", "One row per streak of three or more failures of a target."
)


def ingestion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the directory files and the population documents, and count the items by status.

    A failed listing is recorded in the audit table but excluded from the counts, since its files are unknown.
    """
    return sync.count_by_status(
        *sync.sync_from_logs(spark, data_dir, DIRECTORY, POPULATION).values()
    )


def repeated_ingestion(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[str | None] = ("2025-04-15", None, None),
) -> DataFrame:
    """Run ingestion several times on one landing area, detecting changes against its current contents.

    A new area is initialized from the snapshots. Each entry in ``runs`` is an exclusive ``fetched_at`` cutoff for
    listings and population responses, or None for no cutoff. Files ingested by earlier runs are skipped. For
    scheduled runs, configure a landing root and pass a single None. Returns one row per run and item, with its
    status and the size and hash of the landed file after that run.
    """
    root = Settings(spark).landing_root

    def get_or_restore_area(source: str) -> LandingArea:
        area = LandingArea.of_source(spark, source, root)
        return (
            area.restore(sync.read_snapshot(spark, data_dir, source))
            if area.is_new()
            else area
        )

    areas = run_concurrently(
        spark,
        {
            source: partial(get_or_restore_area, source)
            for source in (DIRECTORY, POPULATION)
        },
    )
    reports = []
    pages, file_responses, population_responses = read_tables(
        spark, data_dir, "listing_pages", "file_responses", "population_responses"
    )
    for run_no, cutoff in enumerate(runs, 1):
        before_cutoff = (
            lit(True)
            if cutoff is None
            else col("fetched_at") < lit(cutoff).cast("timestamp_ntz")
        )
        for source, result in sync.sync_against_areas(
            areas,
            pages.where(before_cutoff),
            file_responses,
            population_responses.where(before_cutoff),
        ).items():
            landed = result.items.select("file_path", "status").join(
                result.area.manifest(), "file_path", "left"
            )
            reports.append(
                landed.select(
                    lit(run_no).alias("run_no"), lit(source).alias("source"), "*"
                )
            )
    return union_all(reports)


def directory_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the files in each folder's latest listing that are missing or have changed in size.

    Each listed file is marked SKIPPED, DOWNLOADED or FAILED. A size check is far cheaper than a download, but
    misses edits that leave the size unchanged. A file of unknown size is always downloaded.
    """
    return _sync_directory_statuses(spark, data_dir, changes.decide_by_size)


def guarded_directory_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the directories, rejecting error pages, empty bodies and truncated downloads.

    Invalid downloads are marked FAILED, so the next refresh still reads the last valid copy.
    """
    return _sync_directory_statuses(
        spark, data_dir, monitoring.with_download_validation(changes.decide_by_size)
    )


def directory_sync_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the directories by comparing content hashes, which also detects edits that leave the size unchanged.

    Every file has to be downloaded, but only changed files are written.
    """
    return _sync_directory_statuses(spark, data_dir, changes.decide_by_content)


def population_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each population response only if its bytes differ from the stored document.

    Responses for a path are processed in fetch order. Each gets a status and the ``stored_md5`` of the document
    stored after it is processed.
    """
    items = sync.sync_from_logs(spark, data_dir, POPULATION)[POPULATION].items
    return items.select("response_id", "file_path", "status", "stored_md5")


def landing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync both sources and report each file in the landing area as ADDED, REPLACED or KEPT.

    Only new or changed files are written and none are deleted, so a file downloaded only by an earlier run is
    reported as KEPT. Size and hash come from the area's manifest.
    """
    results = sync.sync_from_logs(spark, data_dir, DIRECTORY, POPULATION)
    return tagged_union(
        "source", **{source: result.files() for source, result in results.items()}
    )


def listing_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted, distinct file names on every directory page, excluding navigation links.

    ``name_no`` is the name's rank on its page and ``file_url`` is its URL. Failed listings produce no rows.
    """
    return listings.explode_file_names(
        read_for_parsing(spark, data_dir, "listing_pages")
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file changes between consecutive successful listings of a folder, ignoring failed listings.

    Each row is attributed to the later listing, and its ``change`` is ADDED or REMOVED.
    """
    return listings.diff_consecutive_listings(
        read_for_parsing(spark, data_dir, "listing_pages")
    )


def stale_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that the publisher no longer lists.

    Syncs never delete files, so these are still loaded into bronze. ``last_listed_at`` is the fetch time of the
    last listing that included the file, if any.
    """
    landed = read_table(spark, data_dir, "landed_files")
    pages = read_for_parsing(spark, data_dir, "listing_pages")
    return listings.find_unlisted_files(landed, pages)


def directory_crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link distance from the site root to each logged directory.

    ``depth`` is null for unreachable directories. ``reached_from`` is the directory's predecessor on a shortest
    path.
    """
    return listings.compute_crawl_depths(read_table(spark, data_dir, "listing_pages"))


def landed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name, byte size and MD5 of every landed file from both sources."""
    files, documents = read_tables(
        spark, data_dir, "landed_files", "population_documents"
    )
    return tagged_union(
        "source",
        directory=changes.manifest(files),
        population=changes.manifest(documents, "body"),
    )


def size_versus_hash_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that the size check misses and downloads that a content hash would avoid.

    Both rules are applied to the latest successful response for each path. The ``finding`` is MISSED_CHANGE,
    NEEDLESS_DOWNLOAD or AGREE.
    """
    return changes.compare_size_and_hash(
        *read_tables(spark, data_dir, "file_responses", "landed_files")
    )


def file_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect error pages, empty files and truncated downloads.

    Servers can return all three with status 200. Each response gets the first matching ``verdict``: NO_ANSWER,
    HTML_PAGE, EMPTY, BAD_LENGTH, LENGTH_MISMATCH or OK.
    """
    return monitoring.validate_downloads(read_table(spark, data_dir, "file_responses"))


def ingestion_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each listing, file or population document with three or more consecutive failures.

    Alerts are upserted into the audit table, so a streak that grows or recovers updates its existing row.
    Unresolved alerts are logged.
    """
    request_logs = read_tables(
        spark, data_dir, "listing_pages", "file_responses", "population_responses"
    )
    streaks = monitoring.find_failure_streaks(monitoring.attempts(*request_logs))
    alerts = Warehouse(spark).merge(FAILURE_ALERTS, streaks, ["source", "first_id"])
    log_alerts(alerts.where("recovered_at IS NULL"), FAILURE_ALERTS.name)
    return alerts


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often retries succeeded for each transient error status, to help tune the retry limit."""
    return monitoring.summarize_retry_outcomes(
        read_table(spark, data_dir, "file_responses")
    )


def request_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each listing's file requests respected the configured delay, since faster clients get blocked."""
    return monitoring.summarize_request_pacing(
        read_table(spark, data_dir, "file_responses"),
        Settings(spark).request_pause_seconds,
    )


def _sync_directory_statuses(
    spark: SparkSession, data_dir: str, rule: changes.FileRule
) -> DataFrame:
    items = sync.sync_from_logs(spark, data_dir, DIRECTORY, rule=rule)[DIRECTORY].items
    return items.select("file_path", "listing_id", "status")
