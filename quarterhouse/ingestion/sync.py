"""Apply download decisions: write files, log every item and count the outcomes."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, md5, nvl2, when

from quarterhouse.config import Settings
from quarterhouse.ingestion import changes, listings
from quarterhouse.ingestion.changes import (
    DOWNLOADED,
    FAILED,
    RESPONSE_ORDER,
    STATUSES,
    FileRule,
    decide_by_size,
)
from quarterhouse.operators.columns import union_all
from quarterhouse.operators.ranking import latest_per_group
from quarterhouse.operators.skew import broadcast_if_small
from quarterhouse.session import checkpoint_rows, run_concurrently
from quarterhouse.sinks.warehouse import TableSpec, Warehouse
from quarterhouse.sources.inputs import read_table, read_tables
from quarterhouse.sources.landing import DIRECTORY, POPULATION, LandingArea

log = logging.getLogger(__name__)

FAILURES = TableSpec(
    "audit_ingestion_failures",
    "Every listing, file and response that a sync failed on, and why.",
)
COUNTS = TableSpec(
    "audit_ingestion_counts",
    "How many items each sync skipped, downloaded and failed on.",
)

_SNAPSHOTS = {DIRECTORY: "landed_files", POPULATION: "population_documents"}


@dataclass(frozen=True)
class SyncResult:
    """The result of syncing one source."""

    area: LandingArea
    items: DataFrame
    """One row per file or response, with its ``status`` and failure ``reason``."""
    before: DataFrame
    """The pre-sync manifest used for change detection."""
    failures: DataFrame
    """One row per failure, with ``item_kind``, ``target``, ``request_id`` and ``reason``."""

    def files(self) -> DataFrame:
        """Return one row per landed file, with ``size_bytes``, ``md5`` and the ``action`` taken by this sync."""
        downloaded = (
            self.items.where(col("status") == DOWNLOADED).select("file_path").distinct()
        )
        existing = self.before.select("file_path", lit("REPLACED").alias("action"))
        actions = downloaded.join(existing, "file_path", "left").fillna(
            "ADDED", ["action"]
        )
        current_files = (
            self.area.manifest()
            .join(actions, "file_path", "left")
            .fillna("KEPT", ["action"])
        )
        return current_files.select("file_path", "action", "size_bytes", "md5")


def sync_directories(
    pages: DataFrame,
    responses: DataFrame,
    area: LandingArea,
    snapshot: DataFrame | None = None,
    rule: FileRule = decide_by_size,
) -> SyncResult:
    """Download the listed files that are missing or have changed according to ``rule``.

    Changes are detected against ``snapshot`` if given, otherwise against the landing area's current contents.
    Snapshot files that are not downloaded are restored to their snapshot content.
    """
    if snapshot is None:
        baseline = area.check(
            listings.get_listed_paths(listings.get_latest_listings(pages))
        )
    else:
        baseline = changes.manifest(snapshot)
    items = _apply_sync_decisions(
        rule(pages, responses, baseline), responses, area, snapshot
    )
    return SyncResult(area, items, baseline, _get_directory_failures(pages, items))


def sync_population(
    responses: DataFrame, area: LandingArea, snapshot: DataFrame | None = None
) -> SyncResult:
    """Write the responses whose content differs from the document stored at that point.

    ``snapshot`` has the same meaning as in :func:`sync_directories`.
    """
    baseline = (
        area.check(responses.select("file_path").distinct())
        if snapshot is None
        else changes.manifest(snapshot)
    )
    items = _apply_sync_decisions(
        changes.classify_population_responses(responses, baseline),
        responses,
        area,
        snapshot,
    )
    failures = _build_failure_rows(
        "population", items.where(col("status") == FAILED), "file_path", "response_id"
    )
    return SyncResult(area, items, baseline, failures)


def sync_from_logs(
    spark: SparkSession,
    data_dir: str,
    *sources: str,
    rule: FileRule = decide_by_size,
    answers: DataFrame | None = None,
    root: str | None = None,
) -> dict[str, SyncResult]:
    """Sync ``sources`` from the snapshots and logs in ``data_dir`` into the given or configured landing root.

    File contents depend only on those tables, so the sync is idempotent: a repeated run writes no files, and a
    restarted run produces the same files. ``answers`` overrides the population response log.
    """
    root = root or Settings(spark).landing_root

    def run_directory_sync() -> SyncResult:
        pages, responses = read_tables(
            spark, data_dir, "listing_pages", "file_responses"
        )
        area = LandingArea.of_source(spark, DIRECTORY, root)
        return sync_directories(
            pages, responses, area, read_snapshot(spark, data_dir, DIRECTORY), rule
        )

    def run_population_sync() -> SyncResult:
        responses = (
            read_table(spark, data_dir, "population_responses")
            if answers is None
            else answers
        )
        area = LandingArea.of_source(spark, POPULATION, root)
        return sync_population(
            responses, area, read_snapshot(spark, data_dir, POPULATION)
        )

    syncs = {DIRECTORY: run_directory_sync, POPULATION: run_population_sync}
    return run_syncs_concurrently(spark, {source: syncs[source] for source in sources})


def sync_against_areas(
    areas: Mapping[str, LandingArea],
    pages: DataFrame,
    file_responses: DataFrame,
    answers: DataFrame,
) -> dict[str, SyncResult]:
    """Sync the latest listings and population responses against each landing area's current contents."""
    latest_ids = checkpoint_rows(
        latest_per_group(answers, ["file_path"], RESPONSE_ORDER).select("response_id")
    )
    latest_responses = answers.join(
        broadcast_if_small(latest_ids), "response_id", "left_semi"
    )
    syncs = {
        DIRECTORY: partial(sync_directories, pages, file_responses, areas[DIRECTORY]),
        POPULATION: partial(sync_population, latest_responses, areas[POPULATION]),
    }
    return run_syncs_concurrently(pages.sparkSession, syncs)


def read_snapshot(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a source's files and their ``content`` as they were before the logged syncs."""
    return read_table(spark, data_dir, _SNAPSHOTS[source]).withColumnRenamed(
        "body", "content"
    )


def run_syncs_concurrently(
    spark: SparkSession, syncs: Mapping[str, Callable[[], SyncResult]]
) -> dict[str, SyncResult]:
    """Run the source syncs concurrently and append their counts and failures to the audit tables."""
    warehouse = Warehouse(spark)
    results = run_concurrently(spark, syncs)
    failures = union_all(result.failures for result in results.values())
    audits = {COUNTS: count_by_status(*results.values()), FAILURES: failures}
    run_concurrently(
        spark,
        {spec: partial(warehouse.append_run, spec, df) for spec, df in audits.items()},
    )
    return results


def count_by_status(*results: SyncResult) -> DataFrame:
    """Count the items in each of the three statuses, including statuses with no items."""
    totals = union_all(result.items.select("status") for result in results).agg(
        *_status_count_columns()
    )
    return totals.unpivot([], list(STATUSES), "status", "item_count")


def _apply_sync_decisions(
    decisions: DataFrame,
    responses: DataFrame,
    area: LandingArea,
    snapshot: DataFrame | None,
) -> DataFrame:
    """Write each path's latest download, falling back to the snapshot, and return the items with their final status."""
    items = _persist_and_log(decisions, area)
    latest_downloads = latest_per_group(
        items.where(col("status") == DOWNLOADED), ["file_path"], RESPONSE_ORDER
    )
    write_failures = area.store(
        _resolve_target_contents(
            latest_downloads.select("response_id"), responses, snapshot
        )
    )
    if write_failures is None:
        return items
    if restore_failure := write_failures.where(col("response_id").isNull()).first():
        raise OSError(
            f"Could not restore {restore_failure.file_path}: {restore_failure.error}"
        )
    log.warning(
        "%d of these downloads could not be written and count as failed",
        write_failures.count(),
    )
    write_error = when(col("status") == DOWNLOADED, col("error"))
    updates = {
        "status": nvl2(write_error, lit(FAILED), "status"),
        "reason": coalesce(write_error, "reason"),
    }
    return (
        items.join(write_failures.select("file_path", "error"), "file_path", "left")
        .withColumns(updates)
        .drop("error")
    )


def _resolve_target_contents(
    selected_ids: DataFrame, responses: DataFrame, snapshot: DataFrame | None
) -> DataFrame:
    """Return each path's target content: the selected response's body, falling back to the snapshot.

    Only the selected response IDs may be broadcast, which keeps all other response bodies out of the shuffle.
    """
    downloads = responses.join(
        broadcast_if_small(checkpoint_rows(selected_ids)), "response_id", "left_semi"
    )
    bodies = downloads.select("file_path", "response_id", col("body").alias("content"))
    if snapshot is None:
        return bodies
    snapshot = snapshot.select(
        "file_path", col("content").alias("kept"), md5("content").alias("snapshot_md5")
    )
    content = nvl2("response_id", "content", "kept")
    return (
        bodies.join(snapshot, "file_path", "full")
        .withColumn("content", content)
        .drop("kept")
    )


def _persist_and_log(decisions: DataFrame, area: LandingArea) -> DataFrame:
    counts = Observation()
    items = checkpoint_rows(decisions.observe(counts, *_status_count_columns()))
    log.info("Sync of %s: %s", area, counts.get)
    return items


def _get_directory_failures(pages: DataFrame, items: DataFrame) -> DataFrame:
    failed_listings = listings.get_latest_listings(
        pages.withColumn("usable", listings.is_usable())
    ).where("not usable")
    return _build_failure_rows(
        "file", items.where(col("status") == FAILED), "file_path", "response_id"
    ).union(
        _build_failure_rows(
            "listing",
            failed_listings.withColumn("reason", lit("request failed")),
            "folder",
            "listing_id",
        )
    )


def _build_failure_rows(
    kind: str, failures: DataFrame, target_col: str, id_col: str
) -> DataFrame:
    return failures.select(lit(kind), target_col, id_col, "reason").toDF(
        "item_kind", "target", "request_id", "reason"
    )


def _status_count_columns() -> list[Column]:
    return [count_if(col("status") == status).alias(status) for status in STATUSES]
