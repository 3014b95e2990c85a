"""Streaming jobs. Each takes a Spark session and the input table directory, and returns its persisted result.

If ``spark.quarterhouse.stateRoot`` is set, a job resumes from its checkpoint and processes only new input
files. Otherwise, every call starts from scratch.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.config import Settings
from quarterhouse.layers import silver
from quarterhouse.session import parses_documents
from quarterhouse.sources.flat_files import DATA, is_of_kind
from quarterhouse.sources.inputs import (
    read_table,
    read_tables,
    size_session_for_table,
    stream_table,
)
from quarterhouse.sources.landing import DIRECTORY, LandingArea
from quarterhouse.streaming import observations, requests


def stream_bronze_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each newly landed data file into bronze exactly once, even across restarts.

    The stream reads from the landing area, after restoring any missing data files from the snapshot.
    """
    settings = Settings(spark)
    snapshot = read_table(spark, data_dir, "landed_files").where(is_of_kind(DATA))
    landing_area = LandingArea.of_source(
        spark, DIRECTORY, settings.landing_root
    ).restore(snapshot)
    return requests.load_data_files(
        landing_area, settings.state_folder("stream_bronze_file_load")
    )


def stream_silver_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming observations to silver or quarantine, and count them by month and outcome.

    ``outcome`` is either ``kept`` or the first hard rule that the row violates.
    """
    raw, state_folder = _get_stream_and_state_folder(
        spark, data_dir, "raw_observations", "stream_silver_split"
    )
    return observations.count_outcomes_by_month(
        *observations.split_by_hard_rules(raw, state_folder)
    )


def stream_replay_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines replayed by a restarted loader, preserving the publisher's restatements.

    A duplicate shares its original's ``line_id``, whereas a restatement has a new one. Rows are not modified.
    """
    # A long-running query must stay in the caller's session so the caller can find and stop it.
    if not Settings(spark).stream_interval:
        spark = size_session_for_table(spark, data_dir, "raw_observations")
    raw, state_folder = _get_stream_and_state_folder(
        spark, data_dir, "raw_observations", "stream_replay_removal"
    )
    return observations.deduplicate_stream(raw, state_folder)


def stream_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' best year as new quarters and revisions arrive.

    Unlike the batch gold table, this uses only the latest release of each quarter, so a revision can change which
    year ranks first.
    """
    raw, state_folder = _get_stream_and_state_folder(
        spark, data_dir, "raw_observations", "stream_best_year"
    )
    return observations.best_years(raw, state_folder)


def stream_rule_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the hard-rule failure rate over sliding seven-day windows and alert above 2 percent.

    A new window starts every midnight, and rows are assigned to windows by release time.
    """
    raw, state_folder = _get_stream_and_state_folder(
        spark, data_dir, "raw_observations", "stream_rule_failure_windows"
    )
    return observations.track_windowed_failure_rates(raw, state_folder)


def stream_sector_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming observations with their sector and count released and late rows per month.

    A row is late if it landed more than 24 hours after its release. Rows without a sector label are grouped under
    ``(unknown)``.
    """
    raw, state_folder = _get_stream_and_state_folder(
        spark, data_dir, "raw_observations", "stream_sector_activity"
    )
    series, sectors = read_tables(spark, data_dir, "raw_series", "raw_sectors")
    return observations.sector_activity(
        raw, series, silver.sectors(sectors), state_folder
    )


def stream_size_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply size-based change detection to each file across successive syncs, tracking its landed size.

    Returns one row per path with its skipped, downloaded and failed counts, and the size and hash of the latest
    stored file.
    """
    responses, state_folder = _get_stream_and_state_folder(
        spark, data_dir, "file_responses", "stream_size_sync"
    )
    return requests.track_size_sync_state(
        responses, read_table(spark, data_dir, "landed_files"), state_folder
    )


def stream_listing_response_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each directory listing to its responses from the next ten minutes to detect stalled syncs.

    Returns one row per listing, even if it has no responses. ``throttled_count`` counts HTTP 429 responses.
    """
    listings, state_folder = _get_stream_and_state_folder(
        spark, data_dir, "listing_pages", "stream_listing_response_match"
    )
    return requests.listing_matches(
        listings, stream_table(spark, data_dir, "file_responses"), state_folder
    )


@parses_documents
def stream_population_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert paginated population responses into a table with one current count per nation and year.

    The latest response for each key takes precedence. Failed responses and missing records never delete a count.
    """
    responses, state_folder = _get_stream_and_state_folder(
        spark, data_dir, "population_responses", "stream_population_upsert"
    )
    return requests.upsert_latest_population(responses, state_folder)


def _get_stream_and_state_folder(
    spark: SparkSession, data_dir: str, table: str, job: str
) -> tuple[DataFrame, str]:
    return stream_table(spark, data_dir, table), Settings(spark).state_folder(job)
