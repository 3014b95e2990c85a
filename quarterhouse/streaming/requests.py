"""Streaming queries over landed files and request logs. Each stores its tables and checkpoint under ``state_folder``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    make_dt_interval,
    struct,
    when,
    zeroifnull,
)

from quarterhouse.functions.http import TOO_MANY_REQUESTS, is_success_with_content
from quarterhouse.ingestion import changes
from quarterhouse.ingestion.changes import RESPONSE_ORDER
from quarterhouse.layers import bronze, silver
from quarterhouse.operators.skew import lookup_join
from quarterhouse.session import checkpoint_rows, checkpoint_and_count
from quarterhouse.sinks.tables import KeyedTable, Table
from quarterhouse.sources.flat_files import DATA
from quarterhouse.sources.landing import LandingArea
from quarterhouse.streaming.runner import process_available_batches

_PATH_STATE_SCHEMA = (
    "file_path string, skipped bigint, downloaded bigint, failed bigint, size_bytes bigint, md5 string, "
    "newest struct<fetched_at timestamp_ntz, response_id bigint>"
)


def load_data_files(landing_area: LandingArea, state_folder: str) -> DataFrame:
    """Append lines from data files landed since the last run to bronze, exactly once."""
    schema = "file_path string, line_no int, " + ", ".join(
        f"{name} string" for name in bronze.DATA_COLUMNS
    )
    table = Table(landing_area.spark, f"{state_folder}/bronze_data_files", schema)

    def write_batch(new_files: DataFrame, batch: str) -> None:
        table.append(
            bronze.parse_data_files(landing_area.arrived_files(new_files), "line_no"),
            batch,
        )
        table.compact_if_due()

    with landing_area.listing_per_core():
        process_available_batches(
            landing_area.arrivals(DATA), state_folder, write_batch
        )
    return table.read()


def track_size_sync_state(
    responses: DataFrame, landed_files: DataFrame, state_folder: str
) -> DataFrame:
    """Track each path's stored file and its skipped, downloaded and failed counts under size-based sync.

    Each batch resumes from the stored per-path state. A late response can change every subsequent decision, so all
    responses are also logged. The log is replayed only for paths with a late response.
    """
    spark = responses.sparkSession
    metadata = changes.extract_response_metadata(responses).drop(
        "listing_id", "probe_fault"
    )
    response_log = Table(
        spark, f"{state_folder}/file_offers", metadata.schema, sorted_by=["file_path"]
    )
    state_table = KeyedTable(
        spark, f"{state_folder}/manifest", _PATH_STATE_SCHEMA, ["file_path"]
    )
    count_cols = [status.lower() for status in changes.STATUSES]
    sort_key = struct(*RESPONSE_ORDER)
    if not state_table.writes():
        null_cols = dict.fromkeys([*RESPONSE_ORDER, "declared", "newest"], lit(None))
        initial_state = response_log.rows_of(
            response_log.append(
                changes.manifest(landed_files).withColumns(null_cols), "landed"
            )
        )
        state_table.upsert(
            initial_state.withColumns(null_cols | dict.fromkeys(count_cols, lit(0)))
        )

    def write_batch(rows: DataFrame, batch: str) -> None:
        events = response_log.rows_of(response_log.append(rows, batch))
        bounds = checkpoint_rows(
            events.groupBy("file_path").agg(
                F.min(sort_key).alias("from"), F.max(sort_key).alias("to")
            )
        )
        is_late = (col("from") < col("newest")).eqNullSafe(True)
        affected_paths = bounds.join(
            state_table.read(matching=bounds.select("file_path")), "file_path", "left"
        )
        affected_paths, late_count = checkpoint_and_count(affected_paths, is_late)
        stored_files = affected_paths.where(~is_late).select(
            "file_path", "size_bytes", "md5"
        )
        if late_count:
            late_paths = affected_paths.where(is_late).select("file_path")
            events = lookup_join(
                events, late_paths, ["file_path"], "left_anti"
            ).unionByName(response_log.read(matching=late_paths))
        replayed = changes.replay_size_rule(
            events.unionByName(stored_files, allowMissingColumns=True)
        )
        prior_counts = when(~is_late, struct(*count_cols)).alias("earlier")
        prior_state = affected_paths.select(
            "file_path", prior_counts, greatest("newest", "to").alias("newest")
        )
        totals = {
            name: col(name) + zeroifnull(col("earlier")[name]) for name in count_cols
        }
        state_table.upsert(
            replayed.join(prior_state, "file_path").withColumns(totals), batch
        )
        response_log.compact_if_due()

    process_available_batches(metadata, state_folder, write_batch)
    return state_table.read().where(col("newest").isNotNull()).drop("newest")


def listing_matches(
    listings: DataFrame,
    responses: DataFrame,
    state_folder: str,
    window_minutes: int = 10,
) -> DataFrame:
    """Aggregate the file responses fetched within ``window_minutes`` after each listing, in any arrival order.

    Requests are logged to a table rather than Spark's state store, so one listing's requests can be spread across
    tasks. Each batch recomputes only the affected listings, reading just their id range from the log.
    """
    is_throttled = lit(TOO_MANY_REQUESTS).isin(col("head_status"), col("get_status"))
    responses = responses.select(
        "listing_id", "fetched_at", "file_path", is_throttled.alias("throttled")
    )
    stream = listings.select("listing_id", "fetched_at", "folder").unionByName(
        responses, allowMissingColumns=True
    )

    def match_responses(events: DataFrame) -> DataFrame:
        listing_events = events.dropna(subset=["folder"]).select(
            "listing_id", "folder", col("fetched_at").alias("listed_at")
        )
        joined = lookup_join(
            events.dropna(subset=["file_path"]),
            listing_events.drop("folder"),
            ["listing_id"],
            "inner",
        )
        window_end = col("listed_at") + make_dt_interval(mins=lit(window_minutes))
        in_window = joined.where(
            col("fetched_at").between(col("listed_at"), window_end)
        ).groupBy("listing_id")
        counts = in_window.agg(
            count("*").alias("response_count"),
            count_distinct("file_path").alias("file_count"),
            count_if("throttled").alias("throttled_count"),
            F.max("fetched_at").alias("last_response_at"),
        )
        return listing_events.join(counts, "listing_id", "left").fillna(0)

    schema = (
        "listing_id bigint, folder string, response_count bigint, file_count bigint, throttled_count bigint, "
        "last_response_at timestamp_ntz"
    )
    request_log = Table(
        stream.sparkSession,
        f"{state_folder}/requests",
        stream.schema,
        sorted_by=["listing_id"],
    )
    matches = KeyedTable(
        stream.sparkSession, f"{state_folder}/listing_matches", schema, ["listing_id"]
    )

    def write_batch(rows: DataFrame, batch: str) -> None:
        matches.upsert(
            match_responses(
                request_log.touched_by(request_log.append(rows, batch), "listing_id")
            ),
            batch,
        )
        request_log.compact_if_due()

    process_available_batches(stream, state_folder, write_batch)
    return matches.read()


def upsert_latest_population(responses: DataFrame, state_folder: str) -> DataFrame:
    """Upsert the population per nation and year from its latest response, breaking ties by the last record."""
    order_cols = (*RESPONSE_ORDER, "record_no")
    records = silver.clean_population_documents(
        responses.where(is_success_with_content("http_status", "body")), order_cols
    )
    latest = (
        records.where(col("nation_id").isNotNull())
        .groupBy("nation_id", "year")
        .agg(F.max(struct(*order_cols, "nation", "population")).alias("newest"))
        .select(
            "nation_id",
            "year",
            "newest.nation",
            "newest.population",
            "newest.response_id",
            "newest.fetched_at",
        )
    )
    table = KeyedTable(
        responses.sparkSession,
        f"{state_folder}/silver_population",
        latest.schema,
        ["nation_id", "year"],
    )
    process_available_batches(
        latest, state_folder, lambda updates, _: table.upsert(updates)
    )
    return table.read()
