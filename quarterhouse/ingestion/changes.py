"""Change detection for downloads: directory files by declared size, population documents by content hash.

Response bodies are reduced to sizes and hashes before any shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from quarterhouse.functions.http import (
    PROBE_REFUSED_STATUSES,
    is_success_with_content,
    declared_size,
    is_garbled_length,
    is_success,
)
from quarterhouse.functions.paths import name_of
from quarterhouse.functions.text import byte_size
from quarterhouse.ingestion.listings import get_listed_paths, get_latest_listings
from quarterhouse.operators.ranking import latest_per_group
from quarterhouse.operators.skew import never_broadcast
from quarterhouse.operators.timeline import Timeline, nearest_non_null, running_count

SKIPPED = "SKIPPED"
DOWNLOADED = "DOWNLOADED"
FAILED = "FAILED"
STATUSES = (SKIPPED, DOWNLOADED, FAILED)
RESPONSE_ORDER = ("fetched_at", "response_id")

# A change detection strategy that classifies listed files, given the listings, responses and landed file manifest.
FileRule = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def manifest(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Return the path, name, modification time, size in bytes and MD5 hash of each file."""
    return files.select(
        "file_path",
        name_of("file_path").alias("file_name"),
        "modified_at",
        byte_size(content_col).alias("size_bytes"),
        F.md5(content_col).alias("md5"),
    )


def extract_response_metadata(responses: DataFrame) -> DataFrame:
    """Extract the metadata of each file response, dropping the body.

    ``probe_fault`` is the size probe's failure reason, if any. ``declared`` is the size reported by a successful
    probe. ``size_bytes`` and ``md5`` describe the body, and are null unless it can be downloaded.
    """
    head_status = col("head_status")
    length = col("content_length")
    probe_status = when(
        head_status.isin(*PROBE_REFUSED_STATUSES), col("get_status")
    ).otherwise(head_status)
    error = when(~is_success(probe_status), "size probe failed").when(
        is_garbled_length(length), "unreadable length"
    )
    body = when(
        error.isNull() & is_success_with_content("get_status", "body"), col("body")
    )
    return responses.select(
        "file_path",
        "listing_id",
        *RESPONSE_ORDER,
        error.alias("probe_fault"),
        when(error.isNull(), declared_size(length)).alias("declared"),
        byte_size(body).alias("size_bytes"),
        F.md5(body).alias("md5"),
    )


def decide_by_size(
    listings: DataFrame, responses: DataFrame, landed: DataFrame
) -> DataFrame:
    """Assign a status to each file in its directory's latest listing by comparing sizes, with a ``reason`` if FAILED.

    ``landed`` is the :func:`manifest` of the files already in the landing zone.
    """
    return _classify_listed_files(
        listings, responses, landed, unchanged=col("declared") == col("landed_size")
    )


def decide_by_content(
    listings: DataFrame, responses: DataFrame, landed: DataFrame
) -> DataFrame:
    """Classify files like :func:`decide_by_size`, but ignore size probes and skip only files with a matching hash."""
    unprobed = responses.withColumns(
        {"head_status": lit(200), "content_length": lit(None).cast("string")}
    )
    return _classify_listed_files(
        listings, unprobed, landed, unchanged=col("md5") == col("landed_md5")
    )


def classify_population_responses(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the status of each population response and the stored document's hash after processing it.

    Whether skipped or downloaded, a successful response leaves the stored document equal to its body. Each response
    therefore only needs the previous successful hash, and the ``landed`` manifest supplies each path's initial hash.
    """
    md5 = col("md5")
    previous_md5 = col("stored_before")
    response_hashes = responses.select(
        "file_path",
        *RESPONSE_ORDER,
        when(is_success_with_content("http_status", "body"), F.md5("body")).alias(
            "md5"
        ),
    )
    events = response_hashes.unionByName(
        landed.select("file_path", "md5"), allowMissingColumns=True
    )
    replayed = (
        Timeline.of(events, ["file_path"], RESPONSE_ORDER)
        .scan(stored_before=nearest_non_null(md5))
        .rows()
    )
    return replayed.where(col("response_id").isNotNull()).select(
        "response_id",
        "file_path",
        "fetched_at",
        when(md5.isNull(), FAILED)
        .when(md5 == previous_md5, SKIPPED)
        .otherwise(DOWNLOADED)
        .alias("status"),
        coalesce(md5, previous_md5).alias("stored_md5"),
        when(md5.isNull(), "request failed").alias("reason"),
    )


def replay_size_rule(events: DataFrame) -> DataFrame:
    """Replay size-based change detection over each path's :func:`extract_response_metadata` rows, in order.

    A row without a ``response_id`` represents the already landed file. Returns the counts by status and the final
    stored size and hash for each path with at least one response.

    The rule looks sequential but needs no loop. After a downloadable response, the stored size is its declared
    size if it was skipped and its actual size otherwise. The next skip decision is therefore independent of the
    previous one, equal to it, or its negation. Each decision is thus the last independent one, inverted once per
    negation since then. This takes three ordered scans, which can be parallelized even for skewed paths.
    """
    declared = col("declared")
    downloadable = col("size_bytes").isNotNull()
    same_declared = declared.isNotNull() & declared.eqNullSafe(col("previous.declared"))
    same_actual = declared.isNotNull() & declared.eqNullSafe(col("previous.size_bytes"))
    inverted = col("flips").bitwiseAND(1) == 1
    replayed = (
        Timeline.of(events, ["file_path"], RESPONSE_ORDER)
        .scan(
            previous=nearest_non_null(
                when(downloadable, struct("declared", "size_bytes"))
            )
        )
        .scan(flips=running_count(downloadable & same_actual & ~same_declared))
        .scan(
            settled=nearest_non_null(
                when(
                    downloadable & (same_declared == same_actual),
                    same_declared != inverted,
                )
            )
        )
        .rows()
    )
    is_skipped = when(col("settled") != inverted, same_declared).otherwise(same_actual)
    status = when(is_skipped, SKIPPED).when(downloadable, DOWNLOADED).otherwise(FAILED)
    is_response = col("response_id").isNotNull()
    is_write = col("status") == DOWNLOADED
    counts = [
        count_if(is_response & (col("status") == name)).alias(name.lower())
        for name in STATUSES
    ]
    last_write = F.max(when(is_write, struct(*RESPONSE_ORDER, "size_bytes", "md5")))
    return (
        replayed.withColumn("status", status)
        .groupBy("file_path")
        .agg(
            *counts,
            last_write.size_bytes.alias("size_bytes"),
            last_write.md5.alias("md5"),
        )
        .where(col("skipped") + col("downloaded") + col("failed") > 0)
    )


def compare_size_and_hash(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare the size-based and hash-based decisions for each path's latest successful response."""
    successful = responses.where(is_success_with_content("get_status", "body")).select(
        "file_path",
        *RESPONSE_ORDER,
        declared_size(col("content_length")).alias("declared"),
        F.md5("body").alias("offered_md5"),
    )
    size_status = when(col("declared") == col("size_bytes"), SKIPPED).otherwise(
        DOWNLOADED
    )
    hash_status = when(col("offered_md5") == col("md5"), SKIPPED).otherwise(DOWNLOADED)
    finding = when(size_status == hash_status, "AGREE").when(
        size_status == SKIPPED, "MISSED_CHANGE"
    )
    joined = latest_per_group(successful, ["file_path"], RESPONSE_ORDER).join(
        manifest(landed), "file_path", "left"
    )
    return joined.select(
        "file_path",
        "response_id",
        size_status.alias("by_size"),
        hash_status.alias("by_hash"),
        finding.otherwise("NEEDLESS_DOWNLOAD").alias("finding"),
    )


def _classify_listed_files(
    listings: DataFrame, responses: DataFrame, landed: DataFrame, unchanged: Column
) -> DataFrame:
    listed_files = get_listed_paths(get_latest_listings(listings)).select(
        "file_path", "listing_id"
    )
    last_attempts = latest_per_group(
        extract_response_metadata(responses),
        ["listing_id", "file_path"],
        ["response_id"],
    )
    existing = landed.select(
        "file_path",
        col("size_bytes").alias("landed_size"),
        col("md5").alias("landed_md5"),
    )
    status = (
        when(unchanged, SKIPPED)
        .when(col("size_bytes").isNotNull(), DOWNLOADED)
        .otherwise(FAILED)
    )
    reason = coalesce(
        when(col("response_id").isNull(), "no response"),
        "probe_fault",
        lit("download failed"),
    )
    return (
        listed_files.join(
            never_broadcast(last_attempts), ["listing_id", "file_path"], "left"
        )
        .join(never_broadcast(existing), "file_path", "left")
        .select(
            "file_path",
            "listing_id",
            *RESPONSE_ORDER,
            status.alias("status"),
            reason.alias("reason"),
        )
        .withColumn("reason", when(col("status") == FAILED, col("reason")))
    )
