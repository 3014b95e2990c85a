"""Request log monitoring: invalid downloads, failure streaks, retries and request pacing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct, when

from quarterhouse.functions.http import (
    TRANSIENT_ERROR_STATUSES,
    is_success_with_content,
    declared_size,
    is_garbled_length,
    is_html_page,
)
from quarterhouse.functions.periods import seconds_between
from quarterhouse.functions.text import byte_size
from quarterhouse.ingestion.changes import RESPONSE_ORDER, FileRule
from quarterhouse.operators.columns import tagged_union
from quarterhouse.operators.timeline import Timeline, nearest_non_null, adjacent_value

_VERDICT_OK = "OK"


def validate_downloads(responses: DataFrame) -> DataFrame:
    """Return each response's body size and validation ``verdict``: OK or the reason it is invalid."""
    size = byte_size("body").alias("body_bytes")
    return responses.select(
        "response_id", "file_path", size, _download_verdict().alias("verdict")
    )


def find_invalid_downloads(responses: DataFrame) -> DataFrame:
    """Return the responses that fail validation, each with its ``verdict``."""
    return responses.withColumn("verdict", _download_verdict()).where(
        col("verdict") != _VERDICT_OK
    )


def with_download_validation(rule: FileRule) -> FileRule:
    """Wrap ``rule`` so that an invalid response body is treated as a failed download."""

    def decide(
        listings: DataFrame, responses: DataFrame, landed: DataFrame
    ) -> DataFrame:
        return rule(
            listings,
            responses.withColumn(
                "body", when(_download_verdict() == _VERDICT_OK, col("body"))
            ),
            landed,
        )

    return decide


def attempts(
    listings: DataFrame, file_responses: DataFrame, population_responses: DataFrame
) -> DataFrame:
    """Union the three request logs as ``source``, ``target``, ``id``, ``fetched_at`` and ``succeeded``."""

    def normalize_log(
        log: DataFrame, target_col: str, id_col: str, status_col: str, content_col: str
    ) -> DataFrame:
        selected = log.select(
            target_col,
            id_col,
            "fetched_at",
            is_success_with_content(status_col, content_col),
        )
        return selected.toDF("target", "id", "fetched_at", "succeeded")

    return tagged_union(
        "source",
        listing=normalize_log(listings, "folder", "listing_id", "http_status", "html"),
        file=normalize_log(
            file_responses, "file_path", "response_id", "get_status", "body"
        ),
        population=normalize_log(
            population_responses, "file_path", "response_id", "http_status", "body"
        ),
    )


def find_failure_streaks(all_attempts: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return one row per streak of at least ``min_failures`` consecutive failed :func:`attempts` on a target.

    Failures are grouped into streaks by the next successful attempt.
    """
    attempt = struct("fetched_at", "id")
    succeeded = col("succeeded")
    timeline = Timeline.of(all_attempts, ["source", "target"], ["fetched_at", "id"])
    failures = (
        timeline.scan(recovery=nearest_non_null(when(succeeded, attempt)).ahead())
        .rows()
        .where(~succeeded)
    )
    streaks = failures.groupBy("source", "target", "recovery").agg(
        F.min(attempt).alias("first"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("failures"),
    )
    return streaks.where(col("failures") >= min_failures).select(
        "source",
        col("first.id").alias("first_id"),
        "target",
        col("first.fetched_at").alias("started_at"),
        "ended_at",
        "failures",
        col("recovery.fetched_at").alias("recovered_at"),
    )


def summarize_retry_outcomes(responses: DataFrame) -> DataFrame:
    """Summarize file retries within each listing, grouped by the first attempt's transient error status."""
    head_status = col("head_status")
    get_status = col("get_status")
    transient_status = when(
        head_status.isin(*TRANSIENT_ERROR_STATUSES), head_status
    ).when(get_status.isin(*TRANSIENT_ERROR_STATUSES), get_status)
    requests = responses.groupBy("listing_id", "file_path").agg(
        min_by(transient_status, "response_id").alias("first_status"),
        max_by(is_success_with_content("get_status", "body"), "response_id").alias(
            "arrived"
        ),
        count("*").alias("attempts"),
    )
    was_retried = col("attempts") > 1
    by_status = requests.dropna(subset=["first_status"]).groupBy("first_status")
    return by_status.agg(
        count("*").alias("requests"),
        count_if(was_retried).alias("retried"),
        count_if(was_retried & col("arrived")).alias("recovered"),
        F.max("attempts").alias("most_attempts"),
    )


def summarize_request_pacing(responses: DataFrame, min_gap_seconds: float) -> DataFrame:
    """Return each listing's file request count, shortest gap and number of gaps below ``min_gap_seconds``."""
    requests = responses.select("listing_id", *RESPONSE_ORDER)
    fetched_at = col("fetched_at")
    with_previous = (
        Timeline.of(requests, ["listing_id"], RESPONSE_ORDER)
        .scan(previous_at=adjacent_value(fetched_at))
        .rows()
    )
    by_listing = with_previous.withColumn(
        "gap", seconds_between(col("previous_at"), fetched_at)
    ).groupBy("listing_id")
    return by_listing.agg(
        count("*").alias("requests"),
        F.min("gap").alias("shortest_gap_seconds"),
        count_if(col("gap") < min_gap_seconds).alias("hasty_requests"),
    )


def _download_verdict() -> Column:
    body_size = byte_size("body")
    content_length = col("content_length")
    return (
        when(~is_success_with_content("get_status", "body"), "NO_ANSWER")
        .when(is_html_page(col("body")), "HTML_PAGE")
        .when(body_size == 0, "EMPTY")
        .when(is_garbled_length(content_length), "BAD_LENGTH")
        .when(declared_size(content_length) != body_size, "LENGTH_MISMATCH")
        .otherwise(_VERDICT_OK)
    )
