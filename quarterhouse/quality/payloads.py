"""Validation of population responses against the API contract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    map_keys,
    try_variant_get,
    when,
    zeroifnull,
)

from quarterhouse.functions.http import is_success_with_content
from quarterhouse.functions.json_values import (
    is_json_count,
    is_json_string,
    json_integer,
)
from quarterhouse.functions.paths import folder_of
from quarterhouse.operators.timeline import Timeline, running_max
from quarterhouse.quality.file_schemas import get_latest_schema_columns, drift_status
from quarterhouse.session import checkpoint_rows
from quarterhouse.sinks.warehouse import TableSpec
from quarterhouse.sources import documents

OK = "OK"
QUARANTINED_RESPONSES = TableSpec(
    "quarantine_population_answers", "Population answers that are not as promised."
)

_MAX_POSITION = 2**31 - 1


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add ``verdict``, ``record_count`` and ``bad_records`` to each population response."""
    is_success = is_success_with_content("http_status", "body")
    record_count = col("record_count")
    bad_records = col("bad_records")
    verdict = (
        when(~is_success, "NO_ANSWER")
        .when(~col("is_document"), "NOT_JSON")
        .when(record_count.isNull(), "NO_DATA")
        .when(record_count == 0, "EMPTY")
        .when(bad_records > 0, "BAD_RECORDS")
        .otherwise(OK)
    )
    return (
        documents.with_parsed_document(responses_df)
        .withColumn("data", when(is_success, col("data")))
        .withColumn("record_count", array_size("data").cast("bigint"))
        .withColumn(
            "bad_records", record_count - array_size(F.filter("data", _is_valid_record))
        )
        .select(
            *responses_df.columns, verdict.alias("verdict"), record_count, bad_records
        )
    )


def detect_key_drift(
    responses_df: DataFrame, expected_columns_df: DataFrame
) -> DataFrame:
    """Count the records with and without each key, and report drift from the latest expected schema."""
    records_df = documents.records(
        responses_df.where(is_success_with_content("http_status", "body")),
        documents.ANY_RECORD_TYPE,
    )
    # There are few distinct key sets, so pre-aggregate by key set before exploding the keys.
    key_sets = records_df.where(col("record").isNotNull()).groupBy(
        map_keys("record").alias("keys")
    )
    key_sets = checkpoint_rows(
        key_sets.agg(
            count("*").alias("records"), F.min("fetched_at").alias("first_seen_at")
        )
    )
    key_stats = key_sets.withColumn("key_name", explode("keys")).groupBy("key_name")
    key_stats = key_stats.agg(
        F.sum("records").alias("records_with"),
        F.min("first_seen_at").alias("first_seen_at"),
    )
    expected_keys_df = get_latest_schema_columns(expected_columns_df).where(
        col("file_kind") == "json"
    )
    expected_keys_df = expected_keys_df.select(
        col("column_name").alias("key_name"), lit(True).alias("expected")
    ).distinct()
    total_records = key_sets.agg(zeroifnull(F.sum("records"))).scalar()
    status = drift_status("records_without").alias("status")
    return (
        key_stats.join(expected_keys_df, "key_name", "full")
        .fillna(0, ["records_with"])
        .withColumn("records_without", total_records - col("records_with"))
        .select("key_name", "records_with", "records_without", "first_seen_at", status)
    )


def check_page_coverage(documents_df: DataFrame) -> DataFrame:
    """Check whether each folder's pages cover every record position up to the declared total.

    In offset order, each page contributes its positions beyond the maximum end of the preceding pages,
    capped at the largest total declared by any page in the folder.
    """
    pages_df = checkpoint_rows(_extract_page_ranges(documents_df))
    start = col("start")
    end = col("end")
    total = col("total")
    timeline = Timeline.of(pages_df, ["folder"], ["start", "file_path"])
    scanned = timeline.scan(
        reached=running_max(end),
        total_before=running_max(total),
        total_after=running_max(total).ahead(),
    )
    newly_covered = least(
        end, greatest("total_before", total, "total_after")
    ) - greatest(start, "reached")
    coverage_df = (
        scanned.rows()
        .groupBy("folder")
        .agg(
            count("*").alias("documents"),
            count(start).alias("usable_pages"),
            F.max(total).alias("declared_total"),
            zeroifnull(F.sum(end - start)).alias("received_records"),
            F.sum(
                when(start.isNotNull() & (newly_covered > 0), newly_covered).otherwise(
                    0
                )
            ).alias("covered_records"),
        )
    )
    return coverage_df.withColumn(
        "complete", col("covered_records").eqNullSafe(col("declared_total"))
    )


def _extract_page_ranges(documents_df: DataFrame) -> DataFrame:
    """Return each document's ``start``, ``end`` and declared ``total``, all null if it is not a valid page."""

    def get_page_field(name: str) -> Column:
        return json_integer(try_variant_get("page", f"$.{name}", "variant")).alias(name)

    pages_df = documents.with_parsed_document(documents_df, "variant").select(
        "file_path",
        get_page_field("offset"),
        get_page_field("total"),
        array_size("data").alias("size"),
    )
    offset = col("offset")
    total = col("total")
    size = col("size")
    is_valid_page = (
        offset.between(0, _MAX_POSITION)
        & total.between(0, _MAX_POSITION)
        & size.isNotNull()
    )
    range_cols = {"start": offset, "end": offset + size, "total": total}
    return pages_df.select(
        "file_path",
        folder_of("file_path").alias("folder"),
        *[when(is_valid_page, value).alias(name) for name, value in range_cols.items()],
    )


def _is_valid_record(record: Column) -> Column:
    has_valid_nation = is_json_string(record["Nation ID"]) & is_json_string(
        record["Nation"]
    )
    return (
        has_valid_nation
        & is_json_count(record["Year"])
        & is_json_count(record["Population"])
    )
