"""Revision history and change detection for population responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    md5,
    struct,
    to_json,
    when,
    xxhash64,
)

from quarterhouse.functions.http import is_success_with_content
from quarterhouse.ingestion.changes import RESPONSE_ORDER
from quarterhouse.layers import silver
from quarterhouse.operators.timeline import Timeline, adjacent_value
from quarterhouse.operators.versions import versions
from quarterhouse.session import checkpoint_rows


def build_population_history(responses: DataFrame) -> DataFrame:
    """Build the SCD Type 2 population history per nation and year, using each response's last record per key."""
    key = ["nation_id", "year"]
    successful = responses.where(is_success_with_content("http_status", "body"))
    records = silver.clean_population_documents(
        successful, (*RESPONSE_ORDER, "record_no")
    ).dropna(subset=["nation_id"])
    counts = records.groupBy(*key, *RESPONSE_ORDER).agg(
        max_by("population", "record_no").alias("population")
    )
    return versions(
        Timeline.of(checkpoint_rows(counts), key, RESPONSE_ORDER), ["population"]
    )


def compute_download_changes(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Classify each response that replaces a stored document by its effect on the cleaned records."""
    doc_key = ("file_path", *RESPONSE_ORDER)
    bodies = responses.where(
        is_success_with_content("http_status", "body")
    ).unionByName(landed, allowMissingColumns=True)
    # Sum the row hashes to get an order-independent checksum of each document version.
    row_hash = xxhash64(
        to_json(struct("nation_id", "nation", "year", "population"))
    ).cast("decimal(20,0)")
    records = silver.clean_population_documents(bodies, doc_key).select(
        *doc_key, row_hash.alias("record")
    )
    hashes = bodies.select(*doc_key, md5("body").alias("md5")).unionByName(
        records, allowMissingColumns=True
    )
    stats = struct(
        F.max("md5").alias("md5"),
        count("record").alias("records"),
        F.sum("record").alias("digest"),
    )
    timeline = Timeline.of(
        checkpoint_rows(hashes.groupBy(*doc_key).agg(stats.alias("new"))),
        doc_key[:1],
        doc_key[1:],
    )
    old, new = col("old"), col("new")
    effect = (
        when(new.digest.eqNullSafe(old.digest), "NONE")
        .when(new.records == 0, "ALL_LOST")
        .otherwise("CHANGED")
    )
    return (
        timeline.scan(old=adjacent_value(new))
        .rows()
        .where(old.md5 != new.md5)
        .select(
            "response_id",
            "file_path",
            old.records.alias("records_before"),
            new.records.alias("records_after"),
            effect.alias("effect"),
        )
    )
