"""Row-level change data capture (CDC) from full snapshots of data files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, md5, when

from quarterhouse.functions.http import is_success_with_content
from quarterhouse.ingestion.changes import RESPONSE_ORDER, manifest
from quarterhouse.layers import bronze, silver
from quarterhouse.layers.current import OBSERVATION_KEY
from quarterhouse.operators.columns import tagged_union
from quarterhouse.operators.ranking import latest_per_group
from quarterhouse.operators.skew import broadcast_if_small
from quarterhouse.session import checkpoint_rows
from quarterhouse.sources.flat_files import DATA, FlatFiles, is_of_kind


def compute_row_changes(landed: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the observations inserted, updated or deleted by the latest fetched snapshot of each data file.

    The latest snapshots are selected and compared by hash, so only changed contents are loaded, and they are shuffled
    once. Old and new lines are then compared in a single aggregation that keeps each side's last line per key.
    """
    landed = landed.where(is_of_kind(DATA))
    fetched = responses.where(
        is_of_kind(DATA) & is_success_with_content("get_status", "body")
    )
    hashed = fetched.select(
        "file_path", *RESPONSE_ORDER, md5("body").alias("offered_md5")
    )
    joined = latest_per_group(hashed, ["file_path"], RESPONSE_ORDER).join(
        manifest(landed), "file_path", "left"
    )
    changed = joined.where(~col("offered_md5").eqNullSafe(col("md5"))).select(
        "file_path", "response_id"
    )
    changed = broadcast_if_small(checkpoint_rows(changed))
    snapshots = tagged_union(
        "side",
        old=landed.join(changed, "file_path", "left_semi").select(
            "file_path", "content"
        ),
        new=fetched.join(changed, "response_id", "left_semi").select(
            "file_path", col("body").alias("content")
        ),
    )
    lines = bronze.parse_data_files(FlatFiles.of(snapshots).spread(), "side", "line_no")
    observations = silver.observations(lines, "file_path", "side", "line_no").where(
        col("period").isNotNull()
    )
    old, new = (
        max_by("value", when(col("side") == side, col("line_no")))
        for side in ("old", "new")
    )
    change = (
        when(old.isNull(), "INSERTED")
        .when(new.isNull(), "DELETED")
        .when(old != new, "UPDATED")
    )
    by_key = observations.groupBy("file_path", *OBSERVATION_KEY)
    return by_key.agg(
        change.alias("change"), old.alias("old_value"), new.alias("new_value")
    ).dropna(subset=["change"])
