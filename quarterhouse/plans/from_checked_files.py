"""Sync and refresh plan that validates all input before it reaches bronze.

Downloads and population responses are validated before they can overwrite a landed file, and flat files before they are
loaded. Rejected input is written to a quarantine table with the reason, and the last valid copy stays in use.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quarterhouse.ingestion import changes, monitoring, sync
from quarterhouse.layers import tables
from quarterhouse.operators.skew import broadcast_if_small
from quarterhouse.plans import from_landed_files
from quarterhouse.plans.refresh import Refresh, Tables
from quarterhouse.quality import file_schemas, payloads
from quarterhouse.session import checkpoint_rows
from quarterhouse.sinks.warehouse import TableSpec, Warehouse
from quarterhouse.sources.flat_files import FILE_KINDS, FlatFiles
from quarterhouse.sources.inputs import read_for_parsing, read_table
from quarterhouse.sources.landing import DIRECTORY, POPULATION, LandingArea

QUARANTINED_DOWNLOADS = TableSpec(
    "quarantine_downloads",
    "Downloads that were not fit to replace a landed file, and why.",
)
QUARANTINED_INCOMPLETE_FILES = TableSpec(
    "quarantine_incomplete_files", "Landed files that lack required columns, and which."
)

_GOLD_TABLES = {
    "best_year": from_landed_files.GOLD_BEST_YEAR,
    "target_q1": from_landed_files.GOLD_TARGET_Q1,
    "population_stats": tables.GOLD_POPULATION_STATS,
}


def sync_with_checks(
    warehouse: Warehouse, data_dir: str
) -> tuple[LandingArea, LandingArea]:
    """Land valid downloads and population responses, quarantine the rest, and return both landing areas."""
    spark = warehouse.spark
    population_responses = read_for_parsing(spark, data_dir, "population_responses")
    file_responses = read_table(spark, data_dir, "file_responses")
    # Checkpoint each response with its verdict so that the sync passes need neither a re-parse nor a lookup.
    validated = checkpoint_rows(payloads.validate_responses(population_responses))
    is_valid = col("verdict") == payloads.OK
    accepted = validated.where(is_valid).select(*population_responses.columns)
    rule = monitoring.with_download_validation(changes.decide_by_size)
    sync_results = sync.sync_from_logs(
        spark, data_dir, DIRECTORY, POPULATION, rule=rule, answers=accepted
    )
    failed_ids = (
        sync_results[DIRECTORY]
        .items.where(col("status") == changes.FAILED)
        .select("response_id")
    )
    failed_downloads = file_responses.join(
        broadcast_if_small(failed_ids), "response_id", "left_semi"
    )
    warehouse.replace_all(
        {
            payloads.QUARANTINED_RESPONSES: validated.where(~is_valid),
            QUARANTINED_DOWNLOADS: monitoring.find_invalid_downloads(failed_downloads),
        }
    )
    return sync_results[DIRECTORY].area, sync_results[POPULATION].area


def build_refresh(
    warehouse: Warehouse,
    directories: LandingArea,
    population: LandingArea,
    expected_columns: DataFrame,
) -> Refresh:
    """Create a warehouse refresh from the landed documents and the flat files that have all required columns.

    Extra and reordered columns are allowed. Values of extra columns are stored in a side table.
    """

    def load_bronze(_: Tables) -> Tables:
        is_complete = col("missing_required") == ""
        files = file_schemas.validate_headers(
            directories.flat_files(*FILE_KINDS, numbered=True), expected_columns
        )
        # Spark's file listing skips zero-byte files, which lack every column, so take them from the manifest.
        empty_files = (
            directories.manifest()
            .where(col("size_bytes") == 0)
            .select("file_path", lit("").alias("content"))
        )
        headers = files.headers().unionByName(
            file_schemas.validate_headers(
                FlatFiles.of(empty_files), expected_columns
            ).headers()
        )
        return {
            **from_landed_files.build_bronze_layer(
                files.where(is_complete), population.documents()
            ),
            file_schemas.EXTRA_COLUMNS: file_schemas.extract_extra_fields(
                files.where(is_complete), expected_columns
            ),
            QUARANTINED_INCOMPLETE_FILES: headers.where(~is_complete).select(
                "file_path", "file_kind", "missing_required", "header"
            ),
        }

    layers = [load_bronze, from_landed_files.silver_layer, from_landed_files.gold_layer]
    return Refresh(warehouse, f"{directories} (checked)", layers)


def union_gold_tables(stored: Tables) -> DataFrame:
    """Union the three gold tables, tagging rows with ``gold_table`` and filling missing columns with nulls."""
    tagged = [
        stored[spec].select(lit(name).alias("gold_table"), "*")
        for name, spec in _GOLD_TABLES.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
