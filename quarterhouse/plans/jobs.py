"""Jobs that rebuild the whole warehouse. Each takes a Spark session and the input data directory."""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.config import Settings
from quarterhouse.ingestion import sync
from quarterhouse.layers import tables
from quarterhouse.plans import (
    from_checked_files,
    from_landed_files,
    from_one_publication,
    from_raw_tables,
    with_all_columns,
)
from quarterhouse.plans.from_changed_folders import FolderBestYears
from quarterhouse.session import parses_documents
from quarterhouse.sinks.warehouse import Warehouse
from quarterhouse.sources.inputs import read_table
from quarterhouse.sources.landing import DIRECTORY, POPULATION, LandingArea

DRILL_FAILURE_POINTS = (
    tables.BRONZE_OBSERVATIONS,
    tables.BRONZE_SERIES,
    tables.BRONZE_SECTORS,
    tables.BRONZE_MEASURES,
    tables.BRONZE_POPULATION,
    tables.SILVER_OBSERVATIONS,
)


@parses_documents
def sync_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync both sources, then rebuild bronze, silver and gold from the landed files of every folder.

    A failed download keeps the existing file and does not fail the job; a failed table build raises an error.
    Returns each folder's labelled best years.
    """
    refresh = from_landed_files.refresh_of(
        Warehouse(spark), *_sync_landing_areas(spark, data_dir)
    )
    return refresh.run().tables[from_landed_files.GOLD_BEST_YEAR]


@parses_documents
def guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and refresh with validation before bronze, so that invalid downloads, responses and files never reach gold.

    Error pages, truncated downloads and invalid population responses never overwrite a landed file, and a flat file that
    lacks a required column is treated as missing. All are quarantined with a reason. Values of extra columns are
    stored in a side table. Returns the union of the three gold tables, tagged with ``gold_table``.
    """
    warehouse = Warehouse(spark)
    expected_columns = read_table(spark, data_dir, "expected_columns")
    areas = from_checked_files.sync_with_checks(warehouse, data_dir)
    return from_checked_files.union_gold_tables(
        from_checked_files.build_refresh(warehouse, *areas, expected_columns)
        .run()
        .tables
    )


@parses_documents
def evolving_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and refresh with schema evolution, preserving new columns and JSON keys in bronze and the silver series table.

    Every header field and record key becomes a string column with a lowercase name. Gold matches ``sync_and_refresh``.
    Returns one row per stored table and column, with its row, non-null and distinct value counts.
    """
    refresh = with_all_columns.refresh_of(
        Warehouse(spark), *_sync_landing_areas(spark, data_dir)
    )
    return with_all_columns.build_column_report(refresh.run().tables)


def sync_and_refresh_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the directories, then rebuild the best years of only those folders whose files have changed.

    Returns the same rows as ``sync_and_refresh`` plus a ``rebuilt`` flag. An empty store is first bootstrapped
    from the pre-sync files, so that the flag reflects only the changes made by the sync.
    """
    settings = Settings(spark)
    area = LandingArea.of_source(spark, DIRECTORY, settings.landing_root)
    store = FolderBestYears(area, settings.state_folder("sync_and_refresh_changed"))
    if store.is_empty():
        area.restore(read_table(spark, data_dir, "landed_files"))
        store.update()
    sync.sync_from_logs(spark, data_dir, DIRECTORY, root=settings.landing_root)
    return store.update()


@parses_documents
def full_refresh(spark: SparkSession, data_dir: str, resume: bool = False) -> DataFrame:
    """Rebuild all sixteen tables from the raw inputs and report their row counts.

    With ``resume``, continue a stopped or failed refresh of the same inputs instead of starting over.
    """
    return (
        from_raw_tables.refresh_of(Warehouse(spark), data_dir)
        .run(resume)
        .report()
        .drop("attempt")
    )


@parses_documents
def publication_refresh(
    spark: SparkSession, data_dir: str, folder: str = "pr", resume: bool = False
) -> DataFrame:
    """Rebuild the sixteen tables from the files of one publication, preserving all source columns.

    Here ``data_dir`` holds files rather than tables: ``folder`` with its data, series, sector and measure files,
    and the national population document.
    """
    return (
        from_one_publication.refresh_of(Warehouse(spark), data_dir, folder)
        .run(resume)
        .report()
        .drop("attempt")
    )


@parses_documents
def refresh_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a recovery drill: stop a refresh partway through silver, resume it, and report which attempt built each table.

    The drill runs in an empty folder and a dedicated schema, isolated from the published tables.
    """
    settings = Settings(spark)
    warehouse = Warehouse(spark, f"{settings.schema}_drill", settings.run_folder)
    from_raw_tables.refresh_of(warehouse, data_dir).run(stop_after=DRILL_FAILURE_POINTS)
    return (
        from_raw_tables.refresh_of(warehouse, data_dir)
        .run(resume=True)
        .report()
        .drop("layer")
    )


def _sync_landing_areas(spark: SparkSession, data_dir: str) -> list[LandingArea]:
    return [
        result.area
        for result in sync.sync_from_logs(
            spark, data_dir, DIRECTORY, POPULATION
        ).values()
    ]
