"""Incrementally refresh the best years of all folders, reading only the folders whose files have changed."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from quarterhouse.functions.paths import folder_of
from quarterhouse.layers import bronze
from quarterhouse.operators.skew import lookup_join
from quarterhouse.plans import from_landed_files
from quarterhouse.session import checkpoint_rows, checkpoint_and_count
from quarterhouse.sinks.tables import KeyedTable, Table
from quarterhouse.sources.flat_files import FILE_KINDS
from quarterhouse.sources.landing import LandingArea


class FolderBestYears:
    """Stores each folder's labelled best years with a fingerprint of its source files.

    An update appends the rows of changed folders under a new ``build`` ID, then upserts the folder-to-build mapping.
    """

    SCHEMA = (
        "folder string, series_id string, year int, total_value double, "
        "measure string, industry string, series_title string, build string"
    )
    BUILDS = "folder string, fingerprint bigint, build string"

    def __init__(self, area: LandingArea, state_folder: str):
        self.area = area
        self.best_years = Table(area.spark, f"{state_folder}/best_years", self.SCHEMA)
        self.builds = KeyedTable(
            area.spark, f"{state_folder}/builds", self.BUILDS, ["folder"]
        )

    def is_empty(self) -> bool:
        """Return True if no folder has been built yet."""
        return not self.builds.writes()

    def update(self) -> DataFrame:
        """Rebuild folders with added, changed or removed files and return all rows with a ``rebuilt`` flag.

        Fingerprints are computed first and committed last, so an interruption at worst causes a redundant rebuild.
        """
        files = self.area.inventory(*FILE_KINDS).withColumn(
            "folder", folder_of("file_path")
        )
        build_id = lit(uuid.uuid4().hex)
        fingerprints = files.groupBy("folder").agg(
            bit_xor(xxhash64("file_path", "md5")).alias("fingerprint")
        )
        joined = fingerprints.join(
            self.builds.read().withColumnRenamed("fingerprint", "stored"),
            "folder",
            "full",
        )
        changed = joined.where(
            ~col("fingerprint").eqNullSafe(col("stored"))
        ).withColumn("build", build_id)
        changed, changed_count = checkpoint_and_count(changed, lit(True))
        if changed_count:
            files_to_load = checkpoint_rows(
                lookup_join(files, changed.select("folder"), ["folder"], "left_semi")
            )
            bronze_tables = bronze.build_flat_file_tables(
                self.area.chosen_files(files_to_load, *FILE_KINDS)
            )
            rebuilt = from_landed_files.build_best_years_by_folder(
                from_landed_files.build_silver_by_folder(bronze_tables)
            )
            self.best_years.append(rebuilt.withColumn("build", build_id))
            self.builds.upsert(changed)
            self.best_years.compact_if_due(self._current_rows)
        return (
            self._current_rows()
            .withColumn("rebuilt", col("build") == build_id)
            .drop("build")
        )

    def _current_rows(self) -> DataFrame:
        return lookup_join(
            self.best_years.read(), self.builds.read(), ["folder", "build"], "left_semi"
        )
