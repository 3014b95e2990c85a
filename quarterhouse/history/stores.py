"""Incrementally maintained tables. Each batch writes only the rows that it changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quarterhouse.functions.periods import is_quarter
from quarterhouse.layers import current, gold, silver
from quarterhouse.layers.current import OBSERVATION_KEY, RELEASE_ORDER
from quarterhouse.operators.ranking import first_per_group, latest_per_group
from quarterhouse.operators.timeline import Timeline
from quarterhouse.operators.versions import versions
from quarterhouse.session import checkpoint_rows
from quarterhouse.sinks.tables import KeyedTable, Table, Commit


class CurrentObservations:
    """The latest release of every observation. Merges are idempotent, and batches may arrive in any order."""

    SCHEMA = (
        "series_id string, year int, period string, value double, footnote_codes string, "
        "released_at timestamp_ntz, line_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        # A delivery covers many series but few years, so sort the files by year first.
        self.table = KeyedTable(
            spark,
            f"{folder}/current_observations",
            self.SCHEMA,
            ["year", "series_id", "period"],
        )

    def merge(self, raw: DataFrame, batch_label: str = "") -> None:
        """Upsert a raw batch, inserting new observations and updating superseded ones. Empty batches are skipped."""
        # isEmpty() can trigger a full scan. After the first write, the table's merge counts the rows anyway.
        if not self.table.writes() and raw.isEmpty():
            return
        # Deduplicate in table key order to avoid a second sort on write.
        self.table.merge(
            latest_per_group(current.get_releases(raw), self.table.key, RELEASE_ORDER),
            self._superseding,
            batch_label,
        )

    def read(self) -> DataFrame:
        """Return one row per series, year and period."""
        return self.table.read()

    @staticmethod
    def _superseding(source: DataFrame, target: DataFrame) -> DataFrame:
        release = struct(*RELEASE_ORDER)
        joined = source.join(
            target.select(*OBSERVATION_KEY, release.alias("stored")),
            list(OBSERVATION_KEY),
            "left",
        )
        return joined.where(col("stored").isNull() | (release > col("stored")))


class BestYears:
    """Each series' best year, stored alongside all of its yearly totals.

    Storing the totals allows a new best year to be selected when the highest total decreases, without rereading
    earlier observations. Only the series affected by a batch are re-ranked.
    """

    SCHEMA = "series_id string, year int, total_value double, value_count bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = KeyedTable(
            spark, f"{folder}/yearly_totals", self.SCHEMA, ["series_id", "year"]
        )
        self.best = KeyedTable(
            spark,
            f"{folder}/best_years",
            f"{self.SCHEMA}, series_values bigint",
            ["series_id"],
        )

    def add(self, observations: DataFrame, batch_label: str) -> DataFrame:
        """Add cleaned observations to the stored totals and return the batch's totals. Idempotent per batch label."""
        quarters = observations.where(is_quarter())
        values = quarters.select("series_id", "year", "value", lit(1)).toDF(
            *self.totals.schema.names
        )
        batch_totals = checkpoint_rows(self._summed(values))
        self.add_totals(batch_totals, batch_label)
        return batch_totals

    def add_totals(self, totals: DataFrame, batch_label: str) -> Commit | None:
        """Add a batch that is already aggregated by series and year. See :meth:`add`."""
        commit = self.totals.merge(
            totals,
            lambda source, target: self._summed(source.unionByName(target)),
            batch_label,
        )
        return self._rank_anew(commit) if commit else None

    def set_totals(self, totals: DataFrame) -> Commit:
        """Upsert the given yearly totals. A year with a ``value_count`` of 0 no longer qualifies as a best year."""
        return self._rank_anew(self.totals.upsert(totals))

    def read(self) -> DataFrame:
        """Return one row per series that has a value. ``series_values`` is its value count across all years."""
        return self.best.read().where(col("value_count") > 0)

    def _rank_anew(self, commit: Commit) -> Commit:
        totals = self.totals.touched_by(commit, "series_id")
        order_by = [(col("value_count") > 0).desc(), *gold.highest_total_first()]
        with_counts = totals.withColumn(
            "series_values", F.sum("value_count").over(Window.partitionBy("series_id"))
        )
        return self.best.upsert(
            first_per_group(with_counts, ["series_id"], order_by), commit.label
        )

    @staticmethod
    def _summed(totals: DataFrame) -> DataFrame:
        agg_exprs = [F.sum(name).alias(name) for name in ("total_value", "value_count")]
        return totals.groupBy("series_id", "year").agg(*agg_exprs)


class SeriesHistory:
    """SCD Type 2 history of each series' sector and measure assignments.

    The source entries are also stored, so a batch may contain entries older than those already loaded.
    Adding an entry never reduces a series' version count, so an upsert is sufficient.
    """

    CODES = ("sector_code", "measure_code")
    ENTRIES = "series_id string, sector_code string, measure_code string, landed_at timestamp_ntz, entry_id bigint"
    SCHEMA = (
        "series_id string, version_no int, sector_code string, measure_code string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.entries = Table(spark, f"{folder}/series_entries", self.ENTRIES)
        self.table = KeyedTable(
            spark, f"{folder}/series_history", self.SCHEMA, ["series_id", "version_no"]
        )

    def merge(self, raw_series: DataFrame, batch_label: str) -> None:
        """Merge a batch of series entries, closing superseded versions and inserting new ones."""
        commit = self.entries.append(silver.series(raw_series), batch_label)
        timeline = Timeline.of(
            self.entries.touched_by(commit, "series_id"),
            ["series_id"],
            ["landed_at", "entry_id"],
        )
        existing = self.table.read(
            matching=self.entries.rows_of(commit).select("series_id").distinct()
        )
        self.table.upsert(
            versions(timeline, self.CODES).subtract(existing), batch_label
        )

    def read(self) -> DataFrame:
        """Return one row per series and version."""
        return self.table.read()
