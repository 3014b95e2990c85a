"""The catalog schema in which bronze, silver, gold, audit and quarantine tables are published."""

import threading
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from quarterhouse.config import Settings
from quarterhouse.functions.text import quoted
from quarterhouse.session import checkpoint_rows, run_concurrently
from quarterhouse.sinks.storage import escape_glob
from quarterhouse.sinks.tables import Table, Commit, list_commits, superseded_folders

_CATALOG_LOCK = threading.Lock()


class TableSpec(NamedTuple):
    """A published table's name, catalog comment and per-file sort columns."""

    name: str
    comment: str
    sorted_by: tuple[str, ...] = ()


class Warehouse:
    """A catalog schema of Parquet tables with comments, created if it does not exist.

    New data is written alongside the old, and the catalog entry is updated only once the write is
    complete. The schema and root folder default to the session's settings.
    """

    def __init__(
        self, spark: SparkSession, schema: str | None = None, root: str | None = None
    ):
        settings = Settings(spark)
        schema = schema or settings.schema
        self.spark = spark
        self.run_id = uuid.uuid4().hex
        self.namespace = f"{quoted(settings.catalog)}.{quoted(schema)}"
        self.location = f"{root or settings.warehouse_root}/{schema}"
        with _CATALOG_LOCK:
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.namespace} LOCATION {_quote_sql_string(self.location)}"
            )

    def table(self, spec: TableSpec, schema: StructType | str) -> Table:
        """Return the underlying Parquet storage of a published table."""
        return Table(self.spark, f"{self.location}/{spec.name}", schema, spec.sorted_by)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a published table through the catalog."""
        return self.spark.read.table(self._full_name(spec))

    def replace(self, spec: TableSpec, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents and return the rows as stored."""
        table = self.table(spec, df.schema)
        commit = table.replace(df, label)
        self._register(spec, commit.path, df.schema)
        return table.rows_of(commit)

    def replace_all(
        self, tables: Mapping[TableSpec, DataFrame]
    ) -> dict[TableSpec, DataFrame]:
        """Replace several independent tables concurrently."""
        return run_concurrently(
            self.spark,
            {spec: partial(self.replace, spec, df) for spec, df in tables.items()},
        )

    def append_run(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append rows to a log table with this run's ``run_id`` and ``recorded_at``; return them without the two."""
        log_df = df.withColumns(
            {"run_id": lit(self.run_id), "recorded_at": current_timestamp()}
        )
        table = self.table(spec, log_df.schema)
        commit = table.append(log_df)
        self._register(spec, table.location, log_df.schema, recursiveFileLookup="true")
        return table.rows_of(commit).select(*df.columns)

    def merge(self, spec: TableSpec, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows by key, keep the table's other rows, and return the upserted rows.

        This rewrites the whole table, which suits audit tables. Use a ``KeyedTable`` for large tables.
        """
        df = checkpoint_rows(df)
        unchanged_df = (
            self.table(spec, df.schema).read().join(df, list(key), "left_anti")
        )
        self.replace(spec, df.unionByName(unchanged_df))
        return df

    def last_write(self, spec: TableSpec) -> Commit | None:
        """Return the table's latest commit, or None if it has none."""
        return max(
            list_commits(self.spark, f"{self.location}/{spec.name}"), default=None
        )

    def superseded_folders(self) -> list[str]:
        """List all tables' superseded commit folders. The library never deletes them; a retention policy may."""
        return superseded_folders(self.spark, self.location)

    def attach(self, spec: TableSpec, commit: Commit) -> DataFrame:
        """Register an existing commit in the catalog, such as one written by an earlier session."""
        df = self.spark.read.parquet(escape_glob(commit.path))
        self._register(spec, commit.path, df.schema)
        return df

    def _full_name(self, spec: TableSpec) -> str:
        return f"{self.namespace}.{quoted(spec.name)}"

    def _register(
        self, spec: TableSpec, path: str, schema: StructType, **options: str
    ) -> None:
        """Point the catalog entry at a path. It stays available to readers unless its schema or comment changes."""
        name = self._full_name(spec)
        catalog = self.spark.catalog
        with _CATALOG_LOCK:
            if catalog.tableExists(name):
                entry = catalog.getTable(name)
                if entry.tableType != "EXTERNAL":
                    raise ValueError(
                        f"{name} was not made by this library; replacing it would delete its contents."
                    )
                if entry.description == spec.comment and _columns(
                    self.spark.table(name).schema
                ) == _columns(schema):
                    self.spark.sql(
                        f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(path)}"
                    )
                    return
                self.spark.sql(f"DROP TABLE {name}")
            catalog.createTable(name, path, "parquet", schema, spec.comment, **options)


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
