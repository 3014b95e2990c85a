"""Build a set of tables layer by layer, persisting the progress of each attempt."""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from quarterhouse.operators.columns import union_all
from quarterhouse.session import run_concurrently
from quarterhouse.sinks.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

Tables = Mapping[TableSpec, DataFrame]
# A layer takes the stored upstream tables and returns the DataFrames for its own tables.
Layer = Callable[[Tables], Tables]

STARTED = "STARTED"
STOPPED = "STOPPED"
FAILED = "FAILED"
COMPLETED = "COMPLETED"
REFRESH_ATTEMPTS = TableSpec(
    "audit_refresh_attempts",
    "The start and the end state of every attempt at a refresh.",
)
_ATTEMPT_SCHEMA = "source string, refresh_id string, attempt int, state string, completed_tables array<string>, recorded_at timestamp"


class RefreshError(RuntimeError):
    """Raised when a refresh fails to build a table."""


@dataclass
class Attempt:
    """A single run of a refresh, tracking the completed tables and which attempt built each."""

    refresh_id: str
    number: int
    state: str = STARTED
    tables: dict[TableSpec, DataFrame] = field(default_factory=dict)
    built_by: dict[TableSpec, int] = field(default_factory=dict)

    def report(self) -> DataFrame:
        """Return one row per completed table: ``table_name``, ``layer``, stored ``row_count`` and ``attempt``."""
        return union_all(
            df.agg(
                lit(spec.name).alias("table_name"),
                lit(spec.name.partition("_")[0]).alias("layer"),
                count("*").alias("row_count"),
                lit(self.built_by[spec]).alias("attempt"),
            )
            for spec, df in sorted(self.tables.items())
        )


class Refresh:
    """Rebuilds the tables of a sequence of layers. Each layer reads the stored output of the earlier ones.

    Each table write is labelled with its refresh ID and attempt number. The completion marker is therefore
    committed atomically with the data, and a crash cannot leave one without the other.
    """

    def __init__(self, warehouse: Warehouse, source: str, layers: Sequence[Layer]):
        """``source`` identifies the input; only a refresh of the same source can be resumed."""
        self.warehouse = warehouse
        self.source = source
        self.layers = layers

    def run(
        self, resume: bool = False, stop_after: Collection[TableSpec] | None = None
    ) -> Attempt:
        """Build the tables, raising :class:`RefreshError` on failure.

        With ``resume``, continue an unfinished refresh and skip its completed tables. With
        ``stop_after``, build only those tables and end the attempt as stopped.
        """
        attempt = (resume and self._next_attempt()) or Attempt(uuid.uuid4().hex, 1)
        self._record(attempt)
        try:
            attempt.state = self._build(attempt, stop_after)
        except Exception as error:
            attempt.state = FAILED
            raise RefreshError(
                f"Attempt {attempt.number} of refresh {attempt.refresh_id} failed."
            ) from error
        except KeyboardInterrupt:
            attempt.state = STOPPED
            raise
        finally:
            self._record(attempt)
        return attempt

    def history(self) -> DataFrame:
        """Return the audit log of this source's attempts. A killed attempt has a start record but no end record."""
        return (
            self.warehouse.table(REFRESH_ATTEMPTS, _ATTEMPT_SCHEMA)
            .read()
            .where(col("source") == self.source)
        )

    def _next_attempt(self) -> Attempt | None:
        latest = self.history().orderBy(desc("recorded_at")).first()
        return (
            Attempt(latest.refresh_id, latest.attempt + 1)
            if latest and latest.state != COMPLETED
            else None
        )

    def _build(self, attempt: Attempt, stop_after: Collection[TableSpec] | None) -> str:
        for layer in self.layers:
            layer_tables = layer(attempt.tables)
            selected_specs = [
                spec
                for spec in layer_tables
                if stop_after is None or spec in stop_after
            ]
            latest_input_attempt = max(attempt.built_by.values(), default=1)
            tasks = {
                spec: partial(
                    self._complete,
                    attempt,
                    spec,
                    layer_tables[spec],
                    latest_input_attempt,
                )
                for spec in selected_specs
            }
            run_concurrently(self.warehouse.spark, tasks)
            if len(selected_specs) < len(layer_tables):
                return STOPPED
        return COMPLETED

    def _complete(
        self,
        attempt: Attempt,
        spec: TableSpec,
        df: DataFrame,
        latest_input_attempt: int,
    ) -> None:
        """Reuse the table if this refresh already wrote it and no input has been rebuilt since; otherwise build it."""
        last_write = self.warehouse.last_write(spec) if attempt.number > 1 else None
        refresh_id, _, write_attempt = (
            last_write.label.partition(".") if last_write else ("", "", "")
        )
        if (
            refresh_id == attempt.refresh_id
            and int(write_attempt) >= latest_input_attempt
        ):
            attempt.tables[spec], attempt.built_by[spec] = self.warehouse.attach(
                spec, last_write
            ), int(write_attempt)
        else:
            label = f"{attempt.refresh_id}.{attempt.number}"
            attempt.tables[spec], attempt.built_by[spec] = (
                self.warehouse.replace(spec, df, label),
                attempt.number,
            )

    def _record(self, attempt: Attempt) -> None:
        log.info(
            "Refresh %s, attempt %d: %s",
            attempt.refresh_id,
            attempt.number,
            attempt.state,
        )
        audit_record = self.warehouse.spark.range(1, numPartitions=1).select(
            lit(self.source).alias("source"),
            lit(attempt.refresh_id).alias("refresh_id"),
            lit(attempt.number).alias("attempt"),
            lit(attempt.state).alias("state"),
            lit(sorted(spec.name for spec in attempt.tables))
            .cast("array<string>")
            .alias("completed_tables"),
        )
        self.warehouse.append_run(REFRESH_ATTEMPTS, audit_record)
