"""Library settings, read from the Spark session configuration under the prefix ``spark.quarterhouse.``."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from quarterhouse.session import get_shared_folder

PREFIX = "spark.quarterhouse."
MEBIBYTE = 1024 * 1024


class Settings:
    """Configuration for a single job run.

    The landing root and state root default to per-run directories, which isolates jobs that process
    different inputs. Set them explicitly to persist files, merged tables and streaming checkpoints
    across runs.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def _get(self, key: str, default: object = "") -> str:
        return self._spark.conf.get(PREFIX + key, str(default))

    @cached_property
    def _home(self) -> str:
        return f"{get_shared_folder(self._spark)}/quarterhouse"

    @property
    def runs_root(self) -> str:
        """The parent directory of all per-run directories."""
        return f"{self._home}/runs"

    @property
    def lasting_roots(self) -> list[str]:
        """The explicitly configured state and landing roots, which persist across runs."""
        return [
            root for root in (self._get("stateRoot"), self._get("landingRoot")) if root
        ]

    @cached_property
    def run_folder(self) -> str:
        """A directory on shared storage that is unique to this run."""
        return f"{self.runs_root}/{uuid.uuid4().hex}"

    @property
    def catalog(self) -> str:
        """The catalog that contains the target schema."""
        return self._get("catalog", "spark_catalog")

    @property
    def schema(self) -> str:
        """The schema in which tables are published."""
        return self._get("schema", "quarterhouse")

    @property
    def warehouse_root(self) -> str:
        """The root directory for the data files of published tables."""
        return self._get("warehouseRoot") or f"{self._home}/warehouse"

    @property
    def landing_root(self) -> str:
        """The root directory for downloaded files."""
        return self._get("landingRoot") or f"{self.run_folder}/landing"

    def state_folder(self, job_name: str) -> str:
        """Return the directory for an incremental or streaming job's tables and checkpoint."""
        return f"{self._get('stateRoot') or self.run_folder}/{job_name}"

    @property
    def current_observations(self) -> str:
        """The optional path to a materialized table of current observations, read by jobs that use current values."""
        return self._get("currentObservations")

    @property
    def headline_series(self) -> str:
        """The ID of the target series for the gold tables and correlations."""
        return self._get("headlineSeries", "PRS30006032")

    @property
    def national_document(self) -> str:
        """The path of the population document for the nation that all series belong to."""
        return self._get("nationalDocument", "population/population_data.json")

    @property
    def strict_schema_gate(self) -> bool:
        """Whether a file with an unknown header fails the bronze load."""
        return self._get("strictSchemaGate", "false").lower() == "true"

    @property
    def request_pause_seconds(self) -> float:
        """The average delay between requests to the same site, in seconds."""
        return float(self._get("requestPauseSeconds", 0.5))

    @property
    def broadcast_bytes(self) -> int:
        """The maximum measured size, in bytes, at which a lookup table is broadcast."""
        return int(self._get("broadcastBytes", 64 * MEBIBYTE))

    @property
    def hot_key_rows(self) -> int:
        """The row count above which a key is treated as skewed and spread across multiple tasks."""
        return int(self._get("hotKeyRows", 500_000))

    @property
    def whole_file_bytes(self) -> int:
        """The split size for landed flat files, in bytes. Larger files are read by multiple tasks."""
        return max(1, int(self._get("wholeFileBytes", 4 * MEBIBYTE)))

    @property
    def task_bytes(self) -> int:
        """The target input or shuffle bytes per task for jobs that group or sort all observations."""
        return max(1, int(self._get("taskBytes", 8 * MEBIBYTE)))

    @property
    def batch_bytes(self) -> int:
        """The number of input bytes that a stream reads per micro-batch."""
        return int(self._get("batchBytes", 256 * 1024 * MEBIBYTE))

    @property
    def stream_interval(self) -> str:
        """The trigger interval, such as ``1 minute``. If empty, the stream processes all available input and stops."""
        return self._get("streamInterval")
