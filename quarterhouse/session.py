"""Helpers for Spark session creation, configuration and checkpointing."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

Key = TypeVar("Key")
Result = TypeVar("Result")

# Without this, Spark rejects an entire JSON document if any object has a duplicate key. There is no per-call option.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_DEFAULTS = {
    _ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Padded text compresses well and is expensive to clean, so even small Parquet files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A refresh or micro-batch overflows the default codegen cache of 100 classes, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site adds extra JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a UTC session with the Spark UI disabled. Master and resources come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName("quarterhouse")
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quarterhouse-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Checkpoint with :func:`checkpoint_rows` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_rows(
        df.observe(observation, count_if(condition).alias("rows"))
    )
    return checkpointed_df, observation.get["rows"]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Return a new session with this one's config plus ``settings``, which also apply to lazily evaluated results."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Spark rejects changes to application-level settings, which all sessions share anyway.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, str(value))
    return new_session


def parses_documents(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to allow duplicate JSON keys without permanently changing the session config.

    Sessions from :func:`create_session` already allow them. Otherwise, the option is enabled while the job runs, and
    the result is checkpointed before the option is restored.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF) == "true":
            return job(spark, *args, **kwargs)
        with overridden(spark, {_ALLOW_DUPLICATE_KEYS_CONF: "true"}):
            return checkpoint_rows(job(spark, *args, **kwargs))

    return wrapper


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so that small ones do not queue behind large ones.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}
