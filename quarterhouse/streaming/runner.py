"""Run a streaming query until all available data has been processed."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from quarterhouse.config import Settings
from quarterhouse.session import overridden

# Without watermarks, state grows with key cardinality, so keep it on disk in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


def process_available_batches(
    stream: DataFrame,
    state_folder: str,
    sink: Callable[[DataFrame, str], object],
    output_mode: str = "update",
    once: bool = False,
) -> None:
    """Pass each new micro-batch and its label to ``sink``, checkpointing under ``state_folder``.

    On restart, an uncommitted batch is replayed with the same rows and label. In update mode,
    aggregations emit only the groups changed by the batch. If a stream interval is configured and
    ``once`` is false, the call blocks until the query is stopped.
    """
    interval = Settings(stream.sparkSession).stream_interval
    trigger = (
        {"processingTime": interval}
        if interval and not once
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{state_folder}/checkpoint"
    )
    with _START_LOCK, overridden(stream.sparkSession, _ROCKSDB_STATE_CONF):
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: sink(batch_df, f"batch_{batch_id}")
        )
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
