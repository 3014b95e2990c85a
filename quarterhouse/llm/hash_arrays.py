"""A map from 64-bit keys to floats, stored as two arrays sorted by hash, either locally or sharded across the cluster."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from quarterhouse.llm.frames import settled
from quarterhouse.llm.texts import splitmix64_mix
from quarterhouse.session import get_shuffle_partitions


class HashArray:
    """A lookup table of sorted hashes and their values. The hash is bijective, so keys never collide.

    Hashes are uniformly distributed, so their leading bits index the start position and a lookup takes about one probe.
    """

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        self.hashes = hashes.view(np.uint64)
        self.values = values.astype(np.float32)
        self._shift = 63 - len(hashes).bit_length()
        bucket_bounds = (
            np.arange(2 ** (64 - self._shift), dtype=np.uint64) << self._shift
        )
        self._starts = np.searchsorted(self.hashes, bucket_bounds).astype(np.int32)

    @classmethod
    def of(cls, entries: pa.Table) -> "HashArray":
        """Build a hash array from a table with ``key`` and ``value`` columns. Keys must be unique."""
        hashes = splitmix64_mix(entries["key"].to_numpy()).view(np.uint64)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], entries["value"].to_numpy()[sort_indices])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or NaN if the key is missing."""
        if not len(self.hashes):
            return np.full(len(keys), np.nan, np.float32)
        targets = splitmix64_mix(keys).view(np.uint64)
        indices = self._starts[(targets >> self._shift).view(np.int64)].astype(np.intp)
        pending = np.flatnonzero(self.hashes.take(indices, mode="clip") < targets)
        while len(pending):
            indices[pending] += 1
            probes = indices[pending]
            pending = pending[
                (self.hashes.take(probes, mode="clip") < targets[pending])
                & (probes < len(self.hashes))
            ]
        return np.where(
            self.hashes.take(indices, mode="clip") == targets,
            self.values.take(indices, mode="clip"),
            np.nan,
        )


@dataclass(frozen=True)
class ShardedHashArray:
    """A distributed hash array with one row of ``hashes`` and ``values`` per ``shard``. Shard count scales with key count."""

    arrays: DataFrame
    shards: int

    @classmethod
    def of(cls, entries: DataFrame, shard_size: int) -> "ShardedHashArray":
        """Partition ``key`` and ``value`` rows into shards of up to roughly ``shard_size`` keys. Keys must be unique."""
        num_shards = max(
            get_shuffle_partitions(entries.sparkSession),
            -(-entries.count() // shard_size),
        )
        grouped = _group_by_shard(entries.select("key", "value"), num_shards)
        return cls(
            settled(
                grouped.applyInArrow(
                    _build_shard, "shard long, hashes binary, values binary"
                )
            ),
            num_shards,
        )

    def find(self, keys: DataFrame) -> DataFrame:
        """Return each distinct ``key`` with its ``value``, or null if missing. Keys are shuffled to their shards."""
        keys_by_shard = _group_by_shard(keys.select("key").distinct(), self.shards)
        return keys_by_shard.cogroup(self.arrays.groupBy("shard")).applyInArrow(
            _lookup_in_shard, "key long, value float"
        )


def _group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    return df.withColumn("shard", pmod(xxhash64("key"), num_shards)).groupBy("shard")


def _build_shard(entries: pa.Table) -> pa.Table:
    hash_array = HashArray.of(entries)
    serialized = {
        "hashes": [hash_array.hashes.tobytes()],
        "values": [hash_array.values.tobytes()],
    }
    return pa.table({"shard": entries["shard"][:1], **serialized})


def _lookup_in_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    hashes, values = [
        b"".join(shard[name].to_pylist()) for name in ("hashes", "values")
    ]
    results = HashArray(
        np.frombuffer(hashes, np.uint64), np.frombuffer(values, np.float32)
    ).find(asked["key"].to_numpy())
    return pa.table({"key": asked["key"], "value": pa.array(results, from_pandas=True)})
