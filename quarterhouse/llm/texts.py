"""Shared word splitting, batching and feature hashing utilities for the text operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quarterhouse.session import overridden

Item = TypeVar("Item")
# The text index and hash bucket of each feature occurrence.
Occurrences = tuple[np.ndarray, np.ndarray]
# Distinct keys in ascending order, and their counts.
Counts = tuple[np.ndarray, np.ndarray]
EMPTY_COUNTS = (np.zeros(0, np.int64), np.zeros(0, np.int64))

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\v\f\r"

_WHITESPACE_TO_SPACES = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_BATCH_BYTES = 2**22
_CHUNK_BYTES = 2**18
_BLOCK_ITEMS = 2**19
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to the UTF-8 bytes passed to tasks, treating null as empty."""
    return coalesce(text.cast("binary"), lit(b""))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to a few MB for actions in this context, since a task holds several copies of each batch."""
    return overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    )


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each once its total size reaches ``target_size``. The last may be smaller."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Split a batch into chunks of whole texts, so working memory scales with the longest text, not the batch size."""
    return batch_by_size((text.as_py() for text in texts), len, chunk_bytes)


def apply_text_udf(
    func: Callable[[list[bytes]], Sequence],
    result_type: str,
    text: Column,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF mapping a list of UTF-8 texts to one result each. Null is treated as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type)
            for chunk in chunk_texts(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return process_batch(to_utf8_bytes(text))


def lower_case(text: bytes) -> bytes:
    """Lowercase UTF-8 text, including non-ASCII letters."""
    return text.decode(errors="replace").lower().encode()


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def to_buckets(hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Map 32-bit hashes to ``2 ** bucket_bits`` buckets."""
    return ((hashes ^ (hashes >> 15)) * _GOLDEN_RATIO_32) >> (32 - bucket_bits)


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each 32-bit rolling hash by one element."""
    return hashes * _GOLDEN_RATIO_32 + next_values


def block_slices(length: int) -> list[slice]:
    """Return slices covering ``length`` items in fixed-size blocks, to limit task memory usage."""
    return [
        slice(start, start + _BLOCK_ITEMS) for start in range(0, length, _BLOCK_ITEMS)
    ]


def hash_subword_ngrams(
    texts: Sequence[bytes], max_length: int, bucket_bits: int
) -> Iterator[Occurrences]:
    """Yield hashed character n-grams of length 3 to ``max_length`` for each space-padded word, in blocks."""
    joined = b"".join(
        b" " + text.translate(_WHITESPACE_TO_SPACES) + b" \n" for text in texts
    ).decode(errors="replace")
    text_offset = 0
    for block in block_slices(len(joined)):
        code_points = np.frombuffer(
            joined[block.start : block.stop + max_length].encode("utf-32-le"), np.uint32
        )
        is_text_end = code_points == ord("\n")
        text_indices = text_offset + np.cumsum(is_text_end, dtype=np.int32)
        is_word_char = (code_points != ord(" ")) & ~is_text_end
        hashes = extend_hashes(code_points[:-1], code_points[1:])
        is_within_word = np.ones(len(hashes), bool)
        ngram_text_indices, ngram_hashes = [], []
        for n in range(3, max_length + 1):
            hashes = extend_hashes(hashes[:-1], code_points[n - 1 :])
            is_within_word = is_within_word[:-1] & is_word_char[n - 2 : -1]
            starts = np.flatnonzero(is_within_word[:_BLOCK_ITEMS])
            ngram_text_indices.append(text_indices[starts])
            ngram_hashes.append(hashes[starts])
        yield np.concatenate(ngram_text_indices), to_buckets(
            np.concatenate(ngram_hashes), bucket_bits
        )
        text_offset = text_indices[:_BLOCK_ITEMS][-1]


def count_occurrences(
    occurrences: Iterable[Occurrences],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct (text index, bucket) pair across all blocks, sorted by text index and then bucket."""
    keys = (
        text_indices.astype(np.int64) << 32 | buckets
        for text_indices, buckets in occurrences
    )
    pairs, counts = reduce(count_in, keys, EMPTY_COUNTS)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def count_in(counted: Counts, keys: np.ndarray) -> Counts:
    """Return the existing counts merged with the counts of ``keys``. Keys must be non-negative."""
    new_counts = np.unique(keys, return_counts=True)
    if not len(counted[0]):
        return new_counts
    keys, counts = map(np.append, counted, new_counts)
    sort_order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[sort_order], prepend=-1))
    return keys[sort_order[group_starts]], np.add.reduceat(
        counts[sort_order], group_starts
    )
