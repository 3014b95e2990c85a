"""An n-gram language model with interpolated, modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Symbols are the UTF-8 bytes of the normalised text, so every script is covered and nothing is out of vocabulary. Spark
counts every n-gram and estimates the model with aggregations and joins that have at most 256 rows per key. Nothing is
pruned: the full model is stored in sharded, sorted hash arrays. The most frequent n-grams are replicated to every
task so that they are never shuffled. All other n-grams are looked up in the shards.

An n-gram's key is its bytes packed into one integer. No symbol is 0, so keys of different orders never collide, and a
key with its last byte zeroed identifies the context. Values are n-gram costs or backoff costs, in bits.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from quarterhouse.llm.frames import complex_literal, settled, unpack_rows
from quarterhouse.llm.hash_arrays import HashArray, ShardedHashArray
from quarterhouse.llm.texts import (
    EMPTY_COUNTS,
    block_slices,
    chunk_texts,
    count_in,
    lower_case,
    apply_text_udf,
    limit_arrow_batch_size,
    to_utf8_bytes,
)
from quarterhouse.operators.columns import union_all
from quarterhouse.operators.skew import lookup_join
from quarterhouse.session import checkpoint_and_count, get_shuffle_partitions

VOCAB_SIZE = 255
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_BOUNDARY = b"\n"
_NORMALIZATION_TABLE = bytes.maketrans(b"123456789\0", b"000000000 ")
_COUNTED_BYTES_AT_A_TIME = 2**21
_COUNTS_IN_MEMORY = 2**21


def normalize_and_pad(text: bytes, order: int) -> bytes:
    """Lowercase, map digits to 0 and collapse whitespace, then prepend ``order - 1`` newlines and append one."""
    return (
        _BOUNDARY * (order - 1)
        + b" ".join(lower_case(text).translate(_NORMALIZATION_TABLE).split())
        + _BOUNDARY
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """The full sharded model (``whole``) and a local copy of its most frequent highest-order n-grams (``frequent``)."""

    order: int
    whole: ShardedHashArray
    frequent: HashArray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        text: Column,
        *,
        order: int = 6,
        leave_one_out: bool = False,
        copied_ngrams: int = 2**21,
        shard_size: int = 2**22,
    ) -> "KneserNeyModel":
        """Train on all texts, treating null as empty. ``copied_ngrams`` and ``shard_size`` affect memory, not results.

        Set ``leave_one_out`` when scoring the training texts: each n-gram's cost then excludes one of its occurrences.
        Otherwise the model memorises random noise and assigns it a high probability.
        """
        if not 1 <= order <= 7:
            raise ValueError("The order is 1 to 7.")
        partial_counts = docs.select(to_utf8_bytes(text).alias("text")).mapInArrow(
            partial(_count_ngrams, order), "key long, count long"
        )
        with limit_arrow_batch_size(docs.sparkSession):
            counts = settled(
                partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
            )
        entries = settled(
            _estimate_model(counts, order, leave_one_out).coalesce(
                get_shuffle_partitions(docs.sparkSession)
            )
        )
        frequent = entries.where(
            col("occurrences") >= _min_broadcast_count(counts, copied_ngrams)
        )
        return cls(
            order,
            ShardedHashArray.of(entries, shard_size),
            HashArray.of(frequent["key", "value"].toArrow()),
        )

    def with_bits(self, docs: DataFrame, text: Column, *columns: Column) -> DataFrame:
        """Select ``columns`` and ``bits``, the negative log2 probability of the full text."""
        score_frequent = partial(_score_frequent_ngrams, self.frequent, self.order)
        cost = apply_text_udf(
            score_frequent, "struct<bits double, rest array<long>>", text
        )
        partial_scores = docs.select(struct(*columns).alias("row"), cost.alias("cost"))
        with limit_arrow_batch_size(docs.sparkSession):
            partial_scores = settled(
                partial_scores.withColumn("row_no", monotonically_increasing_id())
            )
        rare_df = partial_scores.select("row_no", explode("cost.rest").alias("key"))
        rare_scores = (
            lookup_join(rare_df, self._bits_of(rare_df), ["key"])
            .groupBy("row_no")
            .agg(F.sum("value").alias("rest"))
        )
        return unpack_rows(
            partial_scores.join(rare_scores, "row_no", "left"),
            bits=col("cost.bits") + zeroifnull("rest"),
        )

    def _bits_of(self, ngrams: DataFrame) -> DataFrame:
        """Look up the ``value`` of each distinct ``key``. Unseen n-grams back off to their longest observed suffix."""
        key = col("key")
        is_unseen = col("value").isNull()
        lookup_df, num_unseen = checkpoint_and_count(self.whole.find(ngrams), is_unseen)
        if not num_unseen:
            return lookup_df
        suffixes = [_suffix_key(key, length) for length in range(1, self.order + 1)]
        backoff_key = explode(array(*suffixes, *map(_context_key, suffixes)))
        backoff_keys_df = lookup_df.where(is_unseen).select(
            key.alias("ngram"), backoff_key.alias("key")
        )
        backoff_values_df = lookup_join(
            backoff_keys_df, settled(self.whole.find(backoff_keys_df)), ["key"]
        )
        by_ngram = backoff_values_df.groupBy("ngram").agg(
            map_from_entries(collect_list(struct("key", "value")))
        )
        bits = log2(lit(VOCAB_SIZE))
        for suffix in suffixes:
            ngram_bits, backoff_bits = [
                try_element_at("values", map_key)
                for map_key in (suffix, _context_key(suffix))
            ]
            bits = coalesce(ngram_bits, zeroifnull(backoff_bits) + bits)
        unseen_scores = by_ngram.toDF("key", "values").select(
            "key", bits.cast("float").alias("value")
        )
        return settled(lookup_df.where(~is_unseen).union(unseen_scores))


def discounts(how_often: Counter) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from ``how_often``, the number of n-grams with each count."""
    if not all(how_often[count] for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    scale = how_often[1] / (how_often[1] + 2 * how_often[2])
    estimates = [
        count - (count + 1) * scale * how_often[count + 1] / how_often[count]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _suffix_key(key: Column, length: int) -> Column:
    return key.bitwiseAND(256**length - 1)


def _context_key(key: Column) -> Column:
    return key.bitwiseAND(-256)


def _estimate_model(counts: DataFrame, order: int, leave_one_out: bool) -> DataFrame:
    """Return the ``key`` and ``value`` of every n-gram and context, with ``occurrences`` for highest-order n-grams."""
    key, length, count, total = map(col, ("key", "length", "count", "total"))
    ngrams, discounts_by_length = _compute_context_stats(
        _add_lower_order_ngrams(counts, order), order
    )

    def discount(ngram_count: Column) -> Column:
        table = complex_literal(
            [[0.0, *values] for values in discounts_by_length], "array<array<double>>"
        )
        return table[length - 1][least(ngram_count, lit(3))]

    backoff_mass = sum(discount(lit(freq)) * col(f"seen_{freq}") for freq in (1, 2, 3))
    probability = (
        count - discount(count) + backoff_mass * col("shorter.probability")
    ) / total
    # Leaving out an n-gram's only occurrence also decrements the continuation count of its suffix.
    suffix_prob = when(count == 1, col("shorter.left_out")).otherwise(
        col("shorter.probability")
    )
    numerator = (
        count
        - 1
        - discount(count - 1)
        + (backoff_mass - discount(count) + discount(count - 1)) * suffix_prob
    )
    leave_one_out_prob = when(total > 1, numerator / (total - 1)).otherwise(suffix_prob)

    def to_struct(*probabilities: Column) -> Column:
        return struct(*probabilities).cast(
            "struct<probability double, left_out double>"
        )

    levels = [
        ngrams.where(length == 1).withColumn(
            "shorter", to_struct(*[lit(1 / VOCAB_SIZE)] * 2)
        )
    ]
    for suffix_length in range(1, order):
        suffixes_df = levels[-1].select(
            key.alias("ending"),
            to_struct(probability, leave_one_out_prob).alias("shorter"),
        )
        next_order_df = ngrams.where(length == suffix_length + 1).withColumn(
            "ending", _suffix_key(key, suffix_length)
        )
        levels.append(next_order_df.join(suffixes_df, "ending"))
    entries = [df.select(key, probability, lit(0)) for df in levels[:-1]]
    entries.append(
        levels[-1].select(
            key, leave_one_out_prob if leave_one_out else probability, count
        )
    )
    entries.append(
        ngrams.where("opens_context").select(
            _context_key(key), backoff_mass / total, lit(0)
        )
    )
    probabilities_df = union_all(
        df.toDF("key", "share", "occurrences") for df in entries
    )
    return probabilities_df.select(
        key, (-log2("share")).cast("float").alias("value"), "occurrences"
    )


def _add_lower_order_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Return ``length``, ``key`` and ``count`` rows. Lower orders use continuation counts (distinct preceding symbols)."""
    key = col("key")
    suffixes = [
        struct(lit(length), _suffix_key(key, length), _suffix_key(key, length + 1))
        for length in range(1, order)
    ]
    suffixes_df = counts.select(
        inline(
            array(*suffixes).cast("array<struct<length int, key long, longer long>>")
        )
    )
    continuation_counts = suffixes_df.groupBy("length", "key").agg(
        count_distinct("longer").alias("count")
    )
    return continuation_counts.unionByName(counts.withColumn("length", lit(order)))


def _compute_context_stats(
    counts: DataFrame, order: int
) -> tuple[DataFrame, list[list[float]]]:
    """Annotate each n-gram with its context's ``total`` count and number of n-grams with counts of 1, 2 and 3+.

    Also returns the discounts for each n-gram length.
    """
    key = col("key")
    count = col("count")
    context_window = Window.partitionBy("context")
    freq_aggs = {
        f"seen_{freq}": count_if(least(count, lit(3)) == freq) for freq in (1, 2, 3)
    }
    window_aggs = {
        name: agg.over(context_window)
        for name, agg in {"total": F.sum(count), **freq_aggs}.items()
    }
    stats_df = counts.withColumn("context", _context_key(key)).withColumns(window_aggs)
    result_df = settled(
        stats_df.withColumn(
            "opens_context", key == F.min(key).over(context_window)
        ).drop("context")
    )
    counts_of_counts = [Counter() for _ in range(order)]
    for length, freq, num_ngrams in (
        result_df.where(count <= 4)
        .groupBy("length", count.alias("times"))
        .count()
        .collect()
    ):
        counts_of_counts[length - 1][freq] = num_ngrams
    return result_df, [*map(discounts, counts_of_counts)]


def _min_broadcast_count(counts: DataFrame, max_ngrams: int) -> int:
    """Return the smallest power-of-two count threshold (at least 2) that selects at most ``max_ngrams`` n-grams."""
    histogram = counts.groupBy(F.length(F.bin("count")) - 1).count().collect()
    valid_powers = (
        cutoff
        for cutoff in range(1, 64)
        if sum(n for power, n in histogram if power >= cutoff) <= max_ngrams
    )
    return 2 ** next(valid_powers)


def _ngram_keys(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram keys of all texts and the offsets that delimit each text's keys."""
    keys = []
    for text in texts:
        symbols = normalize_and_pad(text, order)
        int64_windows = np.ndarray(
            len(symbols) - order + 1, ">i8", bytes(8 - order) + symbols, strides=(1,)
        )
        keys.append(int64_windows & (256**order - 1))
    return np.concatenate(keys), np.cumsum([0, *map(len, keys)])


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in chunk_texts(batch["text"], _COUNTED_BYTES_AT_A_TIME)
    )
    counts = EMPTY_COUNTS
    for chunk in chunks:
        keys, _ = _ngram_keys(chunk, order)
        for key_batch in np.array_split(
            keys, max(1, len(keys) // _COUNTED_BYTES_AT_A_TIME)
        ):
            counts = count_in(counts, key_batch)
            if len(counts[0]) > _COUNTS_IN_MEMORY:
                yield pa.record_batch([*counts], ["key", "count"])
                counts = EMPTY_COUNTS
    yield pa.record_batch([*counts], ["key", "count"])


def _score_frequent_ngrams(
    frequent: HashArray, order: int, texts: list[bytes]
) -> pa.Array:
    keys, offsets = _ngram_keys(texts, order)
    bits = np.concatenate(
        [frequent.find(keys[block]) for block in block_slices(len(keys))]
    )
    missing = np.flatnonzero(np.isnan(bits))
    bits[missing] = 0
    rare_keys = pa.ListArray.from_arrays(
        np.searchsorted(missing, offsets), keys[missing]
    )
    return pa.StructArray.from_arrays(
        [np.add.reduceat(bits, offsets[:-1], dtype=np.float64), rare_keys],
        ["bits", "rest"],
    )
