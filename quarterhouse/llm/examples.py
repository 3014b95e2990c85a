"""Shared classifier utilities: bounded training samples of labelled text, and score and prediction columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, octet_length, xxhash64

from quarterhouse.functions.text import named
from quarterhouse.llm.frames import with_running_total
from quarterhouse.llm.texts import to_utf8_bytes
from quarterhouse.operators.skew import broadcast_if_small, lookup_join
from quarterhouse.session import checkpoint_rows


def select_binary_examples(
    labelled_df: DataFrame, label_col: str, text_col: str
) -> DataFrame:
    """Select the rows labelled 0 or 1 as ``label`` and ``text``, replacing null text with an empty string."""
    numeric_label = named(label_col).try_cast("double")
    return labelled_df.where(numeric_label.isin(0, 1)).select(
        numeric_label.cast("int").alias("label"),
        coalesce(named(text_col), lit("")).alias("text"),
    )


def sample_by_label(
    examples_df: DataFrame, max_texts: int, max_bytes: int = 2**48
) -> DataFrame:
    """For each ``label``, sample up to ``max_texts`` distinct ``text`` values totalling at most ``max_bytes``.

    Texts are selected in hash order and never truncated, so the sample is independent of ids and partitioning. Each
    text costs at least an equal share of the byte budget, and very long texts sort last so they do not displace many
    others. Selection shuffles only hashes and sizes, and per-label counts give a hash cutoff, so few rows are sorted.
    """
    hashed_df = examples_df.select("label", "text", xxhash64("text").alias("text_hash"))
    size = col("size")
    sizes_df = hashed_df.select(
        "label", "text_hash", octet_length("text").alias("size")
    ).where(size <= max_bytes)
    sizes_df = checkpoint_rows(sizes_df.distinct())
    with_counts_df = lookup_join(
        sizes_df, checkpoint_rows(sizes_df.groupBy("label").count()), ["label"]
    )
    expected_rank = (col("text_hash") / 2.0**64 + 0.5) * col("count")
    candidates_df = with_counts_df.where(expected_rank <= 2 * max_texts + 100)
    min_cost = max_bytes // (max_texts + 1) + 1
    cost = greatest(size, lit(min_cost))
    order_by = [size > max_bytes // 16, col("text_hash")]
    cumulative_df = with_running_total(
        candidates_df, "spent", cost, col("label"), order_by
    )
    selected_df = cumulative_df.where(col("spent") + cost <= max_bytes)
    keys_df = broadcast_if_small(
        checkpoint_rows(selected_df.select("label", "text_hash"))
    )
    return (
        hashed_df.join(keys_df, ["label", "text_hash"], "left_semi")
        .select("label", "text")
        .distinct()
    )


def collect_sample(
    examples_df: DataFrame, max_texts: int, max_bytes: int
) -> tuple[np.ndarray, pa.Array]:
    """Sample the output of :func:`select_binary_examples` and collect labels and UTF-8 texts in deterministic order."""
    sample_df = sample_by_label(examples_df, max_texts, max_bytes).withColumn(
        "text", to_utf8_bytes(col("text"))
    )
    table = sample_df.toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    return table["label"].to_numpy(), table["text"].combine_chunks()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -logits))


def with_prediction(docs_df: DataFrame, score: Column) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns. ``predicted`` is 1 when the score is at least 0.5."""
    return docs_df.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )
