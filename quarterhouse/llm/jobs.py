"""Corpus jobs. Each takes a SparkSession and a directory with ``documents``, ``labels``, ``pages`` or ``embeddings``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, inline, lit, log, lower, lpad

from quarterhouse.functions.text import byte_size
from quarterhouse.llm.embedding_dedup import cluster_embeddings
from quarterhouse.llm.frames import complex_literal
from quarterhouse.llm.language_id import identify_languages, train_language_model
from quarterhouse.llm.mixing import cyclic_weights, plan_mix
from quarterhouse.llm.packing import build_packing_plan
from quarterhouse.llm.quality_classifier import score_quality, train_quality_model
from quarterhouse.llm.quality_rules import COUNT_COLUMNS, evaluate_quality
from quarterhouse.llm.sharding import KdTree, with_slots
from quarterhouse.llm.simhash import cluster_near_duplicates
from quarterhouse.llm.texts import to_utf8_bytes
from quarterhouse.llm.tokenizing import tokenizer_path
from quarterhouse.llm.toxicity import score_toxicity, train_toxicity_model
from quarterhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from quarterhouse.operators.skew import broadcast_if_small
from quarterhouse.session import checkpoint_rows
from quarterhouse.sources.inputs import read_table

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

_ID_BYTES = 8


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Partition documents into shards of roughly equal byte size, clustered by language, source and length.

    ``size`` is the document's UTF-8 byte count plus 8 for the id, and ``slot`` is its position in the shard. ``law`` names
    the balancing metric. ``grown_shard`` is null because changing the shard count requires a new k-d tree.
    """
    text = to_utf8_bytes(col("text"))
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (byte_size(text) + _ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    metadata_df = checkpoint_rows(metadata_df)
    dimensions = [col("lang"), col("source"), log("size")]
    tree = KdTree.fit(
        metadata_df, dimensions, col("size"), col("doc_id"), shards=shards
    )
    return with_slots(tree.assign(metadata_df), col("doc_id")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_classes(
    spark: SparkSession, data_dir: str, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents by the Hamming distance between SimHash fingerprints of three-word shingles.

    Returns each document's hexadecimal ``fingerprint`` and its ``component_id``, the smallest id in its cluster.
    """
    clusters_df = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), max_distance=max_distance
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clusters_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with one third of the documents held out, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_quality_model(
        _join_labels(
            docs, read_table(spark, data_dir, "labels").where(~held_out), "quality"
        )
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Resample the corpus to the same total size, with cyclic source weights 1, 2, 3 and up to three copies per document.

    Sizes are word counts. ``target`` is the source's target size, and ``taken`` is the document's size times its copies.
    """
    plan_df = plan_mix(
        read_table(spark, data_dir, "documents"),
        cyclic_weights(SOURCE_WEIGHTS),
        seed=seed,
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    records = [dict(zip(("host", "path", "verdict"), rule)) for rule in rules]
    rules_df = spark.range(1).select(
        inline(
            complex_literal(
                records, "array<struct<host string, path string, verdict string>>"
            )
        )
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and pack them into as few sequences of 2,048 tokens as possible.

    Only documents over that length are split. Each chunk has a ``sequence_id``, an ``offset`` and a token id checksum.
    """
    return build_packing_plan(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier with one fifth of the documents held out, then predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions_df = identify_languages(
        docs, train_language_model(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with one fifth of the documents held out, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        _join_labels(
            docs, read_table(spark, data_dir, "labels").where(~held_out), "toxic"
        )
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity of at least ``threshold``, keeping each cluster's smallest id."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=threshold
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they pass the minimum length, repetition and per-language perplexity checks."""
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity"
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(to_utf8_bytes(col("doc_id").cast("string"))) % of == fold


def _join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    return docs.select("doc_id", "text").join(
        broadcast_if_small(labels.select("doc_id", label_col)), "doc_id"
    )
