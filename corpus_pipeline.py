"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the document schema, so any of them can be skipped or run on its own. Nulls, duplicate rows and extra
columns are handled as documented by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.config import Settings
from quarterhouse.llm.jobs import SOURCE_WEIGHTS, TOKENIZER_FILE
from quarterhouse.llm.language_id import filter_by_language, train_language_model
from quarterhouse.llm.mixing import cyclic_weights, mix_documents
from quarterhouse.llm.packing import build_packing_plan
from quarterhouse.llm.quality_rules import filter_by_quality
from quarterhouse.llm.simhash import drop_near_duplicates
from quarterhouse.llm.tokenizing import tokenizer_path
from quarterhouse.sources.inputs import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose most likely language has a probability below 0.5."""
    return filter_by_language(docs, train_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outside the perplexity range for their language."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears up to three times, with its original ID."""
    return mix_documents(docs, cyclic_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and an offset to each chunk of each document copy."""
    return build_packing_plan(docs, tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage as Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    run_folder = Settings(spark).run_folder
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_folder}/{name}")
        docs = spark.read.parquet(f"{run_folder}/{name}")
    return docs
