"""Test the corpus pipeline end to end on synthetic documents that exercise all five stages."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import LARGE_SCALE_SETTINGS, configure, make_df, rows_of


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_SETTINGS], ids=["small", "as_if_huge"]
)
def test_each_stage_processes_previous_stage_output(spark, tmp_path, limits):
    configure(spark, **limits)
    rng = random.Random(19)
    clean_rows = [
        (doc_id, generate_text(rng, 60), "north", "ab"[doc_id % 2])
        for doc_id in range(90)
    ]
    edge_cases = {
        100: None,
        101: "12345 " * 20,
        102: "kari to " * 50_000,
        103: "too short",
        104: clean_rows[0][1].upper(),
    }
    rows = [
        *clean_rows,
        clean_rows[1],
        *[(doc_id, text, None, None) for doc_id, text in edge_cases.items()],
    ]
    docs, id_counts_by_stage = (
        with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, rows)),
        [],
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in rows_of(docs, "doc_id"))
        )
    language_filtered, quality_filtered, deduplicated, mixed, packed = (
        id_counts_by_stage
    )
    assert language_filtered == Counter([*range(90), 1, 102, 103, 104])
    assert quality_filtered == Counter([*range(90), 1, 104])
    assert deduplicated == Counter(range(90))
    assert Counter(doc_id % 2 for doc_id in mixed.elements()) == {0: 30, 1: 60}
    assert packed == mixed


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result.isEmpty()
