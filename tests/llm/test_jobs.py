"""Test the corpus jobs on the supplied tables against reference SQL, plain Python and held-out labels."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from quarterhouse.cli import get_area_jobs
from quarterhouse.llm import statements
from quarterhouse.llm.jobs import TOKENIZER_FILE
from quarterhouse.llm.tokenizing import tokenizer_path
from tests.llm.test_simhash import fingerprint_by_hand
from tests.support import assert_same_rows, run_duckdb_query, supplied


@pytest.fixture(scope="module")
def results(new_session):
    """Return each job's result by name. Jobs run concurrently because each uses only one core on data this small."""
    with ThreadPoolExecutor(5) as pool:
        tables = pool.map(
            lambda job: job(new_session(), supplied("sf0.01")).toArrow(),
            get_area_jobs("llm").values(),
        )
        return dict(zip(get_area_jobs("llm"), tables))


@pytest.fixture(scope="module")
def beside_documents(results):
    """Return a function that joins a job's result with the documents and their labels."""
    docs = run_duckdb_query(
        "FROM documents LEFT JOIN labels USING (doc_id)", supplied("sf0.01")
    ).to_pandas()

    def join_documents(job_name: str) -> pd.DataFrame:
        result = results[job_name].to_pandas()
        assert set(result.doc_id) == set(docs.doc_id)
        return result.merge(docs)

    return join_documents


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("url_verdicts", "URL_VERDICTS"),
        ("quality_verdicts", "WORD_AND_LINE_COUNTS"),
        ("source_mix", "SOURCE_TARGETS"),
    ],
)
def test_job_matches_reference_sql(results, name, statement):
    expected = run_duckdb_query(getattr(statements, statement), supplied("sf0.01"))
    assert_same_rows(results[name].select(expected.column_names), expected)


def test_shard_sizes_are_within_one_document_of_mean(beside_documents):
    result = beside_documents("shard_documents")
    assert [*zip(result["size"], result.text_crc32)] == [
        (len(b) + 8, zlib.crc32(b)) for b in map(str.encode, result.text)
    ]
    sizes = result.groupby("shard")["size"].sum()
    assert [*sizes.index] == [*range(24)] and (
        sizes - sizes.mean()
    ).abs().max() <= result["size"].max()
    assert (result.groupby("shard").slot.rank() == result.slot + 1).all()


def test_fingerprints_are_hexadecimal_and_duplicates_share_a_cluster(beside_documents):
    result = beside_documents("simhash_classes")
    assert [*result.fingerprint[:100]] == [
        f"{fingerprint_by_hand(text):016x}" for text in result.text[:100]
    ]
    assert result.groupby("text").component_id.nunique().max() == 1


@pytest.mark.parametrize(
    ("name", "truth", "guess", "fold", "least_recall"),
    [
        ("quality_scores", "quality", "predicted", (3, 1), 0.95),
        ("toxicity_scores", "toxic", "predicted", (5, 0), 0.8),
        ("language_predictions", "lang", "lang_pred", (5, 0), 0.95),
    ],
)
def test_macro_recall_on_held_out_documents_meets_threshold(
    beside_documents, name, truth, guess, fold, least_recall
):
    result, (num_folds, test_fold) = beside_documents(name), fold
    assert [*result.held_out] == [
        zlib.crc32(b"%d" % doc_id) % num_folds == test_fold for doc_id in result.doc_id
    ]
    held_out_df = result[result.held_out].dropna(subset=truth)
    assert (held_out_df[truth] == held_out_df[guess]).groupby(
        held_out_df[truth]
    ).mean().mean() >= least_recall
    assert result.score.between(0, 1).all()


def test_quality_bands_keep_good_documents_and_reject_most_bad_ones_missed_by_base_rules(
    beside_documents,
):
    keep_rates = (
        beside_documents("quality_verdicts")
        .query("not base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.25


def test_chunks_match_tokenizer_ids_and_fill_sequences(beside_documents):
    result = beside_documents("packed_pieces")
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    for chunk in result.itertuples():
        ids = [*tokenizer.encode(chunk.text, add_special_tokens=False).ids, 0][
            chunk.start :
        ][:2048]
        assert (chunk.length, chunk.ids_crc32) == (
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
    assert result.sequence_id.nunique() <= 1.01 * result.length.sum() / 2048
