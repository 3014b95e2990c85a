"""Test cross parsing against a naive substring search, and language identification on held-out texts."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterhouse.llm import language_id
from quarterhouse.llm.language_id import (
    LanguageModel,
    PhraseCounter,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, get_physical_plan, rows_of


def reference_phrase_count(text: bytes, train_text: bytes) -> int:
    num_phrases = 0
    while text:
        match_length = max(
            size for size in range(len(train_text) + 1) if text[:size] in train_text
        )
        text, num_phrases = text[max(match_length, 1) :], num_phrases + 1
    return num_phrases


@settings(deadline=None)
@given(
    st.text("abé ", max_size=60),
    st.lists(st.text("abcé Z1", max_size=40), min_size=1, max_size=3),
    st.integers(1, 20),
)
def test_automaton_phrase_counts_match_reference(train_text, texts, repeats):
    texts = [language_id.letters_of(text.encode() * repeats) for text in texts]
    phrase_counts = LanguageModel({"any": PhraseCounter(train_text.encode())}).phrases(
        texts
    )[:, 0]
    assert [*phrase_counts] == [
        reference_phrase_count(text, train_text.encode()) for text in texts
    ]


def test_handles_long_phrases_and_parses_that_never_synchronize():
    passage = generate_text(random.Random(9), 400).encode()
    model = LanguageModel(
        {"quoted": PhraseCounter(passage), "periodic": PhraseCounter(b"x" * 7)}
    )
    phrase_counts = model.phrases([passage, b"x" * 70_000, passage[5:1500], b"x" * 701])
    assert phrase_counts.tolist() == [
        [1, len(passage)],
        [70_000, 10_000],
        [1, 1495],
        [701, 101],
    ]


@pytest.fixture(scope="module")
def model(new_session):
    """Train a model on data with a 20:1 class imbalance, plus unusable and duplicate rows."""
    rng = random.Random(10)
    languages = ["north"] * 100 + ["south", "east"] * 5
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang, None)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        (None, None, "void", None),
        (None, "123", "void", None),
        (None, "kari", None, None),
        *rows[:3],
    ]
    return train_language_model(
        with_clashing_columns(make_df(new_session(), DOCUMENT_SCHEMA, rows))
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(11)
    languages = [*SYLLABLES] * 40
    result = identify_languages(
        documents(
            spark, [generate_text(rng, 8, lang).upper() for lang in languages], None
        ),
        model,
    )
    assert [*model.counters] == sorted(SYLLABLES)
    assert rows_of(result, "doc_id", "lang_pred") == [*enumerate(languages)]
    assert get_physical_plan(result).count(
        "over_batch"
    ) == 1 and "Exchange" not in get_physical_plan(result)


def test_long_text_is_not_truncated_and_text_without_letters_is_undetermined(
    spark, model
):
    rng = random.Random(12)
    texts = [
        None,
        "",
        "12 !? 😀",
        f"{generate_text(rng, 15_000)} {generate_text(rng, 60_000, 'south')}",
        "漢字",
    ]
    docs = with_clashing_columns(documents(spark, texts))
    predictions = [
        row[1:]
        for row in rows_of(
            identify_languages(docs, model), "doc_id", "lang_pred", "score"
        )
    ]
    assert predictions[:4] == [("und", 0.0)] * 3 + [("south", 1.0)]
    assert predictions[4][0] in SYLLABLES and predictions[4][1] < 0.5
    filtered_df = language_id.filter_by_language(docs.union(docs), model)
    assert (
        filtered_df.columns == docs.columns
        and rows_of(filtered_df, "doc_id", "score") == [(3, "other")] * 2
    )
    assert language_id.filter_by_language(docs, model, languages=["north"]).isEmpty()


def test_breaks_ties_by_language_name(spark):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "the same words", "b", None), (2, "the same words", "a", None)],
    )
    assert (
        rows_of(
            identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
        )
        == [("a", pytest.approx(0.5))] * 2
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(docs, most_languages=1)


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(documents(spark, []))
    assert rows_of(
        identify_languages(documents(spark, ["kari"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
