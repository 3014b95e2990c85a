"""Test the quality and toxicity classifiers on held-out texts. Low-quality texts and insults are synthetic."""

import math
import random

import numpy as np
import pytest

from quarterhouse.llm.quality_classifier import (
    iter_hashed_features,
    score_quality,
    train_quality_model,
)
from quarterhouse.llm.toxicity import (
    compute_log_count_ratios,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, get_physical_plan, rows_of

LABELLED_SCHEMA = "doc_id bigint, text string, mark int"
INSULTS = ["grobnak", "Snivelwort", "жмырк"]
CLASSIFIERS = {
    "quality": (train_quality_model, score_quality),
    "toxicity": (train_toxicity_model, score_toxicity),
}


def example(kind: str, rng: random.Random) -> tuple[str, int]:
    words = generate_text(rng, rng.randint(30, 150), rng.choice([*SYLLABLES])).split()
    is_minority_class = rng.random() < 0.2
    if is_minority_class and kind == "toxicity":
        for _ in range(2):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    elif is_minority_class:
        words = map(rng.choice(["{0} {0} {0} {0}", "{}$$$", "{} |"]).format, words)
    return " ".join(words), int(is_minority_class == (kind == "toxicity"))


def make_labelled_df(spark, kind: str, seed: int):
    rng = random.Random(seed)
    return make_df(
        spark, LABELLED_SCHEMA, [(doc_id, *example(kind, rng)) for doc_id in range(250)]
    )


@pytest.fixture(scope="module")
def models(new_session):
    spark = new_session()
    edge_case_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [
            (None, None, 0),
            (1, "", 0),
            (1, "", 0),
            (2, "grobnak $$$", None),
            (3, "kari", 7),
        ],
    )
    train_dfs = {
        kind: with_clashing_columns(
            make_labelled_df(spark, kind, 13).union(edge_case_df)
        )
        for kind in CLASSIFIERS
    }
    return {
        kind: train(train_dfs[kind], label="mark")
        for kind, (train, _) in CLASSIFIERS.items()
    }


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_classifies_held_out_texts_of_both_classes(spark, models, kind):
    scored_df = CLASSIFIERS[kind][1](make_labelled_df(spark, kind, 14), models[kind])
    positive_rates = dict(rows_of(scored_df.groupBy("mark").avg("predicted")))
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.98
    assert get_physical_plan(scored_df).count(
        "over_batch"
    ) == 1 and "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_edge_case_scores_are_independent_of_adjacent_rows(spark, models, kind):
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1])
    ).coalesce(1)
    scored_rows = rows_of(
        CLASSIFIERS[kind][1](docs, models[kind]), "doc_id", "score", "predicted"
    )
    scores = [score for _, score, _ in scored_rows]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored_rows
    )
    assert scores == pytest.approx(scores[::-1]) and scores[0] == scores[1] == scores[2]


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_handles_empty_and_single_class_training_sets(spark, kind):
    train, score = CLASSIFIERS[kind]
    empty_model = train(make_df(spark, LABELLED_SCHEMA, []), label="mark")
    docs = documents(spark, ["anything"])
    assert rows_of(score(docs, empty_model), "score", "predicted") == [(0.5, 1)]
    assert rows_of(
        score(
            docs, train(make_df(spark, LABELLED_SCHEMA, [(1, "a", 0)]), label="mark")
        ),
        "predicted",
    ) == [(0,)]
    assert score(documents(spark, []), empty_model).isEmpty()


def test_quality_score_is_softmax_of_mean_embedding_over_full_text(spark, models):
    rng, model = random.Random(15), models["quality"]
    text = (
        generate_text(rng, 3000) + " " + generate_text(rng, 30_000).replace(" ", " | ")
    )
    buckets = np.concatenate(
        [block for _, block in iter_hashed_features([text.encode()], 20)]
    )
    logits = model.embeddings[buckets].mean(axis=0, dtype=float) @ model.output
    odds = np.exp(np.diff(logits + model.biases)[0])
    assert rows_of(
        score_quality(documents(spark, [text]), model), "score", "predicted"
    ) == [(pytest.approx(odds / (1 + odds), rel=1e-3), 0)]


def test_detects_insults_at_end_of_long_text(spark, models):
    clean_text = generate_text(random.Random(16), 20_000)
    docs = documents(
        spark, [clean_text, " ".join([clean_text, *INSULTS * 100]).upper()]
    )
    assert rows_of(score_toxicity(docs, models["toxicity"]), "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
    ]


def test_log_count_ratios_use_document_frequency(spark):
    examples = make_df(
        spark,
        "label int, text string",
        [(1, "a a a b"), (1, "A"), (0, "b"), (0, "b c")],
    )
    assert rows_of(
        compute_log_count_ratios(examples, 3, 22), "toxic", "clean", "ratio"
    ) == [
        (0, 1, pytest.approx(math.log(2 / 4))),
        (1, 2, pytest.approx(math.log(4 / 6))),
        (2, 0, pytest.approx(math.log(6 / 2))),
    ]
