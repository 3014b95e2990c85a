"""Test per-source targets and systematic sampling."""

import random
from collections import Counter

import pytest

from quarterhouse.llm.mixing import (
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, with_clashing_columns
from tests.support import make_df, rows_of


@pytest.mark.parametrize(
    ("sizes", "weights", "budget_share", "targets"),
    [
        ([300, 300], [1, 2], 1, [200, 400]),
        ([10, 120, 870], [1, 1, 1], 1, [30, 360, 610]),
        ([0, 50, 60], [3, 1, None], 1, [0, 110, 0]),
        ([10, 20], [1, 1], 5, [30, 60]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(
    spark, sizes, weights, budget_share, targets
):
    result = compute_source_targets(
        make_df(spark, "source_size long, weight int", zip(sizes, weights)),
        budget_share,
        3,
    )
    assert [
        target for _, target in rows_of(result, "source_size", "target")
    ] == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = make_df(spark, "source string", zip([None, "😀", "a", "Z", "\uffff"]))
    assert rows_of(cyclic_weights([1, 2, 3])(sources), "source", "weight") == [
        (None, 2.0),
        ("Z", 1.0),
        ("a", 2.0),
        ("\uffff", 3.0),
        ("😀", 1.0),
    ]


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(6)
    sources = ["hot"] * 12 + ["b"] * 4 + [None] * 3 + ["rare"]
    rows = [
        (doc_id, "w " * rng.randrange(60), None, rng.choice(sources))
        for doc_id in range(900)
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, rows)
    columns = "doc_id", "source", "size", "source_size", "target", "copies"
    plan = rows_of(plan_mix(docs, cyclic_weights([1, 2, 3])), *columns)
    sampled_words = Counter()
    for _, source, size, source_size, target, copies in plan:
        assert abs(copies - target / source_size) < 1 and copies <= 3
        sampled_words[source, target] += size * copies
    assert len(sampled_words) == 4 and all(
        abs(num_words - target) < 60 for (_, target), num_words in sampled_words.items()
    )
    assert (
        rows_of(plan_mix(docs.repartition(3), cyclic_weights([1, 2, 3])), *columns)
        == plan
    )
    assert rows_of(plan_mix(docs, cyclic_weights([1, 2, 3]), seed=1), *columns) != plan


def test_upsamples_rows_unchanged_with_nulls_duplicates_and_long_texts(spark):
    rows = [(1, "a b", None, "up")] * 2 + [(None, None, None, "up")]
    rows += [(2, "w " * 100_000, None, "out"), (3, "", None, None)]
    docs = with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    mixed_df = mix_documents(docs, named_weights({"up": 1}))
    assert mixed_df.columns == docs.columns
    assert Counter(rows_of(mixed_df, "doc_id", "size")) == {
        (1, "other"): 6,
        (None, "other"): 3,
    }


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(
        make_df(spark, DOCUMENT_SCHEMA, []), cyclic_weights([1])
    ).isEmpty()
