"""Running totals, connected components, samples and hash arrays, against plain Python."""

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from quarterhouse.llm import kneser_ney, quality_classifier, simhash
from quarterhouse.llm.components import assign_component_ids, find_star_centres
from quarterhouse.llm.examples import sample_by_label
from quarterhouse.llm.frames import settled, with_running_total
from quarterhouse.llm.hash_arrays import HashArray
from quarterhouse.llm.texts import hash_subword_ngrams, count_occurrences
from tests.llm.corpus import min_reachable_ids, with_clashing_columns
from tests.support import make_df, rows_of

LONGS = st.integers(-(2**63), 2**63 - 1)


@pytest.fixture
def scattered(spark):
    """A session that keeps even a few rows spread over all its tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark


def test_running_totals_carry_over_the_ranges_of_a_hot_group(scattered):
    chance = random.Random(1)
    so_far = Counter()
    expected = []
    rows = [
        (no, chance.choice(["hot", "hot", None, f"g{no % 40}"]), chance.randrange(9))
        for no in range(500)
    ]
    for no, group, amount in rows:
        expected.append((no, so_far[group]))
        so_far[group] += amount
    table = with_clashing_columns(
        make_df(scattered, "no int, source string, amount int", rows)
    )
    summed = with_running_total(
        table, "before", col("amount"), col("source"), [col("no")]
    )
    assert rows_of(summed, "no", "before") == expected
    assert summed.columns == [*table.columns, "before"]


def test_components_of_a_long_chain_a_hub_and_random_links_scattered_over_tasks(
    scattered,
):
    chance = random.Random(2)
    links = [(no, no + 1) for no in range(600)] + [
        (1500, no) for no in range(700, 1200)
    ]
    links += [
        (chance.randrange(1300, 1500), chance.randrange(1300, 1500)) for _ in range(120)
    ]
    chance.shuffle(links)
    listed = make_df(scattered, "node long, other long", links).select(
        "node", array("other").alias("neighbours")
    )
    found = assign_component_ids(
        scattered.range(1600).withColumn("node", col("id")), listed.repartition(8)
    )
    assert dict(rows_of(found, "node", "component_id")) == min_reachable_ids(
        range(1600), links
    )


@given(
    st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), max_size=40),
    st.integers(0, 5),
)
def test_stars_have_one_centre_per_component(links, seed):
    nodes, centres = find_star_centres(
        *np.array(links, np.int64).reshape(-1, 2).T, seed
    )
    expected = min_reachable_ids({node for link in links for node in link}, links)
    assert sorted(nodes) == sorted(expected)
    assert [expected[centre] for centre in centres] == [
        expected[node] for node in nodes
    ]
    assert len(set(centres)) == len(set(expected.values()))


@given(st.dictionaries(LONGS, st.integers(0, 99)), st.lists(LONGS))
def test_a_hash_array_equals_a_dictionary(entries, others):
    table = pa.table(
        {
            "key": pa.array(entries, pa.int64()),
            "value": pa.array(entries.values(), pa.float32()),
        }
    )
    asked = [*entries, *others]
    found = HashArray.of(table).find(np.array(asked, np.int64))
    np.testing.assert_array_equal(found, [entries.get(key, np.nan) for key in asked])


def test_a_sample_is_bounded_per_label_and_ignores_copies_and_partitions(spark):
    rows = (
        [("many", f"text {no:03}") for no in range(200)]
        + [("few", "copy")] * 50
        + [("few", "x" * 99)]
    )
    examples = make_df(spark, "label string, text string", rows)
    assert Counter(rows_of(sample_by_label(examples, 7), "label")) == {
        ("many",): 7,
        ("few",): 2,
    }
    within_bytes = rows_of(sample_by_label(examples, 7, 40))
    assert Counter(label for label, _ in within_bytes) == {"many": 5, "few": 1}
    assert rows_of(sample_by_label(examples.repartition(5), 7, 40)) == within_bytes


@given(
    st.lists(st.text("aé😀 \n", max_size=12), min_size=1, max_size=4),
    st.integers(1, 70),
)
def test_subword_ngrams_stay_inside_their_word_wherever_a_block_ends(
    texts, block_items
):
    padded = [
        (no, f" {word} ") for no, text in enumerate(texts) for word in text.split()
    ]
    expected = [
        (no, word[at : at + n])
        for no, word in padded
        for n in (3, 4, 5)
        for at in range(len(word) - n + 1)
    ]
    with patch("quarterhouse.llm.texts._BLOCK_ITEMS", block_items):
        blocks = [*hash_subword_ngrams([text.encode() for text in texts], 5, 32)]
    owners, buckets = map(np.concatenate, zip(*blocks))
    assert {
        (no, bucket): times for no, bucket, times in zip(*count_occurrences(blocks))
    } == Counter(zip(owners, buckets))
    assert Counter(owners) == Counter(no for no, _ in expected)
    assert sorted(Counter(buckets).values()) == sorted(
        Counter(ngram for _, ngram in expected).values()
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abé \n", max_size=40).map(str.encode), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_fingerprints_scores_and_costs_do_not_depend_on_the_block_size(
    texts, block_items
):
    logits = np.random.default_rng(0).integers(-9, 9, (2, 256))

    def results() -> list:
        counted = pa.Table.from_batches(
            kneser_ney._count_ngrams(3, [pa.record_batch({"text": texts})])
        )
        counts = (
            counted.group_by("key")
            .aggregate([("count", "sum")])
            .rename_columns(["key", "value"])
            .sort_by("key")
        )
        return [
            counts.to_pylist(),
            kneser_ney._score_frequent_ngrams(
                HashArray.of(counts[1:]), 3, texts
            ).to_pylist(),
            simhash._compute_fingerprints(3, texts).tolist(),
            quality_classifier._score_texts(logits, np.zeros(2), texts).tolist(),
        ]

    at_once = results()
    small_counts = patch.multiple(
        kneser_ney, _COUNTED_BYTES_AT_A_TIME=block_items, _COUNTS_IN_MEMORY=5
    )
    with patch("quarterhouse.llm.texts._BLOCK_ITEMS", block_items), small_counts:
        assert results() == at_once


def test_settled_rows_and_their_source_can_be_read_again_in_an_unchanged_session(spark):
    sums = spark.range(10).groupBy(col("id") % 2).sum("id").toDF("a.b", "total")
    settings = spark.conf.getAll
    expected, stored = rows_of(sums), settled(sums)
    assert (
        rows_of(stored)
        == rows_of(stored)
        == rows_of(sums)
        == expected
        == [(0, 20), (1, 25)]
    )
    assert spark.conf.getAll == settings
