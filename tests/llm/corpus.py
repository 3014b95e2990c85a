"""Helpers for building test documents. All words, languages and insults are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "north": "ka ri to mu se na lo ki ra tu".split(),
    "south": "bel dor ién qua zu ña mor el ti osa".split(),
    "east": "ба ру жи ко ле ны ст вя до ме".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "12 34 !!",
    "É\xa0é \x00 😀\x0bİ\r\nß",
    "x" * 70_000,
]
# Column names that the operators use internally, plus some that require quoting.
CLASHING_NAMES = "row key size score node label count rows group range row_no shard length bits a.b c`d".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    """Generate ``num_words`` random words from Zipf-distributed syllables."""
    weights = [1 / rank for rank in range(1, 11)]
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], weights, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "north"
) -> DataFrame:
    """Build a DataFrame of documents from a single source, with sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder string column for each name in ``CLASHING_NAMES`` that is not already present."""
    return df.select(
        "*",
        *[
            lit("other").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ],
    )


def min_reachable_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
