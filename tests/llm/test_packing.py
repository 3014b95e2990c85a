"""Token pieces against the tokenizer itself, and the sum-of-squares rule against trying every bin."""

import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterhouse.llm.jobs import TOKENIZER_FILE
from quarterhouse.llm.packing import (
    pack_pieces,
    place_by_sum_of_squares,
    assemble_sequences,
)
from quarterhouse.llm.tokenizing import (
    build_text_encoder,
    tokenize_into_chunks,
    tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, rows_of

FRAGMENTS = [
    "It",
    "'s",
    "'LL",
    "re",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "\x1c",
    "\u0301",
    ".",
    "!!",
    "7",
    "Σ",
    "<|endoftext|>",
]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_tokenizing_each_distinct_word_once_changes_no_id(file):
    tokenizer = Tokenizer.from_file(tokenizer_path(file))
    encode = build_text_encoder(tokenizer)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=3,
        )
    )
    def check(texts):
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encode(pa.array(texts)).to_pylist() == expected

    check()
    assert (encode.__name__ == "by_word") == (file == TOKENIZER_FILE)


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_piece_goes_where_the_sum_of_squares_becomes_smallest(lengths):
    def squares_with(length: int, chosen: int) -> int:
        return sum(
            bins**2
            for fill, bins in Counter(
                (fills + Counter({chosen: length})).values()
            ).items()
            if fill < 12
        )

    fills = Counter()
    for length, chosen, offset in zip(
        lengths, *place_by_sum_of_squares(np.array(lengths, int), 12)
    ):
        options = [no for no in range(len(fills) + 1) if fills[no] + length <= 12]
        assert chosen in options and offset == fills[chosen]
        assert squares_with(length, chosen) == min(
            squares_with(length, no) for no in options
        )
        fills[chosen] += length


def test_groups_are_packed_without_gaps_and_almost_without_waste(spark):
    chance = random.Random(8)
    rows = [
        (no, min(100, int(chance.expovariate(1 / 40)) + 1)) for no in range(2000)
    ] + [(7, 30)] * 1000
    pieces = with_clashing_columns(
        make_df(
            spark, "doc_id long, tokens long", [*rows, (None, None), (1, 0), (2, 101)]
        )
    )
    placed = rows_of(
        pack_pieces(pieces, 100, length="tokens", group_size=800),
        "sequence_id",
        "offset",
        "tokens",
    )
    fills = Counter()
    assert (
        placed[:3] == [(None, None, None), (None, None, 0), (None, None, 101)]
        and len(placed) == 3003
    )
    for sequence, offset, length in placed[3:]:
        assert offset == fills[sequence]
        fills[sequence] += length
    assert max(fills.values()) == 100
    assert len(fills) <= 1.02 * fills.total() / 100


def test_the_sequences_hold_every_document_and_only_long_ones_are_cut(spark):
    chance = random.Random(9)
    file = tokenizer_path(TOKENIZER_FILE)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        *[generate_text(chance, chance.randrange(30)) for _ in range(30)],
    ]
    pieces = tokenize_into_chunks(
        with_clashing_columns(documents(spark, texts)), file, 16, end_id=0
    )
    placed = pack_pieces(pieces, 16)
    restored = defaultdict(bytes)
    contents = dict(rows_of(assemble_sequences(placed), "sequence_id", "ids"))
    for doc_id, piece, start, length, sequence, offset in rows_of(placed.drop("ids")):
        assert 4 * start == 4 * 16 * piece == len(restored[doc_id])
        restored[doc_id] += contents[sequence][4 * offset : 4 * (offset + length)]
    encoded = Tokenizer.from_file(file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [*restored.values()] == [
        pack_token_ids([*encoding.ids, 0]) for encoding in encoded
    ]


def test_no_documents_give_no_sequences(spark):
    pieces = tokenize_into_chunks(
        documents(spark, []), tokenizer_path(TOKENIZER_FILE), 16, end_id=0
    )
    assert assemble_sequences(pack_pieces(pieces, 16)).isEmpty()
