"""Tokenize documents into chunks of token ids that fit in a training sequence."""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length
from tokenizers import Tokenizer

from quarterhouse.functions.text import named

# Token ids are stored as unsigned little-endian integers of this many bytes.
ID_BYTES = 4

_CACHE_BYTES = 2**22
# Latin, Greek and Cyrillic letters that lowercase to a single character, and common trailing punctuation.
_ALPHABETS = map(chr, [*range(0x180), *range(0x386, 0x3CF), *range(0x400, 0x460)])
_LETTERS = "".join(
    letter for letter in _ALPHABETS if letter.isalpha() and len(letter.lower()) == 1
)
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'
_PLAIN_WORD_PATTERN = f"^(?P<stem>[{_LETTERS}]+)(?P<marks>[{_TRAILING_PUNCTUATION}]*)$"
_PROBE_TEXT = f" {_LETTERS}{_TRAILING_PUNCTUATION}  It's\tİ 42\r\n\vStraße, é \u0301ΟΔΟΣ\fThe end. "

Encoder = Callable[[pa.Array], pa.Array]


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Give the folder that holds {file_name}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(folder, file_name)


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    *,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, zero-based ``piece``, ``start`` offset, ``length`` and binary ``ids``.

    Each document is encoded without added special tokens and terminated with ``end_id``; null or empty text yields only
    ``end_id``. Documents over ``max_length`` tokens are split, and every chunk but the last is full. Duplicate rows
    produce duplicate chunks and other columns are ignored. Empty input returns an empty DataFrame. The tokenizer's JSON
    file is read on the driver and serialised with the tasks.
    """
    if max_length < 1:
        raise ValueError("A piece holds at least one token.")
    texts_df = docs.select(
        named(doc_id), coalesce(make_valid_utf8(named(text)), lit(""))
    ).toDF("doc_id", "text")
    tokenize_fn = partial(
        _tokenize_batches,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        max_length,
        end_id,
    )
    chunks_df = texts_df.mapInArrow(
        tokenize_fn, f"doc_id {texts_df.dtypes[0][1]}, piece int, ids binary"
    )
    start = col("piece").cast("long") * max_length
    length = (octet_length("ids") / ID_BYTES).cast("long")
    return chunks_df.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def build_text_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build a function that encodes an array of texts as binary token ids.

    A tokenizer that discards whitespace and case encodes a word identically in any context, so each distinct word only
    needs to be tokenized once. A probe text checks for this behaviour; other tokenizers fall back to full-text encoding.
    """

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        return _pack_token_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )

    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return encode_full_texts
    normalise = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    translation_table = {
        ord(letter): "".join(part for part, _ in pre_tokenize(normalise(letter)))
        for letter in _LETTERS
    }
    encode_remainders = _with_cache(encode_full_texts)

    @_with_cache
    def encode_stems(stems: pa.Array) -> pa.Array:
        tokens = map(
            tokenizer.model.tokenize,
            (stem.translate(translation_table) for stem in stems.to_pylist()),
        )
        return _pack_token_ids(map(partial(map, attrgetter("id")), tokens))

    @_with_cache
    def encode_words(words: pa.Array) -> pa.Array:
        stems, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        parts = encode_stems(pc.utf8_lower(stems.fill_null(""))), encode_remainders(
            pc.coalesce(punctuation, words)
        )
        return pc.binary_join_element_wise(*parts, b"")

    def encode_by_word(texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, encode_words(word_lists.values)
            ),
            b"",
        )

    return (
        encode_by_word
        if encode_by_word(pa.array([_PROBE_TEXT]))
        == encode_full_texts(pa.array([_PROBE_TEXT]))
        else encode_full_texts
    )


def _with_cache(encode: Encoder) -> Encoder:
    """Wrap an encoder so it only receives distinct, uncached texts. The cache is cleared when full."""
    cached_texts, cached_ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def encode_cached(texts: pa.Array) -> pa.Array:
        nonlocal cached_texts, cached_ids
        n_cached = len(cached_texts) if cached_texts.nbytes < _CACHE_BYTES else 0
        # Dictionary encoding orders values by first occurrence, so cached entries keep their indices.
        dict_array = pa.concat_arrays(
            [cached_texts[:n_cached], texts.cast(pa.string())]
        ).dictionary_encode()
        # Arrow would otherwise retain the memory of its hash table, which is several times the size of the texts.
        pa.default_memory_pool().release_unused()
        cached_texts, cached_ids = dict_array.dictionary, pa.concat_arrays(
            [cached_ids[:n_cached], encode(dict_array.dictionary[n_cached:])]
        )
        return cached_ids.take(dict_array.indices[n_cached:])

    return encode_cached


def _pack_token_ids(id_lists: Iterable[Iterable[int]]) -> pa.Array:
    flat_ids, token_offsets = [], [0]
    for ids in id_lists:
        flat_ids.extend(ids)
        token_offsets.append(len(flat_ids))
    byte_offsets = np.array(token_offsets, np.int32) * ID_BYTES
    data = np.array(flat_ids, "<u4")
    return pa.Array.from_buffers(
        pa.binary(),
        len(token_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def _tokenize_batches(
    definition: str, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = build_text_encoder(Tokenizer.from_str(definition))
    end_token = end_id.to_bytes(ID_BYTES, "little")
    chunk_bytes = max_length * ID_BYTES
    for batch in filter(len, batches):
        chunks = []
        for row_idx, encoded in enumerate(encode(batch["text"])):
            ids = encoded.as_py() + end_token
            chunks += [
                (row_idx, chunk_idx, ids[offset : offset + chunk_bytes])
                for chunk_idx, offset in enumerate(range(0, len(ids), chunk_bytes))
            ]
        row_indices, chunk_indices, packed_ids = zip(*chunks)
        columns = [
            batch["doc_id"].take(pa.array(row_indices)),
            pa.array(chunk_indices, pa.int32()),
            pa.array(packed_ids),
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "ids"])
