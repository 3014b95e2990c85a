"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's training text. Fewer phrases mean that
the language predicts the text better. Each phrase is weighted by the log of the training text's length, to avoid bias
towards languages with more training data. Matching uses one suffix automaton per language.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from quarterhouse.functions.text import named
from quarterhouse.llm.examples import sample_by_label
from quarterhouse.llm.frames import anti_join_keys
from quarterhouse.llm.texts import (
    lower_case,
    apply_text_udf,
    limit_arrow_batch_size,
    to_utf8_bytes,
)
from quarterhouse.session import checkpoint_rows

UNDETERMINED = "und"

# Parsing is vectorised over fixed-size windows. These two sizes affect performance only, not results.
_WINDOW_BYTES = 256
_WARMUP_BYTES = 64
_LETTER = r"\p{L}"
_PASSAGE = r"(?s).{1,256}"
_CHUNK_BYTES = 2**21
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_SPACE = ord(" ")


def letters_of(text: bytes) -> bytes:
    """Normalise text for parsing: lowercase, pad with spaces and collapse each run of ASCII non-letters to one space."""
    letters = np.frombuffer(
        lower_case(b" " + text + b" ").translate(_NON_LETTERS_TO_SPACES), np.uint8
    )
    keep_mask = letters != _SPACE
    keep_mask[1:] |= letters[:-1] != _SPACE
    keep_mask[0] = True
    return letters[keep_mask].tobytes()


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return the transitions, by state, of the text's suffix automaton. Paths from state 0 are exactly its substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] != lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class PhraseCounter:
    """A greedy parser backed by a flattened suffix automaton. A byte that cannot extend the match starts a new phrase.

    Each table entry is twice the offset of the next state's row, plus 1 if a phrase starts. Column 0 is a no-op for
    padding. Column 1 handles bytes missing from the training text, each of which counts as one phrase.
    """

    def __init__(self, training_text: bytes):
        transitions = build_suffix_automaton(training_text)
        symbol_to_column = {
            symbol: column
            for column, symbol in enumerate(sorted(transitions[0]), start=2)
        }
        width = len(symbol_to_column) + 2
        next_states = np.zeros((len(transitions), width), np.int32)
        for state, targets in enumerate(transitions):
            for symbol, target in targets.items():
                next_states[state, symbol_to_column[symbol]] = target
        starts_phrase = next_states == 0
        starts_phrase[0] = True
        table = (
            np.where(starts_phrase, next_states[0], next_states) * (2 * width)
            + starts_phrase
        )
        table[:, 0] = np.arange(len(transitions)) * (2 * width)
        self._table = table.ravel()
        self._columns = np.array(
            [0, *[symbol_to_column.get(byte, 1) for byte in range(1, 256)]], np.uint8
        )
        self.bits_per_phrase = np.log2(len(training_text) + 256)

    def count(self, windows: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases that start in each window, given a zero-padded byte matrix with one window per column.

        A continuation window starts in the previous window's end state. Greedy parses converge quickly, so a short
        warm-up almost always predicts that state. Windows with a mispredicted start state are parsed again.
        """
        predicted_states, _ = self._parse_side_by_side(
            windows[-_WARMUP_BYTES:], np.zeros(len(is_continuation), np.int32)
        )
        start_states = np.roll(predicted_states, 1) * is_continuation
        end_states, phrase_counts = self._parse_side_by_side(windows, start_states)
        for i in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                i < len(is_continuation)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i] = end_states[i - 1]
                end_states[i], phrase_counts[i] = self._parse_one(
                    windows[:, i], int(start_states[i])
                )
                i += 1
        return phrase_counts

    def _parse_side_by_side(
        self, windows: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros_like(states)
        for symbols in windows:
            entries = self._table.take(states + self._columns.take(symbols))
            states = entries >> 1
            phrase_counts = phrase_counts + (entries & 1)
        return states, phrase_counts

    def _parse_one(self, window: np.ndarray, state: int) -> tuple[int, int]:
        get_entry, phrase_count = self._table.item, 0
        for column in self._columns.take(window).tolist():
            entry = get_entry(state + column)
            state = entry >> 1
            phrase_count = phrase_count + (entry & 1)
        return state, phrase_count


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with one phrase counter per language, sorted by language name."""

    counters: dict[str, PhraseCounter]

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Return phrase counts by text and language. Texts must already be normalised with :func:`letters_of`."""
        window_counts = np.array([-(-len(text) // _WINDOW_BYTES) for text in texts])
        padded = b"".join(
            text.ljust(count * _WINDOW_BYTES, b"\0")
            for text, count in zip(texts, window_counts)
        )
        windows = np.frombuffer(padded, np.uint8).reshape(-1, _WINDOW_BYTES).T.copy()
        text_offsets = np.cumsum(window_counts) - window_counts
        is_continuation = np.ones(windows.shape[1], bool)
        is_continuation[text_offsets] = False
        phrase_counts = np.stack(
            [
                counter.count(windows, is_continuation)
                for counter in self.counters.values()
            ],
            axis=1,
        )
        return np.add.reduceat(phrase_counts, text_offsets, dtype=np.int64)

    def guess(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return the lowest-cost language for each text, with its normalised probability as the score.

        The normalisation includes a baseline of 8 bits per byte, so text in an unseen script gets a low score.
        """
        if not self.counters:
            return [(UNDETERMINED, 0.0)] * len(texts)
        normalized_texts = [*map(letters_of, texts)]
        bits = self.phrases(normalized_texts) * [
            counter.bits_per_phrase for counter in self.counters.values()
        ]
        candidate_bits = np.column_stack(
            [bits, [8 * len(text) for text in normalized_texts]]
        )
        scores = np.exp2(
            -np.logaddexp2.reduce(
                bits.min(axis=1, keepdims=True) - candidate_bits, axis=1
            )
        )
        languages = list(self.counters)
        return [
            (languages[best_idx], score)
            for best_idx, score in zip(bits.argmin(axis=1), scores.tolist())
        ]


def train_language_model(
    labelled_df: DataFrame,
    *,
    texts_per_language: int = 2000,
    bytes_per_language: int = 2**15,
    most_languages: int = 256,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Train on up to ``bytes_per_language`` bytes of passages sampled from ``texts_per_language`` texts per language.

    Rows with a null language or no letters are ignored, and texts are deduplicated. The model uses about 200 bytes per
    training byte and is sent to every executor, so exceeding ``most_languages`` raises a ``ValueError``.
    """
    has_letter = col("text").rlike(_LETTER)
    examples = labelled_df.select(
        named(lang).cast("string").alias("label"), named(text).alias("text")
    )
    texts = sample_by_label(
        examples.where(col("label").isNotNull() & has_letter), texts_per_language
    )
    passages = texts.withColumn(
        "text", explode(regexp_extract_all("text", lit(_PASSAGE), 0))
    ).where(has_letter)
    sampled_df = sample_by_label(
        checkpoint_rows(passages), texts_per_language, bytes_per_language
    )
    training_text = array_join(array_sort(collect_list("text")), " ")
    samples = (
        sampled_df.groupBy("label")
        .agg(to_utf8_bytes(training_text))
        .orderBy("label")
        .take(most_languages + 1)
    )
    if len(samples) > most_languages:
        raise ValueError(
            f"The column {lang} names more than {most_languages} languages."
        )
    return LanguageModel(
        {label: PhraseCounter(letters_of(sample)) for label, sample in samples}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` (0 to 1), computed from the full text without a shuffle.

    Null texts and texts with no letters get ``und`` and 0, as does every row if the model has no languages. Ties are
    broken by language name, ascending. Duplicate rows get identical results, and empty input returns an empty result.
    """
    prediction = _predict_language(model, named(text))
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep documents identified as one of ``languages`` (default: any) with at least ``min_score``. Rows are unchanged."""
    key = struct(xxhash64(named(text)), octet_length(named(text)))
    language = col("guess.language")
    predictions_df = docs.select(
        key.alias("key"), _predict_language(model, named(text)).alias("guess")
    )
    is_allowed = (
        language != UNDETERMINED if languages is None else language.isin(languages)
    )
    with limit_arrow_batch_size(docs.sparkSession):
        return anti_join_keys(
            docs,
            key,
            predictions_df.where(~is_allowed | (col("guess.score") < min_score)),
        )


def _predict_language(model: LanguageModel, text: Column) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    prediction = apply_text_udf(
        model.guess, "struct<language string, score double>", text, _CHUNK_BYTES
    )
    return when(text.rlike(_LETTER), prediction).otherwise(undetermined)
