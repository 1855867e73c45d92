"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text. The phrase count times
the bits needed to encode a phrase estimates the cross entropy. The language with the lowest estimate is predicted.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.llm import arrays
from chartloom.llm.automaton import SuffixAutomaton
from chartloom.llm.documents import read_corpus
from chartloom.llm.runtime import Columns, map_chunks
from chartloom.operators.sizing import repartition_for_parallelism

UNDETERMINED = "und"

_PASSAGE_CHARS = 256

# Texts are parsed in parallel lanes of this many bytes. State carries over between lanes, so results are unaffected.
LANE_BYTES = 256

# Greedy parses of the same bytes converge quickly, so a lane's last bytes almost always determine its final state.
_MIN_INFORMATIVE_BYTES = 64

# Every ASCII non-letter maps to a space, which leaves 0 available to pad the last lane of a text.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 32 for byte in range(256)
)
_FILLER, _UNKNOWN = 0, 1


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased UTF-8 bytes and their offsets, collapsing each run of ASCII non-letters to one space."""
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    letters = np.frombuffer(data.translate(_LETTERS_ONLY_TABLE), np.uint8)
    keep_mask = (letters != 32) | arrays.changes(letters)
    keep_mask[offsets[offsets < len(keep_mask)]] = True
    return letters[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


@dataclass(frozen=True)
class PhraseCounter:
    """Suffix automaton of one language's reference text, stored as a transition table that restarts on a mismatch."""

    symbols: np.ndarray
    table: np.ndarray
    bits_per_phrase: float

    @classmethod
    def of(cls, passages: list[str]) -> Self:
        """Build the transition table. Each cell holds twice the next state's row offset, plus 1 if a phrase starts."""
        letters, offsets = normalise(pa.array(passages, pa.string()))
        alphabet = np.unique(letters)
        symbols = np.full(256, _UNKNOWN, np.uint8)
        num_symbols = len(alphabet) + 2
        symbols[0], symbols[alphabet] = _FILLER, np.arange(2, num_symbols)
        automaton = SuffixAutomaton(
            passage.tolist() for passage in np.split(symbols[letters], offsets[1:-1])
        )
        transitions = np.zeros((len(automaton.moves), num_symbols), np.int32)
        for state, edges in enumerate(automaton.moves):
            transitions[state, list(edges)] = list(edges.values())
        starts_phrase = transitions == 0
        starts_phrase[0], starts_phrase[:, _FILLER] = True, False
        table = (
            np.where(starts_phrase, transitions[0], transitions) * (2 * num_symbols)
            + starts_phrase
        )
        # A phrase is encoded as either a position in the reference text or one literal byte.
        return cls(symbols, table.ravel(), float(np.log2(len(letters) + 256)))

    def count(self, lanes: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases starting in each column of ``lanes``. ``is_continuation`` marks lanes that extend the previous one.

        All lanes are parsed speculatively from a predicted start state. Mispredicted lanes are reparsed, first as a
        batch and then sequentially if any remain, as can happen with periodic text.
        """

        def propagate_states(end_states: np.ndarray) -> np.ndarray:
            return np.where(is_continuation, np.roll(end_states, 1), 0)

        start_states = propagate_states(
            self._parse(
                lanes[-_MIN_INFORMATIVE_BYTES:],
                np.zeros(len(is_continuation), np.int32),
            )[1]
        )
        phrase_counts, end_states = self._parse(lanes, start_states)
        mispredicted = propagate_states(end_states) != start_states
        start_states = propagate_states(end_states)
        phrase_counts[mispredicted], end_states[mispredicted] = self._parse(
            lanes[:, mispredicted], start_states[mispredicted]
        )
        for lane in np.flatnonzero(
            propagate_states(end_states) != start_states
        ).tolist():
            while (
                lane < len(is_continuation)
                and is_continuation[lane]
                and start_states[lane] != end_states[lane - 1]
            ):
                start_states[lane] = end_states[lane - 1]
                phrase_counts[lane], end_states[lane] = self._parse_one(
                    lanes[:, lane], int(start_states[lane])
                )
                lane += 1
        return phrase_counts

    def _parse(
        self, lanes: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(len(states), np.int32)
        for letters in lanes:
            cells = self.table.take(states + self.symbols.take(letters))
            phrase_counts += cells & 1
            states = cells >> 1
        return phrase_counts, states

    def _parse_one(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self.table), 0
        for symbol in self.symbols.take(lane).tolist():
            state, starts_phrase = divmod(table[state + symbol], 2)
            phrase_count += starts_phrase
        return phrase_count, state


LanguageModel = dict[str, PhraseCounter]


def train(
    labelled: DataFrame,
    chars_per_language: int = 1 << 15,
    max_total_chars: int = 1 << 20,
) -> LanguageModel:
    """Build an automaton for each non-null ``lang`` from a random sample of passages from its ``text``.

    Each language is limited to ``chars_per_language`` characters, or fewer if the total would exceed
    ``max_total_chars``. Passages are deduplicated, and those without letters are dropped.
    """
    labelled = labelled.select(F.col("lang").cast("string"), "text").dropna()
    text_counts = labelled.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("texts")
    )
    num_languages = text_counts.count()
    max_passages = (
        min(chars_per_language, max_total_chars // max(num_languages, 1))
        // _PASSAGE_CHARS
    )
    if max_passages < 1:
        raise ValueError(
            f"The sample leaves less than {_PASSAGE_CHARS} characters to each of {num_languages} languages."
        )
    sampled_passages = (
        labelled.join(F.broadcast(text_counts), "lang")
        .filter(F.pmod(F.xxhash64("text"), F.col("texts")) < 4 * max_passages)
        .select(
            "lang",
            F.explode(
                F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
            ).alias("text"),
        )
        .filter(F.col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn(
            "draw",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
            ),
        )
        .filter(F.col("draw") <= max_passages)
    )
    references = (
        sampled_passages.groupBy("lang")
        .agg(F.sort_array(F.collect_list("text")))
        .collect()
    )
    return {language: PhraseCounter.of(texts) for language, texts in sorted(references)}


def cross_entropies(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the cross entropy, in bits per byte, of each full text (rows) under each language (columns)."""
    letters, offsets = normalise(texts)
    sizes = np.diff(offsets)
    lane_offsets = arrays.sizes_to_offsets(-(-sizes // LANE_BYTES))
    lane_idx = arrays.concat_ranges(0, np.diff(lane_offsets))
    remaining_bytes = np.repeat(sizes, np.diff(lane_offsets)) - LANE_BYTES * lane_idx
    lanes = np.zeros((lane_offsets[-1], LANE_BYTES), np.uint8)
    lanes[np.arange(LANE_BYTES) < remaining_bytes[:, None]] = letters
    lanes = np.ascontiguousarray(lanes.T)
    bits = [
        arrays.segment_sums(counter.count(lanes, lane_idx > 0), lane_offsets)
        * counter.bits_per_phrase
        for counter in model.values()
    ]
    return np.reshape(bits, (len(model), len(sizes))).T / np.maximum(sizes, 1)[:, None]


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the relative entropy reduction over the second-best language: 0 for a tie, which resolves to the
    first language in sorted order, and 1 if there is only one language. Null texts and texts without letters get
    ``und`` with score 0, as does every text if the model is empty. Rows are scored independently, using only
    ``text``, which is never truncated. Empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(chunk: pa.RecordBatch) -> Columns:
        # Prepend two infinite "undetermined" columns, which are selected only when no language has a finite entropy.
        entropies = np.pad(
            cross_entropies(chunk["text"], broadcast_model.value),
            ((0, 0), (2, 0)),
            constant_values=np.inf,
        )
        entropies[chunk["text"].is_null().to_numpy(zero_copy_only=False)] = np.inf
        best, second_best = np.sort(entropies, axis=1)[:, :2].T
        has_prediction = np.isfinite(best)
        return {
            "doc_id": chunk["doc_id"],
            "lang_pred": pa.array(
                [UNDETERMINED, UNDETERMINED, *broadcast_model.value]
            ).take(np.argmin(entropies, axis=1)),
            "score": 1
            - np.divide(
                best, second_best, out=np.ones(len(best)), where=has_prediction
            ),
            "bits_per_byte": pa.array(best, mask=~has_prediction),
        }

    cleaned_docs = docs.select(
        "doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
    )
    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    return map_chunks(
        repartition_for_parallelism(cleaned_docs, "doc_id"),
        predict,
        schema,
        chunk_bytes=4 << 20,
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every corpus document, training on all but the 25% ``held_out`` split."""
    docs = read_corpus(spark, corpus_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    predictions = predict_language(docs, train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
