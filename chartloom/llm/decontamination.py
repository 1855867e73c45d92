"""Detect and remove benchmark contamination in training documents.

The words of all benchmark items are indexed in a generalized suffix automaton. Streaming a document through it gives,
at each word, the length of the longest word sequence that ends there and occurs in some item. Tokenization lowercases
A to Z and splits on every non-alphanumeric ASCII character.
"""

import pickle
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.llm import arrays
from chartloom.llm.automaton import FlatAutomaton, SuffixAutomaton
from chartloom.llm.documents import deduplicate_by_id, read_corpus
from chartloom.llm.runtime import Columns, map_chunks, prepare_session
from chartloom.llm.words import WordSpans, find_word_spans
from chartloom.sources.storage import stage

_WORD_BYTE_CLASSES = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_UNKNOWN_WORD_ID = -1
_CHUNK_BYTES = 2 << 20

_HITS_SCHEMA = "starts array<long>, ends array<long>, items array<string>"
_FINDINGS_SCHEMA = (
    "text string, n_words long, n_hit long, items array<string>, rejected boolean"
)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, WordSpans]:
    """Split texts into lowercase words and return them with their byte spans."""
    data, offsets = arrays.flatten_bytes(texts)
    word_spans = find_word_spans(data, offsets, _WORD_BYTE_CLASSES)
    words_and_gaps = arrays.binary_array(
        data.lower(), np.append(np.column_stack(word_spans[:2]), len(data))
    )
    return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)), word_spans


class WindowIndex:
    """Suffix automaton over benchmark items that maps states to word windows (n-grams) and windows to items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int) -> None:
        words, word_spans = _tokenize_words(texts)
        encoded = pc.dictionary_encode(words)
        sizes = np.diff(word_spans.offsets)
        symbols = encoded.indices.to_numpy()
        item_index = np.repeat(np.arange(len(sizes)), sizes)
        automaton = FlatAutomaton(
            SuffixAutomaton(
                seq.tolist() for seq in np.split(symbols, word_spans.offsets[1:])
            )
        )
        self._automaton = automaton
        self._vocabulary = encoded.dictionary
        self._item_ids = item_ids
        self._longest = window
        self._shortest = sizes[sizes > 0].min(initial=window)

        # Windows are keyed by (state, length), and their ids follow that sort order.
        state, length = automaton.matches(
            symbols, word_spans.offsets[:-1], word_spans.offsets[1:], window
        )
        is_full = length == np.minimum(sizes, window)[item_index]
        windows, inverse = np.unique(
            state[is_full].astype(np.int64) << 32 | length[is_full], return_inverse=True
        )
        postings = np.unique(inverse << 32 | item_index[is_full])
        self._holders = postings.astype(np.int32)
        self._lengths = windows.astype(np.int32)
        self._holder_offsets = np.searchsorted(
            postings >> 32, np.arange(len(windows) + 1)
        ).astype(np.int32)

        # A state matches its own windows and those along its suffix links. Link each window to the next shorter one.
        state = windows >> 32
        window_ids = np.arange(len(windows), dtype=np.int32)
        longest_window = np.full(len(automaton.links), -1, np.int32)
        np.maximum.at(longest_window, state, window_ids)
        nearest = np.where(
            longest_window >= 0,
            np.arange(len(longest_window)),
            np.maximum(automaton.links, 0),
        )
        while not np.array_equal(nearest[nearest], nearest):
            nearest = nearest[nearest]
        self._first = longest_window[nearest]
        self._next = np.where(
            arrays.changes(state), self._first[automaton.links[state]], window_ids - 1
        )

    def occurrences(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[int, str]]]:
        """Return window matches as three rows (text index, start word, end word), plus (text index, item id) pairs."""
        symbols = pc.fill_null(
            pc.index_in(words, self._vocabulary), _UNKNOWN_WORD_ID
        ).to_numpy()
        # Out-of-vocabulary words reset the automaton, so only scan runs of known words that are long enough to match.
        starts, ends, _ = find_word_spans(
            (symbols != _UNKNOWN_WORD_ID).tobytes(), offsets, bytes(range(256))
        )
        long_enough = ends - starts >= self._shortest
        state, match_length = self._automaton.matches(
            symbols, starts[long_enough], ends[long_enough], self._longest
        )
        pos = np.flatnonzero(match_length >= self._shortest)
        matches = [np.empty((2, 0), np.int64)]
        window = self._first[state[pos]]
        while (has_window := window >= 0).any():
            pos, window = pos[has_window], window[has_window]
            matches.append(
                np.stack((pos, window))[:, self._lengths[window] <= match_length[pos]]
            )
            window = self._next[window]
        pos, window = np.hstack(matches)
        text_index = arrays.find_segment_indices(offsets, pos)
        end_word = pos + 1 - offsets[text_index]
        return np.stack(
            (text_index, end_word - self._lengths[window], end_word)
        ), self._items(text_index, window)

    def _items(
        self, text_index: np.ndarray, window: np.ndarray
    ) -> list[tuple[int, str]]:
        text_index, window = np.divmod(np.unique(text_index << 32 | window), 1 << 32)
        start = self._holder_offsets[window]
        count = self._holder_offsets[window + 1] - self._holder_offsets[window]
        pairs = (
            np.repeat(text_index, count) << 32
            | self._holders[arrays.concat_ranges(start, count)]
        )
        text_index, item_index = np.divmod(np.unique(pairs), 1 << 32)
        return list(
            zip(
                text_index.tolist(),
                self._item_ids.take(item_index).to_pylist(),
                strict=True,
            )
        )


def _hits(
    chunk: pa.RecordBatch,
    words: pa.Array,
    word_spans: WordSpans,
    indexes: list[WindowIndex],
) -> Columns:
    """Return the merged spans of matched words and the item ids per text, including hits already in the chunk."""
    spans, items = [np.empty((3, 0), np.int64)], [set() for _ in range(len(chunk))]
    if "items" in chunk.column_names:
        prior_spans = (
            pc.list_parent_indices(chunk["starts"]),
            chunk["starts"].flatten(),
            chunk["ends"].flatten(),
        )
        spans, items = [np.stack(prior_spans)], [
            set(item_ids or ()) for item_ids in chunk["items"].to_pylist()
        ]
    for index in indexes:
        matched_spans, matched_items = index.occurrences(words, word_spans.offsets)
        spans.append(matched_spans)
        for text_index, item_id in matched_items:
            items[text_index].add(item_id)
    text_index, starts, ends = arrays.merge_spans(*np.hstack(spans))
    offsets = np.searchsorted(text_index, np.arange(len(chunk) + 1))
    return {
        "starts": arrays.list_array(starts, offsets),
        "ends": arrays.list_array(ends, offsets),
        "items": [sorted(item_ids) for item_ids in items],
    }


def _build_indexes(benchmark: DataFrame, window: int, part_bytes: int) -> DataFrame:
    """Hash-partition the items and materialize one pickled ``index`` per ``part``, built in parallel on executors."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text"
    ).dropna()
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("id"))
    ).first()[0]
    num_parts = -(-(total_bytes or 1) // part_bytes)

    def build_index(group: pa.Table) -> pa.Table:
        index = WindowIndex(
            group["id"].combine_chunks(), group["text"].combine_chunks(), window
        )
        return pa.table({"part": group["part"][:1], "index": [pickle.dumps(index)]})

    prepare_session(benchmark.sparkSession)
    partitioned = items.distinct().withColumn(
        "part", F.pmod(F.xxhash64("id", "text"), num_parts)
    )
    return stage(
        partitioned.groupBy("part").applyInArrow(build_index, "part long, index binary")
    )


def _find_hits(docs: DataFrame, indexes: list[WindowIndex]) -> DataFrame:
    """Materialize the hits of the documents that match at least one item."""
    broadcast_indexes = docs.sparkSession.sparkContext.broadcast(indexes)

    def match_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            **_hits(chunk, *_tokenize_words(chunk["text"]), broadcast_indexes.value),
        }

    hits = stage(
        map_chunks(
            docs, match_chunk, f"doc_id long, {_HITS_SCHEMA}", _CHUNK_BYTES
        ).filter("size(items) > 0")
    )
    broadcast_indexes.unpersist()
    return hits


def _remove_contaminated_spans(
    docs: DataFrame, indexes: list[WindowIndex], max_coverage: float
) -> DataFrame:
    broadcast_indexes = docs.sparkSession.sparkContext.broadcast(indexes)

    def clean_chunk(chunk: pa.RecordBatch) -> Columns:
        words, word_spans = _tokenize_words(chunk["text"])
        hits = _hits(chunk, words, word_spans, broadcast_indexes.value)
        (starts, hit_offsets), (ends, _) = arrays.flatten_lists(
            hits["starts"]
        ), arrays.flatten_lists(hits["ends"])
        n_words = np.diff(word_spans.offsets)
        n_hit = arrays.segment_sums(ends - starts, hit_offsets)
        first_word = np.repeat(word_spans.offsets[:-1], np.diff(hit_offsets))
        byte_spans = (
            word_spans.starts[first_word + starts],
            word_spans.ends[first_word + ends - 1],
        )
        cleaned = (
            arrays.remove_spans(*arrays.flatten_bytes(chunk["text"]), *byte_spans)
            .cast(pa.binary())
            .view(pa.string())
        )
        return {
            "carried": chunk["carried"],
            "text": pc.if_else(n_hit > 0, cleaned, chunk["text"]),
            "n_words": n_words,
            "n_hit": n_hit,
            "items": hits["items"],
            "rejected": n_hit > max_coverage * n_words,
        }

    schema = StructType([docs.schema["carried"], *StructType.fromDDL(_FINDINGS_SCHEMA)])
    return map_chunks(docs, clean_chunk, schema, _CHUNK_BYTES).select(
        "carried.*", *schema.names[1:]
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *carried: str,
    window: int = 10,
    max_coverage: float = 0.5,
    part_bytes: int = 1 << 22,
    pass_bytes: int = 1 << 28,
) -> DataFrame:
    """Remove runs of at least ``window`` words that occur in a benchmark item, and full matches of shorter items.

    Returns one row per document with ``doc_id``, the ``carried`` passthrough columns, the cleaned ``text``,
    ``n_words``, ``n_hit``, the sorted ids of the matched ``items``, and ``rejected``, which is true if the fraction of
    matched words exceeds ``max_coverage``.

    Each task builds an automaton from about ``part_bytes`` of items. Each pass over the documents applies about
    ``pass_bytes`` of automata, which bounds the broadcast size and by default covers over 20 MiB of items. Larger
    benchmarks need multiple passes. Neither setting affects the result.

    A null text has no words and stays null. Items without words never match, items that share an ``item_id`` count as
    one, and a null item id is treated as empty. Null and duplicate document ids are handled by ``deduplicate_by_id``.
    Output columns replace passthrough columns of the same name. Texts are never truncated, and empty input produces an
    empty result.
    """
    carried = [
        name
        for name in carried
        if name.lower() not in ("doc_id", *StructType.fromDDL(_FINDINGS_SCHEMA).names)
    ]
    docs = deduplicate_by_id(docs, *carried).select(
        "doc_id", "text", F.struct("doc_id", *carried).alias("carried")
    )
    index_df = _build_indexes(benchmark, window, part_bytes)
    num_parts, total_bytes = index_df.agg(
        F.count("*"), F.sum(F.octet_length("index"))
    ).first()
    num_passes = min(-(-total_bytes // pass_bytes), num_parts) if num_parts else 1

    def load_indexes(pass_id: int) -> list[WindowIndex]:
        return [
            pickle.loads(row["index"])
            for row in index_df.filter(
                F.col("part") % num_passes == pass_id
            ).toLocalIterator()
        ]

    if prior_hits := [
        _find_hits(docs.drop("carried"), load_indexes(pass_id))
        for pass_id in range(1, num_passes)
    ]:
        hits_agg = F.collect_list(F.struct("starts", "ends", "items")).alias("hits")
        hits = reduce(DataFrame.union, prior_hits).groupBy("doc_id").agg(hits_agg)
        hit_cols = [
            F.flatten(f"hits.{name}").alias(name)
            for name in ("starts", "ends", "items")
        ]
        docs = docs.join(hits.select("doc_id", *hit_cols), "doc_id", "left")
    return _remove_contaminated_spans(docs, load_indexes(0), max_coverage)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the contaminated word count and matched benchmark items for each document, using 10-word windows."""
    return decontaminate(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
