"""Exact substring deduplication using a distributed sample sort of the corpus's suffixes.

Suffixes are ordered by their anchor prefix, the ``lead`` column (see ``suffixes``). Sampled splitters range-partition
them into buckets, and each bucket is sorted with multikey quicksort. Only skewed prefixes are split across buckets;
their suffixes are also compared across bucket boundaries (see ``boundaries``). About 85 consecutive suffixes share a
prefix and are shuffled as one run of text instead of 85 windows. Runs with a unique prefix cannot contain duplicates
and are not sent to any bucket.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm import arrays
from chartloom.llm.boundaries import (
    SORT_KEY_DTYPE,
    Pivots,
    WindowRuns,
    choose_pivots,
    partition_by_pivots,
)
from chartloom.llm.documents import deduplicate_by_id, read_corpus
from chartloom.llm.runtime import Columns, map_chunks, map_partitions, workspace
from chartloom.llm.suffixes import (
    PREFIX_BYTES,
    MAX_WINDOW_BYTES,
    find_runs,
    find_repeated_windows,
)
from chartloom.operators.joins import lookup_summary
from chartloom.operators.sizing import estimate_input_bytes, get_shuffle_partitions

# Sampled suffixes per bucket, which represent 4 MiB of text at the maximum spacing. A prefix or pivot path that
# would fill half a bucket is considered skewed.
_SAMPLES_PER_BUCKET = 128
_MAX_SAMPLE_SPACING = 1 << 15

# Skewed prefixes are split using a sparser subsample, with this many samples per bucket.
_SKEWED_SAMPLES_PER_BUCKET = 16

# Limits on the data that is collected and broadcast: the number of splitters and the size of the skewed subsample.
# Beyond these limits, bucket size grows with the corpus.
_MAX_BUCKETS = 1 << 21
_MAX_SKEWED_BYTES = 1 << 27

_RUNS_PER_BATCH = 1 << 15
_SPANS_SCHEMA = "doc_id long, start long, end long"
_SAMPLE_SCHEMA = (
    "lead binary, doc_id long, anchor long, first long, before long, context binary"
)


class Splitters(NamedTuple):
    """Sorted lower-bound ``keys`` of the buckets, and the per-depth ``pivots`` that partition skewed prefixes."""

    keys: np.ndarray
    pivots: list[Pivots]


def _sample_suffixes(chunk: pa.RecordBatch, length: int, spacing: int) -> Columns:
    """Sample one pseudo-random suffix per ``spacing``. Its ``context`` starts ``before`` bytes ahead of its anchor."""
    data, offsets = arrays.flatten_bytes(chunk["text"])
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    interval_counts = -(-window_counts // spacing)
    text_idx = np.repeat(np.arange(len(chunk)), interval_counts)
    interval_idx = arrays.concat_ranges(0, interval_counts)
    doc_id = chunk["doc_id"].to_numpy()
    jitter = (
        arrays.mix(
            arrays.mix(doc_id[text_idx].view(np.uint64)) + interval_idx.view(np.uint64)
        )
        % spacing
    )
    start = interval_idx * spacing + jitter.view(np.int64)
    in_bounds = start < window_counts[text_idx]
    text_idx = text_idx[in_bounds]
    start = start[in_bounds]
    sample_data, sample_offsets = arrays.flatten_bytes(
        arrays.slice_bytes(
            data, offsets[text_idx] + start, offsets[text_idx] + start + length
        )
    )
    anchor = (
        start
        + find_runs(sample_data, sample_offsets, length).anchor
        - sample_offsets[:-1]
    )
    anchor_pos = offsets[text_idx] + anchor
    bytes_before = np.minimum(anchor, length - PREFIX_BYTES)
    return {
        "lead": arrays.slice_bytes(data, anchor_pos, anchor_pos + PREFIX_BYTES),
        "doc_id": doc_id[text_idx],
        "anchor": anchor,
        "first": start - anchor,
        "before": bytes_before,
        "context": arrays.slice_bytes(
            data,
            anchor_pos - bytes_before,
            np.minimum(anchor_pos + length, offsets[text_idx + 1]),
        ),
    }


def _split_skewed_prefixes(sample: pa.Table, length: int) -> Splitters:
    """Compute the pivots and splitter keys within skewed prefixes from a sample of their suffixes."""
    doc_id, anchor, first = (
        sample[name].to_numpy() for name in ("doc_id", "anchor", "first")
    )
    permutation = np.argsort(
        arrays.mix(
            arrays.mix(doc_id.view(np.uint64)) + (anchor + first).view(np.uint64)
        )
    )
    doc_id, anchor, first, sample = (
        doc_id[permutation],
        anchor[permutation],
        first[permutation],
        sample.take(permutation),
    )
    data, offsets = arrays.flatten_bytes(sample["context"].combine_chunks())
    anchor_pos = offsets[:-1] + sample["before"].to_numpy()
    windows = WindowRuns.of(
        data, anchor_pos, doc_id=doc_id, anchor=anchor, first=first, last=first
    )
    pivots, unresolved = choose_pivots(
        data, offsets, windows, length, _SKEWED_SAMPLES_PER_BUCKET // 2
    )
    return Splitters(
        np.sort(unresolved.sort_keys(data))[::_SKEWED_SAMPLES_PER_BUCKET], pivots
    )


def sample_splitters(
    docs: DataFrame, length: int, spacing: int | None = None
) -> Splitters:
    """Sample splitters that partition all suffixes into buckets of similar size. Only skewed prefixes are split."""
    if spacing is None:
        bytes_per_sample = estimate_input_bytes(docs) // (
            get_shuffle_partitions(docs) * _SAMPLES_PER_BUCKET
        )
        spacing = min(max(bytes_per_sample, length), _MAX_SAMPLE_SPACING)
    with workspace(docs.sparkSession) as scratch:
        sample = scratch.stage(
            map_chunks(
                docs,
                partial(_sample_suffixes, length=length, spacing=spacing),
                _SAMPLE_SCHEMA,
            )
        )
        skewed_prefixes = (
            sample.groupBy("lead")
            .count()
            .filter(F.col("count") >= _SAMPLES_PER_BUCKET // 2)
        )
        skewed_prefixes, step = scratch.stage(skewed_prefixes), max(
            _SAMPLES_PER_BUCKET, -(-sample.count() // _MAX_BUCKETS)
        )
        sample = lookup_summary(sample, skewed_prefixes, "lead", "lead", "count")

        sorted_prefixes = sample.filter("count IS NULL").select("lead").orderBy("lead")
        boundary_prefixes = (
            sorted_prefixes.withColumn("place", F.monotonically_increasing_id())
            .filter(f"place % {step} = 0")
            .toArrow()
        )
        skewed_bytes = (
            2 * length * (skewed_prefixes.agg(F.sum("count")).first()[0] or 0)
        )
        step = max(
            _SAMPLES_PER_BUCKET // _SKEWED_SAMPLES_PER_BUCKET,
            -(-skewed_bytes // _MAX_SKEWED_BYTES),
        )
        skewed_sample = sample.filter(
            f"count IS NOT NULL AND xxhash64(doc_id, anchor, first) % {step} = 0"
        )
        skewed_splitters = _split_skewed_prefixes(skewed_sample.toArrow(), length)
    regular_keys = np.frombuffer(
        arrays.flatten_bytes(boundary_prefixes["lead"].combine_chunks())[0],
        SORT_KEY_DTYPE["lead"],
    )
    return Splitters(
        np.union1d(regular_keys, skewed_splitters.keys), skewed_splitters.pivots
    )


def _find_unique_anchors(docs: DataFrame, length: int) -> DataFrame:
    """List the anchors of each ``doc_id`` whose prefix is globally unique. Hash collisions can only shorten the list."""

    def hash_prefixes(chunk: pa.RecordBatch) -> Columns:
        data, offsets = arrays.flatten_bytes(chunk["text"])
        runs = find_runs(data, offsets, length)
        return {
            "lead": arrays.hash_slices(
                data, runs.anchor, runs.anchor + PREFIX_BYTES
            ).view(np.int64),
            "doc_id": chunk["doc_id"].take(runs.text),
            "anchor": runs.anchor - offsets[runs.text],
        }

    return (
        map_chunks(docs, hash_prefixes, "lead long, doc_id long, anchor int")
        .groupBy("lead")
        .agg(
            F.count("*").alias("count"),
            F.min("doc_id").alias("doc_id"),
            F.min("anchor").alias("anchor"),
        )
        .filter("count = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("lone"))
    )


def _deduplicate_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one run per distinct text, and a mask of duplicated runs, whose windows all repeat."""
    codes = pc.dictionary_encode(runs).indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    return first_indices, counts[codes] > 1


def _assign_buckets(
    chunks: Iterator[pa.RecordBatch], splitters: Splitters, length: int, lanes: int
) -> Iterator[Columns]:
    """Assign each candidate span to a bucket. Known duplicates are hash-partitioned across ``lanes`` buckets."""
    for chunk in chunks:
        data, offsets = arrays.flatten_bytes(chunk["text"])
        runs = find_runs(data, offsets, length)
        unique_anchors, unique_offsets = arrays.flatten_lists(chunk["lone"])
        is_unique = np.zeros(len(data), bool)
        is_unique[unique_anchors + np.repeat(offsets[:-1], np.diff(unique_offsets))] = (
            True
        )
        candidates = np.flatnonzero(~is_unique[runs.anchor])
        for batch_indices in np.split(
            candidates, range(_RUNS_PER_BATCH, len(candidates), _RUNS_PER_BATCH)
        ):
            text_idx, start, size, anchor_pos = (field[batch_indices] for field in runs)
            location = {
                "doc_id": chunk["doc_id"].to_numpy()[text_idx],
                "anchor": anchor_pos - offsets[text_idx],
            }
            batch_runs = WindowRuns.of(
                data,
                anchor_pos,
                **location,
                first=start - anchor_pos,
                last=start - anchor_pos + size - 1,
            )
            distinct_indices, is_duplicate = _deduplicate_runs(
                arrays.slice_bytes(data, start, start + size + length - 1)
            )
            unresolved, known_duplicates = partition_by_pivots(
                data, batch_runs.pick(distinct_indices), splitters.pivots, length
            )

            doc_id, start, end = unresolved.spans(length)
            bucket = np.searchsorted(
                splitters.keys, unresolved.sort_keys(data), side="right"
            )
            texts = arrays.slice_bytes(
                data,
                unresolved.at + unresolved.first,
                unresolved.at + unresolved.last + length,
            )
            yield {
                "bucket": bucket,
                "doc_id": doc_id,
                "start": start,
                "end": end,
                "text": texts,
            }
            doc_id, start, end = arrays.merge_spans(
                *WindowRuns.joined(
                    [batch_runs.pick(is_duplicate), known_duplicates]
                ).spans(length)
            )
            bucket = arrays.mix(doc_id.view(np.uint64)) % lanes
            yield {
                "bucket": bucket,
                "doc_id": doc_id,
                "start": start,
                "end": end,
                "text": pa.nulls(len(end)),
            }


def _sort_bucket(rows: pa.Table, length: int) -> pa.Table:
    """Return the spans covered by the repeated windows in one bucket."""
    known_duplicates, runs = rows.filter(pc.is_null(rows["text"])), rows.drop_null()
    distinct_indices, is_duplicate = _deduplicate_runs(runs["text"].combine_chunks())
    known_duplicates, runs = pa.concat_tables(
        [known_duplicates, runs.filter(is_duplicate)]
    ), runs.take(distinct_indices)

    data, offsets = arrays.flatten_bytes(runs["text"].combine_chunks())
    edges = np.flatnonzero(
        np.diff(find_repeated_windows(data, offsets, length), prepend=False)
    )
    run_idx = arrays.find_segment_indices(offsets, edges[0::2])
    shift = runs["start"].to_numpy()[run_idx] - offsets[run_idx]
    new_spans = (
        runs["doc_id"].to_numpy()[run_idx],
        edges[0::2] + shift,
        edges[1::2] + shift + length - 1,
    )
    names = ["doc_id", "start", "end"]
    spans = [
        np.concatenate((known_duplicates[name].to_numpy(), values))
        for name, values in zip(names, new_spans, strict=True)
    ]
    return pa.table(list(arrays.merge_spans(*spans)), names=names)


def build_bucket_rows(
    docs: DataFrame, length: int, spacing: int | None = None
) -> DataFrame:
    """Build the document spans to shuffle to each ``bucket``. Only spans that still need sorting carry ``text``."""
    splitters = sample_splitters(docs, length, spacing)
    splitters_bc = docs.sparkSession.sparkContext.broadcast(splitters)
    lanes = len(splitters.keys) + get_shuffle_partitions(docs)
    # Which duplicates are merged depends on row order, so a retried task must see the rows in the same order.
    return map_partitions(
        docs.join(
            _find_unique_anchors(docs, length), "doc_id", "left"
        ).sortWithinPartitions("doc_id"),
        lambda chunks: _assign_buckets(chunks, splitters_bc.value, length, lanes),
        f"bucket int, {_SPANS_SCHEMA}, text binary",
        chunk_bytes=4 << 20,
    )


def sort_buckets(rows: DataFrame, length: int) -> DataFrame:
    """Return byte spans, possibly overlapping, that cover every repeated window in the ``build_bucket_rows`` output."""

    def sort_group(bucket: pa.Table) -> pa.Table:
        return _sort_bucket(bucket, length)

    return rows.groupBy("bucket").applyInArrow(sort_group, _SPANS_SCHEMA)


def _remove_repeated_spans(chunk: pa.RecordBatch, whole_characters: bool) -> Columns:
    data, offsets = arrays.flatten_bytes(chunk["text"])
    spans = chunk["spans"].flatten()
    text_idx = pc.list_parent_indices(chunk["spans"]).to_numpy()
    start, end = (spans.field(name).to_numpy() for name in ("start", "end"))
    if whole_characters:
        is_continuation = np.frombuffer(data + b"\0", np.uint8) & 0xC0 == 0x80
        for _ in range(3):
            start = start - is_continuation[offsets[text_idx] + start]
            end = end + is_continuation[offsets[text_idx] + end]
    text_idx, start, end = arrays.merge_spans(text_idx, start, end)
    span_offsets = np.searchsorted(text_idx, np.arange(len(chunk) + 1))
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": np.diff(offsets),
        "n_removed": arrays.segment_sums(end - start, span_offsets),
        "spans": arrays.list_array(
            pa.StructArray.from_arrays([start, end], ["start", "end"]), span_offsets
        ),
        "kept": arrays.remove_spans(
            data, offsets, offsets[text_idx] + start, offsets[text_idx] + end
        ),
    }


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    sample_spacing: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document; substrings never span
    documents. Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    as ``[start, end)`` and the ``kept`` bytes. ``whole_characters`` widens the spans so the output is valid UTF-8.
    ``sample_spacing`` overrides the number of suffixes per sample and does not affect the result.

    Null texts are treated as empty, texts shorter than ``length`` are unchanged, and long texts are processed in full.
    Null and duplicate ids are handled by ``deduplicate_by_id``; other columns are ignored. Empty input returns an
    empty result.
    """
    if not PREFIX_BYTES <= length <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"length must be from {PREFIX_BYTES} to {MAX_WINDOW_BYTES} bytes, not {length}."
        )
    docs = deduplicate_by_id(docs)
    spans = sort_buckets(build_bucket_rows(docs, length, sample_spacing), length)
    spans = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    # This join reuses the shuffle of the texts that was written while searching for the spans.
    return map_chunks(
        docs.join(spans, "doc_id", "left"),
        partial(_remove_repeated_spans, whole_characters=whole_characters),
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary",
        chunk_bytes=4 << 20,
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document lies in repeated 200-byte substrings, with a digest of the remaining text."""
    return remove_repeats(read_corpus(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
