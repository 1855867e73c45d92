"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

With every set sorted by ascending shingle frequency, two sets with enough overlap must share at least one prefix
shingle. If both prefixes are extended by m - 1, they must share m. A longer prefix means more posting lists to
scan but fewer candidates to verify, so m is chosen per document from a cost estimate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import project
from chartloom.llm import arrays
from chartloom.llm.documents import deduplicate_by_id, read_corpus
from chartloom.llm.linking import (
    find_all_links,
    get_shingle_sets,
    with_components,
    with_representatives,
)
from chartloom.llm.runtime import Columns, map_chunks, workspace
from chartloom.llm.words import compute_set_digests, compute_shingle_sets
from chartloom.operators.joins import lookup_required, mask_partitioning
from chartloom.sources.storage import ScratchSpace, stage

_MAX_REQUIRED_MATCHES = 8

# Reading one index entry costs as much as comparing this many shingles.
_SHINGLES_PER_INDEX_ENTRY = 20

_ENTRIES_SCHEMA = "doc_id long, size long, matches int, longest long, centrality double, keys array<long>, reaches array<long>"


def _compute_shingle_profiles(chunk: pa.RecordBatch, width: int) -> Columns:
    hashes, offsets = compute_shingle_sets(chunk["text"], width)
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": compute_set_digests(hashes, offsets),
    }


def _find_candidate_ids(
    docs: DataFrame, members: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the representative ids, excluding those whose prefix provably contains only shingles unique to them.

    For most documents a subset of the hash range holds enough unique shingles, so the rest need not be shuffled.
    """
    hash_threshold = int(min((100 - percent) / 75, 1) * 2**32)

    def sample_shingles(chunk: pa.RecordBatch) -> Columns:
        hashes, offsets = compute_shingle_sets(chunk["text"], width)
        mask = hashes & 0xFFFFFFFF < hash_threshold
        return {
            "shingle": hashes[mask],
            "doc_id": np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))[mask],
        }

    unique_counts = (
        map_chunks(docs, sample_shingles, "shingle long, doc_id long")
        .groupBy("shingle")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("doc_id"))
        .filter("documents = 1")
        .groupBy("doc_id")
        .count()
    )
    representatives = members.filter("doc_id = representative AND n_shingles > 0").join(
        unique_counts, "doc_id", "left"
    )
    return representatives.filter(
        f"100 * coalesce(count, 0) <= {100 - percent} * n_shingles"
    ).select("doc_id")


def choose_required_matches(
    sizes: np.ndarray,
    min_lengths: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Choose the number of required prefix matches that minimizes each document's estimated cost.

    ``frequencies`` holds the document frequencies of each document's shared shingles, ascending; its shortest prefix
    covers ``min_lengths`` of them. Across posting lists with n entries, at most n / m documents can occur m times.
    """
    matches = np.arange(1, _MAX_REQUIRED_MATCHES + 1)
    ends = (offsets[:-1] + min_lengths - 1)[:, None] + matches
    cumulative_entries = arrays.sizes_to_offsets(frequencies - 1)
    entries = (
        cumulative_entries.take(ends, mode="clip")
        - cumulative_entries[offsets[:-1], None]
    )
    candidates = np.minimum.accumulate(entries / matches, axis=1)
    cost = entries * _SHINGLES_PER_INDEX_ENTRY + candidates * 2 * sizes[:, None]
    return matches[np.argmin(np.where(ends <= offsets[1:, None], cost, np.inf), axis=1)]


def _build_prefix_entries(chunk: pa.RecordBatch, percent: int) -> Columns:
    """Build ``linking`` entries from each document's ``shared`` shingles. Unique shingles sort first but are not keys."""
    sizes = chunk["size"].to_numpy()
    shared = chunk["shared"].flatten()
    counts = chunk["shared"].value_lengths().to_numpy()
    frequencies = shared.field("documents").to_numpy()
    offsets = arrays.sizes_to_offsets(counts)
    min_overlap = -(-percent * sizes // 100)
    matches = choose_required_matches(
        sizes, counts - min_overlap + 1, frequencies, offsets
    )
    lengths = counts - min_overlap + matches
    # Upper bound on the overlap if this key is the last of the required matches.
    max_overlap = np.repeat(counts + matches - 1, lengths) - arrays.concat_ranges(
        0, lengths
    )
    max_match_sizes = max_overlap * (100 + percent) // percent - np.repeat(
        sizes, lengths
    )
    keys = shared.field("shingle").take(arrays.concat_ranges(offsets[:-1], lengths))
    key_offsets = arrays.sizes_to_offsets(lengths)
    return {
        "doc_id": chunk["doc_id"],
        "size": sizes,
        "matches": matches,
        "longest": frequencies[offsets[:-1] + lengths - 1],
        "centrality": arrays.segment_sums(np.log(frequencies), offsets) / sizes,
        "keys": arrays.list_array(keys, key_offsets),
        "reaches": arrays.list_array(max_match_sizes, key_offsets),
    }


def build_adaptive_prefixes(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Build an index entry for each set that has enough shared shingles to possibly meet the similarity threshold."""
    postings = project(
        shingle_sets,
        "doc_id",
        size=F.size("shingles").cast("long"),
        shingle=F.explode("shingles"),
    )
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("documents"))
        .filter("documents > 1")
    )
    sorted_shingles = (
        lookup_required(
            postings, frequencies, "shingle", mask_partitioning("shingle"), "documents"
        )
        .groupBy("doc_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("documents", "shingle"))).alias(
                "shared"
            )
        )
        .filter(f"100L * size(shared) >= {percent} * size")
    )
    return map_chunks(
        sorted_shingles,
        partial(_build_prefix_entries, percent=percent),
        _ENTRIES_SCHEMA,
    )


def _build_index(
    scratch: ScratchSpace, docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents with their representatives, plus the index entries and shingle sets of the candidates."""
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1.")
    docs = deduplicate_by_id(docs)
    profiles = map_chunks(
        docs,
        partial(_compute_shingle_profiles, width=width),
        "doc_id long, n_shingles long, digest binary",
    )
    members = stage(with_representatives(scratch.stage(profiles)))
    shingle_sets = scratch.stage(
        get_shingle_sets(
            docs,
            scratch.stage(_find_candidate_ids(docs, members, width, percent)),
            width,
        )
    )
    return (
        members,
        scratch.stage(build_adaptive_prefixes(shingle_sets, percent)),
        shingle_sets,
    )


def similarity_components(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents into connected components, linking pairs whose Jaccard similarity is at least ``percent``.

    Returns one row per document with ``doc_id``, ``n_shingles``, the ``representative`` of all documents with an
    identical shingle set, and ``component_id``, the lowest id in its component. The result is exact, barring
    64-bit hash collisions between the shingles of two documents.

    A text with fewer than ``width`` words is a single shingle. A null or blank text has no shingles and no links.
    Long texts are not truncated. Null and duplicate ids are handled by ``deduplicate_by_id``, other columns are
    ignored, and empty input produces an empty result.
    """
    with workspace(docs.sparkSession) as scratch:
        return with_components(
            scratch, *_build_index(scratch, docs, width, percent), percent
        )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Return all links ``(a, b, similarity)`` between representatives, and each document with its ``representative``.

    Input is handled as in ``similarity_components``, which is much cheaper for large clusters of near-duplicates.
    """
    with workspace(docs.sparkSession) as scratch:
        members, entries, shingle_sets = _build_index(scratch, docs, width, percent)
        return find_all_links(scratch, entries, shingle_sets, percent), members


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each corpus document's number of distinct 5-word shingles and its component at 75% similarity."""
    return similarity_components(read_corpus(spark, corpus_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )
