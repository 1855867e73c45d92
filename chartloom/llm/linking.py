"""Turn candidate keys into verified links between shingle sets, without enumerating pairs within duplicate clusters.

A near-duplicate search represents each document as an index *entry*:

- ``doc_id``, and the ``size`` of its shingle set;
- ``keys``: blocking keys, of which two similar documents share at least the smaller of their ``matches`` values;
- ``reaches``: for each key, the maximum set size of a document matched through that key;
- ``longest``: an upper bound on the document frequency of its most frequent key;
- ``centrality``, which increases with the document's overlap with other documents.

To find connected components, each document is first compared only with its *leader*, the most central document that
shares its keys. This connects a near-duplicate cluster in linear time. The rest of the join runs on size-bounded
*blocks* of documents with the same leader and link status. Blocks already connected through their leader are skipped.

A document not linked to its leader forms a singleton block, so it is paired only with documents that satisfy its own
match count. Such documents share blocks only when they have a hot key; their matches are then counted within the task.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import project
from chartloom.llm import arrays
from chartloom.llm.components import components, find_connected_components
from chartloom.llm.documents import semi_join_ids
from chartloom.llm.runtime import Columns, map_chunks, map_partitions
from chartloom.llm.words import compute_shingle_sets
from chartloom.operators.joins import (
    lookup,
    lookup_required,
    lookup_summary,
    filter_by_keys,
    mask_partitioning,
)
from chartloom.sources.storage import ScratchSpace, stage

# Target block size in shingles, including a fixed overhead per document.
BLOCK_SHINGLES = 1 << 15
_SHINGLES_PER_DOCUMENT = 128

# A key shared by more documents than this is a hot key: it yields too many pairs to materialize as join rows.
CROWDED_KEY = 256


def with_representatives(profiles: DataFrame) -> DataFrame:
    """Replace each shingle set's ``digest`` with its ``representative``, the lowest id with the same non-empty set."""
    min_ids = (
        profiles.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("lowest"))
    )
    joined = lookup_summary(profiles, min_ids, "digest", "digest", "lowest")
    return joined.withColumn("representative", F.coalesce("lowest", "doc_id")).drop(
        "digest", "lowest"
    )


def get_shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and sorted ``shingles`` for the documents with the given ids."""

    def compute_shingles(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "shingles": arrays.list_array(*compute_shingle_sets(chunk["text"], width)),
        }

    return map_chunks(
        semi_join_ids(docs, ids), compute_shingles, "doc_id long, shingles array<long>"
    )


def _choose_leaders(entries: DataFrame) -> DataFrame:
    """Choose each document's ``leader`` by plurality vote, with each of its keys voting for its most central document."""
    centrality = F.col("centrality") + F.xxhash64("doc_id") / 2.0**90
    postings = project(
        entries, "doc_id size", centrality=centrality, key=F.explode("keys")
    )
    leaders = postings.groupBy("key").agg(
        F.max_by("doc_id", "centrality").alias("leader")
    )
    votes = (
        lookup_summary(postings, leaders, "key", "key", "leader")
        .groupBy("doc_id", "size", "leader")
        .count()
    )
    return votes.groupBy("doc_id", "size").agg(
        F.max(F.struct("count", "leader"))["leader"].alias("leader")
    )


def _compare_with_leaders(
    followers: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Add a ``linked`` flag indicating whether each document meets the similarity threshold with its leader."""
    pairs = lookup_required(followers, shingle_sets, "doc_id", "doc_id", own="shingles")
    pairs = lookup_required(pairs, shingle_sets, "leader", "doc_id", other="shingles")
    is_linked = F.size(F.array_intersect("own", "other")).cast("long") * (
        100 + percent
    ) >= percent * (F.col("size") + F.size("other"))
    return project(pairs, "doc_id size leader", linked=is_linked)


def _assign_blocks(entries: DataFrame, followers: DataFrame) -> DataFrame:
    """Add each entry's ``block``. Blocks sort by the total ``weight`` of documents with their leader and link status.

    Singleton blocks have zero weight, so they always sort to the light side of a pair, which is shuffled to the heavy side.
    """
    group_cols = ["leader", "linked"]
    weights = followers.groupBy(*group_cols).agg(
        F.sum(F.col("size") + _SHINGLES_PER_DOCUMENT).alias("weight")
    )
    bucket = F.pmod(
        F.xxhash64("doc_id"), F.ceil(F.col("weight") / BLOCK_SHINGLES)
    ).alias("part")
    blocks = lookup_summary(followers, weights, group_cols, group_cols, "weight")
    placed = lookup_required(
        entries,
        blocks,
        "doc_id",
        "doc_id",
        block=F.struct("weight", *group_cols, bucket),
    )
    singleton_block = (
        F.col("block")
        .withField("weight", F.lit(0).cast("long"))
        .withField("part", F.col("doc_id"))
    )
    is_singleton = ~F.col("block.linked") & (F.col("longest") <= CROWDED_KEY)
    return placed.withColumn(
        "block", F.when(is_singleton, singleton_block).otherwise(F.col("block"))
    )


def _candidate_blocks(placed: DataFrame) -> DataFrame:
    """Return the (``light``, ``heavy``) block pairs that share enough keys and are not yet known to be connected."""
    posting = F.inline(F.arrays_zip("keys", "reaches")).alias("key", "reach")
    postings = placed.select("block", "size", "matches", posting)
    group = F.struct("block.weight", "block.leader")
    key_stats = postings.groupBy("key").agg(
        F.min("size").alias("smallest"),
        F.max(F.when(F.col("block.linked"), group))["leader"].alias("dominant"),
        (
            F.bool_and("block.linked")
            & (F.min("block.leader") == F.max("block.leader"))
        ).alias("settled"),
    )
    # Prevent the aggregation from reusing the join's partitioning, which would force a hot key into a single task.
    join_key = mask_partitioning("key")
    index = (
        lookup_required(
            postings,
            key_stats.filter("NOT settled"),
            join_key,
            join_key,
            "smallest dominant",
        )
        .filter("reach >= smallest")
        .groupBy(
            "key",
            "block",
            F.expr("block.linked AND block.leader = dominant").alias("dominates"),
        )
        .agg(
            *[
                F.expr(agg_expr)
                for agg_expr in (
                    "min(size) size",
                    "max(reach) reach",
                    "min(matches) matches",
                    "count(*) n",
                )
            ]
        )
    )
    # Exclude each key's heaviest connected group from the probe side, so its blocks are never joined with each other.
    key_matches = index.filter("NOT dominates").alias("a").join(index.alias("b"), "key")
    key_matches = key_matches.filter(
        """(b.dominates OR a.block < b.block OR a.block = b.block AND a.n > 1)
        AND NOT (a.block.linked AND b.block.linked AND a.block.leader = b.block.leader)
        AND a.size <= b.reach AND b.size <= a.reach"""
    )
    return (
        key_matches.groupBy(
            F.least("a.block", "b.block").alias("light"),
            F.greatest("a.block", "b.block").alias("heavy"),
        )
        .agg((F.count("*") >= F.min(F.least("a.matches", "b.matches"))).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


class _Block:
    """The entries and shingle sets of one block, stored as flat arrays."""

    def __init__(self, members: pa.StructArray) -> None:
        self.ids = members.field("doc_id").to_numpy()
        self.matches = members.field("matches").to_numpy()
        self.shingles, self.offsets = arrays.flatten_lists(members.field("shingles"))
        self.keys, self.key_offsets = arrays.flatten_lists(members.field("keys"))
        self.reaches, _ = arrays.flatten_lists(members.field("reaches"))
        self.sizes = np.diff(self.offsets)


def _verify_candidates(
    probe: _Block, index: _Block, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of (repeated probe id, matched ids, similarities) for each probe document that has links."""
    order = np.argsort(index.keys)
    keys = index.keys[order]
    max_sizes = index.reaches[order]
    doc_idx = arrays.find_segment_indices(index.key_offsets, order)
    is_self_join = probe.ids[0] in index.ids
    for i, (doc_id, size) in enumerate(zip(probe.ids, probe.sizes, strict=True)):
        key_slice = slice(*probe.key_offsets[i : i + 2])
        starts = np.searchsorted(keys, probe.keys[key_slice])
        counts = np.searchsorted(keys, probe.keys[key_slice], side="right") - starts
        hits = arrays.concat_ranges(starts, counts)
        size_mask = (max_sizes[hits] >= size) & (
            np.repeat(probe.reaches[key_slice], counts) >= index.sizes[doc_idx[hits]]
        )
        match_counts = np.bincount(doc_idx[hits[size_mask]], minlength=len(index.ids))
        is_candidate = match_counts >= np.minimum(probe.matches[i], index.matches)
        candidates = np.flatnonzero(
            is_candidate & (index.ids > doc_id) if is_self_join else is_candidate
        )
        if not len(candidates):
            continue
        probe_shingles = probe.shingles[slice(*probe.offsets[i : i + 2])]
        sizes = index.sizes[candidates]
        candidate_shingles = index.shingles[
            arrays.concat_ranges(index.offsets[candidates], sizes)
        ]
        is_common = (
            probe_shingles.take(
                np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection = arrays.segment_sums(is_common, arrays.sizes_to_offsets(sizes))
        union = size + sizes - intersection
        if (is_linked := 100 * intersection >= percent * union).any():
            yield np.full(is_linked.sum(), doc_id), index.ids[candidates[is_linked]], (
                intersection / union
            )[is_linked]


def _join_blocks(
    chunks: Iterator[pa.RecordBatch], percent: int, spanning: bool
) -> Iterator[Columns]:
    """Yield the links for each block pair or, if ``spanning`` is set, only enough edges to preserve connectivity."""
    for chunk in chunks:
        for light, heavy in zip(chunk["light"], chunk["heavy"], strict=True):
            if links := list(
                _verify_candidates(_Block(light.values), _Block(heavy.values), percent)
            ):
                a, b, similarity = map(np.concatenate, zip(*links, strict=True))
                if spanning:
                    yield dict(zip("ab", find_connected_components(a, b), strict=True))
                else:
                    yield {
                        "a": np.minimum(a, b),
                        "b": np.maximum(a, b),
                        "similarity": similarity,
                    }


def _links_between_blocks(
    scratch: ScratchSpace,
    entries: DataFrame,
    followers: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    spanning: bool,
) -> DataFrame:
    placed = scratch.stage(_assign_blocks(entries, followers))
    pairs = scratch.stage(_candidate_blocks(placed))
    candidate_entries = filter_by_keys(
        placed, "block", pairs.select(F.explode(F.array("light", "heavy")))
    )
    member = F.struct("doc_id", "matches", "keys", "reaches", "shingles")
    blocks = (
        candidate_entries.join(shingle_sets, "doc_id")
        .groupBy("block")
        .agg(F.collect_list(member).alias("members"))
    )
    # Join the light block first, so it is the one shuffled to the heavy block's partition.
    pairs = lookup_summary(pairs, blocks, "light", "block", light_members="members")
    pairs = lookup_summary(pairs, blocks, "heavy", "block", heavy_members="members")
    return map_partitions(
        project(pairs, light="light_members", heavy="heavy_members"),
        partial(_join_blocks, percent=percent, spanning=spanning),
        "a long, b long" if spanning else "a long, b long, similarity double",
    )


def find_all_links(
    scratch: ScratchSpace, entries: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return every candidate pair ``a < b`` whose Jaccard ``similarity`` is at least ``percent``."""
    followers = _choose_leaders(entries).withColumn("linked", F.lit(False))
    return stage(
        _links_between_blocks(
            scratch, entries, followers, shingle_sets, percent, spanning=False
        )
    )


def with_components(
    scratch: ScratchSpace,
    members: DataFrame,
    entries: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    rebuild_entries: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add to ``members`` the ``component_id`` of their representatives in the graph that ``find_all_links`` would return.

    ``rebuild_entries`` receives each document's ``leader`` and ``linked`` flag, and may choose new keys for the block join.
    """
    followers = scratch.stage(
        _compare_with_leaders(_choose_leaders(entries), shingle_sets, percent)
    )
    entries = rebuild_entries(followers) if rebuild_entries else entries
    leader_links = project(
        followers.filter("linked AND doc_id <> leader"), a="doc_id", b="leader"
    )
    # A large cluster may have several leaders. If they are connected, merge their followers into one group.
    with_roots = lookup(
        followers,
        scratch.stage(components(leader_links)),
        "doc_id",
        "node",
        "component",
    )
    merged_leader = F.when(
        F.col("linked"), F.coalesce("component", "leader")
    ).otherwise(F.col("leader"))
    block_links = _links_between_blocks(
        scratch,
        entries,
        with_roots.withColumn("leader", merged_leader),
        shingle_sets,
        percent,
        spanning=True,
    )
    component_ids = stage(components(scratch.stage(leader_links.union(block_links))))
    joined = lookup(members, component_ids, "representative", "node", "component")
    return joined.withColumn(
        "component_id", F.coalesce("component", "representative")
    ).drop("component")
