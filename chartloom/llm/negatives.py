"""Hard negative mining for contrastive training, using a secondary sort of scored pairs.

Each pair has a composite key of anchor, score (descending) and vector id. A single shuffle partitions the keys by
anchor and sorts them, and an iterator then scans each anchor's pairs in descending score order. Each positive opens a
score window, and rows with a different label inside that window become its negatives. The iterator holds only the
open windows in memory, never all of an anchor's pairs.

Before the shuffle, each shard prunes the pairs that cannot be selected because it already has better candidates.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm import arrays
from chartloom.llm.runtime import Columns
from chartloom.llm.search import search_top_k
from chartloom.llm.vectors import (
    COMPONENTS_PER_SIDE,
    EXCLUDED_SCORE,
    TileGrid,
    TopKAccumulator,
    VectorBatch,
    quantize,
    iter_tile_scores,
)
from chartloom.operators.sizing import get_shuffle_partitions
from chartloom.sources.storage import stage

# XOR masks that make the big-endian key bytes sort by anchor ascending, score descending and id ascending.
_KEY_XOR_MASKS = (-(1 << 63), (1 << 63) - 1, -(1 << 63))
_KEY_STRUCT = struct.Struct(">qqq")

_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def pack_keys(anchor_ids: np.ndarray, scores: np.ndarray, vec_ids: np.ndarray) -> bytes:
    """Encode the pairs as concatenated fixed-width sort keys."""
    return (
        (np.column_stack((anchor_ids, scores, vec_ids)) ^ np.array(_KEY_XOR_MASKS))
        .astype(">i8")
        .tobytes()
    )


def unpack_key(key: bytes) -> tuple[int, int, int]:
    """Decode a sort key into its anchor id, score and vector id."""
    anchor_id, score, vec_id = _KEY_STRUCT.unpack(key)
    return (
        anchor_id ^ _KEY_XOR_MASKS[0],
        score ^ _KEY_XOR_MASKS[1],
        vec_id ^ _KEY_XOR_MASKS[2],
    )


def _anchor_hash(key: bytes) -> int:
    return zlib.crc32(key[:8])


@dataclass(frozen=True)
class MiningRule:
    """Limits on the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``percent`` percent and 100 percent of its positive's score.
    """

    positives: int = 5
    negatives: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1 or not 0 <= self.percent <= 100:
            raise ValueError(
                f"Counts must be at least 1 and the percentage from 0 to 100: {self}."
            )

    def lowest_score(self, positive_score):
        """Return the lower bound of a positive's window. Pass Python ints, or an array of them, to avoid overflow."""
        return -(-positive_score * self.percent // 100)


@dataclass
class _Window:
    positive_id: int
    highest: int
    lowest: int
    taken: int = 0


def sweep(
    pairs: Iterable[tuple[bytes, bool]], rule: MiningRule
) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Scan sorted ``(key, same_label)`` pairs and yield anchor, positive and negative triplet rows.

    A negative can tie with a positive but sort before it, so the first few negatives at the current score are buffered.
    """
    for _, anchor_pairs in groupby(pairs, lambda pair: pair[0][:8]):
        num_positives, windows, current_score, tied_ids = 0, [], None, []
        for key, same_label in anchor_pairs:
            anchor_id, score, vec_id = unpack_key(key)
            if score != current_score:
                current_score, tied_ids = score, []
            windows = [
                window
                for window in windows
                if window.lowest <= score and window.taken < rule.negatives
            ]
            if not same_label:
                target_windows = windows
                negative_ids = [vec_id]
                tied_ids = [*tied_ids, vec_id][: rule.negatives]
            elif num_positives < rule.positives and rule.lowest_score(score) <= score:
                target_windows = [_Window(vec_id, score, rule.lowest_score(score))]
                negative_ids = tied_ids
                num_positives, windows = num_positives + 1, windows + target_windows
            elif windows:
                continue
            else:
                break
            for window in target_windows:
                for negative_id in negative_ids:
                    window.taken += 1
                    yield anchor_id, window.positive_id, window.taken, negative_id, window.highest, score


def _contenders(
    anchors: VectorBatch, shard: VectorBatch, _number: int, rule: MiningRule
) -> Columns:
    """Return sort keys for a shard's candidate positives and its top negatives at or below each anchor's ``limits``."""
    limits, offsets = arrays.flatten_lists(anchors.limits)
    has_limit = np.arange(rule.positives) < np.diff(offsets)[:, None]
    max_scores, min_scores = np.full(
        (2, *has_limit.shape), EXCLUDED_SCORE, anchors.matrix.dtype
    )
    max_scores[has_limit], min_scores[has_limit] = limits.astype(
        object
    ), rule.lowest_score(limits.astype(object))

    positives = TopKAccumulator(anchors, rule.positives)
    windows = [TopKAccumulator(anchors, rule.negatives) for _ in range(rule.positives)]
    for tile, scores in iter_tile_scores(anchors, shard):
        same_label = anchors.labels[:, None] == tile.labels
        positives.offer(np.where(same_label, scores, EXCLUDED_SCORE), tile.ids)
        scores[same_label] = EXCLUDED_SCORE
        # Limits are in descending order, so a score masked out for one window is also too high for the next.
        for index, window in enumerate(windows):
            scores[scores > max_scores[:, index, None]] = EXCLUDED_SCORE
            window.offer(scores, tile.ids)
    positives.scores[positives.scores < limits[offsets[1:] - 1, None]] = EXCLUDED_SCORE
    for index, window in enumerate(windows):
        window.scores[window.scores < min_scores[:, index, None]] = EXCLUDED_SCORE

    positive_entries = np.array(positives.entries())
    anchor_idx, score, vec_id = np.hstack(
        (
            positive_entries,
            np.unique(np.hstack([window.entries() for window in windows]), axis=1),
        )
    )
    keys = arrays.binary_array(
        pack_keys(anchors.ids[anchor_idx], score, vec_id),
        np.arange(len(score) + 1) * _KEY_STRUCT.size,
    )
    return {
        "key": keys,
        "same_label": np.arange(len(score)) < positive_entries.shape[1],
    }


def hard_negatives(
    anchors: DataFrame,
    embeddings: DataFrame,
    rule: MiningRule = MiningRule(),
    scale: float = 256,
    components_per_side: int = COMPONENTS_PER_SIDE,
) -> DataFrame:
    """For each anchor and positive, find the rows with a different label that score at or just below that positive.

    Both inputs have ``vec_id``, ``embedding`` and an integer ``label``. Components are quantized to
    ``floor(scale * x)``, and rows are ranked by inner product with the anchor, with ties broken by the smaller id. An
    anchor's positives are the top-ranked rows with the same label, excluding itself. Returns ``anchor_id``,
    ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores. A positive without negatives produces no
    rows, and a positive that scores below 0 has no negatives unless ``rule.percent`` is 100.

    Rows with a null id, label or vector, or a null or non-finite component, are ignored. Duplicate ids and other
    columns are handled as in ``quantize``. Shorter vectors are zero-padded, and scores are clamped to the range of a
    long. If either input is empty, the result is empty.
    """
    queries = quantize(anchors, scale, labelled=True)
    corpus = quantize(embeddings, scale, labelled=True)
    grid = TileGrid.of(queries, corpus, components_per_side)
    top_positives = search_top_k(
        grid, queries, corpus, rule.positives, same_label=True
    ).filter("size(top) > 0")
    limits = top_positives.select(
        F.col("query_id").alias("vec_id"), F.col("top.score").alias("limits")
    )
    queries_with_limits = stage(queries.join(limits, "vec_id"))
    pairs = grid.map(
        queries_with_limits,
        corpus,
        partial(_contenders, rule=rule),
        "key binary, same_label boolean",
    )
    pair_rdd = pairs.rdd.map(lambda pair: (bytes(pair.key), pair.same_label))
    num_partitions = max(get_shuffle_partitions(corpus), grid.blocks * grid.shards)
    triplets = pair_rdd.repartitionAndSortWithinPartitions(
        num_partitions, _anchor_hash
    ).mapPartitions(partial(sweep, rule=rule))
    return embeddings.sparkSession.createDataFrame(
        triplets, _TRIPLET_SCHEMA, verifySchema=False
    )
