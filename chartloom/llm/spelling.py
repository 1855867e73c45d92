"""Group spelling variants (words at edit distance 1) under their more frequent forms.

Words of each length are indexed in a k-d tree over their letter counts. The upper levels are built from a sample and
partition the words into cells; each task builds the subtree for one cell (see ``edits``). A word probes only the
cells, of its own length or one shorter, whose bounding box is within one edit. Tasks return per-word aggregates
rather than the matching pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import project
from chartloom.llm.edits import to_code_points, count_letters, find_single_edit_pairs
from chartloom.llm.kd_tree import KdTree
from chartloom.llm.runtime import Columns, map_partitions, workspace
from chartloom.operators.graphs import find_chain_roots
from chartloom.operators.sizing import (
    get_shuffle_partitions,
    repartition_for_parallelism,
)
from chartloom.sources.storage import stage

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"

# Approximate size, in letters, of the sample that defines the cells: the target per cell and the overall limit.
_SAMPLED_PER_CELL = 1 << 10
_SAMPLED_AT_MOST = 1 << 22

# Cells shrink so that every shuffle partition gets one, down to this minimum number of letters.
_MIN_CELL_SIZE = 1 << 11

# Skew thresholds for indexed and probe words, as multiples of the cell size. A cell that exceeds either is split
# across tasks. The probe threshold is higher because cells have more probe words than indexed words.
_OWN_CELLS, _VISITING_CELLS = 2, 8

_CELL_KEY = ["length", "cell"]
_NEIGHBOUR_STATS_SCHEMA = "word string, n_near long, form_n long, form string"


class _CellIndex(NamedTuple):
    """The upper levels of the k-d tree for one word length, over the alphabet seen in its sample."""

    alphabet: np.ndarray
    tree: KdTree

    def in_reach(
        self, words: np.ndarray, max_removed: int, max_added: int
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = self.tree.leaves_in_reach(
            count_letters(words, self.alphabet), max_removed, max_added
        )
        word_idx, cell_ids = map(np.concatenate, zip(*matches, strict=True))
        return word_idx, cell_ids


_SINGLE_CELL_INDEX = _CellIndex(
    np.zeros(1, np.uint32), KdTree.of(np.zeros((1, 1), np.int64), 1).regions()
)


def extract_word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each match of ``pattern`` in each full text, lowercasing only A to Z.

    Null and empty texts produce no rows. Duplicate rows and rows with a null id are included.
    """
    matches = F.explode(F.regexp_extract_all("text", F.lit(pattern), 0))
    is_ascii = F.octet_length("word") == F.length("word")
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowercased = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", uppercase, uppercase.lower())
    )
    return project(
        repartition_for_parallelism(docs.select("doc_id", "text"), "doc_id"),
        "doc_id",
        word=matches,
    ).withColumn("word", lowercased)


def _build_cell_indexes(
    words: DataFrame, letters_per_cell: int
) -> dict[int, _CellIndex]:
    """Build an index for each word length that needs multiple cells. Sampling affects partitioning, not results."""
    length_totals = words.groupBy("length").agg(F.sum("length").alias("letters"))
    large_groups = length_totals.filter(
        (F.col("letters") > letters_per_cell) & (F.col("length") <= _SAMPLED_PER_CELL)
    )
    letters_by_length = dict(large_groups.collect())
    fraction = min(
        1,
        _SAMPLED_PER_CELL / letters_per_cell,
        _SAMPLED_AT_MOST / max(sum(letters_by_length.values()), 1),
    )
    is_sampled = F.col("length").isin(list(letters_by_length)) & (
        F.pmod(F.xxhash64("word"), 1 << 40) < fraction * (1 << 40)
    )
    cell_indexes = {}
    for length, sample in (
        words.filter(is_sampled)
        .groupBy("length")
        .agg(F.sort_array(F.collect_list("word")))
        .collect()
    ):
        code_points = to_code_points(pa.array(sample), length)
        alphabet = np.unique(code_points)
        leaf_size = max(min(letters_per_cell, _SAMPLED_PER_CELL) // length, 1)
        cell_indexes[length] = _CellIndex(
            alphabet,
            KdTree.of(count_letters(code_points, alphabet), leaf_size).regions(),
        )
    return cell_indexes


def _route_to_cells(
    chunks: Iterator[pa.RecordBatch], cell_indexes: dict[int, _CellIndex]
) -> Iterator[Columns]:
    """Route each word to its ``own`` cell and the cells it probes. Within a length, only higher cell ids are probed."""
    for chunk in chunks:
        for length in pc.unique(chunk["length"]).to_pylist():
            rows = chunk.filter(pc.field("length") == length)
            words = to_code_points(rows["word"], length)
            cell_index = cell_indexes.get(length, _SINGLE_CELL_INDEX)
            word_idx, own_cells = cell_index.in_reach(words, 0, 0)
            probe_idx, probe_cells = cell_index.in_reach(words, 1, 1)
            is_higher_cell = probe_cells > own_cells[np.argsort(word_idx)][probe_idx]
            for is_own, cell_length, row_idx, cell_ids in (
                (True, length, word_idx, own_cells),
                (False, length, probe_idx[is_higher_cell], probe_cells[is_higher_cell]),
                (
                    False,
                    length - 1,
                    *cell_indexes.get(length - 1, _SINGLE_CELL_INDEX).in_reach(
                        words, 1, 0
                    ),
                ),
            ):
                constant_cols = {
                    "own": np.full(len(cell_ids), is_own),
                    "length": np.full(len(cell_ids), cell_length),
                }
                yield {
                    **constant_cols,
                    "cell": cell_ids,
                    "word": rows["word"].take(row_idx),
                    "n": rows["n"].take(row_idx),
                }


def _split_skewed_cells(routed: DataFrame, letters_per_cell: int) -> DataFrame:
    """Salt cells that the tree cannot split, such as those full of anagrams, with ``own_part`` and ``visiting_part``.

    A word in its own cell is indexed in one ``own_part`` and probes the later ones; words from other cells probe them
    all. Probe words get one ``visiting_part``, and indexed words are replicated to every ``visiting_part``, so each
    pair is still compared only once.
    """

    def count_parts(condition: Column, cells_per_part: int) -> Column:
        total_letters = F.sum(F.when(condition, F.length("word")))
        return F.least(
            F.ceil(total_letters / (cells_per_part * letters_per_cell)),
            F.count_if(condition),
        )

    is_own = F.col("own")
    word_hash = F.xxhash64("word", "cell")
    part_counts = routed.groupBy(*_CELL_KEY).agg(
        count_parts(is_own, _OWN_CELLS).alias("own_parts"),
        count_parts(F.lit(True), _VISITING_CELLS).alias("visiting_parts"),
    )
    own_salt = F.pmod(word_hash, F.col("own_parts"))
    probe_salt = F.pmod(F.hash(word_hash), F.col("visiting_parts"))
    probe_salts = F.when(
        is_own, F.sequence(F.lit(0), F.col("visiting_parts") - 1)
    ).otherwise(F.array(probe_salt))
    return (
        routed.join(part_counts.filter("own_parts > 0"), _CELL_KEY)
        .withColumn(
            "own_part",
            F.explode(
                F.sequence(
                    F.when(is_own, own_salt).otherwise(0), F.col("own_parts") - 1
                )
            ),
        )
        .withColumn("own", is_own & (F.col("own_part") == own_salt))
        .withColumn("visiting_part", F.explode(probe_salts))
        .drop("own_parts", "visiting_parts")
    )


def _compute_neighbour_stats(rows: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each word with neighbours in this part of a cell."""
    length = rows["length"][0].as_py()
    is_first_part = rows["visiting_part"][0].as_py() == 0
    is_longer = pc.utf8_length(pc.field("word")) > length
    is_own = pc.field("own")
    groups = [
        rows.filter(condition)
        for condition in (is_own, ~is_own & ~is_longer, is_longer)
    ]
    indexed, *probes = (
        to_code_points(group["word"].combine_chunks(), word_length)
        for group, word_length in zip(groups, (length, length, length + 1), strict=True)
    )
    rows = pa.concat_tables(groups)
    rank_order = pc.sort_indices(
        rows, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    rank = np.argsort(rank_order)
    n_near = np.zeros(len(rows), np.int64)
    best_rank = np.full(len(rows), len(rows))
    for pair in (
        find_single_edit_pairs(indexed, probes, is_first_part) if len(indexed) else ()
    ):
        for word_idx, neighbour_idx in (pair, pair[::-1]):
            np.add.at(n_near, word_idx, 1)
            np.minimum.at(best_rank, word_idx, rank[neighbour_idx])
    matched_idx = np.flatnonzero(n_near)
    words = rows["word"].take(matched_idx)
    forms = rows.take(rank_order[best_rank[matched_idx]])
    return pa.table(
        {
            "word": words,
            "n_near": n_near[matched_idx],
            "form_n": forms["n"],
            "form": forms["word"],
        }
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
    letters_per_cell: int = 1 << 18,
) -> DataFrame:
    """Group variants among the ``word`` values with at least ``min_length`` code points and ``min_count`` occurrences.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. Returns each ``word``
    with its ``form``, ``root``, count ``n``, neighbour count ``n_near`` and ``form_n``. The form is the most frequent
    neighbour, with ties broken by code point order, or null if that neighbour is not at least ``dominance`` times as
    frequent as the word. The root is the end of the chain of forms. ``letters_per_cell`` bounds the task size and
    does not affect the result.

    Null and empty words are dropped, word length is unlimited, and other columns are ignored. Empty input returns an
    empty result. Each task holds one count per word and distinct letter, which suits alphabetic scripts.
    """
    if dominance <= 1:
        raise ValueError(
            f"A dominance of {dominance} would let two words be each other's form."
        )
    spark = occurrences.sparkSession
    word_counts = (
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    with workspace(spark) as scratch:
        words = scratch.stage(
            word_counts.filter(F.col("n") >= min_count).withColumn(
                "length", F.length("word")
            )
        )
        letters_per_partition = (
            words.agg(F.sum("length")).first()[0] or 0
        ) // get_shuffle_partitions(words)
        letters_per_cell = min(
            letters_per_cell, max(letters_per_partition, _MIN_CELL_SIZE)
        )
        cell_indexes_bc = spark.sparkContext.broadcast(
            _build_cell_indexes(words, letters_per_cell)
        )
        schema = "own boolean, length int, cell int, word string, n long"
        routed = scratch.stage(
            map_partitions(
                words,
                lambda chunks: _route_to_cells(chunks, cell_indexes_bc.value),
                schema,
            )
        )
        cell_parts = _split_skewed_cells(routed, letters_per_cell).groupBy(
            *_CELL_KEY, "own_part", "visiting_part"
        )
        best_form = F.min_by(
            F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form")
        )
        partial_stats = cell_parts.applyInArrow(
            _compute_neighbour_stats, _NEIGHBOUR_STATS_SCHEMA
        ).groupBy("word")
        word_stats = words.join(
            partial_stats.agg(F.sum("n_near").alias("n_near"), best_form.alias("best")),
            "word",
            "left",
        )
        with_forms = word_stats.withColumn(
            "best",
            F.when(F.col("best.form_n") >= dominance * F.col("n"), F.col("best")),
        )
        variants = stage(
            with_forms.fillna({"n_near": 0}).select("word", "n", "n_near", "best.*")
        )
    roots = project(
        find_chain_roots(project(variants, node="word", parent="form")),
        word="node",
        root="origin",
    )
    return variants.join(roots, "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
