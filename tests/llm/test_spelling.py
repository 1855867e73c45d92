"""Check spelling variant grouping against a brute-force pairwise comparison of synthetic words."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm import spelling
from chartloom.llm.edits import to_code_points, find_single_edit_pairs
from chartloom.llm.kd_tree import KdTree
from chartloom.llm.spelling import group_variants, extract_word_occurrences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    is_one_edit_apart,
    reference_variant_groups,
)
from tests.support import create_df, values

POINTS = st.lists(
    st.lists(st.integers(0, 3), min_size=4, max_size=4), min_size=1, max_size=40
)


def words_of_length(length):
    return st.lists(
        st.text("abé\U0001f642", min_size=length, max_size=length),
        unique=True,
        max_size=40,
    )


def flatten_pairs(batches):
    return sorted(
        pair
        for batch in batches
        for pair in zip(*(side.tolist() for side in batch), strict=True)
    )


@settings(deadline=None, database=None)
@given(
    POINTS, POINTS, st.integers(0, 2), st.integers(0, 2), st.sampled_from([8, 1 << 19])
)
def test_range_search_matches_linear_scan(
    points, queries, max_deficit, max_surplus, batch_size
):
    points, queries = np.array(points, np.int8), np.array(queries, np.int8)
    deltas = points[None] - queries[:, None]
    in_range = (np.maximum(-deltas, 0).sum(axis=2) <= max_deficit) & (
        np.maximum(deltas, 0).sum(axis=2) <= max_surplus
    )
    tree = KdTree.of(points, leaf_size=2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("chartloom.llm.kd_tree._COORDINATES_AT_ONCE", batch_size)
        assert flatten_pairs(
            tree.points_in_reach(queries, max_deficit, max_surplus)
        ) == flatten_pairs([np.nonzero(in_range)])
    assert [
        query
        for query, _ in flatten_pairs(tree.regions().leaves_in_reach(queries, 0, 0))
    ] == list(range(len(queries)))


def test_bounding_boxes_prune_nearly_all_leaves():
    points = (
        np.random.default_rng(0).multinomial(9, [1 / 20] * 20, 20_000).astype(np.int8)
    )
    tree = KdTree.of(points, leaf_size=4)
    assert len(
        flatten_pairs(tree.leaves_in_reach(points[:100], 1, 1))
    ) < 0.01 * 100 * np.sum(tree.left == 0)


@settings(deadline=None, database=None)
@given(words_of_length(3).filter(bool), words_of_length(4), st.booleans())
def test_single_edit_pairs_are_found_once_even_if_all_hashes_collide(
    short_words, long_words, force_collisions
):
    indexed_words = short_words[::2]
    probe_words = short_words[1::2]
    words = [*indexed_words, *probe_words, *long_words]
    expected = [
        (a, b)
        for a in range(len(indexed_words))
        for b in range(a, len(words))
        if is_one_edit_apart(words[a], words[b])
    ]
    batches = [
        to_code_points(pa.array(batch_words, pa.string()), length)
        for batch_words, length in (
            (indexed_words, 3),
            (probe_words, 3),
            (long_words, 4),
        )
    ]
    with pytest.MonkeyPatch.context() as patch:
        if force_collisions:
            patch.setattr("chartloom.llm.edits.mix", np.zeros_like)
        actual = flatten_pairs(
            find_single_edit_pairs(batches[0], batches[1:], among_themselves=True)
        )
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def occurrences(spark, counts):
    counts_df = create_df(spark, "word string, times int", list(counts.items()))
    return counts_df.selectExpr(
        "word",
        "explode(sequence(1, times)) AS n",
        "'x' AS length",
        "'x' AS form",
        "'x' AS cell",
    )


@pytest.mark.parametrize("letters_per_cell", [60, 1 << 18])
def test_variant_groups_match_brute_force(spark, letters_per_cell):
    rng = random.Random(0)
    words = {"".join(rng.choices("aabcdéÉ", k=rng.randint(4, 7))) for _ in range(1200)}
    words |= {"".join(letters) for letters in permutations("abcdé")} | {
        "a" * 5000,
        "a" * 5001,
        "a" * 4999 + "b",
    }
    counts = {word: rng.choice([2, 3, 3, 6, 6, 12, 24, 48]) for word in sorted(words)}
    result = group_variants(
        occurrences(spark, counts | {None: 9, "": 9}), letters_per_cell=letters_per_cell
    )
    expected = reference_variant_groups(counts)
    assert sorted(map(tuple, result.collect())) == expected
    assert any(root not in (word, form) for word, form, root, *_ in expected)


def test_variant_chain_and_tie_break_match_hand_computed_result(spark):
    counts = {
        "colour": 40,
        "collour": 20,
        "collor": 10,
        "collar": 20,
        "color": 21,
        "colors": 2,
        "alone": 3,
        "colo": 9,
    }
    assert values(
        group_variants(occurrences(spark, counts)), "word form root n n_near form_n"
    ) == [
        ("alone", None, "alone", 3, 0, None),
        ("collar", None, "collar", 20, 1, None),
        ("collor", "color", "color", 10, 3, 21),
        ("collour", "colour", "colour", 20, 2, 40),
        ("color", None, "color", 21, 2, None),
        ("colour", None, "colour", 40, 2, None),
    ]
    del counts["color"]
    assert ("collor", "collar") in values(
        group_variants(occurrences(spark, counts)), "word form"
    )


def test_skewed_anagram_cell_is_split_across_tasks(spark):
    words = ["".join(letters) for letters in permutations("abcdef")]
    routed_df = create_df(
        spark,
        "own boolean, length int, cell int, word string",
        [(True, 6, 0, word) for word in words],
    )
    partition_sizes = Counter(
        values(
            spelling._split_skewed_cells(routed_df, 6 * 20), "own_part visiting_part"
        )
    )
    assert len(partition_sizes) > 10 and max(partition_sizes.values()) < 240


def test_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    docs = documents(
        spark,
        {1: "ÉCOLE d'Été, x×y2Z Ārt", 2: "word " * 50_000, **EDGE_CASE_TEXTS},
        odd_rows=True,
    )
    actual = Counter(
        word for (word,) in extract_word_occurrences(docs).select("word").collect()
    )
    assert actual == Counter(
        {"word": 200_000, "one": 2}
        | dict.fromkeys("École d Été x×y z rt naïve text".split(), 1)
    )


def test_empty_table_and_invalid_dominance(spark):
    assert group_variants(extract_word_occurrences(documents(spark, {}))).count() == 0
    with pytest.raises(ValueError, match="dominance"):
        group_variants(occurrences(spark, {}), dominance=1)
