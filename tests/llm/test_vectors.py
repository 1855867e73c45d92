"""Test vector search and hard negative mining against a brute-force Python reference. All vectors are synthetic."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.negatives import (
    MiningRule,
    hard_negatives,
    pack_keys,
    sweep,
    unpack_key,
)
from chartloom.llm.search import nearest_neighbours, search
from chartloom.llm.vectors import TileGrid, top_k_indices, quantize
from tests.support import get_physical_plan

SMALL_INTS = st.integers(-3, 6)
LONGS = st.integers(-(2**63), 2**63 - 1)
CONFLICTING_COLUMNS = [
    "vector",
    "score",
    "rank",
    "top",
    "task",
    "other",
    "asks",
    "limits",
    "row",
    "count",
    "query_id",
]

INVALID_ROWS = [
    (None, [1.0], 1),
    (-1, None, 1),
    (-2, [1.0, None], 1),
    (-3, [math.nan], 1),
    (-4, [-math.inf, 0.0], 1),
]
EDGE_CASE_ROWS = [
    (-5, [], 1),
    (-6, [0.5] * 9, 0),
    (-7, [0.25], None),
    (-8, [0.1], 2),
    (-8, [0.1], 2),
    (-8, [0.2], 1),
]


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.selectExpr("*", *[f"'x' AS {name}" for name in CONFLICTING_COLUMNS])


def made_up(count, scale):
    """Generate coarse-valued vectors so that many scores tie. A third are duplicates, and half share a label."""
    rng = random.Random(count)
    vectors = [[rng.randint(-1, 3) * scale for _ in range(4)] for _ in range(count)]
    rows = [
        (3 * i, vectors[i if i % 3 else 0], rng.choice([0, 0, 1, 2]))
        for i in range(count)
    ]
    return rows + INVALID_ROWS + EDGE_CASE_ROWS


def reference_rankings(queries, rows, require_label=False):
    """Yield each query ID with the (score, ID, same label) of every other row, by descending score."""

    def quantize_valid_rows(input_rows):
        non_null_rows = (
            row
            for row in input_rows
            if None not in row[: 2 + require_label] and None not in row[1]
        )
        finite_rows = (row for row in non_null_rows if all(map(math.isfinite, row[1])))
        return dict(
            sorted(
                (vec_id, ([math.floor(256 * x) for x in vector], label or 0))
                for vec_id, vector, label in finite_rows
            )
        )

    def clamped_dot_product(a, b):
        return max(
            min(sum(x * y for x, y in zip(a, b, strict=False)), 2**63 - 1), -(2**63)
        )

    corpus = quantize_valid_rows(rows)
    for query_id, (query_vector, query_label) in sorted(
        quantize_valid_rows(queries).items()
    ):
        scored = [
            (clamped_dot_product(query_vector, vector), vec_id, query_label == label)
            for vec_id, (vector, label) in corpus.items()
        ]
        yield query_id, sorted(
            (row for row in scored if row[1] != query_id),
            key=lambda row: (-row[0], row[1]),
        )


def reference_hard_negatives(anchor, ranking, rule):
    for positive_score, positive_id, _ in [row for row in ranking if row[2]][
        : rule.positives
    ]:
        candidates = [
            row
            for row in ranking
            if not row[2]
            and rule.percent * positive_score <= 100 * row[0] <= 100 * positive_score
        ]
        for rank, (negative_score, negative_id, _) in enumerate(
            candidates[: rule.negatives], 1
        ):
            yield anchor, positive_id, rank, negative_id, positive_score, negative_score


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(SMALL_INTS, min_size=6, max_size=6), max_size=5),
    st.integers(1, 8),
)
def test_top_k_breaks_ties_by_lowest_index(rows, k):
    expected = [
        sorted(sorted(range(6), key=lambda column: -row[column])[:k]) for row in rows
    ]
    assert (
        top_k_indices(np.array(rows, np.float32).reshape(-1, 6), k).tolist() == expected
    )


@pytest.mark.parametrize(
    ("count", "size", "arithmetic"),
    [
        (150, 0.01, np.float32),
        (60, 1000.003, np.float64),
        (60, 3_000_000.003, object),
        (20_000, 0.01, np.float32),
    ],
)
def test_search_matches_brute_force(spark, count, size, arithmetic):
    rows = made_up(count, size)
    queries = [
        *rows[: count : count // 20],
        *INVALID_ROWS,
        *EDGE_CASE_ROWS,
        (1, [size] * 4, 0),
    ]
    options = {"components_per_side": 9 * 25, "fan_in": 2} if count < 1000 else {}
    result_df = search(table(spark, queries), table(spark, rows), **options)
    assert sorted(map(tuple, result_df.collect())) == [
        (query_id, rank, vec_id, score)
        for query_id, ranking in reference_rankings(queries, rows)
        for rank, (score, vec_id, _) in enumerate(ranking[:5], 1)
    ]
    assert "Broadcast" not in get_physical_plan(result_df)
    vectors_df = quantize(table(spark, rows), 256)
    assert TileGrid.of(vectors_df, vectors_df).arithmetic is arithmetic


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    df = table(spark, [(0, [1.0], 0), (1, [-1.0], 0), (2, [], 0)])
    assert sorted(map(tuple, search(df.filter("vec_id = 0"), df).collect())) == [
        (0, 1, 2, 0),
        (0, 2, 1, -65536),
    ]


def test_tile_size_is_bounded_on_both_sides(spark):
    vectors_df = quantize(table(spark, made_up(1000, 0.01)), 256)
    assert TileGrid.of(
        vectors_df.limit(250), vectors_df, components_per_side=9 * 100
    ) == TileGrid(3, 11, 9, 128)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(SMALL_INTS | LONGS, SMALL_INTS | LONGS, LONGS), min_size=1))
def test_keys_sort_by_anchor_then_descending_score_then_id(pairs):
    packed = pack_keys(*np.array(pairs, np.int64).T)
    keys = sorted(packed[offset : offset + 24] for offset in range(0, len(packed), 24))
    assert [unpack_key(key) for key in keys] == sorted(
        pairs, key=lambda pair: (pair[0], -pair[1], pair[2])
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 1), SMALL_INTS, st.booleans()), max_size=40),
    st.builds(
        MiningRule,
        st.integers(1, 3),
        st.integers(1, 3),
        st.sampled_from([0, 50, 80, 100]),
    ),
)
def test_sweep_matches_filtering_each_score_window(pairs, rule):
    rows = sorted(
        (anchor, -score, vec_id, same_label)
        for vec_id, (anchor, score, same_label) in enumerate(pairs)
    )
    keyed_rows = (
        (pack_keys([anchor], [-negated_score], [vec_id]), same_label)
        for anchor, negated_score, vec_id, same_label in rows
    )
    rankings = {
        anchor: [(-row[1], *row[2:]) for row in rows if row[0] == anchor]
        for anchor in (0, 1)
    }
    expected = [
        row
        for anchor, ranking in rankings.items()
        for row in reference_hard_negatives(anchor, ranking, rule)
    ]
    assert sorted(sweep(keyed_rows, rule)) == sorted(expected)


def test_sweep_yields_before_consuming_all_rows_for_an_anchor():
    huge_stream = (
        (pack_keys([1], [10**12 - vec_id], [vec_id]), vec_id == 0)
        for vec_id in range(10**12)
    )
    assert next(sweep(huge_stream, MiningRule())) == (1, 0, 1, 1, 10**12, 10**12 - 1)


@pytest.mark.parametrize(
    ("count", "size", "rule"),
    [
        (150, 0.01, MiningRule()),
        (60, 3_000_000.003, MiningRule(2, 7, 30)),
        (20_000, 0.01, MiningRule()),
    ],
)
def test_hard_negative_mining_matches_brute_force(spark, count, size, rule):
    rows = made_up(count, size)
    anchors = [
        *rows[: count : count // 20],
        *INVALID_ROWS,
        *EDGE_CASE_ROWS,
        (1, [size] * 4, 9),
    ]
    options = {"components_per_side": 9 * 25} if count < 1000 else {}
    result_df = hard_negatives(
        table(spark, anchors), table(spark, rows), rule, **options
    )
    expected = [
        row
        for anchor, ranking in reference_rankings(anchors, rows, True)
        for row in reference_hard_negatives(anchor, ranking, rule)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected) != []


@pytest.mark.parametrize("operator", [search, hard_negatives])
def test_returns_no_rows_when_either_input_is_empty(spark, operator):
    df = table(spark, made_up(5, 0.1))
    empty_df = table(spark, [])
    assert [
        operator(*inputs).count()
        for inputs in ((df, empty_df), (empty_df, df), (empty_df, empty_df))
    ] == [0, 0, 0]


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="percentage"):
        MiningRule(percent=120)
    with pytest.raises(ValueError, match="at least one entry"):
        search(table(spark, []), table(spark, []), k=0)
