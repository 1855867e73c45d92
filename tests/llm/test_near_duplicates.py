import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm import linking
from chartloom.llm.components import components
from chartloom.llm.jaccard import (
    choose_required_matches,
    find_similar_pairs,
    similarity_components,
)
from chartloom.llm.minhash import (
    MinHash,
    fingerprint,
    estimate_jaccard,
    minhash_components,
)
from chartloom.llm.words import compute_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    links,
    reference_connected_components,
    generate_text,
    shingles,
)


@pytest.fixture(scope="module")
def texts():
    """Build a corpus with near-threshold clusters, a transitive chain, a shared passage, duplicates and a long pair."""
    corpus = [
        apply_random_edits(generate_text(group, 60 + 40 * group), seed, seed % 6)
        for group in range(4)
        for seed in range(70)
    ]
    words = generate_text(10, 400).split()
    corpus += [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    corpus += [
        " ".join(generate_text(11, 44).split()[:count]) for count in (44, 34, 26)
    ]
    corpus += [
        f"{generate_text(12, 50)} {generate_text(seed, seed % 20)}"
        for seed in range(100, 160)
    ]
    corpus += [generate_text(13, 30)] * 20 + [
        generate_text(14, 40_000),
        apply_random_edits(generate_text(14, 40_000), 1, 500),
    ]
    random.Random(0).shuffle(corpus)
    return dict(enumerate(corpus)) | EDGE_CASE_TEXTS


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(linking, "CROWDED_KEY", 58)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbé\0\x1c \n\x0b", max_size=40), min_size=2, max_size=5
    ),
    st.integers(1, 5),
)
def test_shingle_hashes_preserve_set_sizes_and_overlaps(batch, width):
    hashes, offsets = compute_shingle_sets(pa.array(batch, pa.string()), width)
    actual = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    expected = [shingles(text, width) for text in batch]
    assert np.diff(offsets).tolist() == [len(shingle_set) for shingle_set in expected]
    assert [len(hash_set & actual[0]) for hash_set in actual] == [
        len(shingle_set & expected[0]) for shingle_set in expected
    ]


def test_prefixes_extend_only_while_posting_lists_are_cheap():
    frequencies = np.array([50] * 12 + [2, 90_000, 90_000] + [50] * 5)
    required_matches = choose_required_matches(
        np.array([500, 500, 500]),
        np.array([5, 1, 5]),
        frequencies,
        np.array([0, 12, 15, 20]),
    )
    assert required_matches.tolist() == [8, 1, 1]


@pytest.mark.parametrize("percent", [75, 50])
def test_components_match_brute_force(spark, texts, small_blocks, percent):
    result = similarity_components(
        documents(spark, texts, odd_rows=True), percent=percent
    )
    component_ids = reference_connected_components(texts, links(texts, percent))
    assert collect_by_id(result, "n_shingles", "component_id") == {
        doc_id: (len(shingles(texts[doc_id])), component_ids[doc_id])
        for doc_id in texts
    }


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts, small_blocks):
    pairs, members = find_similar_pairs(documents(spark, texts))
    representatives = collect_by_id(members, "representative")
    assert all(
        shingles(texts[doc_id]) == shingles(texts[representative_id])
        for doc_id, representative_id in representatives.items()
    )
    expected = links({doc_id: texts[doc_id] for doc_id in representatives.values()})
    assert sorted(pairs.collect()) == [
        (a, b, similarity) for (a, b), similarity in sorted(expected.items())
    ]


@pytest.fixture
def paired(small_blocks, monkeypatch):
    """Record the number of document pairs in the candidate block pairs of each search."""
    pair_counts = []
    candidate_blocks = linking._candidate_blocks

    def candidate_blocks_spy(blocked_df):
        block_sizes = dict(blocked_df.groupBy("block").count().collect())
        pair_counts.append(
            sum(
                block_sizes[left] * block_sizes[right]
                for left, right in candidate_blocks(blocked_df).collect()
            )
        )
        return candidate_blocks(blocked_df)

    monkeypatch.setattr(linking, "_candidate_blocks", candidate_blocks_spy)
    return pair_counts


@pytest.mark.parametrize("operator", [similarity_components, minhash_components])
def test_near_duplicate_cluster_is_connected_without_comparing_blocks(
    spark, paired, operator
):
    cluster = {
        seed: apply_random_edits(generate_text(1, 150), seed, 1) for seed in range(1500)
    }
    assert set(
        collect_by_id(operator(documents(spark, cluster)), "component_id").values()
    ) == {0}
    assert paired == [0]


def test_shared_template_yields_few_lsh_candidate_pairs(spark, paired):
    templated_texts = {
        seed: f"{generate_text(0, 130)} {generate_text(seed, 50)}"
        for seed in range(1, 1001)
    }
    assert collect_by_id(
        minhash_components(documents(spark, templated_texts)), "component_id"
    ) == {seed: seed for seed in templated_texts}
    assert paired[0] < len(templated_texts)


def test_templated_documents_are_paired_individually_and_only_with_enough_matches(
    spark, paired, monkeypatch
):
    monkeypatch.setattr(linking, "CROWDED_KEY", 256)
    rng = random.Random(0)
    templated_texts = {
        doc_id: " ".join(
            f"{generate_text(seed, 12)} name{rng.randrange(40)}" for seed in range(8)
        )
        for doc_id in range(600)
    }
    result = similarity_components(documents(spark, templated_texts))
    assert collect_by_id(result, "component_id") == reference_connected_components(
        templated_texts, links(templated_texts)
    )
    assert 0 < paired[0] < 0.03 * len(templated_texts) ** 2 / 2


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_components_are_independent_of_links_per_task(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("chartloom.llm.components.LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(-40, 80), 2)) for _ in range(70)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
        == expected
    )


@pytest.mark.parametrize("crowded_band", [4, 32])
def test_minhash_components_match_brute_force(
    spark, texts, small_blocks, monkeypatch, crowded_band
):
    monkeypatch.setattr("chartloom.llm.minhash.CROWDED_BAND", crowded_band)
    result = minhash_components(documents(spark, texts, odd_rows=True))
    assert collect_by_id(result, "component_id") == reference_connected_components(
        texts, links(texts)
    )


def test_signature_is_minimum_of_each_hash_function(monkeypatch):
    def splitmix(seed):
        value = seed * 0x9E3779B97F4A7C15 % 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    monkeypatch.setattr("chartloom.llm.minhash._SHINGLES_AT_ONCE", 17)
    hashes, offsets = compute_shingle_sets(
        pa.array([generate_text(1, 60), None, "one", generate_text(2, 9)]), 5
    )
    coefficients = [(splitmix(seed) | 1, splitmix(seed + 6)) for seed in range(1, 7)]
    assert MinHash(bands=2, rows=3).signatures(hashes, offsets).tolist() == [
        [
            min(
                ((a * x + b) % 2**64 >> 32 for x in doc_hashes.tolist()),
                default=2**32 - 1,
            )
            for a, b in coefficients
        ]
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]


def test_jaccard_estimate_approximates_exact_similarity(spark):
    pairs = [
        (
            generate_text(1, 300),
            apply_random_edits(generate_text(1, 300), n_edits, n_edits),
        )
        for n_edits in range(0, 100, 5)
    ]
    pairs += [
        (
            generate_text(1, 50_000),
            apply_random_edits(generate_text(1, 50_000), 1, 2000),
        ),
        (generate_text(1, 9), generate_text(2, 9)),
        ("a", None),
    ]
    pairs_df = spark.createDataFrame(
        [(None, *pair) for pair in [*pairs, (None, " ")]],
        "count int, text string, other string",
    )
    *estimates, both_empty = (
        fingerprint(pairs_df, "text", "other")
        .select(estimate_jaccard("text", "other"))
        .collect()
    )
    expected = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    assert [row[0] for row in estimates] == pytest.approx(expected, abs=0.15)
    assert (estimates[0][0], estimates[-1][0], both_empty[0]) == (1, 0, 1)


@pytest.mark.parametrize(
    "operator",
    [similarity_components, minhash_components, lambda df: fingerprint(df, "text")],
)
def test_empty_table(spark, operator):
    assert operator(documents(spark, {})).count() == 0
