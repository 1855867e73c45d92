from collections import Counter
from functools import partial
from itertools import permutations
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from chartloom.concurrency import run_concurrently
from chartloom.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    sample_hypergeometric,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    sample_counts = Counter(sample_hypergeometric(rng, 5, 3, 4) for _ in range(20_000))
    expected_pmf = {
        successes: comb(5, successes) * comb(3, 4 - successes) / comb(8, 4)
        for successes in range(1, 5)
    }
    assert {
        successes: count / 20_000 for successes, count in sample_counts.items()
    } == pytest.approx(expected_pmf, abs=0.01)
    large_samples = [
        sample_hypergeometric(rng, 10**9, 99 * 10**9, 10**8) for _ in range(400)
    ]
    assert (np.mean(large_samples), np.std(large_samples)) == (
        pytest.approx(10**6, abs=200),
        pytest.approx(995, rel=0.15),
    )


def test_communication_matrix_has_given_row_and_column_sums():
    matrix = np.array(
        sample_communication_matrix([0, 700, 3, 297], [250, 0, 749, 1], seed=1)
    )
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        [0, 700, 3, 297],
        [250, 0, 749, 1],
    )


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark):
    def collect_assignments(df, seed):
        return {
            row.id: (row.shard, row.slot)
            for row in assign_shards(df, 8, seed, blocks=32).collect()
        }

    assignments = collect_assignments(spark.range(8003), seed=0)
    shard_sizes = Counter(shard for shard, _ in assignments.values())
    assert sorted(shard_sizes.values()) == [1000] * 5 + [1001] * 3
    assert sorted(assignments.values()) == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert (
        np.abs(
            np.corrcoef(
                [(row_id, *position) for row_id, position in assignments.items()],
                rowvar=False,
            )[0, 1:]
        ).max()
        < 0.04
    )
    assert collect_assignments(spark.range(8003).repartition(3), seed=0) == assignments
    assert (
        sum(
            position[0] == assignments[row_id][0]
            for row_id, position in collect_assignments(
                spark.range(8003), seed=1
            ).items()
        )
        < 1150
    )


def test_permutations_of_small_table_are_uniformly_distributed(spark):
    def sample_permutation(seed):
        rows = assign_shards(
            spark.range(3, numPartitions=1), 2, seed, blocks=2
        ).collect()
        return tuple(
            row.id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        )

    permutation_counts = Counter(
        run_concurrently(
            spark, [partial(sample_permutation, seed) for seed in range(36)]
        )
    )
    assert set(permutation_counts) == set(permutations(range(3)))
    # The 99th percentile of the chi-squared distribution with five degrees of freedom.
    assert sum((count - 6) ** 2 / 6 for count in permutation_counts.values()) < 15.09


def test_edge_case_rows_and_empty_table(spark):
    docs = documents(
        spark, EDGE_CASE_TEXTS | {1: generate_text(1, 100_000)}, odd_rows=True
    )
    docs = docs.selectExpr("*", "map(1, 2) AS rank", "'x' AS shard")
    rows = assign_shards(docs, 16, blocks=4).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in docs.collect()
    )
    assert len({row.shard for row in rows}) == 11 and {row.slot for row in rows} == {0}
    assert assign_shards(documents(spark, {}), 8, blocks=4).count() == 0


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 5) for doc_id in range(90)}
    write_shards(documents(spark, texts), str(tmp_path / "out"), 3, "source")
    files_by_shard = [
        sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        for shard in range(3)
    ]
    shards = [
        [row for file in files for row in pq.read_table(file).to_pylist()]
        for files in files_by_shard
    ]
    assert [[row["slot"] for row in rows] for rows in shards] == [list(range(30))] * 3
    assert {row["doc_id"]: row["text"] for rows in shards for row in rows} == texts
