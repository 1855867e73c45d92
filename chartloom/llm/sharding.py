"""Uniform random shuffle into shards with balanced row counts. Rows are processed only by built-in Spark functions.

Implements Gustedt's method ("Randomized permutations in a coarse grained parallel environment", 2003). First, the
number of rows each source block sends to each destination is sampled from the distribution of a uniform permutation.
Each block then permutes its rows and distributes them according to these counts, and each destination permutes the
rows it receives. Block assignments and permutations are derived from row hashes, so task retries are deterministic.
"""

import json
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import project
from chartloom.llm.documents import deduplicate_by_id, read_corpus
from chartloom.sources.storage import stage


def sample_hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, n_draws: int
) -> int:
    """Sample the number of good items in ``n_draws`` draws without replacement. NumPy's sampler caps at 10**9 items."""
    low = max(0, n_draws - n_bad)
    high = min(n_good, n_draws)
    if low == high:
        return low
    # Truncate the tails: beyond this radius from the mean, the probability is below double-precision epsilon.
    mean = n_draws * n_good // (n_good + n_bad)
    radius = int(10 * mean**0.5) + 30
    counts = np.arange(
        max(low, mean - radius), min(high, mean + radius), dtype=np.float64
    )
    log_weights = np.zeros(len(counts) + 1)
    np.cumsum(
        np.log(
            (n_good - counts)
            * (n_draws - counts)
            / ((counts + 1) * (n_bad - n_draws + counts + 1))
        ),
        out=log_weights[1:],
    )
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return int(counts[0]) + int(
        np.searchsorted(cumulative, rng.random() * cumulative[-1])
    )


def sample_communication_matrix(
    source_sizes: list[int], destination_sizes: list[int], seed: int
) -> list[list[int]]:
    """Sample how many rows each source sends to each destination, given the row counts of both."""
    rng = np.random.default_rng(seed)
    capacities = list(destination_sizes)
    matrix = []
    for unassigned in source_sizes:
        later_capacity, row = sum(capacities), []
        for destination, capacity in enumerate(capacities):
            later_capacity -= capacity
            row.append(sample_hypergeometric(rng, capacity, later_capacity, unassigned))
            unassigned -= row[-1]
            capacities[destination] -= row[-1]
        matrix.append(row)
    return matrix


def _split_evenly(total: int, num_parts: int) -> list[tuple[int, int]]:
    return list(pairwise(total * part // num_parts for part in range(num_parts + 1)))


def _build_routing_table(
    spark: SparkSession, block_sizes: list[int], shards: int, seed: int
) -> DataFrame:
    """Map the rank ranges of each ``block`` to destinations: slot ranges of a ``shard`` starting at ``first_slot``."""
    slot_ranges = [
        {"shard": shard, "first_slot": first_slot, "size": end_slot - first_slot}
        for shard, (start, stop) in enumerate(_split_evenly(sum(block_sizes), shards))
        for first_slot, end_slot in _split_evenly(
            stop - start, -(-len(block_sizes) // shards)
        )
    ]
    matrix = sample_communication_matrix(
        block_sizes, [slot_range["size"] for slot_range in slot_ranges], seed
    )
    counts = F.from_json(
        F.lit(json.dumps(matrix, separators=",:")), "array<array<long>>"
    )
    slot_range = F.from_json(
        F.lit(json.dumps(slot_ranges)), "array<struct<shard: int, first_slot: long>>"
    )[F.col("to")]
    end_rank = F.sum("count").over(Window.partitionBy("block").orderBy("to"))
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(counts).alias("block", "counts"))
        .select("block", F.posexplode("counts").alias("to", "count"))
        .filter("count > 0")
        .transform(
            project,
            "block",
            first_rank=end_rank - F.col("count"),
            end_rank=end_rank,
            stretch=slot_range,
        )
    )


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, blocks: int = 256
) -> DataFrame:
    """Assign each row a uniformly random ``shard`` and a ``slot`` within it. Shard sizes differ by at most one row.

    Slots are consecutive and start at 0. The result depends only on the row values, ``seed`` and ``blocks``, the
    number of partitions that are permuted independently. The broadcast matrix has ``blocks`` rows and fewer than
    ``blocks + shards`` columns.

    Nulls are treated as ordinary values, and duplicate rows each get their own slot. Existing ``shard`` and ``slot``
    columns are replaced.
    """
    if shards < 1 or blocks < 1:
        raise ValueError("shards and blocks must be at least 1.")
    wrapped = df.drop("shard", "slot").select(F.struct("*").alias("row"))
    row_json = F.to_json("row")
    block_hash, *sort_keys = (
        F.xxhash64(F.lit(seed), F.lit(salt), row_json) for salt in range(3)
    )
    wrapped = project(
        wrapped,
        "row",
        block=F.pmod(block_hash, blocks).cast("int"),
        first=sort_keys[0],
        second=sort_keys[1],
    )
    block_sizes = dict(wrapped.groupBy("block").count().collect())
    routes = stage(
        _build_routing_table(
            df.sparkSession,
            [block_sizes.get(index, 0) for index in range(blocks)],
            shards,
            seed,
        )
    )
    slot_offset = (
        F.row_number().over(Window.partitionBy("stretch").orderBy("second", "first"))
        - 1
    )
    return (
        wrapped.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("block").orderBy("first", "second"))
            - 1,
        )
        .join(F.broadcast(routes), "block")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            "row.*",
            "stretch.shard",
            (F.col("stretch.first_slot") + slot_offset).alias("slot"),
        )
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, *extra_cols: str, seed: int = 0
) -> None:
    """Write shuffled documents to new ``shard=N`` partitions. Reading the files in name order yields slot order.

    Only the ids are permuted; the texts and ``extra_cols`` are joined back afterwards. Null and duplicate ids are
    handled by ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs, *extra_cols).drop("shard", "slot")
    sharded_docs = docs.join(
        assign_shards(docs.select("doc_id"), shards, seed), "doc_id"
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_manifest(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, with its ``size`` in bytes (including the separator) and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = project(
        read_corpus(spark, folder),
        "doc_id",
        size=F.length(text).cast("long") + 1,
        text_crc32=F.crc32(text),
    )
    # Shards are balanced by row count, so assignments are not stable when a shard is added and grown_shard is null.
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(stage(doc_metadata), shards).select(
        *doc_metadata.columns, strategy, "shard", "slot", grown_shard
    )
