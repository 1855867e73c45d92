"""Exact top-k inner product search using tiled matrix products, per-tile partial selection and a tree merge."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm import arrays
from chartloom.llm.documents import read_corpus
from chartloom.llm.runtime import Columns
from chartloom.llm.vectors import (
    COMPONENTS_PER_SIDE,
    EXCLUDED_SCORE,
    TileGrid,
    TopKAccumulator,
    VectorBatch,
    quantize,
    iter_tile_scores,
)

# Number of top-k lists combined at each node of the merge tree.
FAN_IN = 32

# Scores are stored bitwise inverted, so an ascending sort puts the highest score first and breaks ties by id.
_TOP_K_SCHEMA = (
    "query_id long, node long, top array<struct<inverted: long, vec_id: long>>"
)


def _search_shard(
    queries: VectorBatch, shard: VectorBatch, number: int, k: int, same_label: bool
) -> Columns:
    accumulator = TopKAccumulator(queries, k)
    for tile, scores in iter_tile_scores(queries, shard):
        if same_label:
            scores[queries.labels[:, None] != tile.labels] = EXCLUDED_SCORE
        accumulator.offer(scores, tile.ids)
    query_idx, score, vec_id = accumulator.entries()
    entries = pa.StructArray.from_arrays([~score, vec_id], ["inverted", "vec_id"])
    top_k = arrays.list_array(
        entries, np.searchsorted(query_idx, np.arange(len(queries.ids) + 1))
    )
    return {
        "query_id": queries.ids,
        "node": np.full(len(queries.ids), number),
        "top": top_k,
    }


def search_top_k(
    grid: TileGrid,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    same_label: bool = False,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Search quantized vectors, returning each ``query_id``'s ``top`` list of ``score`` and ``vec_id``, best first.

    Each shard produces one list per query. Every level of the merge tree combines ``fan_in`` lists into one, so no
    group holds more than ``fan_in * k`` entries, regardless of the number of shards.
    """
    if k < 1 or fan_in < 2:
        raise ValueError(
            f"A list needs at least one entry and a merge two lists, not {k} and {fan_in}."
        )
    top_k_df = grid.map(
        queries,
        candidates,
        partial(_search_shard, k=k, same_label=same_label),
        _TOP_K_SCHEMA,
    )
    num_nodes = grid.shards
    while num_nodes > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k)
        top_k_df = top_k_df.groupBy(
            "query_id", F.expr(f"node DIV {fan_in} AS node")
        ).agg(merged.alias("top"))
        num_nodes = -(-num_nodes // fan_in)
    decoded = F.transform(
        "top",
        lambda entry: F.struct(
            F.bitwise_not(entry.inverted).alias("score"), entry.vec_id
        ),
    )
    return top_k_df.select(
        "query_id",
        decoded.cast("array<struct<score: long, vec_id: long>>").alias("top"),
    )


def search(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 5,
    scale: float = 256,
    components_per_side: int = COMPONENTS_PER_SIDE,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return up to ``k`` rows of ``embeddings`` with the highest inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``. Components are quantized to ``floor(scale * x)``, so scores are
    exact. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and a query
    never matches the row with its own id. ``components_per_side`` and ``fan_in`` affect only the execution plan.

    Rows with a null id or vector, or a null or non-finite component, are dropped; duplicate ids and other columns are
    handled by ``quantize``. Shorter vectors are zero-padded, so an empty vector scores 0. Scores are clamped to the
    range of a long. If either input is empty, the result is empty.
    """
    query_vectors = quantize(queries, scale)
    candidates = quantize(embeddings, scale)
    top_k_df = search_top_k(
        TileGrid.of(query_vectors, candidates, components_per_side),
        query_vectors,
        candidates,
        k,
        fan_in=fan_in,
    )
    entries = top_k_df.select("query_id", F.posexplode("top"))
    return entries.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours in a corpus for each embedding whose id is divisible by 50."""
    embeddings = read_corpus(spark, folder, "embeddings")
    return search(embeddings.filter("vec_id % 50 = 0"), embeddings)
