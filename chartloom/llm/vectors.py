"""Exact inner products between query and corpus vectors, using tiled matrix multiplication.

Queries are partitioned into blocks and corpus vectors into shards, both by a hash of the id, so frequent labels or
duplicate vectors cannot cause skew. Each task multiplies one block by one shard in cache-sized tiles. Neither side
is broadcast or collected.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm import arrays
from chartloom.llm.runtime import Columns, map_partitions
from chartloom.sources.storage import stage

# Approximate maximum number of vector components per block or shard: 64 MB in single precision.
COMPONENTS_PER_SIDE = 1 << 24

# Smaller shards are not worth the task overhead, unless the memory limit above requires them.
_MIN_SHARD_SIZE = 256

_TILE_QUERIES, _TILE_ROWS = 256, 2048

_INTEGER_TYPE_BOUNDS = {
    "tinyint": 1 << 7,
    "smallint": 1 << 15,
    "int": 1 << 31,
    "bigint": 1 << 64,
}
_INT64_INFO = np.iinfo(np.int64)

# Sentinel score for pairs that are excluded from the results.
EXCLUDED_SCORE = -np.inf


def quantize(embeddings: DataFrame, scale: float, labelled: bool = False) -> DataFrame:
    """Quantize components to ``floor(scale * x)`` and return a staged table of ``vec_id``, ``vector`` and ``label``.

    Rows with a null id, a null ``embedding`` or a null or non-finite component are dropped. If ``labelled`` is set,
    rows with a null label are dropped too; otherwise every label is 0. The remaining rows are deduplicated by id,
    keeping the greatest vector, then the greatest label. Extra columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    quantized = stage(
        embeddings.filter(F.forall(components, lambda x: F.abs(x) < float("inf")))
        .select(
            F.col("vec_id").cast("long"),
            F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
            (F.col("label") if labelled else F.lit(0)).cast("long").alias("label"),
        )
        .dropna(subset=["vec_id", "label"])
    )
    if quantized.groupBy("vec_id").count().filter("count > 1").count() == 0:
        return quantized
    return stage(
        quantized.groupBy("vec_id")
        .agg(F.max(F.struct("vector", "label")).alias("row"))
        .select("vec_id", "row.*")
    )


class VectorBatch(NamedTuple):
    """Vectors sorted by id and stored as the rows of ``matrix``. Query batches may also include ``limits``."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    limits: pa.Array

    def pieces(self, size: int) -> Iterator[Self]:
        """Yield consecutive slices of at most ``size`` vectors."""
        for start in range(0, len(self.ids), size):
            yield self._make(field[start : start + size] for field in self)


def iter_tile_scores(
    queries: VectorBatch, shard: VectorBatch
) -> Iterator[tuple[VectorBatch, np.ndarray]]:
    """Yield each tile of the shard with its scores, one row per query. Self-matches get ``EXCLUDED_SCORE``."""
    for tile in shard.pieces(_TILE_ROWS):
        scores = queries.matrix @ tile.matrix.T
        if scores.dtype == object:
            scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        _, query_idx, tile_idx = np.intersect1d(
            queries.ids, tile.ids, assume_unique=True, return_indices=True
        )
        scores[query_idx, tile_idx] = EXCLUDED_SCORE
        yield tile, scores


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, in column order. Ties go to the lowest index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k]
    row, column = np.nonzero(scores >= threshold[:, None])
    is_tied = scores[row, column] == threshold[row]
    free_slots = k - np.bincount(row[~is_tied], minlength=len(scores))
    selected = ~is_tied
    selected[is_tied] = (
        arrays.concat_ranges(0, np.bincount(row[is_tied], minlength=len(scores)))
        < free_slots[row[is_tied]]
    )
    return column[selected].reshape(len(scores), k)


class TopKAccumulator:
    """Running top ``k`` ``scores`` and their ``ids`` for each query. Tiles must be added in id order."""

    def __init__(self, queries: VectorBatch, k: int) -> None:
        self.scores = np.full(
            (len(queries.ids), k), EXCLUDED_SCORE, queries.matrix.dtype
        )
        self.ids = np.zeros(self.scores.shape, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a tile's top scores, updating only the queries it improves (few, after the first tiles)."""
        k = self.ids.shape[1]
        improved = np.flatnonzero(scores.max(axis=1) > self.scores[:, -1])
        columns = top_k_indices(scores[improved], k)
        merged_scores = np.hstack(
            (self.scores[improved], scores[improved[:, None], columns])
        )
        merged_ids = np.hstack((self.ids[improved], ids[columns]))
        top_idx = np.argsort(-merged_scores, axis=1, kind="stable")[:, :k]
        self.scores[improved] = np.take_along_axis(merged_scores, top_idx, axis=1)
        self.ids[improved] = np.take_along_axis(merged_ids, top_idx, axis=1)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, score and id of every entry, ordered by query and then descending score."""
        query_idx, rank = np.nonzero(self.scores > EXCLUDED_SCORE)
        return (
            query_idx,
            self.scores[query_idx, rank].astype(np.int64),
            self.ids[query_idx, rank],
        )


@dataclass(frozen=True)
class TileGrid:
    """Task grid of ``blocks`` by ``shards``, with the maximum vector ``width`` and ``largest`` absolute component."""

    blocks: int
    shards: int
    width: int
    largest: int

    @classmethod
    def of(
        cls,
        queries: DataFrame,
        rows: DataFrame,
        components_per_side: int = COMPONENTS_PER_SIDE,
    ) -> Self:
        """Build the coarsest grid that bounds task memory and uses all cores, since finer grids shuffle more data."""
        extrema = [
            F.abs(func("vector").cast("decimal(20)"))
            for func in (F.array_min, F.array_max)
        ]
        combined = queries.select("vector", F.lit(True).alias("asks")).union(
            rows.select("vector", F.lit(False))
        )
        aggs = (
            F.count_if("asks"),
            F.count_if(~F.col("asks")),
            F.max(F.size("vector")),
            F.max(F.greatest(*extrema)),
        )
        n_queries, n_rows, width, max_abs = (
            int(value or 1) for value in combined.agg(*aggs).first()
        )
        max_vectors = max(components_per_side // width, 1)
        n_blocks = -(-n_queries // max_vectors)
        target_shards = -(
            -rows.sparkSession.sparkContext.defaultParallelism // n_blocks
        )
        return cls(
            n_blocks,
            max(
                -(-n_rows // max_vectors), min(target_shards, n_rows // _MIN_SHARD_SIZE)
            ),
            width,
            max_abs,
        )

    @property
    def arithmetic(self) -> type:
        """The fastest dtype that represents every partial sum of an inner product exactly."""
        bound = self.width * self.largest**2
        return (
            np.float32
            if bound <= 1 << 24
            else np.float64 if bound <= 1 << 53 else object
        )

    def map(
        self,
        queries: DataFrame,
        rows: DataFrame,
        func: Callable[[VectorBatch, VectorBatch, int], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func(query_tile, shard, shard_id)`` to every combination of query tile and shard."""

        def replicate_to_tasks(vectors: DataFrame, is_query: bool) -> DataFrame:
            n_buckets, n_replicas = (
                (self.blocks, self.shards) if is_query else (self.shards, self.blocks)
            )
            bucket = F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")
            block, shard = (
                (bucket, F.col("other")) if is_query else (F.col("other"), bucket)
            )
            int_type = next(
                name
                for name, limit in _INTEGER_TYPE_BOUNDS.items()
                if self.largest < limit
            )
            downcast = vectors.withColumns(
                {
                    "vector": F.col("vector").cast(f"array<{int_type}>"),
                    "asks": F.lit(is_query),
                }
            )
            replicated = downcast.withColumn(
                "other", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            return replicated.withColumn("task", block * self.shards + shard).drop(
                "other"
            )

        def process_partition(
            batch_iter: Iterator[pa.RecordBatch],
        ) -> Iterable[Columns]:
            if batches := list(batch_iter):
                table = pa.Table.from_batches(batches)
                block, shard = (
                    self._vectors(table.filter(pc.field("asks") == is_query))
                    for is_query in (True, False)
                )
                shard_id = table["task"][0].as_py() % self.shards
                yield from (
                    func(query_tile, shard, shard_id)
                    for query_tile in block.pieces(_TILE_QUERIES)
                )

        corpus = replicate_to_tasks(
            rows.withColumn("limits", F.lit(None).cast("array<long>")), is_query=False
        )
        combined = replicate_to_tasks(queries, is_query=True).unionByName(
            corpus, allowMissingColumns=True
        )
        return map_partitions(
            combined.repartitionById(self.blocks * self.shards, "task"),
            process_partition,
            schema,
        )

    def _vectors(self, table: pa.Table) -> VectorBatch:
        table = table.sort_by("vec_id")
        values, offsets = arrays.flatten_lists(table["vector"].combine_chunks())
        matrix = np.zeros((len(table), self.width), self.arithmetic)
        matrix[np.arange(self.width) < np.diff(offsets)[:, None]] = values.astype(
            self.arithmetic
        )
        return VectorBatch(
            table["vec_id"].to_numpy(),
            table["label"].to_numpy(),
            matrix,
            table["limits"].combine_chunks(),
        )
