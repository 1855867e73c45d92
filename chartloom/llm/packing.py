"""Pack documents into training sequences with little padding, splitting only those longer than a sequence.

The packing plan is computed once for the whole corpus from its length histogram. Each piece is then assigned a
position based on its rank among pieces of the same length.
"""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import project
from chartloom.llm import arrays
from chartloom.llm.documents import deduplicate_by_id, read_corpus
from chartloom.llm.packing_plan import Pattern, plan_packing
from chartloom.llm.runtime import Columns, map_chunks
from chartloom.llm.tokenization import BroadcastEncoder
from chartloom.operators.sizing import get_shuffle_partitions
from chartloom.sources.storage import stage

# Most pieces may be full length, so ranking within a length is salted to avoid skew. It uses this many salt buckets
# ("lanes"), or one per shuffle partition if that is more.
_MIN_LANES = 256

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 1024,
    terminator: int = 2,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``terminator``, and split it into pieces of at most ``capacity`` tokens.

    Only the first piece can be shorter than ``capacity``. Returns ``doc_id``, a 0-based ``piece`` index, its ``start``
    in the document, its ``length``, and its ``ids`` as little-endian 32-bit integers. A null text is treated as empty
    and yields only the terminator. Null and duplicate ids are handled as in ``deduplicate_by_id``; other columns are
    ignored.
    """
    encoder = BroadcastEncoder(docs.sparkSession, vocabulary, special_as_text=False)

    def encode_and_split(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.encode(chunk["text"], terminator)
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_idx = arrays.concat_ranges(0, piece_counts)
        bounds = np.append(
            0, offsets[doc_idx + 1] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        )
        return {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": bounds[:-1] - offsets[doc_idx],
            "length": np.diff(bounds),
            "ids": arrays.binary_array(ids, bounds * ids.itemsize),
        }

    return map_chunks(
        deduplicate_by_id(docs),
        encode_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
        2 << 20,
    )


def _build_placement_table(plan: Counter[Pattern]) -> pa.Table:
    """Build one row per run of equal lengths in a pattern, with its rank range, first sequence and first offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for length, run in groupby(pattern):
            run_size = len(list(run))
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + run_size * num_sequences,
                    run_size,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += run_size * num_sequences
            offset += run_size * length
        sequence_id += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece from ``tokenize_and_chunk`` a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are placed in a deterministic order
    based on ``doc_id`` and ``piece``. Existing ``sequence_id`` and ``offset`` columns are replaced; others are kept.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}."
        )
    # Safe to broadcast: the capacity bounds the number of patterns, and therefore the size of this table.
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_placement_table(plan_packing(histogram, capacity))
        )
    )

    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), max(_MIN_LANES, get_shuffle_partitions(pieces))
    )
    salted = project(pieces, "length", row=F.struct("*"), lane=salt)
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = project(
        salted.groupBy("length", "lane").count(), "length lane", before=preceding_count
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    return (
        salted.join(bucket_offsets, ["length", "lane"])
        .withColumn("rank", F.col("before") + rank_in_bucket)
        .join(placements, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return project(
        sequences,
        "sequence_id",
        ids=ids,
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def packing_layout(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack a corpus into 1,024-token sequences and return each piece's position, with a checksum instead of its ids."""
    pieces = tokenize_and_chunk(read_corpus(spark, folder), vocabulary=vocabulary)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
