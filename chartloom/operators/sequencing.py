"""Skew-tolerant row numbers and lag/lead values within groups of any size.

A window function processes each group in one task, which fails when a walk-in "house" patient accounts for a third
of a table. Such hot groups are range-partitioned into sorted blocks, each processed by its own task, and a summary
row per block propagates counts and values across block boundaries. The result matches a plain window function.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName
from chartloom.operators.sizing import find_hot_groups, is_small, get_shuffle_partitions
from chartloom.sources.storage import ScratchSpace, stage


def with_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``ordinal``, the 1-based row number within each group of ``keys``, ordered by ``order_by``.

    ``previous`` maps new column names to existing columns, and gives each row the last non-null value
    before it. ``following`` gives each row the next row's value, and only supports columns that are never null.
    """
    previous, following = previous or {}, following or {}

    def apply_window(input_df: DataFrame) -> DataFrame:
        numbered_df = input_df.withColumn(
            "ordinal", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return _with_neighbours(numbered_df, keys, order_by, previous, following)

    # Skew detection reads only the key columns.
    hot_key_hashes = [] if is_small(df) else find_hot_groups(df, keys)
    if not hot_key_hashes:
        return apply_window(df)
    is_hot = F.xxhash64(*keys).isin(hot_key_hashes)
    with ScratchSpace(df.sparkSession) as scratch:
        blocks = _range_partition_rows(scratch.stage(df.filter(is_hot)), keys, order_by)
    return apply_window(df.filter(~is_hot)).unionByName(
        _with_cross_block_neighbours(blocks, keys, previous, following)
    )


def _with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "*",
        *[
            F.last(column, ignorenulls=True).over(preceding_window).alias(name)
            for name, column in previous.items()
        ],
        *[
            F.lead(column).over(window).alias(name)
            for name, column in following.items()
        ],
    )


def _range_partition_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows, and record each row's block and its position in it.

    The source partition ID breaks ties, so runs of identical rows are also split; unlike a random salt, it is
    stable across task retries. Staging ensures that all readers see the same sampled range boundaries.
    """
    return stage(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(df), *keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_block": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
        .drop("_origin")
    )


def _with_cross_block_neighbours(
    blocks: DataFrame,
    keys: Sequence[str],
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    position = F.col("_position")
    block_summaries = blocks.groupBy(*keys, "_block").agg(
        F.count("*").alias("_rows"),
        F.min(position).alias("_first"),
        *[
            F.max_by(c, F.when(F.isnotnull(c), position)).alias(f"_edge_{name}")
            for name, c in previous.items()
        ],
        *[
            F.min_by(c, position).alias(f"_edge_{name}")
            for name, c in following.items()
        ],
    )
    neighbour_cols = [*previous, *following]
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_block"))
    carryover_df = _with_neighbours(
        block_summaries,
        keys,
        ["_block"],
        {f"_carry_{name}": f"_edge_{name}" for name in previous},
        {f"_carry_{name}": f"_edge_{name}" for name in following},
    ).select(
        F.struct(*keys, "_block").alias("_piece"),
        (cumulative_rows - F.col("_rows") - F.col("_first") + 1).alias("_shift"),
        *[f"_carry_{name}" for name in neighbour_cols],
    )
    # Safe to broadcast: there are at most (blocks + hot groups) summaries, each term capped by the shuffle partition count.
    return (
        _with_neighbours(blocks, [*keys, "_block"], ["_position"], previous, following)
        .withColumn("_piece", F.struct(*keys, "_block"))
        .join(F.broadcast(carryover_df), "_piece")
        .withColumn("ordinal", (position + F.col("_shift")).cast("int"))
        .withColumns(
            {name: F.coalesce(name, f"_carry_{name}") for name in neighbour_cols}
        )
        .drop("_block", "_position", *carryover_df.columns)
    )
