"""Count the co-occurrences of item pairs across baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import project
from chartloom.operators.joins import lookup_required
from chartloom.operators.sequencing import with_ordinal
from chartloom.operators.sizing import get_shuffle_partitions
from chartloom.sources.storage import stage


def count_item_pairs(
    rows: DataFrame, basket: str, item: str, chunk_size: int = 256
) -> DataFrame:
    """Return one ``(item_a, item_b, baskets)`` row per pair of co-occurring items, with ``item_a < item_b``.

    Avoids a row-level self-join. Each basket's sorted items are collected into chunks of ``chunk_size``. Identical
    chunks are deduplicated and weighted by count, and their pairs are partially aggregated in the task that explodes
    them. For baskets with several chunks, the chunk pairs are repartitioned across the cluster. The work per task
    is therefore independent of basket size, and no basket generates more pairs than the result has rows.
    """
    ranked_df = with_ordinal(rows.select(basket, item).distinct(), [basket], [item])
    chunks_df = stage(
        ranked_df.groupBy(
            basket, F.floor((F.col("ordinal") - 1) / chunk_size).alias("chunk")
        ).agg(F.sort_array(F.collect_list(item)).alias("items"))
    )
    within_chunk_pairs_df = (
        chunks_df.groupBy("items")
        .count()
        .select("items", "count", F.posexplode("items").alias("position", "item_b"))
        .select(
            "count",
            "item_b",
            F.explode(F.slice("items", 1, F.col("position"))).alias("item_a"),
        )
    )
    lower_chunk = F.explode(F.sequence(F.lit(0), F.col("chunk") - 1))
    cross_chunk_pairs_df = (
        project(chunks_df.filter("chunk > 0"), basket, "chunk items", lower=lower_chunk)
        .transform(
            lookup_required,
            chunks_df,
            [basket, "lower"],
            [basket, "chunk"],
            lower_items="items",
        )
        .repartition(get_shuffle_partitions(rows), basket, "chunk", "lower")
        .select("lower_items", F.explode("items").alias("item_b"))
        .select(
            F.lit(1).alias("count"), "item_b", F.explode("lower_items").alias("item_a")
        )
    )
    return (
        within_chunk_pairs_df.union(cross_chunk_pairs_df)
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("baskets"))
    )
