"""Aggregate child rows into an ordered array per parent record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, col, alias_columns
from chartloom.functions.json_values import to_json_document
from chartloom.operators.sequencing import with_ordinal

ENTRIES_PER_PAGE = 10_000


def collect_ordered_list(
    order_by: Sequence[ColumnOrName], entry: ColumnOrName
) -> Column:
    """Aggregate a group's entries into an array sorted by ``order_by``, then by value, regardless of partitioning."""
    sort_keys = [
        col(sort_col).alias(f"_sort{index}") for index, sort_col in enumerate(order_by)
    ]
    return F.sort_array(
        F.collect_list(F.struct(*sort_keys, col(entry).alias("_entry")))
    )["_entry"]


def nest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    entry: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Group by ``keys`` and collect each group's sorted entries into the array column ``output_col``."""
    return df.groupBy(*keys).agg(
        collect_ordered_list(order_by, entry).alias(output_col)
    )


def page_number(page_size: int) -> Column:
    """Return the 1-based page number for a row's ``ordinal``."""
    return F.floor((F.col("ordinal") - 1) / page_size).cast("int") + 1


def nest_paginated(
    df: DataFrame, key: str, order_by: Sequence[str], entry: Column, output_col: str
) -> DataFrame:
    """Like ``nest``, for lists of any length: pages are sorted and collected in parallel, then concatenated."""
    numbered_df = with_ordinal(
        df.select(key, *order_by, entry.alias(output_col)),
        [key],
        [*order_by, output_col],
    )
    pages = nest(
        numbered_df.withColumn("page", page_number(ENTRIES_PER_PAGE)),
        [key, "page"],
        ["ordinal"],
        output_col,
        output_col,
    )
    return pages.groupBy(key).agg(
        F.flatten(collect_ordered_list(["page"], output_col)).alias(output_col)
    )


def build_json_pages(
    df: DataFrame, key: str, entry: Column, page_size: int = ENTRIES_PER_PAGE
) -> DataFrame:
    """Serialise rows with an ``ordinal`` to ``(key, page, size, entries)``, where ``entries`` is comma-separated JSON.

    Entries are serialised before grouping and no group exceeds ``page_size``, so the work of serialising
    and sorting a long list is spread across tasks.
    """
    serialised_df = df.select(
        key,
        "ordinal",
        page_number(page_size).alias("page"),
        to_json_document(entry).alias("_text"),
    )
    entries = F.array_join(collect_ordered_list(["ordinal"], "_text"), ",")
    return serialised_df.groupBy(key, "page").agg(
        *alias_columns(size=F.count("*"), entries=entries)
    )


def concat_pages(pages: DataFrame, key: str) -> DataFrame:
    """Concatenate the pages of each list to ``(key, size, entries)``, for consumers that need it as one value."""
    entries = F.array_join(collect_ordered_list(["page"], "entries"), ",")
    return pages.groupBy(key).agg(*alias_columns(size=F.sum("size"), entries=entries))


def json_array(entries: ColumnOrName) -> Column:
    """Wrap serialised entries in a JSON array. Null input produces an empty array."""
    return F.concat_ws("", F.lit("["), entries, F.lit("]"))
