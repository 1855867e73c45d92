"""Align the items in two versions of many lists by content, without relying on order or ids.

This avoids an all-pairs comparison. Exact matches, usually the vast majority, are paired by rank in a join. The
remaining items are reduced to the values found on both sides, and only those with enough shared values go on to
greedy matching.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import project
from chartloom.functions.json_values import to_json_document
from chartloom.operators import greedy_pairs
from chartloom.operators.joins import lookup_summary
from chartloom.operators.sequencing import with_ordinal
from chartloom.sources.storage import stage

cloudpickle.register_pickle_by_value(greedy_pairs)

_ITEM_KEY = ["list", "is_element", "place"]


def _pair_exact_matches(items: DataFrame) -> DataFrame:
    """Pair the n-th element with the n-th row that has identical members. Surplus items get a null partner."""
    ranked_df = with_ordinal(items, ["list", "is_element", "members"], ["place"])
    element_position, row_position = (
        F.min(F.when(is_side, F.col("place")))
        for is_side in (F.col("is_element"), ~F.col("is_element"))
    )
    return ranked_df.groupBy("list", "keys", "members", "ordinal").agg(
        element_position.alias("element"), row_position.alias("row")
    )


def _contenders(alone: DataFrame) -> DataFrame:
    """Return the candidates for partial matching with their ``cells``: ids of the members found on both sides.

    Rows with identical cells are interchangeable and are matched in position order, so each such group is capped at
    the list's element count. The data one task receives for a list is therefore bounded by its elements, regardless
    of how many rows it has.
    """
    member_count = F.size("members")
    member_key = ["list", "name", "value"]
    members_df = alone.select(
        *_ITEM_KEY, F.ceil(member_count / 2).alias("least"), F.posexplode("members")
    ).select("*", "col.*")
    first_occurrence = F.min(
        F.when(F.col("is_element"), F.shiftleft("place", 32) + F.col("pos"))
    )
    cell_ids_df = members_df.groupBy(*member_key).agg(
        first_occurrence.alias("cell"), F.every("is_element").alias("one_sided")
    )
    signed_cell_id = F.when(F.col("value") == "", F.bitwise_not("cell")).otherwise(
        F.col("cell")
    )
    item_cells_df = stage(
        lookup_summary(
            members_df,
            cell_ids_df.filter("NOT one_sided"),
            member_key,
            member_key,
            cell=signed_cell_id,
        )
        .filter("cell IS NOT NULL")
        .groupBy(*_ITEM_KEY, "least")
        .agg(F.sort_array(F.collect_set("cell")).alias("cells"))
        .filter("array_max(cells) >= 0 AND (size(cells) >= least OR NOT is_element)")
    )
    list_limits_df = (
        item_cells_df.filter("is_element")
        .groupBy("list")
        .agg(F.count("*").alias("most"), F.min("least").alias("fewest"))
    )
    ranked_df = with_ordinal(item_cells_df, ["list", "is_element", "cells"], ["place"])
    candidates_df = lookup_summary(
        ranked_df, list_limits_df, "list", "list", "most fewest"
    )
    return candidates_df.filter("ordinal <= most AND size(cells) >= fewest").select(
        *_ITEM_KEY, "cells", "least"
    )


def align_lists(elements: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match ``elements`` to ``rows`` within each list identified by ``keys``, using null-safe key equality.

    Both inputs need a zero-based ``place`` that is unique within its list, and ``members``, an array of structs with
    non-null string fields ``name`` and ``value``. Two items can match if their members are identical, or if at least
    half of the element's members match and at least one matching value is non-empty. Pairs are assigned greedily:
    exact matches first, then by most matching members, element position and row position. Each item is matched at
    most once, and duplicates are preserved.

    Returns the ``keys`` with the structs ``element`` and ``row``, one of which is null for an unmatched item.
    """

    def normalize_items(df: DataFrame, is_element: bool) -> DataFrame:
        list_key = F.struct(*keys)
        position_cols = {
            "is_element": F.lit(is_element),
            "place": F.col("place").cast("long"),
        }
        return project(
            df,
            keys=list_key,
            list=to_json_document(list_key),
            **position_cols,
            members=F.sort_array("members")
        )

    exact_pairs_df = stage(
        _pair_exact_matches(
            stage(normalize_items(elements, True).union(normalize_items(rows, False)))
        )
    )
    is_matched = F.isnotnull("element") & F.isnotnull("row")
    unmatched_cols = {
        "is_element": F.isnull("row"),
        "place": F.coalesce("element", "row"),
    }
    unmatched_df = project(
        exact_pairs_df.filter(~is_matched), "list keys members", **unmatched_cols
    )
    sorted_candidates_df = (
        _contenders(unmatched_df)
        .repartition("list")
        .sortWithinPartitions("list", "place")
    )
    partial_matches_df = sorted_candidates_df.mapInArrow(
        greedy_pairs.pair_lists, "list string, element long, row long"
    )

    # The pair id is the element's position. Unmatched rows get a negative id, which cannot collide with an element.
    row_matches_df = project(
        partial_matches_df,
        "list",
        is_element=F.lit(False),
        place="row",
        partner="element",
    )
    pair_id = F.when(F.col("is_element"), F.col("place")).otherwise(
        F.coalesce("partner", F.bitwise_not("place"))
    )
    item_struct = F.struct("place", "members")
    side_conditions = {"element": F.col("is_element"), "row": ~F.col("is_element")}
    remaining_pairs_df = (
        unmatched_df.join(row_matches_df, _ITEM_KEY, "left")
        .groupBy("keys", pair_id.alias("pair"))
        .agg(
            *[
                F.any_value(F.when(is_side, item_struct), True).alias(side)
                for side, is_side in side_conditions.items()
            ]
        )
    )
    exact_match_cols = {
        side: F.struct(F.col(side).alias("place"), "members")
        for side in side_conditions
    }
    return project(
        exact_pairs_df.filter(is_matched), "keys.*", **exact_match_cols
    ).union(remaining_pairs_df.select("keys.*", *side_conditions))
