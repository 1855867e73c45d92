"""Hierarchy reports that traverse parent links to any depth."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import case_when, is_true, project
from chartloom.functions.json_values import json_object
from chartloom.functions.records import (
    first_nonzero_id,
    is_nonzero_id,
    filter_not_deleted,
)
from chartloom.operators.graphs import find_ancestor_paths, find_chain_roots
from chartloom.operators.joins import lookup, lookup_summary
from chartloom.operators.sequencing import with_ordinal
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import stage


def item_category_rollup(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Find each item's root and roll up prescription, order and chart entry counts over the item's subtree.

    ``chain`` is 'rooted', 'broken' (a parent does not exist) or 'loop'. The large tables are aggregated to one count
    per item in a single pass, so later steps scale with the size of the item dictionary.
    """
    snapshot = open_snapshot(spark, source)
    parent_links = project(
        snapshot["items"], node="id", parent=first_nonzero_id("parentid")
    )
    usage_tables = [
        snapshot["oldrxmain"],
        filter_not_deleted(snapshot["labdata"]),
        filter_not_deleted(snapshot["chart_entries"]),
    ]
    usage_counts = (
        reduce(DataFrame.union, [df.select("itemid") for df in usage_tables])
        .groupBy("itemid")
        .count()
    )
    items = stage(
        find_ancestor_paths(parent_links)
        .withColumn("top", F.element_at("path", -1))
        .transform(lookup, parent_links, "top", "node", beyond="parent")
        .transform(lookup, usage_counts, "node", "itemid", direct_uses="count")
        .fillna({"direct_uses": 0})
    )
    ancestor_usage = items.select(F.explode("path").alias("node"), "direct_uses")
    subtree_totals = ancestor_usage.groupBy("node").agg(
        F.sum("direct_uses").alias("total_uses")
    )
    is_acyclic = ~is_true(F.array_contains("path", F.col("beyond")))
    return project(
        lookup(items, subtree_totals, "node", "node", "total_uses"),
        itemid="node",
        chain=case_when(
            [(F.isnull("beyond"), "rooted"), (is_acyclic, "broken")], "loop"
        ),
        topid=F.when(is_acyclic, F.col("top")),
        depth=F.when(is_acyclic, F.size("path") - 1),
        direct_uses="direct_uses",
        total_uses="total_uses",
    )


def _previous_order_links(orders: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` links from each order to its panel's latest earlier order in the previous encounter.

    This is an as-of join that avoids a self-join. Each order emits a candidate row for its own encounter and, if it
    is a repeat, a probe row for the previous encounter. Each probe matches the last candidate that sorts before it.
    """
    is_repeat = is_true(is_nonzero_id("prevencounterid")) & F.isnotnull("itemid")
    candidate_and_probe = F.array(
        json_object(place="encounterid", offer="reportid"),
        json_object(
            place=F.when(is_repeat, F.col("prevencounterid")),
            offer=F.lit(None).cast("bigint"),
        ),
    )
    events = orders.select("reportid", "itemid", F.inline(candidate_and_probe)).dropna(
        subset=["place", "itemid"]
    )
    matched = with_ordinal(
        events, ["place", "itemid"], ["reportid", "offer"], previous={"parent": "offer"}
    )
    root_orders = project(
        orders.filter(~is_repeat), node="reportid", parent=F.lit(None).cast("bigint")
    )
    return project(
        matched.filter("offer IS NULL"), node="reportid", parent="parent"
    ).union(root_orders)


def lab_order_chains(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Trace each non-deleted lab order back through its repeat chain to the first order in the series."""
    chains = project(
        find_chain_roots(
            _previous_order_links(
                filter_not_deleted(open_snapshot(spark, source)["labdata"])
            )
        ),
        reportid="node",
        previousid="parent",
        firstid="origin",
        depth="depth",
    )
    return lookup_summary(
        chains,
        chains.groupBy("firstid").count(),
        "firstid",
        "firstid",
        series_size="count",
    )
