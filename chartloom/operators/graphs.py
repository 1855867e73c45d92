"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to shared storage, which truncates lineage and protects against executor
loss. The convergence metric is observed during that write, so it needs no extra pass over the data.
Neighbours are always aggregated and never collected, so there is no limit on node degree.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chartloom.functions.columns import project
from chartloom.functions.numbers import null_to_zero
from chartloom.operators.joins import lookup, lookup_unique, stage_for_reuse
from chartloom.sources.storage import RollingCheckpoint, stage


def _materialize_iteration(
    checkpoint: RollingCheckpoint, state_df: DataFrame, metric: Column
) -> tuple[DataFrame, float]:
    """Checkpoint an iteration's state and return it with the value of the aggregate ``metric``."""
    observation = Observation()
    checkpointed_df = checkpoint.advance(
        state_df.observe(observation, null_to_zero(metric).alias("figure"))
    )
    return checkpointed_df, observation.get["figure"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` of the undirected edges ``(a, b)`` to its ``component``, the lowest node in it."""
    return connected_components_with_sizes(edges).drop("members")


def connected_components_with_sizes(edges: DataFrame) -> DataFrame:
    """Compute ``connected_components`` and include each component's size as ``members``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
    each node selects the neighbour with the lowest hash and merges into the node that neighbour selected. Each new
    seed shrinks the graph by a constant factor regardless of topology, so long chains take logarithmically many steps.
    Each seed is used for two steps, which collapses any star: the hub takes the lowest hash, then all leaves select it.
    """
    checkpoint = RollingCheckpoint()
    merge_mappings = []
    for step in count():
        canonical_edges_df = project(
            edges.filter("a <> b"), a=F.least("a", "b"), b=F.greatest("a", "b")
        ).distinct()
        graph_df, edge_count = _materialize_iteration(
            checkpoint, canonical_edges_df, F.count("*")
        )
        if merge_mappings and not edge_count:
            break
        merge_mappings.append(stage(_choose_merge_targets(graph_df, step // 2)))
        source_mapped_df = lookup_unique(
            graph_df, merge_mappings[-1], "a", "node", new_a="target"
        )
        edges = project(
            lookup_unique(
                source_mapped_df, merge_mappings[-1], "b", "node", new_b="target"
            ),
            a="new_a",
            b="new_b",
        )
    # Target ids are only unique within a step, so each component is labelled by its last step and target.
    labels_df = None
    for step, mapping_df in reversed(list(enumerate(merge_mappings))):
        label = F.struct(F.lit(step).alias("step"), "target")
        if labels_df is not None:
            mapping_df = lookup_unique(
                mapping_df, stage_for_reuse(labels_df), "target", "node", later="label"
            )
            label = F.coalesce("later", label)
        labels_df = project(mapping_df, "node", label=label)
    labels_df = stage(labels_df)
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("members")
    )
    return lookup_unique(
        labels_df, components_df, "label", "label", "component members"
    ).drop("label")


def _choose_merge_targets(graph_df: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("rank"),
            F.col(node_col).alias("target"),
        )

    candidates_df = graph_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_by_hash("a"), rank_by_hash("b")).alias("offer"),
    )
    min_neighbours_df = stage_for_reuse(
        candidates_df.groupBy("node").agg(
            F.min_by("offer.target", "offer.rank").alias("choice")
        )
    )
    return lookup_unique(
        min_neighbours_df, min_neighbours_df, "choice", "node", target="choice"
    ).drop("choice")


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Traverse acyclic ``(node, parent)`` links and add each node's root as ``origin``, along with its ``depth``.

    Every parent must also appear as a node; a null parent marks a root. Uses pointer jumping, so a chain
    of n links takes log2(n) iterations.
    """
    links = stage(links)
    checkpoint = RollingCheckpoint()
    roots_df = project(
        links.filter("parent IS NULL"), "node parent", origin="node", depth=F.lit(0)
    )
    state_df = project(
        links.filter("parent IS NOT NULL"),
        "node parent",
        origin="parent",
        depth=F.lit(1),
        done=F.lit(False),
    )
    pending_count = None
    while pending_count != 0:
        advanced_df = project(
            lookup(
                state_df.filter("NOT done"),
                state_df,
                "origin",
                "node",
                ahead=F.struct("origin", "depth", "done"),
            ),
            "node parent",
            origin=F.coalesce("ahead.origin", "origin"),
            depth=F.col("depth") + null_to_zero("ahead.depth"),
            done=F.coalesce("ahead.done", F.lit(True)),
        )
        previous_pending_count = pending_count
        state_df, pending_count = _materialize_iteration(
            checkpoint,
            state_df.filter("done").union(advanced_df),
            F.count_if(~F.col("done")),
        )
        if pending_count == previous_pending_count:
            raise ValueError("The links contain a loop.")
    return roots_df.union(state_df.drop("done"))


def find_ancestor_paths(links: DataFrame) -> DataFrame:
    """Traverse ``(node, parent)`` links and return each ``node`` with its ``path``: the node, then its ancestors.

    A path ends at a parent that is not a node, or just before it would revisit a node. Path length doubles
    with each iteration. Intended for hierarchies of bounded depth, such as dictionaries.
    """
    checkpoint = RollingCheckpoint()
    resolved_links_df = lookup(links, links, "parent", "node", _parent="node")
    paths_df = project(
        resolved_links_df,
        "node",
        path=F.array_distinct(F.array_compact(F.array("node", "_parent"))),
    )
    previous_total_length = None
    while True:
        state_df, total_length = _materialize_iteration(
            checkpoint, paths_df, F.sum(F.size("path"))
        )
        if total_length == previous_total_length:
            return state_df
        previous_total_length = total_length
        extended_df = lookup(
            state_df, state_df, F.element_at("path", -1), "node", _onward="path"
        )
        paths_df = project(extended_df, "node", path=F.array_union("path", "_onward"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over ``(a, b, weight)`` edges.

    Returns each ``node`` with its ``outgoing`` and ``incoming`` weight and its ``score``. Scores are initialised
    uniformly and sum to 1. The score of a dangling node (no outgoing edges) is redistributed over all nodes.
    """
    endpoints = F.array(
        F.struct(
            F.col("a").alias("node"),
            F.col("weight").alias("outgoing"),
            F.lit(0).alias("incoming"),
        ),
        F.struct(
            F.col("b").alias("node"),
            F.lit(0).alias("outgoing"),
            F.col("weight").alias("incoming"),
        ),
    )
    degrees_df = (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming"))
    )
    nodes_df, node_count = _materialize_iteration(
        RollingCheckpoint(), degrees_df, F.count("*")
    )
    if not node_count:
        return nodes_df.withColumn("score", F.lit(0.0))
    transitions_df = stage(
        edges.transform(lookup, nodes_df, "a", "node", total="outgoing").transform(
            project, "a b", share=F.col("weight") / F.col("total")
        )
    )
    # Each score is the uniform `base_score` plus the contributions from incoming edges (the `passed` column).
    # Scores sum to 1, so the base score can be derived from the total contribution.
    checkpoint = RollingCheckpoint()
    base_score = 1 / node_count
    contributions_df = project(nodes_df, "node", passed=F.lit(0.0))
    for _ in range(iterations):
        edge_scores_df = lookup(
            transitions_df, contributions_df, "a", "node", passed="passed"
        )
        contribution = (
            F.sum((null_to_zero("passed") + base_score) * F.col("share")) * damping
        )
        contributions_df, total_contribution = _materialize_iteration(
            checkpoint,
            edge_scores_df.groupBy(F.col("b").alias("node")).agg(
                contribution.alias("passed")
            ),
            F.sum("passed"),
        )
        base_score = (1 - total_contribution) / node_count
    scored_df = lookup(nodes_df, contributions_df, "node", "node", passed="passed")
    return project(
        scored_df, "node outgoing incoming", score=null_to_zero("passed") + base_score
    )
