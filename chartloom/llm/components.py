"""Connected components of a graph of linked documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.llm.runtime import Columns, map_partitions
from chartloom.operators.graphs import connected_components

# This many edges take 16 MB, and a single task processes them faster than one round of distributed contraction.
LINKS_PER_TASK = 1 << 20


def find_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges ``(src, dst)`` and the smallest node id in each node's component."""
    nodes, endpoints = np.unique(np.stack((src, dst)), return_inverse=True)
    parent = np.arange(len(nodes))
    while True:
        roots = parent[endpoints.reshape(2, -1)]
        if np.array_equal(*roots):
            return nodes, nodes[parent]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]


def _compute_local_components(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if batches := list(chunks):
        edges = pa.Table.from_batches(batches)
        node, component = find_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield {"node": node, "component": component}


def components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of materialized edges ``(a, b)`` to its ``component``, the smallest reachable node id."""
    if edges.count() > LINKS_PER_TASK:
        return connected_components(edges)
    return map_partitions(
        edges.coalesce(1), _compute_local_components, "node long, component long"
    )
