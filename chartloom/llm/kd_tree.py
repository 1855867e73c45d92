"""A k-d tree over count vectors (Bentley, 1975), with construction and search vectorized level by level."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from chartloom.llm.arrays import sizes_to_offsets, concat_ranges

# Maximum coordinates compared per search step. This bounds memory use regardless of how many boxes are in range.
_COORDINATES_AT_ONCE = 1 << 19


def _intersects_box(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, fewer: int, more: int
) -> np.ndarray:
    """Check whether each query can reach its box with at most ``fewer`` decrements and ``more`` increments in total."""
    delta = np.clip(queries, low, high) - queries
    l1_distance = np.einsum("ij->i", np.abs(delta))
    net_change = np.einsum("ij->i", delta)
    return (l1_distance + net_change <= 2 * more) & (
        l1_distance - net_change <= 2 * fewer
    )


@dataclass(frozen=True)
class KdTree:
    """Array-backed k-d tree with nodes in level order from root 0, each bounded by ``low`` and ``high`` inclusive.

    An internal node assigns points whose ``axis`` coordinate is at most ``cut`` to child ``left`` and the rest to
    ``left + 1``. A leaf has ``left == 0`` and holds the ``points`` indexed by ``order[first : first + size]``.
    """

    points: np.ndarray
    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int) -> Self:
        """Split at the mean of the highest-variance axis until each leaf has at most ``leaf_size`` or only equal points.

        ``points`` must be non-empty, with a signed dtype that can hold four times the sum of any point or query.
        """
        order = np.arange(len(points))
        levels = []
        num_nodes = 1
        first, size = np.array([0]), np.array([len(points)])
        while len(first):
            slots, node, starts = (
                concat_ranges(first, size),
                np.repeat(np.arange(len(size)), size),
                sizes_to_offsets(size)[:-1],
            )
            node_points = points[order[slots]]
            low, high = np.minimum.reduceat(node_points, starts), np.maximum.reduceat(
                node_points, starts
            )
            shifted = (node_points - low[node]).astype(np.float32)
            mean, mean_square = (
                np.add.reduceat(power, starts) / size[:, None]
                for power in (shifted, shifted * shifted)
            )
            axis = np.where(high > low, mean_square - mean * mean, -np.inf).argmax(
                axis=1
            )
            axis_min, axis_max, axis_mean = (
                values[np.arange(len(size)), axis] for values in (low, high, mean)
            )
            cut = np.minimum(axis_min + axis_mean.astype(np.int64), axis_max - 1)
            is_split = (size > leaf_size) & (axis_max > axis_min)

            child = 2 * node + (
                node_points[np.arange(len(node)), axis[node]] > cut[node]
            )
            order[slots] = order[slots[np.argsort(child, kind="stable")]]
            levels.append(
                (
                    low,
                    high,
                    axis,
                    cut,
                    np.where(is_split, num_nodes + 2 * np.cumsum(is_split) - 2, 0),
                    first,
                    size,
                )
            )
            child_sizes = np.bincount(child, minlength=2 * len(size)).reshape(-1, 2)[
                is_split
            ]
            first, size = (
                first[is_split, None] + np.cumsum(child_sizes, axis=1) - child_sizes
            ).ravel(), child_sizes.ravel()
            num_nodes += len(size)
        return cls(points, order, *map(np.concatenate, zip(*levels, strict=True)))

    def regions(self) -> Self:
        """Return a copy without points, with boxes extended to the splits so every vector falls in exactly one leaf."""
        low = np.zeros_like(self.low)
        high = np.full_like(self.high, np.iinfo(self.high.dtype).max)
        for node in np.flatnonzero(self.left):
            left = self.left[node]
            axis = self.axis[node]
            cut = self.cut[node]
            low[left : left + 2], high[left : left + 2] = low[node], high[node]
            high[left, axis], low[left + 1, axis] = cut, cut + 1
        return replace(
            self,
            points=self.points[:0].copy(),
            order=self.order[:0].copy(),
            low=low,
            high=high,
        )

    def leaves_in_reach(
        self, queries: np.ndarray, fewer: int, more: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, leaf) index pairs whose box is in range. Out-of-range subtrees are pruned."""
        batch_size = max(_COORDINATES_AT_ONCE // self.low.shape[1], 1)
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            query, node = stack.pop()
            if len(query) > batch_size:
                stack += zip(
                    np.array_split(query, 2), np.array_split(node, 2), strict=True
                )
                continue
            in_range = _intersects_box(
                queries.take(query, 0),
                self.low.take(node, 0),
                self.high.take(node, 0),
                fewer,
                more,
            )
            query, node = query[in_range], node[in_range]
            is_internal = self.left[node] > 0
            yield query[~is_internal], node[~is_internal]
            if is_internal.any():
                stack.append(
                    (
                        np.repeat(query[is_internal], 2),
                        (self.left[node[is_internal], None] + [0, 1]).ravel(),
                    )
                )

    def points_in_reach(
        self, queries: np.ndarray, fewer: int, more: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, point) index pairs within ``fewer`` decrements and ``more`` increments of the query."""
        for query, leaf in self.leaves_in_reach(queries, fewer, more):
            query = np.repeat(query, self.size[leaf])
            point = self.order[concat_ranges(self.first[leaf], self.size[leaf])]
            candidates = self.points.take(point, 0)
            in_range = _intersects_box(
                queries.take(query, 0), candidates, candidates, fewer, more
            )
            yield query[in_range], point[in_range]
