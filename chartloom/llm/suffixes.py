"""Suffix sorting within one batch or bucket of texts, to find suffixes that start with the same bytes.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer: the position whose next eight
bytes have the lowest hash. Its anchor *prefix* is the ``PREFIX_BYTES`` bytes starting there. Equal windows have the
same prefix at the same offset. Consecutive windows usually share an anchor, and those that do form a *run*.
"""

from typing import NamedTuple

import numpy as np

from chartloom.llm.arrays import (
    GOLDEN_RATIO,
    sliding_byte_view,
    changes,
    sizes_to_offsets,
    find_segment_indices,
    concat_ranges,
)

PREFIX_BYTES = 32

# Anchors are computed in blocks small enough to pack a 16-bit hash and a 16-bit position into one integer.
_BLOCK_BYTES = 1 << 16
MAX_WINDOW_BYTES = _BLOCK_BYTES // 2

_SUFFIXES_AT_ONCE = 200_000


class WindowRuns(NamedTuple):
    """Parallel arrays holding each run's text index, first window position, window count and anchor position."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray


def _compute_anchors(block: bytes, length: int) -> np.ndarray:
    """Compute the anchor of every window in a block, using a sliding minimum whose width doubles at each step."""
    num_positions = len(block) - PREFIX_BYTES + 1
    packed_keys = (
        sliding_byte_view(block, "<u8")[:num_positions] * GOLDEN_RATIO >> 48
    ).astype(np.uint32) << 16
    packed_keys |= np.arange(num_positions, dtype=np.uint32)
    width, target_width = 1, length - PREFIX_BYTES + 1
    while width < target_width:
        step = min(width, target_width - width)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        width += step
    return packed_keys & 0xFFFF


def find_runs(data: bytes, offsets: np.ndarray, length: int) -> WindowRuns:
    """Group the windows of all texts into runs. Positions are relative to the start of ``data``."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for block_start in range(0, len(data) - length + 1, _BLOCK_BYTES - length + 1):
        block_anchors = _compute_anchors(
            data[block_start : block_start + _BLOCK_BYTES], length
        )
        change_points = np.flatnonzero(changes(block_anchors))
        starts.append(change_points + block_start)
        anchors.append(block_anchors[change_points].astype(np.int64) + block_start)
    is_new_anchor = changes(np.concatenate(anchors))
    starts = np.concatenate(starts)[is_new_anchor]
    anchors = np.concatenate(anchors)[is_new_anchor]

    # Drop windows that cross a text boundary.
    limits = np.append(np.maximum(offsets[1:] - length + 1, offsets[:-1]), len(data))
    boundaries = np.unique(np.concatenate((starts, offsets, limits)))
    text_idx = find_segment_indices(offsets, boundaries)
    valid = np.flatnonzero(boundaries < limits[text_idx])
    return WindowRuns(
        text_idx[valid],
        boundaries[valid],
        boundaries[valid + 1] - boundaries[valid],
        anchors[find_segment_indices(starts, boundaries[valid])],
    )


def multikey_quicksort(
    data: bytes, positions: np.ndarray, length: int, partition_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``positions`` by their first ``length`` bytes, within partitions of ``partition_sizes``.

    Returns the sort permutation and a mask of the sorted suffixes that tie with their predecessor. Uses Bentley and
    Sedgewick's three-way partitioning with digits of ``PREFIX_BYTES`` bytes, vectorized over all active partitions.
    """
    digits = sliding_byte_view(data, f"S{PREFIX_BYTES}")
    rng = np.random.default_rng(0)
    order = np.arange(len(positions))
    is_tied = np.zeros(len(positions), bool)
    start = sizes_to_offsets(partition_sizes)[:-1]
    size = partition_sizes
    depth = np.zeros(len(partition_sizes), np.int64)
    while True:
        all_equal = (size > 1) & (depth >= length)
        is_tied[concat_ranges(start[all_equal] + 1, size[all_equal] - 1)] = True
        is_active = (size > 1) & ~all_equal
        start = start[is_active]
        size = size[is_active]
        depth = depth[is_active]
        if not len(start):
            return order, is_tied
        slots = concat_ranges(start, size)
        partition_idx = np.repeat(np.arange(len(start)), size)
        suffix_idx = order[slots]
        digit = digits[
            positions[suffix_idx]
            + np.minimum(depth, length - PREFIX_BYTES)[partition_idx]
        ]
        pivot = np.repeat(digit[sizes_to_offsets(size)[:-1] + rng.integers(size)], size)
        # Split each partition into less than, equal to and greater than the pivot. Only the equal partition advances
        # to the next digit.
        child_idx = 3 * partition_idx + (digit >= pivot) + (digit > pivot)
        order[slots] = suffix_idx[np.argsort(child_idx, kind="stable")]
        counts = np.bincount(child_idx, minlength=3 * len(start)).reshape(-1, 3)
        start = (start[:, None] + np.cumsum(counts, axis=1) - counts).ravel()
        size = counts.ravel()
        depth = (depth[:, None] + [0, PREFIX_BYTES, 0]).ravel()


def find_repeated_windows(data: bytes, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask over ``data`` that marks the start of every window occurring more than once."""
    runs = find_runs(data, offsets, length)
    order, is_tied = multikey_quicksort(
        data, runs.anchor, PREFIX_BYTES, np.array([len(runs.anchor)])
    )
    shares_prefix = is_tied | np.roll(is_tied, -1)
    prefix_id = np.cumsum(~is_tied)[shares_prefix]
    candidates = order[shares_prefix]
    anchor = runs.anchor[candidates]
    max_distance = (runs.anchor - runs.start)[candidates]
    min_distance = max_distance - runs.size[candidates] + 1

    # Equal windows start at the same distance from their anchors, so each pass can handle a disjoint set of distances.
    is_repeated = np.zeros(len(data), bool)
    num_passes = -(-int(runs.size[candidates].sum()) // _SUFFIXES_AT_ONCE)
    for remainder in range(num_passes):
        first_distance = min_distance + (remainder - min_distance) % num_passes
        counts = (max_distance - first_distance) // num_passes + 1
        distance = np.repeat(first_distance, counts) + num_passes * concat_ranges(
            0, counts
        )
        partition_key = np.repeat(prefix_id, counts) * length + distance
        positions = (np.repeat(anchor, counts) - distance)[np.argsort(partition_key)]
        order, is_tied = multikey_quicksort(
            data, positions, length, np.unique(partition_key, return_counts=True)[1]
        )
        is_repeated[positions[order[is_tied | np.roll(is_tied, -1)]]] = True
    return is_repeated
