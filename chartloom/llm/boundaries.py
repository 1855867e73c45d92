"""Split skewed prefixes across buckets and detect duplicate windows at the bucket boundaries.

Suffixes whose shared prefix would overflow a bucket are partitioned around a *pivot*, as in multikey quicksort. A
pivot is one sampled occurrence of the prefix plus its context on both sides. Each run of windows is compared with that
context once, outwards from its anchor. Windows inside the common extension equal the pivot's and would straddle the
boundary, so they are immediately marked as duplicates, as a single span. At most two sub-runs remain: the windows that
contain the first mismatch on the left, and the other windows that contain the first on the right. Each sub-run stays
intact and gets a new *path*, a hash that includes the position and byte of its mismatch. If that path is still skewed,
the sub-run is partitioned around another pivot. Equal windows always get the same path.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from chartloom.llm.arrays import (
    GOLDEN_RATIO,
    sliding_byte_view,
    changes,
    hash_slices,
    mix,
)
from chartloom.llm.suffixes import PREFIX_BYTES

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]

SORT_KEY_DTYPE = np.dtype([("lead", f"S{PREFIX_BYTES}"), ("path", ">u8")])

_BATCH_BYTES = 1 << 22


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, at offset ``at`` in a buffer and ``anchor`` in ``doc_id``.

    ``first`` and ``last`` are the start offsets of the first and last window relative to the anchor, and are at most 0.
    """

    doc_id: np.ndarray
    anchor: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    path: np.ndarray

    @classmethod
    def of(cls, data: bytes, at: np.ndarray, **fields: np.ndarray) -> Self:
        """Create unpartitioned runs, with each path initialized to the hash of the run's prefix."""
        return cls(at=at, path=hash_slices(data, at, at + PREFIX_BYTES), **fields)

    @classmethod
    def joined(cls, batches: list[Self]) -> Self:
        """Concatenate batches of runs."""
        return cls._make(map(np.concatenate, zip(*batches, strict=True)))

    def pick(self, selector: np.ndarray | slice) -> Self:
        """Select runs by boolean mask, index array or slice."""
        return self._make(field[selector] for field in self)

    def between(self, first: np.ndarray, last: np.ndarray) -> Self:
        """Clip each run to the windows that start in ``[first, last]`` and drop empty runs."""
        clipped = self._replace(
            first=np.maximum(self.first, first), last=np.minimum(self.last, last)
        )
        return clipped.pick(clipped.first <= clipped.last)

    def spans(self, length: int) -> Spans:
        """Return the document id and the start and end byte offsets of each run."""
        return self.doc_id, self.anchor + self.first, self.anchor + self.last + length

    def sort_keys(self, data: bytes) -> np.ndarray:
        """Encode each run's prefix and path as a fixed-width byte string."""
        keys = np.zeros(len(self.at), SORT_KEY_DTYPE)
        keys["lead"], keys["path"] = (
            sliding_byte_view(data, f"S{PREFIX_BYTES}")[self.at],
            self.path,
        )
        return keys.view(f"S{SORT_KEY_DTYPE.itemsize}")


def _context_view(data: bytes, length: int) -> np.ndarray:
    """Return a view whose row ``i`` holds every byte that a window anchored at offset ``i`` can cover."""
    padded = np.pad(np.frombuffer(data, np.uint8), (length - PREFIX_BYTES, length))
    return np.lib.stride_tricks.sliding_window_view(padded, 2 * length - PREFIX_BYTES)


@dataclass(frozen=True)
class Pivots:
    """The pivots at one partitioning level, sorted by ``path``. ``context`` is padded with -1 outside the document."""

    path: np.ndarray
    doc_id: np.ndarray
    anchor: np.ndarray
    context: np.ndarray

    def part(
        self, contexts: np.ndarray, runs: WindowRuns, length: int
    ) -> tuple[WindowRuns, WindowRuns]:
        """Split runs around the pivots for their paths. Return the remaining runs and the duplicates on both sides."""
        margin = length - PREFIX_BYTES
        pivot = np.searchsorted(self.path, runs.path)
        run_context = contexts[runs.at]
        differs = np.pad(
            run_context != self.context[pivot], ((0, 0), (1, 1)), constant_values=True
        )
        left = -1 - differs[:, margin::-1].argmax(axis=1)
        right = differs[:, margin + 1 :].argmax(axis=1)

        def extend_path(mismatch: np.ndarray) -> WindowRuns:
            byte = run_context[
                np.arange(len(run_context)),
                np.clip(margin + mismatch, 0, run_context.shape[1] - 1),
            ]
            return runs._replace(
                path=mix(
                    runs.path + (256 * mismatch + byte).view(np.uint64) * GOLDEN_RATIO
                )
            )

        right_runs = extend_path(right).between(np.maximum(left, right - length) + 1, 0)
        pivot_runs = runs._replace(doc_id=self.doc_id[pivot], anchor=self.anchor[pivot])
        # Exclude self-matches: the pivot's own run is a duplicate only where another run matches it.
        not_pivot = (pivot_runs.doc_id != runs.doc_id) | (
            pivot_runs.anchor != runs.anchor
        )
        match_bounds = (left + 1)[not_pivot], (right - length)[not_pivot]
        duplicates = [
            side.pick(not_pivot).between(*match_bounds) for side in (runs, pivot_runs)
        ]
        return WindowRuns.joined(
            [extend_path(left).between(-margin, left), right_runs]
        ), WindowRuns.joined(duplicates)


def partition_by_pivots(
    data: bytes, runs: WindowRuns, levels: list[Pivots], length: int
) -> tuple[WindowRuns, WindowRuns]:
    """Partition runs by each level of pivots. Return the runs that still need sorting and the duplicates found."""
    contexts = _context_view(data, length)
    duplicates = [runs.pick(slice(0))]
    for pivots in levels:
        has_pivot = np.isin(runs.path, pivots.path)
        skewed_runs = runs.pick(has_pivot)
        next_runs = [runs.pick(~has_pivot)]
        for bounds in pairwise(
            [*range(0, len(skewed_runs.at), _BATCH_BYTES // length), None]
        ):
            remaining, batch_duplicates = pivots.part(
                contexts, skewed_runs.pick(slice(*bounds)), length
            )
            next_runs.append(remaining)
            duplicates.append(batch_duplicates)
        runs = WindowRuns.joined(next_runs)
    return runs, WindowRuns.joined(duplicates)


def choose_pivots(
    data: bytes,
    offsets: np.ndarray,
    sample: WindowRuns,
    length: int,
    skew_threshold: int,
) -> tuple[list[Pivots], WindowRuns]:
    """Choose pivots level by level until every path has fewer than ``skew_threshold`` sampled windows.

    The first window on each skewed path becomes its pivot. Each window must lie in a segment of ``data`` that holds
    its full context. Return the pivot levels and the sampled windows that match no pivot.
    """
    levels, margin = [], length - PREFIX_BYTES
    while True:
        sample = sample.pick(np.lexsort((sample.at, sample.path)))
        group_starts = np.flatnonzero(changes(sample.path))
        pivot_runs = sample.pick(
            group_starts[np.diff(group_starts, append=len(sample.at)) >= skew_threshold]
        )
        if not len(pivot_runs.at):
            return levels, sample
        next_segment = np.searchsorted(offsets, pivot_runs.at, side="right")[:, None]
        positions = pivot_runs.at[:, None] + np.arange(-margin, length)
        context = _context_view(data, length)[pivot_runs.at].astype(np.int16)
        context[
            (positions < offsets[next_segment - 1])
            | (positions >= offsets[next_segment])
        ] = -1
        levels.append(
            Pivots(pivot_runs.path, pivot_runs.doc_id, pivot_runs.anchor, context)
        )
        sample, _ = partition_by_pivots(data, sample, levels[-1:], length)
