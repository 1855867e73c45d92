"""Bin packing on a histogram of lengths. Its cost depends on the capacity, not on the number of pieces."""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain

# The lengths of the pieces in one sequence, in order.
Pattern = tuple[int, ...]


class _ComplementIndex:
    """Hash indexes from a gap size to the combinations of one, two or three available lengths that fill it exactly.

    Available counts only decrease, so the pairs for each sum are indexed lazily and evicted once exhausted.
    Combinations of similar lengths come first, which saves short pieces for the gaps that only they can fill.
    """

    def __init__(self, available: Counter[int]) -> None:
        self._available = available
        self._pairs: dict[int, list[tuple[int, int]]] = {}

    def copies(self, pattern: Pattern) -> int:
        """Return how many sequences of this pattern can be built from the available pieces."""
        return min(
            self._available[length] // pattern.count(length) for length in pattern
        )

    def _pairs_of(self, total: int) -> list[tuple[int, int]]:
        if total not in self._pairs:
            short_lengths = (
                short
                for short in range(1, total // 2 + 1)
                if self._available.get(short)
            )
            self._pairs[total] = [
                (total - short, short)
                for short in short_lengths
                if self._available.get(total - short)
            ]
        pairs = self._pairs[total]
        while pairs and not self.copies(pairs[-1]):
            pairs.pop()
        return pairs

    def filling(self, gap: int) -> Iterator[Pattern]:
        """Yield the combinations of lengths that sum to ``gap``, fewest pieces first."""
        yield (gap,) if gap else ()
        yield from self._pairs_of(gap)[::-1]
        for longest in range(-(-gap // 3), gap - 1):
            if self._available[longest]:
                yield from (
                    (longest, *pair)
                    for pair in self._pairs_of(gap - longest)[::-1]
                    if pair[0] <= longest
                )


def _fill_gaps(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], Counter[int]]:
    """Match the longest remaining pieces with complements, and return the partial plan and the unmatched pieces.

    A piece longer than half the capacity always needs its own sequence. If it has no exact complement, it is paired
    with the best-fitting piece immediately, before shorter pieces use up everything that fits.
    """
    available = Counter(histogram)
    plan = Counter()
    residual = Counter()
    complements = _ComplementIndex(available)
    for length in sorted(histogram, reverse=True):
        gap = capacity - length
        inexact_fits = (
            (other,)
            for other in range(gap - 1, 0, -1)
            if length > gap and available[other]
        )
        for complement in chain(complements.filling(gap), inexact_fits):
            if not available[length]:
                break
            if num_sequences := complements.copies(pattern := (length, *complement)):
                plan[pattern] += num_sequences
                for used_length in pattern:
                    available[used_length] -= num_sequences
        residual[length] = available.pop(length)
    return plan, +residual


def best_fit_decreasing(
    histogram: Mapping[int, int],
    capacity: int,
    begun: Mapping[Pattern, int] | None = None,
) -> Counter[Pattern]:
    """Place each piece, longest first, in the fullest sequence that has room. Identical sequences are updated in bulk."""
    open_by_gap: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    gaps: list[int] = []

    def add_sequences(pattern: Pattern, num_sequences: int) -> None:
        if num_sequences:
            open_by_gap[capacity - sum(pattern)].append((pattern, num_sequences))
            insort(gaps, capacity - sum(pattern))

    for pattern, num_sequences in {
        (): sum(histogram.values()),
        **(begun or {}),
    }.items():
        add_sequences(pattern, num_sequences)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap = gaps.pop(bisect_left(gaps, length))
            pattern, num_sequences = open_by_gap[gap].pop()
            pieces_per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // pieces_per_sequence)
            add_sequences(pattern + (length,) * pieces_per_sequence, num_filled)
            add_sequences(pattern, num_sequences - num_filled)
            remaining -= pieces_per_sequence * num_filled
    plan = Counter()
    for pattern, num_sequences in (
        entry for entries in open_by_gap.values() for entry in entries if entry[0]
    ):
        plan[pattern] += num_sequences
    return plan


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, using exact complements first and best fit for the remainder."""
    partial_plan, residual = _fill_gaps(histogram, capacity)
    return best_fit_decreasing(residual, capacity, partial_plan)
