"""Find word pairs at edit distance one across two batches.

A substitution decrements one letter count and increments another, and a deletion only decrements one, so the L1
distance between count vectors is at most two. A k-d tree finds these vector pairs. Their difference determines the
edit except for its position, so only the possible positions are checked and anagrams are never compared pairwise.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chartloom.llm.arrays import (
    changes,
    flatten_bytes,
    mix,
    sizes_to_offsets,
    concat_ranges,
)
from chartloom.llm.kd_tree import KdTree

_LEAF_SIZE = 4
_LETTERS_PER_BATCH = 1 << 20


def to_code_points(words: pa.Array, length: int) -> np.ndarray:
    """Convert equal-length words to a matrix of code points, with one row per word."""
    return np.frombuffer(
        flatten_bytes(words)[0].decode().encode("utf-32-le"), "<u4"
    ).reshape(len(words), length)


def count_letters(words: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Return each word's letter counts over a sorted alphabet. Letters outside the alphabet are ignored."""
    letter_idx = np.minimum(np.searchsorted(alphabet, words), len(alphabet) - 1)
    flat_idx = (np.arange(len(words))[:, None] * len(alphabet) + letter_idx)[
        alphabet[letter_idx] == words
    ]
    counts = np.zeros(
        (len(words), len(alphabet)), np.min_scalar_type(-4 * words.shape[1] - 1)
    )
    np.add.at(counts.reshape(-1), flat_idx, 1)
    return counts


class AnagramIndex:
    """Index of distinct, equal-length words, grouped by their letter-count ``vectors``."""

    def __init__(self, words: np.ndarray, alphabet: np.ndarray) -> None:
        counts = count_letters(words, alphabet)
        keys = counts.view(f"S{counts.itemsize * len(alphabet)}").ravel()
        self.words, self.order = words, np.argsort(keys)
        self.firsts = np.flatnonzero(changes(keys[self.order]))
        self.sizes = np.diff(self.firsts, append=len(words))
        self.vectors = counts[self.order[self.firsts]]

    def members(self, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (index into ``groups``, word index) pairs for the words in each group."""
        sizes = self.sizes[groups]
        batch_ids = (
            sizes_to_offsets(sizes)[:-1] * self.words.shape[1] // _LETTERS_PER_BATCH
        )
        for start, end in pairwise([*np.flatnonzero(changes(batch_ids)), len(groups)]):
            idx = np.arange(start, end)
            yield np.repeat(idx, sizes[idx]), self.order[
                concat_ranges(self.firsts[groups[idx]], sizes[idx])
            ]


class WordHashIndex:
    """Hash index of equal-length words. Hashes are weighted sums of letters, so an edit is rehashed in constant time."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.weights = mix(np.arange(1, words.shape[1] + 1, dtype=np.uint64))
        hashes = words @ self.weights
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an (index into ``hashes``, word index) pair for every hash match."""
        starts = np.searchsorted(self.hashes, hashes)
        hits = np.flatnonzero(
            self.hashes[np.minimum(starts, len(self.hashes) - 1)] == hashes
        )
        counts = np.searchsorted(self.hashes, hashes[hits], side="right") - starts[hits]
        return np.repeat(hits, counts), self.order[concat_ranges(starts[hits], counts)]

    def replacing(
        self, words: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row of ``words`` with the indexed words obtained by replacing one ``old`` letter with ``new``."""
        row, position = np.nonzero(words == old[:, None])
        hash_delta = (new.astype(np.uint64) - old)[row] * self.weights[position]
        edit, match_idx = self.matches((words @ self.weights)[row] + hash_delta)
        row, edited = row[edit], words[row[edit]]
        edited[np.arange(len(edit)), position[edit]] = new[row]
        return self._confirmed(row, edited, match_idx)

    def deleting(
        self, words: np.ndarray, old: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``replacing``, but delete ``old`` from words one letter longer. Only the first of a run is deleted."""
        is_old = words == old[:, None]
        row, position = np.nonzero(is_old & np.diff(is_old, prepend=False))
        prefix_deltas = np.cumsum(
            (words[:, :-1].astype(np.uint64) - words[:, 1:]) * self.weights, axis=1
        )
        hashes = (words[:, 1:] @ self.weights)[row] + np.pad(
            prefix_deltas, ((0, 0), (1, 0))
        )[row, position]
        edit, match_idx = self.matches(hashes)
        columns = np.arange(words.shape[1] - 1)
        return self._confirmed(
            row[edit],
            words[row[edit, None], columns + (columns >= position[edit, None])],
            match_idx,
        )

    def _confirmed(
        self, row: np.ndarray, edited: np.ndarray, match_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_equal = (edited == self.words[match_idx]).all(axis=1)
        return row[is_equal], match_idx[is_equal]


def find_single_edit_pairs(
    indexed: np.ndarray, probe_batches: list[np.ndarray], among_themselves: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (word, ``indexed`` word) index pairs at edit distance one. Each pair is emitted once.

    Each array in ``probe_batches`` holds non-indexed words of the same length or one letter longer. Words are numbered
    consecutively, ``indexed`` first. Set ``among_themselves`` to also include pairs of two indexed words.
    """
    batches = [indexed, *probe_batches]
    alphabet = np.unique(np.concatenate([np.unique(words) for words in batches]))
    anagram_index = AnagramIndex(indexed, alphabet)
    hash_index = WordHashIndex(indexed)
    tree = KdTree.of(anagram_index.vectors, _LEAF_SIZE)
    for words, offset in zip(
        batches, sizes_to_offsets([len(words) for words in batches]), strict=False
    ):
        if not len(words) or (words is indexed and not among_themselves):
            continue
        probe_index = (
            anagram_index if words is indexed else AnagramIndex(words, alphabet)
        )
        same_length = words.shape[1] == indexed.shape[1]
        for group, neighbor in tree.points_in_reach(
            probe_index.vectors, fewer=1, more=int(same_length)
        ):
            count_diff = probe_index.vectors[group] - anagram_index.vectors[neighbor]
            old = alphabet[count_diff.argmax(axis=1)]
            new = alphabet[count_diff.argmin(axis=1)]
            if same_length:
                # A self-join finds each pair twice; keep the direction that replaces the lower letter.
                mask = old < new if words is indexed else old != new
                group = group[mask]
                old = old[mask]
                new = new[mask]
            for pair_idx, word_idx in probe_index.members(group):
                if same_length:
                    row, match_idx = hash_index.replacing(
                        words[word_idx], old[pair_idx], new[pair_idx]
                    )
                else:
                    row, match_idx = hash_index.deleting(words[word_idx], old[pair_idx])
                yield offset + word_idx[row], match_idx
