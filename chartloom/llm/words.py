"""Split batches of texts into words and compute 64-bit hashes of their word shingles."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from chartloom.llm.arrays import (
    changes,
    flatten_bytes,
    hash_slices,
    mix,
    sizes_to_offsets,
    concat_ranges,
)

_WHITESPACE_BYTE_CLASSES = bytes(not bytes([byte]).isspace() for byte in range(256))


class WordSpans(NamedTuple):
    """Start and end byte positions of each word in a batch, and the offsets of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_word_spans(data: bytes, offsets: np.ndarray, byte_classes: bytes) -> WordSpans:
    """Find maximal runs of same-class bytes in each text. ``byte_classes`` maps byte to class; 0 is a delimiter."""
    classes = np.frombuffer(data.translate(byte_classes) + b"\0", np.uint8)
    is_boundary = changes(classes)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    start_idx = np.flatnonzero(classes[boundaries])
    starts = boundaries[start_idx]
    return WordSpans(
        starts, boundaries[start_idx + 1], np.searchsorted(starts, offsets)
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text offsets.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``width`` words
    yields one shingle; a text with no words yields none.
    """
    data, offsets = flatten_bytes(texts)
    words = find_word_spans(data, offsets, _WHITESPACE_BYTE_CLASSES)
    word_counts = np.diff(words.offsets)
    # Zero-pad between texts so that a short text's shingle does not include words from the next one.
    text_starts = words.offsets[:-1] + np.arange(len(word_counts)) * width
    padded_hashes = np.zeros(
        len(words.starts) + (len(word_counts) + 1) * width, np.uint64
    )
    padded_hashes[concat_ranges(text_starts, word_counts)] = hash_slices(
        data.lower(), words.starts, words.ends
    )
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    combined = sum(
        padded_hashes[i : i - width] * factor for i, factor in enumerate(factors)
    )

    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = mix(combined[concat_ranges(text_starts, sizes)]).view(np.int64)
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = changes(hashes)
    is_first[offsets[:-1][sizes > 0]] = True
    return hashes[is_first], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each shingle set."""
    return [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
