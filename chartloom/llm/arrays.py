"""NumPy helpers for batches of strings or lists, stored as a flat array plus offsets that delimit its segments."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.add.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), sums.dtype)
    result[non_empty] = sums
    return result


def merge_spans(
    group: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans ``[start, end)`` within each group. Ends must be below 2**32."""
    group_ids, group_index = np.unique(group, return_inverse=True)
    start = (group_index << 32) + start
    end = (group_index << 32) + end
    order = np.argsort(start)
    start = start[order]
    end = np.maximum.accumulate(end[order])
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = start[1:] > end[:-1]
    start = start[is_new_span]
    end = end[np.roll(is_new_span, -1)]
    return group_ids[start >> 32], start & 0xFFFFFFFF, end & 0xFFFFFFFF


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and offsets of a list array. Nulls are treated as empty."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the given slices of ``data`` as a binary array. Slices may overlap."""
    slices = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return binary_array(b"".join(slices), sizes_to_offsets(ends - starts))


def remove_spans(
    data: bytes, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each segment of ``data`` with the spans removed. Spans must be sorted, disjoint and not cross segments."""
    gaps = map(slice, [0, *ends.tolist()], [*starts.tolist(), len(data)])
    removed_before = sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return binary_array(b"".join(map(data.__getitem__, gaps)), offsets - removed_before)


def sliding_byte_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a strided view whose element ``i`` is the ``dtype`` value starting at byte ``i``."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=(1,)) if count else np.empty(0, dtype)


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each slice of ``data``, in eight-byte blocks."""
    block_counts = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(ends, block_counts) - block_starts
    blocks = (
        sliding_byte_view(data + bytes(8), "<u8")[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return segment_sums(
        mix(blocks + remaining.view(np.uint64) * GOLDEN_RATIO),
        sizes_to_offsets(block_counts),
    )
