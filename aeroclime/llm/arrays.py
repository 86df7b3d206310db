"""Vectorized NumPy and Arrow helpers for processing batches of text within a task.

A list of lists is stored as a flat array of items plus `offsets`, where list i spans `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each item's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return each item's position within its parent list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def flatten(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy numeric view of string or binary values, along with its offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, (offsets - offsets[0]) // items.itemsize


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of numbers into one binary value. This is the inverse of `flatten`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slices_by_bytes(values: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of about `n_bytes` each, without splitting any value."""
    byte_offsets = sizes_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // n_bytes, prepend=-1)).tolist()
    yield from (
        slice(start, end) for start, end in pairwise([*slice_starts, len(values)])
    )
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain this memory.
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so each holds about `n_bytes` in `column`, bounding the memory used by array operations."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_bytes(batch[column], n_bytes)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text on ASCII whitespace and return the flattened non-empty words with per-text offsets."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.flatten()).to_numpy() > 0
    return (
        pieces.flatten().filter(is_word),
        sizes_to_offsets(is_word)[sizes_to_offsets(pieces.value_lengths().to_numpy())],
    )


def count_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, with their counts."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def lookup_indices(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()
