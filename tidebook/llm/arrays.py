"""Helpers for ragged arrays within a task, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing needs about 20x the input size in memory, so tasks split batches into slices of this size.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_in_sorted(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching values in ``hashes`` and their corresponding indices in ``sorted_hashes``."""
    # Most lookups miss, and a bitmap of the low bits filters them out faster than a binary search.
    mask = (1 << min(24, len(sorted_hashes).bit_length() + 5)) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[sorted_hashes & mask] = True
    candidates = np.flatnonzero(bitmap[hashes & mask])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, hashes[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES`` each, without splitting any individual text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
    yield from map(slice, offsets[:-1], offsets[1:])
    # Workers are reused across tasks and would otherwise retain their peak Arrow memory allocation.
    pa.default_memory_pool().release_unused()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap all values in a single-row Arrow list array."""
    return to_list_array(values, np.array([0, len(values)]))
