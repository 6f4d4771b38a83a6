"""NumPy helpers for ragged lists stored in a single flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier for polynomial hashes, and the two multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of hashes."""
    return mix64(first * np.uint64(_HASH_BASE) + second)


class RollingHash:
    """Hashes any slice of an array in constant time. Equal slices hash the same at any offset."""

    _INVERSE = pow(_HASH_BASE, -1, 2**64)

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
        np.cumsum(powers * values * np.uint64(_HASH_BASE), out=self._sums[1:])
        self._unshift = np.full(len(values) + 1, self._INVERSE, np.uint64).cumprod()

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each start and end."""
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, given the list sizes."""
    list_ids = np.repeat(np.arange(len(sizes)), sizes)
    return list_ids, np.arange(len(list_ids)) - sizes_to_offsets(sizes)[list_ids]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(return_inverse=True)`` for non-negative integers, several times faster.

    Sorting the high bits packed with each index nearly sorts the values, so the argsort is cheap.
    """
    index_bits = len(values).bit_length()
    excess_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 63, 0)
    order = (values >> excess_bits).view(np.int64) << index_bits | np.arange(
        len(values)
    )
    order.sort()
    order &= 2**index_bits - 1
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        permutation = np.argsort(sorted_values, kind="stable")
        order = order[permutation]
        sorted_values = sorted_values[permutation]
    is_start = mark_run_starts(sorted_values)
    inverse = np.empty(len(values), np.intp)
    inverse[order] = is_start.cumsum() - 1
    return sorted_values[is_start], inverse


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size exceeds ``limit`` by at most one element."""
    starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_list_array(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy(zero_copy_only=False)
