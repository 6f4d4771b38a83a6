"""Minimizer-based partitioning and depth-limited sorting of a text's suffixes."""

import math
from collections.abc import Iterator

import numpy as np

from tallybridge.llm.arrays import RollingHash, mark_run_starts

_POSITION_BITS = 16
_DIGIT_BYTES = 8


def split_by_minimizer(text: bytes, depth: int) -> Iterator[np.ndarray]:
    """Group consecutive windows of ``depth`` bytes into runs that share a minimizer.

    A window's minimizer is its quarter-length substring with the lowest hash (leftmost on ties),
    so identical windows have the same minimizer at the same offset. Yields matrices with one row
    per run: minimizer hash, minimizer offset within the run, run start and run end.
    """
    width = math.ceil(depth / 4)
    step = 2**_POSITION_BITS - depth
    for offset in range(0, len(text) - depth + 1, step):
        block = np.frombuffer(text, np.uint8)[offset : offset + step + depth - 1]
        hashes = (
            RollingHash(block).of(slice(0, -width), slice(width, None)).view(np.int64)
        )
        ranks = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(len(hashes))
        min_ranks = _sliding_minima(ranks, depth - width + 1)
        starts = np.flatnonzero(mark_run_starts(min_ranks))
        ends = np.append(starts[1:], len(min_ranks)) + depth - 1
        minimizers = min_ranks[starts] & (2**_POSITION_BITS - 1)
        yield np.array(
            [hashes[minimizers], minimizers - starts, offset + starts, offset + ends]
        ).T


def find_tied_suffixes(
    data: bytes, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``starts`` whose suffix shares its first ``depth`` bytes with another in its group.

    Uses a most-significant-digit radix sort with eight-byte digits. Each pass sorts the groups
    whose members differ in the next digit, then drops the suffixes that have become unique.
    """
    padded = data + bytes(_DIGIT_BYTES)
    digits = np.ndarray(len(data), ">u8", padded, strides=(1,))
    order = np.argsort(groups, kind="stable")
    tied, is_group_start = _drop_singletons(
        starts[order], mark_run_starts(groups[order])
    )
    for offset in range(0, depth, _DIGIT_BYTES):
        excess_bytes = max(offset + _DIGIT_BYTES - depth, 0)
        digit = digits[offset:][tied] >> np.uint64(8 * excess_bytes)
        if (splits := mark_run_starts(digit) & ~is_group_start).any():
            group_ids = is_group_start.cumsum()
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[splits]] = True
            members = np.flatnonzero(needs_sort[group_ids])
            order = members[np.lexsort((digit[members], group_ids[members]))]
            tied[members], digit[members] = tied[order], digit[order]
            tied, is_group_start = _drop_singletons(
                tied, is_group_start | mark_run_starts(digit)
            )
    return tied


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent half-open spans, returning alternating starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    inner_bounds = np.column_stack([ends[gaps], starts[gaps + 1]]).ravel()
    return np.concatenate([starts[:1], inner_bounds, ends[-1:]])


def _drop_singletons(
    members: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_group_start & np.roll(is_group_start, -1))
    return members[keep_mask], is_group_start[keep_mask]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
