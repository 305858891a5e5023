"""NumPy utilities for batches of documents.

The values of all documents are stored in one flat array. An `offsets` array holds the start index
of each document's segment, followed by the length of the flat array.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic odd 64-bit multipliers from a seed."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two possibly overlapping halves.

    The result has the same length as the input; its last `width - 1` entries are partial windows.
    """
    if width == 1:
        return values
    halves = sliding_reduce(values, (width + 1) // 2, combine)
    step = width // 2
    return np.concatenate([combine(halves[:-step], halves[step:]), halves[-step:]])


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` hashes starting at each position."""
    return sliding_reduce(hashes, width, lambda left, right: mix64(left) + right)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per row from the given integer columns."""
    hashes = np.uint64(len(columns) << 56)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can represent them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    offsets = counts_to_bounds(counts)
    positions = np.repeat(starts - offsets[:-1], counts)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def window_coverage_mask(is_start: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions covered by windows of `width` at the flagged starts."""
    return sliding_reduce(is_start[::-1], width, np.logical_or)[::-1]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_string_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow array with one string per segment of UTF-8 bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )
