"""NumPy helpers for ragged arrays stored as flat values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit `values` with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hash(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one item to each sequence."""
    return mix64(hashes * np.uint64(0x9E3779B97F4A7C15) + items)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row `lengths` to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `columns` are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_runs(column: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    return concat_ranges(0, np.diff(run_offsets(column)))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit `hashes` and each input hash's index into them.

    Sorting values is several times faster than argsort, so the index is packed into the low bits.
    The few hashes that differ only in those bits are re-sorted afterwards.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    sorted_hashes = hashes[order]
    colliding_prefixes = np.unique(
        sorted_hashes[np.flatnonzero(sorted_hashes[1:] < sorted_hashes[:-1])]
        & ~index_mask
    )
    starts = np.searchsorted(sorted_hashes, colliding_prefixes)
    collision_idx = concat_ranges(
        starts,
        np.searchsorted(sorted_hashes, colliding_prefixes | index_mask, side="right")
        - starts,
    )
    sorted_idx = collision_idx[np.argsort(sorted_hashes[collision_idx])]
    order[collision_idx], sorted_hashes[collision_idx] = (
        order[sorted_idx],
        sorted_hashes[sorted_idx],
    )
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.zeros(len(hashes), np.int32)
    inverse[order[1:]] = np.cumsum(is_first[1:], dtype=np.int32)
    return np.compress(is_first, sorted_hashes), inverse


def top_k_per_row(
    rows: np.ndarray, scores: np.ndarray, tiebreaker: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's top `k` scores, best first, then by lowest `tiebreaker`."""
    order = np.lexsort((tiebreaker, -scores, rows))
    return order[positions_in_runs(rows[order]) < k]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into balanced slices whose `sizes` sum to at most about `max_size`.

    A slice can exceed the limit by one row.
    """
    offsets = lengths_to_offsets(sizes)
    total_size = max(int(offsets[-1]), 1)
    num_slices = -(-total_size // max_size)
    boundaries = run_offsets(
        np.minimum(offsets[:-1] * num_slices // total_size, num_slices - 1)
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert `log_odds` to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))
