"""Executor-side NumPy helpers for hashing and for ragged arrays stored as values and offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that any subset of the 64 bits is usable."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every sliding window of ``window_size`` values.

    All windows are computed together, doubling in length with each pass over the array.
    """
    values = values.astype(np.uint64, copy=False)
    hashes, span = values, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = hashes[:-span] * pow(HASH_BASE, span, 1 << 64) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * HASH_BASE + values[span:]
            span += 1
    return hashes


def hash_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the bucket index of each hash in a table of ``2 ** bits`` buckets."""
    return ((hashes * HASH_BASE) >> (64 - bits)).view(np.int64)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range IDs and indices."""
    offsets = counts_to_offsets(np.maximum(ends - starts, 0))
    range_ids = offsets_to_segment_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    return values[is_run_start(values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """Look up the value of each ``wanted`` key in the sorted ``keys``, or ``default`` if absent."""
    if not len(keys):
        return np.full(wanted.shape, default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], default)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment as a float64. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices weighing at most ``max_weight``, excluding their first element."""
    starts = np.flatnonzero(
        is_run_start(np.cumsum(weights, dtype=np.int64) // max_weight)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    counts = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(
        counts
    )
