"""Vectorized helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def derive_hashes(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The hash with each number in the endless series that each key stands for."""
    return mix64(keys + (numbers + 1).astype(np.uint64) * GOLDEN_GAMMA)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive runs of these sizes: its run, and its place in the run."""
    runs = np.repeat(np.arange(len(sizes)), sizes)
    return runs, np.arange(len(runs)) - sizes_to_offsets(sizes)[runs]


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum, below 2^31, of each run of whole numbers, given bounds that cover them all."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    is_filled = np.diff(bounds) > 0
    sums[is_filled] = np.add.reduceat(values, bounds[:-1][is_filled], dtype=np.int32)
    return sums


def read_uint64_at(
    padded: bytes, places: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Up to eight bytes from each place, as one integer. The data ends in eight spare bytes."""
    overlapping = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    return overlapping[places] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def hash_spans(padded: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each span."""
    hashes = mix64(read_uint64_at(padded, starts, sizes))
    span, eighth = expand_segments(np.maximum(sizes - 1, 0) // 8)
    passed = 8 * (eighth + 1)
    rest = read_uint64_at(padded, starts[span] + passed, sizes[span] - passed)
    np.add.at(hashes, span, derive_hashes(mix64(rest), eighth))
    return hashes


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def split_by_size(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive spans that exceed the budget by less than their last item."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // budget)
    return pairwise([*starts.tolist(), len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, by the bytes in a column, so that work arrays stay small."""
    row_cost = 256
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + row_cost
        # Equal shares, so that a batch of just over one chunk leaves no tiny second one.
        share = sizes.sum() // max(round(sizes.sum() / n_bytes), 1) + 1
        for first, stop in split_by_size(sizes, share):
            yield batch.slice(first, stop - first)
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Workers outlive their tasks, and both allocators would keep the most that they ever held."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary array, and each value's bounds in them. Null is empty."""
    _, offsets, data = (wide := values.cast(pa.large_binary()).fill_null(b"")).buffers()
    if not len(wide):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run of numbers, holding their bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list for each run of values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def tally(
    values: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, each with its number of occurrences or its sum of weights."""
    if weights is None:
        ordered = np.sort(values)
        starts = find_run_starts(ordered)
        return ordered[starts], np.diff(starts, append=len(ordered))
    order = np.argsort(values, kind="stable")
    starts = find_run_starts(values[order])
    return values[order[starts]], np.add.reduceat(weights[order], starts)
