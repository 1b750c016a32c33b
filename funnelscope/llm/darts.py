"""Vectorized DartMinHash signatures for batches of weighted sets.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element has its own
(weight, rank) plane of pseudorandom points, called darts, seeded only by its hash. A dart hits a set
if it falls within the set's weight for that element. Darts are hashed to signature coordinates, and
each coordinate keeps the dart with the minimum rank. Two sets then match in a coordinate with
probability equal to their weighted Jaccard similarity. A signature of k coordinates needs about
k log k darts and one pass over the elements, whereas classic MinHash needs k hashes per element.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from funnelscope.llm.common.arrays import (
    sizes_to_offsets,
    derive_hashes,
    mix64,
    expand_segments,
)

# Poisson(1) lookup table for the dart count of a unit-area cell, indexed by 16 bits of the cell's hash.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)])
_DART_COUNT_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype("u1")
_ELEMENTS_PER_BLOCK = 1 << 17


class WeightedSets(NamedTuple):
    """A flattened batch of sets: distinct 64-bit `elements`, positive `weights` and per-set `sizes`."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def totals(self) -> np.ndarray:
        totals = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            self.weights, sizes_to_offsets(self.sizes)[:-1][is_nonempty]
        )
        return totals

    def take(self, indices: np.ndarray) -> WeightedSets:
        """Return the sets at the given indices, which must be in ascending order."""
        element_mask = np.repeat(
            np.isin(np.arange(len(self.sizes)), indices), self.sizes
        )
        return WeightedSets(
            self.elements[element_mask], self.weights[element_mask], self.sizes[indices]
        )

    def blocks(self) -> Iterator[WeightedSets]:
        """Yield the elements in bounded blocks. Every block lists all sets, so set indices are preserved."""
        offsets = sizes_to_offsets(self.sizes)
        for start in range(0, offsets[-1], _ELEMENTS_PER_BLOCK):
            block_slice = slice(start, start + _ELEMENTS_PER_BLOCK)
            sizes = np.diff(np.clip(offsets, block_slice.start, block_slice.stop))
            yield WeightedSets(
                self.elements[block_slice], self.weights[block_slice], sizes
            )


def compute_minhash_signatures(sets: WeightedSets, n_coordinates: int) -> np.ndarray:
    """Return one row per set with each coordinate's minimum-rank dart hash, or zeros for an empty set."""
    signatures = np.zeros((len(sets.sizes), n_coordinates), np.uint64)
    pending_indices = np.flatnonzero(sets.sizes)
    pending_sets = sets._replace(sizes=sets.sizes[pending_indices])
    n_darts = n_coordinates * (math.log(n_coordinates) + 2)
    while len(pending_indices):
        rank_limits = n_darts / pending_sets.totals()
        dart_blocks = [
            _generate_darts(block, rank_limits) for block in pending_sets.blocks()
        ]
        set_indices, ranks, dart_hashes = map(
            np.concatenate, zip(*dart_blocks, strict=True)
        )
        slots = set_indices * n_coordinates + (
            (dart_hashes >> 32) * n_coordinates >> 32
        ).view(np.int64)
        min_ranks = np.full(len(pending_indices) * n_coordinates, np.inf)
        np.minimum.at(min_ranks, slots, ranks)
        min_indices = np.flatnonzero(ranks == min_ranks[slots])
        signatures[
            pending_indices[set_indices[min_indices]],
            slots[min_indices] % n_coordinates,
        ] = dart_hashes[min_indices]
        incomplete = np.flatnonzero(
            np.isinf(min_ranks).reshape(-1, n_coordinates).any(axis=1)
        )
        pending_indices, pending_sets = pending_indices[incomplete], pending_sets.take(
            incomplete
        )
        n_darts *= 2
    return signatures


def _generate_darts(
    sets: WeightedSets, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the set index, rank and hash of every dart that hits a set below its rank limit.

    Region r of a plane starts at weight 2^r - 1 and has width 2^r. It is divided along the rank axis
    into unit-area cells, and only cells that start below the limit are evaluated.
    """
    element_idx, region = expand_segments(
        np.ceil(np.log2(sets.weights + 1)).astype(np.int64)
    )
    set_indices = expand_segments(sets.sizes)[0][element_idx]
    widths = (1 << region).astype(np.float64)
    heights = rank_limits[set_indices] * widths
    coverage = (sets.weights[element_idx] - (widths - 1)) / widths

    strip_idx, level = expand_segments(np.ceil(heights).astype(np.int64))
    cell_hashes = derive_hashes(
        derive_hashes(sets.elements[element_idx], region)[strip_idx], level
    )
    cell_idx, dart_idx = expand_segments(
        _DART_COUNT_TABLE[(cell_hashes >> 48).view(np.int64)]
    )
    dart_hashes = derive_hashes(cell_hashes[cell_idx], dart_idx)
    strip_idx = strip_idx[cell_idx]
    weight_pos = dart_hashes.astype(np.uint32) / 2**32
    rank_pos = level[cell_idx] + (dart_hashes >> 32).view(np.int64) / 2**32
    hits = np.flatnonzero(
        (weight_pos < coverage[strip_idx]) & (rank_pos < heights[strip_idx])
    )
    strip_idx = strip_idx[hits]
    return (
        set_indices[strip_idx],
        rank_pos[hits] / widths[strip_idx],
        mix64(dart_hashes[hits]),
    )
