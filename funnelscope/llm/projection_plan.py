"""Tune random-hyperplane LSH passes to the distribution of a set of embeddings.

Embeddings often share a common direction. Hyperplanes through the origin then put most of them on
the same side, skewing the vectors into a few hash prefixes. Hyperplanes through the mean balance
the buckets, but also separate similar pairs more often, which requires more passes. The planner
evaluates this trade-off on a bounded sample. A plan only controls candidate generation, never the
criterion for a match.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass, field

import numpy as np

KEY_BITS = 48

# Candidate hyperplane offsets, as fractions of the distance from the origin to the mean.
_CENTER_SHIFTS = (0.0, 0.25, 0.5, 0.75, 1.0)
_MAX_PASSES = 1 << 20


@dataclass(frozen=True)
class LshConfig:
    """LSH settings. Vectors match when their cosine similarity reaches `threshold`.

    `miss_rate` is the false negative rate for a pair at the threshold, averaged over the vectors
    and estimated from `sample_size` of them. More similar pairs are missed far less often. `tile`
    controls the amount of work per task and does not affect the result.
    """

    threshold: float = 0.9
    miss_rate: float = 0.001
    window: int = 128
    tile: int = 768
    sample_size: int = 512
    seed: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("the threshold and the miss rate lie between 0 and 1")


@dataclass(frozen=True)
class LshPlan:
    """Hyperplanes go through `centre`, and each pass compares vectors that share `leading_bits`."""

    centre: np.ndarray
    leading_bits: int
    n_passes: int
    seed: int
    _planes: dict[int, np.ndarray] = field(default_factory=dict, init=False, repr=False)

    def sort_keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the LSH key of each unit vector for each pass.

        Vectors are only centred if their dimension matches that of `centre`.
        """
        dim = unit_vectors.shape[1]
        if dim not in self._planes:
            rng = np.random.default_rng(self.seed)
            shape = (self.n_passes, dim, KEY_BITS)
            self._planes.clear()
            self._planes[dim] = rng.standard_normal(shape, np.float32)
        vectors = (
            unit_vectors - self.centre if dim == len(self.centre) else unit_vectors
        )
        sign_bits = (
            vectors.astype(np.float32) @ planes > 0 for planes in self._planes[dim]
        )
        return np.stack(
            [bits @ (1 << np.arange(KEY_BITS)) for bits in sign_bits], axis=1
        )


def plan_passes(sample: np.ndarray, n_vectors: int, config: LshConfig) -> LshPlan:
    """Choose the plan that meets the miss rate with the fewest comparisons.

    `sample` holds unit vectors. Leading bits are added only until the dissimilar vectors that
    share a prefix fit in two windows.
    """
    is_dissimilar = np.triu(sample @ sample.T < config.threshold, 1)
    pair_scale = n_vectors / max(len(sample) * (len(sample) - 1), 1)
    best_cost, best_plan = math.inf, None
    for shift in _CENTER_SHIFTS:
        centre = shift * sample.mean(axis=0)
        norms = np.maximum(np.linalg.norm(sample - centre, axis=1), 1e-9)
        normalized = (sample - centre) / norms[:, None]
        p_dissimilar = _collision_probability(
            (normalized @ normalized.T)[is_dissimilar]
        )
        # The closer the centre is to a pair at the threshold, the wider the angle between them.
        p_similar = _collision_probability(
            1 - (1 - config.threshold) / np.minimum(norms, 1) ** 2
        )
        p_same_prefix = np.ones_like(p_dissimilar)
        for n_bits in range(KEY_BITS + 1):
            n_passes = _compute_required_passes(p_similar**n_bits, config.miss_rate)
            candidates_per_vector = pair_scale * p_same_prefix.sum()
            if n_passes == _MAX_PASSES:
                break
            if (cost := n_passes * (config.window + candidates_per_vector)) < best_cost:
                best_cost = cost
                best_plan = LshPlan(centre, n_bits, n_passes, config.seed)
            if candidates_per_vector <= config.window:
                break
            p_same_prefix *= p_dissimilar
    return best_plan


def _collision_probability(cosines: np.ndarray) -> np.ndarray:
    """Return the probability that a random hyperplane puts two vectors on the same side."""
    return 1 - np.arccos(np.clip(cosines, -1, 1)) / math.pi


def _compute_required_passes(collision_probs: np.ndarray, miss_rate: float) -> int:
    def meets_miss_rate(n_passes: int) -> bool:
        return np.mean((1 - collision_probs) ** n_passes) <= miss_rate

    return bisect_left(range(_MAX_PASSES), True, key=meets_miss_rate)
