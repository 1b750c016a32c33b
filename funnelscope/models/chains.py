"""Model the funnel as a Markov chain.

Spark aggregates the transition counts, so each chain has at most one entry per pair of stages.
All chains in an Arrow batch are then solved together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.funnel import Funnel

_SOLUTION_SCHEMA = (
    "array<struct<weight: bigint, expected: double, may_never_end: boolean>>"
)


def compute_expected_rewards(
    transitions: DataFrame, group_col: str, funnel: Funnel
) -> DataFrame:
    """Compute the expected total reward per group and open stage with outgoing transitions.

    `transitions` has one row per group, open `ordinal` and `next_ordinal`, with the transition's
    `weight` and the `reward` summed over that weight. Stages without outgoing transitions are
    absorbing. The result has the stage's total `weight`, the `expected` reward, and
    `may_never_end`, which flags stages that can reach a cycle with no exit. Such cycles contribute
    no reward.
    """
    n_open = len(funnel.open)

    @F.arrow_udf(_SOLUTION_SCHEMA)
    def solve(chains: pa.Array) -> pa.Array:
        return _solve_chains(chains, n_open)

    chain = F.collect_list(F.struct("ordinal", "next_ordinal", "weight", "reward"))
    return (
        transitions.groupBy(group_col)
        .agg(chain.alias("chain"))
        .select(group_col, F.posexplode(solve("chain")).alias("ordinal", "solution"))
        .select(group_col, "ordinal", "solution.*")
        .filter(F.col("weight") > 0)
    )


def project_forward(transitions: DataFrame, funnel: Funnel, n_steps: int) -> DataFrame:
    """Project the `expected` count at each `ordinal` for each `step` from 0 to `n_steps`.

    `transitions` has one row per `ordinal` and `next_ordinal`, with the transition's `weight` and
    `starters`, which is summed into the initial count at `ordinal`. Stages without outgoing
    transitions are absorbing.
    """
    min_ordinal = funnel.ordinals[0]
    n_stages = len(funnel.ordinals)

    @F.arrow_udf("array<array<double>>")
    def propagate(chains: pa.Array) -> pa.Array:
        return pa.array(
            [
                _propagate_chain(chain, min_ordinal, n_stages, n_steps)
                for chain in chains.to_pylist()
            ]
        )

    chain = F.collect_list(F.struct("ordinal", "next_ordinal", "weight", "starters"))
    return (
        transitions.agg(chain.alias("chain"))
        .select(F.posexplode(propagate("chain")).alias("step", "stages"))
        .select("step", F.posexplode("stages").alias("place", "expected"))
        .select("step", (F.col("place") + min_ordinal).alias("ordinal"), "expected")
    )


def _solve_chains(chains: pa.Array, n_stages: int) -> pa.Array:
    transitions = chains.flatten()
    chain_idx = np.repeat(np.arange(len(chains)), chains.value_lengths().to_numpy())
    src, dst, weight, reward = (field.to_numpy() for field in transitions.flatten())
    totals = np.zeros((len(chains), n_stages), dtype=np.int64)
    rewards = np.zeros((len(chains), n_stages))
    np.add.at(totals, (chain_idx, src), weight)
    np.add.at(rewards, (chain_idx, src), reward)
    open_weights = np.zeros((len(chains), n_stages, n_stages))
    stays_open = (dst >= 0) & (dst < n_stages)
    open_weights[chain_idx[stays_open], src[stays_open], dst[stays_open]] = weight[
        stays_open
    ]

    reachability = np.linalg.matrix_power(
        (open_weights > 0) | np.eye(n_stages, dtype=bool), n_stages
    )

    def can_reach(target_mask: np.ndarray) -> np.ndarray:
        return (reachability & target_mask[:, None, :]).any(axis=2)

    can_terminate = can_reach((totals == 0) | (open_weights.sum(axis=2) < totals))
    scale = can_terminate / np.maximum(totals, 1)
    coefficients = np.eye(n_stages) - open_weights * scale[:, :, None]
    expected = np.linalg.solve(coefficients, (rewards * scale)[:, :, None])[:, :, 0]
    expected = np.where(can_reach(rewards > 0), expected, 0.0)

    fields = {
        "weight": totals,
        "expected": expected,
        "may_never_end": can_reach(~can_terminate),
    }
    rows = pa.StructArray.from_arrays(
        [values.ravel() for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.arange(len(chains) + 1, dtype=np.int32) * n_stages, rows
    )


def _propagate_chain(
    chain: list[dict], min_ordinal: int, n_stages: int, n_steps: int
) -> list[list[float]]:
    weights = np.zeros((n_stages, n_stages))
    initial_counts = np.zeros(n_stages)
    for transition in chain:
        weights[
            transition["ordinal"] - min_ordinal,
            transition["next_ordinal"] - min_ordinal,
        ] = transition["weight"]
        initial_counts[transition["ordinal"] - min_ordinal] += transition["starters"]
    weights += np.diag(weights.sum(axis=1) == 0)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return [
        (initial_counts @ np.linalg.matrix_power(transition_matrix, n)).tolist()
        for n in range(n_steps + 1)
    ]
