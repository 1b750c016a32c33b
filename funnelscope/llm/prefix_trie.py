"""Prefix trie over conversation turns, for measuring shared prefixes and prefix cache savings.

A conversation is encoded as a *path* of 128-bit step hashes, one per turn, and a node's ID is the
XOR of the steps leading to it. The sorted paths are range-partitioned into shards using sampled
*boundary* paths. Only a prefix of a boundary path can span several shards, so the trie of the
boundaries, the *skeleton*, is broadcast. Each shard computes all its other nodes locally and emits
partial aggregates for skeleton nodes, which are then merged. This handles skew: a turn that opens
every conversation, or a conversation with a million duplicates, is spread over as many shards as
it needs.

To bound row size, paths are split into *layers* of limited depth, each starting with the ID of its
root node. Deeper layers are processed first, and their totals are rolled up along the path of the
conversation with the smallest ID.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record
from funnelscope.llm.common.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    find_run_starts,
    expand_segments,
)
from funnelscope.llm.common.ranks import with_rank
from funnelscope.llm.common.rows import broadcast_if_small, skew_safe_join
from funnelscope.llm.common.shipping import PortableBroadcast
from funnelscope.session import materialize

_STEP_BYTES = 16
_SAMPLES_PER_SHARD = 12
_SEED = 13
_SUBTREE_STAT_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_NODE_SCHEMA = (
    "node binary, parent binary, layer long, level long, conv_id long, parent_conv_id long, "
    "n_bytes long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "in_skeleton boolean"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. These do not affect the result.

    A shard holds about `shard_turns` turns and uses 250 bytes of memory per turn. The skeleton has
    at most `max_shards` x (`layer_turns` + 1) nodes.
    """

    shard_turns: int = 500_000
    max_shards: int = 32_768
    layer_turns: int = 32


DEFAULT_SHARDING_CONFIG = ShardingConfig()


class Trie(NamedTuple):
    """The trie's `nodes`, plus `ends`, which maps each `conv_id` to its terminal `node`.

    Each node has its ID (`node`), its `parent` ID, its `depth`, the minimum `conv_id` passing
    through it and through its parent, the size of its last turn's text (`n_bytes`), `n_convs` and
    `n_children`. Two columns aggregate over its subtree, itself included: `n_leaves` counts leaf
    nodes, and `saved_tokens` sums the bytes that all but one conversation at each node could read
    from a cache.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    sharding: ShardingConfig = DEFAULT_SHARDING_CONFIG,
) -> Trie:
    """Build the trie from `conv_id`, `turn`, `role` and `text`. Other columns are ignored.

    Turns are equal if their role and text match, with null treated as empty. They are ordered by
    `turn`, nulls first, with ties broken by the SHA-256 of `length of role:role:text`. Duplicate
    rows count as separate turns. All rows with a null ID form one conversation, and a node's
    `conv_id` is null only if that is its sole conversation. IDs that appear only in
    `conversations` belong to the root and have no turns. With no conversations the trie is empty,
    without even a root. Texts of any length are hashed map-side and never shuffled.
    """
    layered = _assign_layers(materialize(_hash_turns(turns)), sharding.layer_turns)
    if conversations is not None:
        conv_ids = conversations.select(
            F.col("conv_id").cast("long"), F.lit(0).alias("layer")
        )
        layered = layered.unionByName(conv_ids, allowMissingColumns=True)
    paths = _build_paths(materialize(_build_segments(layered)), sharding.layer_turns)
    deep_paths = paths.filter(F.col("layer") > 0)
    if not deep_paths.isEmpty():
        subtree_stats = materialize(
            _roll_up_subtree_stats(deep_paths, _build_layer_nodes(deep_paths, sharding))
        )
        paths = paths.drop(*_SUBTREE_STAT_COLUMNS).join(
            broadcast_if_small(subtree_stats), "segment", "left"
        )
        paths = paths.fillna(0, _SUBTREE_STAT_COLUMNS)

    depth = F.col("layer") * sharding.layer_turns + F.col("level")
    # Drop the roots of deeper layers: each duplicates a last node of the layer above.
    nodes = _build_layer_nodes(paths, sharding).filter(
        (F.col("level") > 0) | (F.col("layer") == 0)
    )
    output_cols = (
        "conv_id",
        "parent_conv_id",
        "n_bytes",
        "n_convs",
        *_SUBTREE_STAT_COLUMNS,
    )
    ends = paths.filter(F.col("end").isNotNull()).select(
        "conv_id", F.col("end").alias("node")
    )
    return Trie(
        nodes.select("node", "parent", depth.alias("depth"), *output_cols), ends
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Replace each turn's role and text with their `digest` and the text's size, `n_bytes`."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    content_cols = alias_columns(
        digest=F.substring(digest, 1, _STEP_BYTES), n_bytes=F.octet_length(text)
    )
    return turns.select(F.col("conv_id").cast("long"), "turn", *content_cols)


def _assign_layers(hashed_turns: DataFrame, layer_turns: int) -> DataFrame:
    """Add a `layer` column. Only the turns of long conversations need to be ranked.

    Each long conversation also gets a sentinel row with no turn, so its last layer is never full.
    """
    turn_counts = hashed_turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    long_convs = materialize(turn_counts.filter(F.col("n_turns") >= layer_turns))
    if long_convs.isEmpty():
        return hashed_turns.withColumn("layer", F.lit(0).cast("long"))
    join_key = F.xxhash64("conv_id").alias("key")
    long_conv_keys = long_convs.groupBy(join_key).agg(F.max("n_turns").alias("n_turns"))
    joined = skew_safe_join(
        hashed_turns.select("*", join_key), long_conv_keys, "key", spread_by="turn"
    )
    is_short = F.col("n_turns").isNull()
    ranked = with_rank(joined.filter(~is_short), ["conv_id"], ["turn", "digest"])
    all_turns = ranked.unionByName(joined.filter(is_short).withColumn("rank", F.lit(0)))
    sentinels = long_convs.withColumnRenamed("n_turns", "rank")
    layer = F.expr(f"rank div {layer_turns:d}").alias("layer")
    return all_turns.unionByName(sentinels, allowMissingColumns=True).select(
        *hashed_turns.columns, layer
    )


def _build_segments(layered_turns: DataFrame) -> DataFrame:
    """Collect the ordered `steps` per conversation and `layer`, with both halves of their XOR."""

    def hash_step(turn: Column, position: Column) -> Column:
        high = F.xxhash64("layer", position, turn["digest"])
        low = F.xxhash64(turn["digest"], position, "layer")
        return record(high=high, low=low, n_bytes=turn["n_bytes"])

    def xor_steps(half: str) -> Column:
        return F.aggregate(
            f"steps.{half}", F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
        )

    turn_struct = F.when(
        F.col("digest").isNotNull(), F.struct("turn", "digest", "n_bytes")
    )
    steps = F.transform(F.sort_array(F.collect_list(turn_struct)), hash_step).alias(
        "steps"
    )
    segment_cols = alias_columns(
        high=xor_steps("high"),
        low=xor_steps("low"),
        segment=F.struct("conv_id", "layer"),
    )
    return (
        layered_turns.groupBy("conv_id", "layer").agg(steps).select("*", *segment_cols)
    )


def _build_paths(segments: DataFrame, layer_turns: int) -> DataFrame:
    """Build each materialized segment's `path` from its root, step `n_bytes` and any `end` node."""
    is_last = F.size("steps") < layer_turns
    layer_window = Window.partitionBy("conv_id").orderBy("layer")
    preceding_layers = layer_window.rowsBetween(Window.unboundedPreceding, -1)
    root_cols = (
        F.bit_xor(half).over(preceding_layers).alias(f"top_{half}")
        for half in ("high", "low")
    )
    segment_roots = materialize(
        segments.filter((F.col("layer") > 0) | ~is_last).select("segment", *root_cols)
    )

    high, low = (F.coalesce(f"top_{half}", F.lit(0)) for half in ("high", "low"))
    hex_steps = F.transform("steps", lambda step: _to_hex(step["high"], step["low"]))
    last_node = _to_hex(high.bitwiseXOR(F.col("high")), low.bitwiseXOR(F.col("low")))
    path_cols = alias_columns(
        path=F.unhex(F.concat(_to_hex(high, low), F.array_join(hex_steps, ""))),
        n_bytes=F.array_prepend("steps.n_bytes", 0),
        end=F.when(is_last, F.unhex(last_node)),
        **dict.fromkeys(_SUBTREE_STAT_COLUMNS, F.lit(0).cast("long")),
    )
    joined = segments.join(broadcast_if_small(segment_roots), "segment", "left")
    return joined.select("segment", "conv_id", "layer", *path_cols)


def _to_hex(high: Column, low: Column) -> Column:
    return F.concat(*(F.lpad(F.hex(half), _STEP_BYTES, "0") for half in (high, low)))


def _roll_up_subtree_stats(deep_paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the stats that deeper layers contribute to the last node of each `segment`.

    Each layer's totals are attributed to the conversation with the smallest ID at its root.
    """
    roots = nodes.filter(F.col("level") == 0).withColumn(
        "segment", F.struct("conv_id", "layer")
    )
    # Subtract one leaf, because the layer above already counts this root as a leaf.
    deltas = roots.select("segment", *_SUBTREE_STAT_COLUMNS).withColumn(
        "n_leaves", F.col("n_leaves") - 1
    )
    joined = deep_paths.select("segment", "conv_id", "layer").join(
        deltas, "segment", "left"
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("layer"))
    running_sums = (
        F.sum(name).over(bottom_up_window).alias(name)
        for name in ("n_leaves", "saved_tokens")
    )
    parent_segment = F.struct("conv_id", (F.col("layer") - 1).alias("layer"))
    return joined.select(parent_segment.alias("segment"), "n_children", *running_sums)


def _build_layer_nodes(paths: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Build the trie nodes for `paths`, each with a zero-based `level` within its `layer`."""
    keyed_paths = paths.withColumn("tie", F.xxhash64("conv_id"))
    boundaries = _sample_shard_boundaries(keyed_paths, sharding)
    broadcast = PortableBroadcast(
        paths.sparkSession, (boundaries, build_skeleton_trie(boundaries))
    )

    def assign_shards(batch_paths: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        keys = zip(batch_paths.to_pylist(), tiebreakers.to_pylist(), strict=True)
        return pa.array(
            [bisect_right(broadcast.value[0], key) for key in keys], pa.int32()
        )

    def build_shard_nodes(shard: pa.Table) -> pa.Table:
        return _sweep(shard.sort_by("path"), broadcast.value[1])

    sharded = keyed_paths.withColumn(
        "shard", F.arrow_udf(assign_shards, "int")("path", "tie")
    )
    sharded = sharded.select(
        "shard", "conv_id", "layer", "path", "n_bytes", *_SUBTREE_STAT_COLUMNS
    )
    shards = sharded.repartitionById(len(boundaries) + 1, "shard").groupBy("shard")
    shard_nodes = materialize(shards.applyInArrow(build_shard_nodes, _NODE_SCHEMA))

    min_aggs = (F.min(name).alias(name) for name in ("conv_id", "parent_conv_id"))
    sum_aggs = (F.sum(name).alias(name) for name in ("n_convs", *_SUBTREE_STAT_COLUMNS))
    partials = shard_nodes.filter("in_skeleton").groupBy(
        "node", "parent", "layer", "level", "n_bytes"
    )
    skeleton = materialize(partials.agg(*min_aggs, *sum_aggs))
    nodes = (
        shard_nodes.filter("NOT in_skeleton").drop("in_skeleton").unionByName(skeleton)
    )
    parents = skeleton.select(
        "layer", *alias_columns(parent="node", least_anywhere="conv_id")
    )
    joined = skew_safe_join(nodes, parents, "parent", "layer", spread_by="node")
    return joined.withColumn(
        "parent_conv_id", F.least("parent_conv_id", "least_anywhere")
    )


def _sample_shard_boundaries(
    keyed_paths: DataFrame, sharding: ShardingConfig
) -> list[tuple[bytes, int]]:
    """Pick the (`path`, `tie`) lower bound of each shard but the first, from a bounded sample."""
    n_paths, n_steps = keyed_paths.agg(F.count("*"), F.sum(F.size("n_bytes"))).first()
    n_partitions = int(
        keyed_paths.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = min(
        max(n_partitions, (n_steps or 0) // sharding.shard_turns), sharding.max_shards
    )
    sample_size = _SAMPLES_PER_SHARD * n_shards
    sample_df = keyed_paths.select("path", "tie").sample(
        min(1.0, sample_size / max(n_paths, 1)), _SEED
    )
    sample = sorted(map(tuple, sample_df.limit(2 * sample_size).collect()))
    return sorted(
        {sample[len(sample) * n // n_shards] for n in range(1, n_shards) if sample}
    )


def build_skeleton_trie(
    boundaries: list[tuple[bytes, int]],
) -> dict[tuple[int, bytes], int]:
    """Map each (level, node ID) on the boundary paths to the last shard containing that node."""
    node_ids, rows, levels = _compute_node_ids(
        pa.array([path for path, _ in boundaries], pa.binary())
    )
    node_keys = zip(levels.tolist(), map(bytes, node_ids), strict=True)
    return dict(zip(node_keys, (rows + 1).tolist(), strict=True))


def _compute_node_ids(paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node ID, row index and level for every step in `paths`."""
    data, offsets = to_bytes_and_offsets(paths)
    steps = data.view(np.uint64).reshape(-1, 2)
    rows, levels = expand_segments(np.diff(offsets) // _STEP_BYTES)
    prefix_xor = np.bitwise_xor.accumulate(steps)
    return prefix_xor ^ (prefix_xor ^ steps)[levels == 0][rows], rows, levels


def _sweep(shard: pa.Table, skeleton: Mapping[tuple[int, bytes], int]) -> pa.Table:
    """Build the nodes for one shard's sorted paths, with stats that can be summed across shards.

    Once-per-node contributions, such as being a child or a leaf, count in the node's last shard.
    """
    node_ids, rows, levels = _compute_node_ids(shard["path"].combine_chunks())
    # After a stable sort by level, the steps that lead to the same node are contiguous.
    order = np.argsort(levels, kind="stable")
    is_new_node = np.ones(len(order), bool)
    is_new_node[1:] = (node_ids[order[1:]] != node_ids[order[:-1]]).any(axis=1)
    is_new_node[find_run_starts(levels[order])] = True
    node_starts = np.flatnonzero(is_new_node)
    step_to_node = np.empty(len(order), np.int64)
    step_to_node[order] = np.cumsum(is_new_node) - 1
    first_steps = order[node_starts]
    node_levels = levels[first_steps]
    parents = step_to_node[first_steps - 1]
    level_offsets = [*find_run_starts(node_levels).tolist(), len(first_steps)]

    # Only the first and last node of each level can span other shards.
    in_skeleton = np.zeros(len(first_steps), bool)
    is_last_shard = np.ones(len(first_steps), bool)
    for node in {*level_offsets[:-1], *(stop - 1 for stop in level_offsets[1:])}:
        if last_shard := skeleton.get(
            (node_levels[node], bytes(node_ids[first_steps[node]]))
        ):
            in_skeleton[node], is_last_shard[node] = (
                True,
                last_shard == shard["shard"][0].as_py(),
            )

    n_convs = np.diff(node_starts, append=len(order))
    is_root = node_levels == 0
    n_bytes = pc.list_flatten(shard["n_bytes"]).to_numpy()[first_steps].astype(np.int64)
    is_leaf = np.bincount(parents[~is_root], minlength=len(first_steps)) == 0
    stats = {
        "n_children": np.bincount(
            parents[is_last_shard & ~is_root], minlength=len(first_steps)
        ),
        "n_leaves": (is_last_shard & is_leaf).astype(np.int64),
        "saved_tokens": (n_convs - is_last_shard) * n_bytes,
    }
    last_nodes = step_to_node[np.append(find_run_starts(rows)[1:], len(rows)) - 1]
    for name, values in stats.items():
        np.add.at(values, last_nodes, shard[name].to_numpy())
    for start, stop in zip(level_offsets[-2:0:-1], level_offsets[:1:-1], strict=True):
        for values in (stats["n_leaves"], stats["saved_tokens"]):
            np.add.at(values, parents[start:stop], values[start:stop].copy())

    conv_id_order = pc.sort_indices(shard["conv_id"]).to_numpy()
    conv_id_ranks = np.argsort(conv_id_order)[rows[order]]
    min_conv_ids = shard["conv_id"].take(
        conv_id_order[np.minimum.reduceat(conv_id_ranks, node_starts)]
    )
    binary_ids = to_binary_array(
        node_ids[first_steps].ravel(), 2 * np.arange(len(first_steps) + 1)
    )
    parent_indices = pa.array(parents, mask=is_root)
    node_cols = {"node": binary_ids, "parent": binary_ids.take(parent_indices)}
    node_cols |= {"layer": shard["layer"].take(rows[first_steps]), "level": node_levels}
    conv_id_cols = {
        "conv_id": min_conv_ids,
        "parent_conv_id": min_conv_ids.take(parent_indices),
    }
    size_cols = {"n_bytes": n_bytes, "n_convs": n_convs}
    return pa.table(
        node_cols | conv_id_cols | size_cols | stats | {"in_skeleton": in_skeleton}
    )
