"""Near-duplicate detection for embeddings using multi-pass sorted-neighbourhood LSH.

Each pass computes a random-hyperplane signature for every vector and sorts by it, which puts
similar vectors close together. Each vector is compared with the window of neighbours that follow
it. `projection_plan` centres the hyperplanes and picks a prefix length such that a bucket holds
about one window of unrelated vectors. Larger buckets are dense clusters and are compared all-pairs,
so that no link in them is lost. Passes are repeated until a pair at the threshold is unlikely to
have been missed, and the verified pairs of all passes are unioned.

Comparisons are matrix products over tiles of bounded size. A pair is counted only in the first pass
that finds it, so tiles return link counts and a spanning forest, never the pairs themselves.

Tiles are first prefiltered with int8-quantized vectors and a margin for quantization error. Only
vectors that may have a link in a pass are then shuffled at full precision, along with their ranks
in earlier passes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record
from funnelscope.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
)
from funnelscope.llm.common.links import find_local_components, with_component_root
from funnelscope.llm.common.ranks import with_rank
from funnelscope.llm.projection_plan import KEY_BITS, LshConfig, LshPlan, plan_passes
from funnelscope.operators.skew import salted_join
from funnelscope.session import materialize

_TILE_KEY = ("number", "width", "low", "high")

DEFAULT_LSH_CONFIG = LshConfig()


def cluster_embeddings(
    vectors: DataFrame, config: LshConfig = DEFAULT_LSH_CONFIG
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Reads `vec_id` and `embedding`, and returns `vec_id`, `n_links`, `component_id` and `kept` for
    each input row. Cosine similarity is computed in double precision. A vector that is null, empty
    or zero, or has a null or non-finite element, has no links, and vectors of different dimensions
    never link. Every row counts as a separate vector, so duplicate rows link to each other.
    `component_id` is the component's minimum non-null `vec_id`, and `kept` marks the rows with that
    id. Other columns are ignored, and empty input returns no rows.
    """
    rows = materialize(_prepare_vectors(vectors))
    by_digest = rows.filter(F.col("digest").isNotNull()).groupBy("digest")
    unique_vectors = by_digest.agg(
        *alias_columns(
            vector=F.first("vector"), n_copies=F.count("*"), least_id=F.min("vec_id")
        )
    )
    nodes = materialize(
        unique_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    with_windows = materialize(
        nodes.join(_compute_neighbor_windows(nodes, config), "node").drop(
            "digest", "least_id"
        )
    )
    links = materialize(
        _verify_candidates(
            with_windows.join(_prefilter_candidates(with_windows, config), "node"),
            config,
        )
    )

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_degrees = nodes.drop("vector").join(degrees, "node", "left")
    with_roots = materialize(
        with_component_root(
            with_degrees, links.select(*alias_columns(a="node", b="partner"))
        )
    )
    components = with_roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1
    assignments = salted_join(
        with_roots, components, ["root"], "inner", spread_by="node"
    )
    assignments = assignments.select("digest", n_links.alias("n_links"), "component_id")

    valid_rows = rows.filter(F.col("digest").isNotNull()).select("vec_id", "digest")
    clustered = salted_join(
        valid_rows, assignments, ["digest"], "inner", spread_by="vec_id"
    ).drop("digest")
    singleton_cols = alias_columns(
        vec_id="vec_id", n_links=F.lit(0), component_id="vec_id"
    )
    result = clustered.unionByName(
        rows.filter(F.col("digest").isNull()).select(*singleton_cols)
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return each row's `vector` with a 128-bit `digest`, null unless it is finite and non-zero."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    hashes = F.xxhash64(vector), F.xxhash64(F.size(vector), vector)
    digest = F.concat_ws("-", *map(F.hex, hashes))
    digest_if_valid = F.when(is_finite & F.exists(vector, lambda x: x != 0), digest)
    return vectors.select(
        F.col("vec_id").cast("long"),
        *alias_columns(vector=vector, digest=digest_if_valid),
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, so squares cannot overflow.

    Scaling by a power of two introduces no rounding error.
    """
    rows = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = _rescale_vectors(vectors)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _fit_lsh_plan(nodes: DataFrame, config: LshConfig) -> LshPlan:
    """Fit the LSH plan on a hash-based sample of the vectors with the most common dimension."""
    dim_counts = nodes.groupBy(F.size("vector").alias("width")).count()
    dim, n_vectors = dim_counts.orderBy(F.desc("count"), "width").first() or (0, 0)
    if not n_vectors:
        return LshPlan(np.zeros(0), 0, 1, config.seed)
    oversampled = nodes.filter(F.size("vector") == dim).filter(
        F.pmod(F.xxhash64("digest"), F.lit(n_vectors)) < 2 * config.sample_size
    )
    sample = (
        oversampled.orderBy("digest")
        .limit(config.sample_size)
        .select("vector")
        .toArrow()
    )
    return plan_passes(_normalize_vectors(sample["vector"]), n_vectors, config)


def _compute_neighbor_windows(nodes: DataFrame, config: LshConfig) -> DataFrame:
    """Compute each node's `rank` and window extent (`back` and `ahead`) in every pass."""
    plan = _fit_lsh_plan(nodes, config)

    def compute_sort_keys(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), plan.n_passes), np.int64)
        dims = vectors.value_lengths()
        for dim in dims.unique().to_pylist():
            indices = np.flatnonzero(dims.to_numpy() == dim)
            keys[indices] = plan.sort_keys(_normalize_vectors(vectors.take(indices)))
        return to_list_array(keys.ravel(), np.arange(len(vectors) + 1) * plan.n_passes)

    keys = F.posexplode(F.arrow_udf(compute_sort_keys, "array<long>")("vector")).alias(
        "pass", "key"
    )
    keyed = nodes.select("node", "least_id", F.size("vector").alias("width"), keys)
    key_prefix = F.shiftright("key", KEY_BITS - plan.leading_bits)
    ranked = with_rank(keyed, ["pass", "width"], ["key", "least_id", "node"]).select(
        "node", "pass", "rank", F.xxhash64("pass", "width", key_prefix).alias("crowd")
    )
    buckets = ranked.groupBy("crowd").agg(
        *alias_columns(first=F.min("rank"), last=F.max("rank"))
    )
    large_buckets = buckets.filter(F.col("last") - F.col("first") > config.window)
    rank = F.col("rank")
    window_size = F.lit(config.window)
    neighbor_window = record(
        number="pass",
        rank=rank,
        back=F.least(rank, F.greatest(window_size, rank - F.col("first"))),
        ahead=F.greatest(window_size, F.col("last") - rank),
    )
    with_bucket_bounds = salted_join(
        ranked, large_buckets, ["crowd"], "left", spread_by="node"
    )
    return with_bucket_bounds.groupBy("node").agg(
        F.sort_array(F.collect_list(neighbor_window)).alias("windows")
    )


def _assign_tiles(nodes: DataFrame, windows: Column, config: LshConfig) -> DataFrame:
    """Replicate each node to every tile its windows overlap. A tile is a pair of rank blocks."""
    own_block, first_block, last_block = (
        F.expr(f"({rank}) div {config.tile:d}")
        for rank in ("rank", "rank - back", "rank + ahead")
    )
    per_pass = nodes.withColumn("width", F.size("vector")).select(
        "*", F.inline(windows)
    )
    replicated = per_pass.withColumn(
        "to", F.explode(F.sequence(first_block, last_block))
    )
    return replicated.withColumns(
        {"low": F.least(own_block, "to"), "high": F.greatest(own_block, "to")}
    )


def _prefilter_candidates(nodes: DataFrame, config: LshConfig) -> DataFrame:
    """Return each `node` that may have a link, with its candidate pass numbers in `promising`."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        codes = (
            to_bytes_and_offsets(tile["code"].combine_chunks())[0]
            .view(np.int8)
            .reshape(len(tile), -1)
        )
        low_rows, high_rows = _sides(tile, config)
        is_candidate = (
            compute_cosine_upper_bounds(codes[low_rows], codes[high_rows])
            >= config.threshold
        )
        is_candidate &= low_rows[:, None] != high_rows
        candidate_rows = np.union1d(
            low_rows[is_candidate.any(axis=1)], high_rows[is_candidate.any(axis=0)]
        )
        return tile.select(["node", "number"]).take(candidate_rows)

    quantized = nodes.withColumn("code", F.arrow_udf(byte_codes, "binary")("vector"))
    tiles = _assign_tiles(quantized, F.col("windows"), config).select(
        *_TILE_KEY, "node", "rank", "code"
    )
    candidates = tiles.groupBy(*_TILE_KEY).applyInArrow(
        prefilter_tile, "node long, number int"
    )
    return candidates.groupBy("node").agg(F.collect_set("number").alias("promising"))


def byte_codes(vectors: pa.Array) -> pa.Array:
    """Quantize finite, non-zero vectors to int8, scaling each one's largest magnitude to 127."""
    dims = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = sizes_to_offsets(dims)
    max_abs = np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), dims)
    return to_binary_array(np.rint(values / max_abs * 127).astype(np.int8), offsets)


def compute_cosine_upper_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise upper bounds on cosine similarity for vectors quantized by `byte_codes`.

    Rounding moves a d-dimensional code c by at most sqrt(d) / 2, so its direction, and any cosine
    similarity with it, changes by at most sqrt(d) / |c|.
    """
    left, right = (codes.astype(np.float32) for codes in (left, right))
    left_inv_norm, right_inv_norm = (
        1 / np.linalg.norm(codes, axis=1, keepdims=True) for codes in (left, right)
    )
    return (left * left_inv_norm) @ (right * right_inv_norm).T + math.sqrt(
        left.shape[1]
    ) * (left_inv_norm + right_inv_norm.T)


def _verify_candidates(nodes: DataFrame, config: LshConfig) -> DataFrame:
    """Verify the tiles of each node's candidate passes using the full-precision vectors."""
    candidate_windows = F.transform(
        "promising", lambda pass_index: F.get("windows", pass_index)
    )
    windows_so_far = F.slice("windows", F.lit(1), F.col("number") + 1)
    tiles = _assign_tiles(nodes, candidate_windows, config).select(
        *(*_TILE_KEY, "node", "n_copies", "vector", "rank"),
        *alias_columns(ranks=windows_so_far["rank"], aheads=windows_so_far["ahead"]),
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_components(tile.sort_by("rank"), config)

    return tiles.groupBy(*_TILE_KEY).applyInArrow(
        verify_tile, "node long, partner long, n_links long"
    )


def _sides(tile: pa.Table, config: LshConfig) -> list[np.ndarray]:
    """Return the row indices of a tile's low and high rank blocks, which may be the same block."""
    blocks = tile["rank"].to_numpy() // config.tile
    return [np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")]


def _find_tile_components(tile: pa.Table, config: LshConfig) -> pa.Table:
    """Return the nodes with new links in a tile, with link counts and component representatives."""
    low_rows, high_rows = _sides(tile, config)
    vectors = _rescale_vectors(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[low_rows]
        @ vectors[high_rows].T
        / np.outer(norms[low_rows], norms[high_rows])
    )
    left, right = np.nonzero(
        (cosines >= config.threshold) & (low_rows[:, None] < high_rows)
    )
    left, right = low_rows[left], high_rows[right]

    ranks = _to_matrix(tile["ranks"]).T
    window_ends = ranks + _to_matrix(tile["aheads"]).T
    for pass_index, (rank, end) in enumerate(zip(ranks, window_ends, strict=True)):
        is_in_window = (rank[right] <= end[left]) & (rank[left] <= end[right])
        keep_mask = is_in_window if pass_index == len(ranks) - 1 else ~is_in_window
        left, right = left[keep_mask], right[keep_mask]

    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(
        n_links, np.concatenate([left, right]), n_copies[np.concatenate([right, left])]
    )
    representatives = nodes[find_local_components(len(nodes), left, right)]
    return pa.table(
        {"node": nodes, "partner": representatives, "n_links": n_links}
    ).filter(n_links > 0)
