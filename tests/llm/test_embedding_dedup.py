"""Compare sorted-projection LSH deduplication with a brute-force all-pairs comparison."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from funnelscope.llm.embedding_dedup import (
    byte_codes,
    compute_cosine_upper_bounds,
    cluster_embeddings,
)
from funnelscope.llm.projection_plan import KEY_BITS, LshConfig, plan_passes
from tests.llm.support import find_connected_components, table
from tests.support.compare import assert_same_rows, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_dedup(vectors):
    normalized = (
        vectors.astype(np.float64)
        / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    )
    adjacency = normalized @ normalized.T >= 0.9
    components = find_connected_components(
        len(normalized), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, min(component), n == min(component))
        for n, component in enumerate(components)
    ]


def test_dense_clusters_chains_and_duplicates_match_brute_force(large_scale):
    rng = np.random.default_rng(1)
    dense_cluster = rng.normal(size=16) + 0.2 * rng.normal(size=(150, 16))
    angles = np.arange(8)[:, None] * 0.35
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((8, 14))])
    background = rng.normal(size=(200, 16))
    vectors = np.vstack(
        [dense_cluster, chain, background, background[[0] * 200], 4 * background[:3]]
    ).astype("f4")
    vectors = rng.permutation(vectors)
    vectors_df = table(large_scale, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    clusters_df = cluster_embeddings(
        vectors_df, LshConfig(window=16, tile=64, miss_rate=1e-7)
    )
    assert_same_rows(clusters_df, brute_force_dedup(vectors))


def test_matches_pairs_just_above_threshold_and_none_just_below(spark):
    rng = np.random.default_rng(2)
    bases = np.linalg.qr(rng.normal(size=(1_500, 64, 2)))[0]
    cosines = np.where(np.arange(1_500) < 1_000, 0.9001, 0.8999)[:, None]
    neighbors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    vectors = np.vstack([bases[..., 0], neighbors]).astype("f4")
    clusters_df = cluster_embeddings(
        table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    )
    n_links = np.array(collect_sorted_tuples(clusters_df, "vec_id", "n_links"))[
        :1_500, 1
    ]
    assert (
        n_links.max() == 1
        and n_links[:1_000].mean() > 0.99
        and not n_links[1_000:].any()
    )


@pytest.mark.parametrize("width", [1, 2, 3, 64, 1_536])
def test_quantized_upper_bound_never_underestimates_cosine(width):
    rng = np.random.default_rng(width)
    # With one dominant component, all the others quantize to zero.
    skewed = np.hstack([np.ones((50, 1)), rng.uniform(0.003, 0.0039, (50, width - 1))])
    samples = rng.normal(size=(100, width)), rng.standard_cauchy((100, width))
    vectors = np.vstack([*samples, skewed, np.ones((1, width))])
    scaled = vectors * 10.0 ** rng.integers(-290, 290, (len(vectors), 1))
    quantized = byte_codes(pa.array([[1.0], *scaled.tolist()])[1:])
    codes = np.array([np.frombuffer(code, np.int8) for code in quantized.to_pylist()])
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    margins = compute_cosine_upper_bounds(codes, codes) - normalized @ normalized.T
    assert margins.min() > 0 and margins[:100, :100].max() < 0.1


def test_keeps_all_dissimilar_vectors(spark):
    clusters_df = cluster_embeddings(
        table(spark, list(enumerate(np.eye(5).tolist())), VECTORS_SCHEMA)
    )
    assert_same_rows(clusters_df, [(n, 0, n, True) for n in range(5)])


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (20, [1e38, 1e38]),
        (20, [1e38, 1e38]),
        (21, [1e-40, 1e-40]),
        (None, [2.0, 2.0]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (21, [-1.0, 1.0])]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [(22, 0, 22, True), (21, 0, 21, True)]
    assert_same_rows(cluster_embeddings(table(spark, rows, VECTORS_SCHEMA)), expected)


def test_handles_empty_input(spark):
    assert cluster_embeddings(table(spark, [], VECTORS_SCHEMA)).isEmpty()


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_anisotropic_vectors(n_vectors, n_neighbors):
    """Return vectors with mean cosine 0.7, and neighbors at 0.9001 for the first `n_neighbors`."""
    rng = np.random.default_rng(3)
    noise = l2_normalize(rng.normal(size=(n_vectors, 128)))
    vectors = l2_normalize(math.sqrt(0.7 / 128) + math.sqrt(0.3) * noise)
    anchors = vectors[:n_neighbors]
    others = vectors[-n_neighbors:]
    orthogonal = l2_normalize(
        others - (anchors * others).sum(axis=1, keepdims=True) * anchors
    )
    return vectors, 0.9001 * anchors + math.sqrt(1 - 0.9001**2) * orthogonal


def test_pass_count_grows_with_input_size_at_fixed_miss_rate():
    sample = l2_normalize(np.random.default_rng(1).normal(size=(512, 768)))
    passes_small, passes_medium, passes_large = (
        plan_passes(sample, n, LshConfig()).n_passes for n in (200, 10**5, 10**9)
    )
    assert 1 == passes_small < passes_medium < passes_large < 350


def test_anisotropic_vectors_compare_small_fraction_of_all_pairs():
    vectors, neighbors = make_anisotropic_vectors(200_000, 2_000)
    plan = plan_passes(vectors[:512], len(vectors), LshConfig())
    shift = KEY_BITS - plan.leading_bits
    is_same_bucket = (
        plan.sort_keys(vectors[:2_000]) >> shift == plan.sort_keys(neighbors) >> shift
    )
    assert is_same_bucket.any(axis=1).mean() > 0.99
    keys_by_pass = replace(plan, n_passes=5).sort_keys(vectors).T
    bucket_sizes = [np.bincount(keys >> shift) for keys in keys_by_pass]
    candidate_fraction = (
        plan.n_passes
        * np.mean([(sizes**2).sum() for sizes in bucket_sizes])
        / len(vectors) ** 2
    )
    assert candidate_fraction < 0.3 and max(map(max, bucket_sizes)) < 2_000


def test_anisotropic_vectors_match_brute_force(spark):
    vectors = np.vstack(make_anisotropic_vectors(2_500, 300)).astype("f4")
    config = LshConfig(window=1, miss_rate=1e-4)
    assert plan_passes(vectors[:512], len(vectors), config).n_passes > 1
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    assert_same_rows(cluster_embeddings(vectors_df, config), brute_force_dedup(vectors))
