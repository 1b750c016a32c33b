"""Near-duplicate detection using DartMinHash signatures, LSH banding and exact verification.

1. Collapse identical texts into one *node* and split each node's signature into bands.
2. Group nodes that share enough bands into a candidate group (`family`).
3. Partition each family into blocks of bounded size and compute exact similarities within them.
4. In a multi-block family, first compare each node with its `hub`, the most central node in one of
   its band buckets. This connects each dense cluster of near-duplicates, however many the family
   contains.
5. Then compare a node with another block only if it shares a band with a node in that block and the
   two are not already in the same dense cluster.

Candidate pairs are never emitted as rows. Cost is linear in size for clusters that connect through
their hubs, and for long chains and other families in which each text has few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record
from funnelscope.llm.common.arrays import to_list_array, derive_hashes, split_batches
from funnelscope.llm.common.links import find_local_components, with_component_root
from funnelscope.llm.common.rows import (
    KEY_TYPE,
    document_key,
    select_id_and_text,
    join_decisions,
    skew_safe_join,
    row_to_struct,
)
from funnelscope.llm.common.shipping import use_small_batches
from funnelscope.llm.darts import compute_minhash_signatures
from funnelscope.llm.shingle_sets import shingle_sets, pairwise_weighted_jaccard
from funnelscope.operators.components import connected_components
from funnelscope.operators.skew import salted_join
from funnelscope.session import materialize


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if the weighted Jaccard similarity of their shingles is at least
    `threshold`. They are guaranteed to be compared if they share `min_bands` of their `n_bands`
    bands. With the defaults, the false negative rate is 1 in 10,000 at similarity 0.8 and 1 in 19
    billion at 0.9. `block_texts` and `block_shingles` control task size and do not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    count_repeats: bool = True
    n_bands: int = 32
    band_width: int = 4
    min_bands: int = 4
    block_texts: int = 400
    block_shingles: int = 400_000


DEFAULT_NEAR_DEDUP_CONFIG = NearDedupConfig()


def cluster_duplicates(
    docs: DataFrame, config: NearDedupConfig = DEFAULT_NEAR_DEDUP_CONFIG
) -> DataFrame:
    """Cluster duplicates and return `doc_id`, `class_id`, `class_size` and `kept` for each row.

    A cluster is a connected component of identical and near-duplicate texts. Its `class_id` is its
    smallest non-null `doc_id`, and `kept` flags the rows with that id. Null text is treated as an
    empty string, and texts with no words are clustered only if identical. Duplicate rows each count
    as a member. Other columns are ignored, and empty input returns no rows.

    Each text is sketched in blocks, using about 7x its size in memory; comparing two texts uses
    about 15x their size.
    """
    rows, clusters = _assign_clusters(docs, config)
    joined = skew_safe_join(rows, clusters, "digest", spread_by="key")
    cluster_id = F.coalesce("keeper.doc_id", "key.doc_id")
    return joined.select(
        "key.doc_id",
        *alias_columns(
            class_id=cluster_id,
            class_size=F.coalesce("class_size", F.lit(1)),
            kept=cluster_id.eqNullSafe(F.col("key.doc_id")),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = DEFAULT_NEAR_DEDUP_CONFIG
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, as defined by `cluster_duplicates`.

    The retained row's `doc_id` is the cluster id. Ties are broken deterministically by row content.
    """
    rows, clusters = _assign_clusters(docs, config)
    clustered = skew_safe_join(rows, clusters, "digest", spread_by="key", how="inner")
    is_representative = F.col("is_keeper")
    key_counts = clustered.groupBy(
        "key", (F.col("key") == F.col("keeper")).alias("is_keeper")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~is_representative | (F.col("count") > 1)).drop("count")
    )

    keyed = docs.select(row_to_struct(docs), document_key().alias("key"))
    unique_rows = join_decisions(keyed, duplicate_keys, "left_anti").select("row.*")
    if duplicate_keys.filter(is_representative).isEmpty():
        return unique_rows
    tied_rows = join_decisions(
        keyed, duplicate_keys.filter(is_representative), "left_semi"
    )
    representatives = tied_rows.groupBy("key.doc_id", "key.text_hash").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_rows.union(representatives.select("row.*"))


def _text_digest() -> Column:
    """Return the SHA-256 digest of `text`, truncated to 128 bits."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return F.substring(digest, 1, 16).alias("digest")


def _min_document_key(key_col: str) -> Column:
    """Return an aggregate that selects the document key with the smallest id, nulls last."""
    return F.min(record(has_no_id=F.col(key_col)["doc_id"].isNull(), key=key_col))[
        "key"
    ]


def _assign_clusters(
    docs: DataFrame, config: NearDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `digest`, and `keeper` and `class_size` per digest in multi-row clusters."""
    use_small_batches(docs.sparkSession)
    texts = select_id_and_text(docs).select(document_key().alias("key"), "text")
    sketches = materialize(_compute_sketches(texts.select("*", _text_digest()), config))
    distinct_sketches = sketches.groupBy("digest").agg(
        *alias_columns(key=_min_document_key("key"), n_rows=F.count("*")),
        *alias_columns(weight=F.first("weight"), bands=F.first("bands")),
    )
    nodes = materialize(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize(_group_candidates(nodes, config))
    edges = _find_similarity_edges(
        members, materialize(_join_member_texts(members, texts)), config
    )

    with_roots = materialize(with_component_root(nodes.drop("weight", "bands"), edges))
    clusters = with_roots.groupBy("root").agg(
        *alias_columns(keeper=_min_document_key("key"), class_size=F.sum("n_rows"))
    )
    duplicate_clusters = clusters.filter(F.col("class_size") > 1)
    clusters_by_digest = salted_join(
        with_roots, duplicate_clusters, ["root"], "inner", spread_by="node"
    )
    rows = sketches.select("key", "digest")
    return rows, materialize(
        clusters_by_digest.select("digest", "keeper", "class_size")
    )


def _compute_sketches(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compute each row's total shingle `weight` and its LSH band hashes (`bands`)."""
    signature_length = config.n_bands * config.band_width

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", 1 << 17):
            shingles = shingle_sets(
                chunk["text"], config.shingle_words, config.count_repeats
            )
            positional_hashes = derive_hashes(
                compute_minhash_signatures(shingles, signature_length),
                np.arange(signature_length),
            )
            bands = (
                positional_hashes.reshape(-1, config.band_width)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "digest": chunk["digest"],
                    "weight": shingles.totals().astype(np.int64),
                    "bands": to_list_array(
                        bands, np.arange(len(chunk) + 1) * config.n_bands
                    ),
                }
            )

    schema = f"key {KEY_TYPE}, digest binary, weight long, bands array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _group_candidates(nodes: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return the nodes that have candidates, with their `rare` bands, `family` and `hub`.

    Uses prefix filtering: two nodes that share m bands still share one after each drops its m - 1
    most frequent bands. This separates documents that share only boilerplate without losing any
    candidates. `is_split` flags families that need multiple blocks; in any other family, all nodes
    have the same hub.
    """
    bands = nodes.filter(F.col("weight") > 0).select(
        "node", F.explode("bands").alias("band")
    )
    bucket_sizes = (
        bands.groupBy("band")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    shared_bands = skew_safe_join(
        bands, materialize(bucket_sizes), "band", spread_by="node", how="inner"
    )
    bands_by_frequency = F.sort_array(
        F.collect_list(F.struct("crowd", "band")), asc=False
    )["band"]
    rare_bands = F.slice(bands_by_frequency, config.min_bands, config.n_bands)
    candidates = shared_bands.groupBy("node").agg(
        *alias_columns(rare=rare_bands, centrality=F.sum("crowd"))
    )
    exploded_bands = F.posexplode("rare").alias("place", "band")
    band_entries = materialize(candidates.select("node", "centrality", exploded_bands))

    most_central = F.max(F.struct("centrality", "node"))["node"]
    band_leaders = band_entries.groupBy("band").agg(most_central.alias("leader"))
    with_leaders = skew_safe_join(
        band_entries, materialize(band_leaders), "band", spread_by="node", how="inner"
    )
    leader_aggs = alias_columns(
        leaders=F.collect_set("leader"), hub=F.min_by("leader", "place")
    )
    leaders_by_node = with_leaders.groupBy("node").agg(
        *leader_aggs, F.collect_list("band").alias("rare")
    )
    candidate_nodes = materialize(
        leaders_by_node.join(nodes.select("node", "key", "weight"), "node")
    )

    leader_edges = candidate_nodes.select(
        *alias_columns(a="node", b=F.explode("leaders"))
    )
    members = with_component_root(candidate_nodes.drop("leaders"), leader_edges)
    members = materialize(members.withColumnRenamed("root", "family"))
    size_aggs = alias_columns(
        n_nodes=F.count("*"), is_split=_required_block_count(config) > 1
    )
    families = (
        members.groupBy("family")
        .agg(*size_aggs)
        .filter(F.col("n_nodes") > 1)
        .drop("n_nodes")
    )
    with_split_flag = salted_join(
        members, families, ["family"], "inner", spread_by="node"
    )
    hub = F.when(F.col("is_split"), F.col("hub")).otherwise(F.col("family"))
    return with_split_flag.withColumn("hub", hub)


def _required_block_count(config: NearDedupConfig) -> Column:
    blocks_by_text_count = F.count("*") / config.block_texts
    return F.ceil(
        F.greatest(blocks_by_text_count, F.sum("weight") / config.block_shingles)
    )


def _count_blocks_per_group(
    members: DataFrame, group_col: str, config: NearDedupConfig
) -> DataFrame:
    return members.groupBy(group_col).agg(
        _required_block_count(config).alias("n_blocks")
    )


def _assign_blocks(
    members: DataFrame, group_col: str, config: NearDedupConfig
) -> DataFrame:
    """Hash-partition each group's nodes into the required number of blocks, adding `block`."""
    block_counts = _count_blocks_per_group(members, group_col, config)
    with_block_counts = salted_join(
        members, block_counts, [group_col], "inner", spread_by="node"
    )
    block = F.xxhash64(group_col, F.pmod(F.xxhash64("node"), F.col("n_blocks")))
    return materialize(with_block_counts.withColumn("block", block).drop("n_blocks"))


def _join_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `text` of each member, deduplicated by `node`."""
    member_texts = join_decisions(texts, members.select("key", "node"), "inner")
    return member_texts.drop("key").dropDuplicates(["node"])


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the similar candidate pairs."""
    split_members = members.filter("is_split")
    if split_members.isEmpty():
        return _find_tile_edges(
            members.select("node", F.col("family").alias("tile")), texts, config
        )
    with_blocks = _assign_blocks(members.select("node", "hub", "weight"), "hub", config)
    hub_tiles = with_blocks.select(
        *alias_columns(node=F.explode(F.array("node", "hub")), tile="block")
    )
    roots = connected_components(
        _find_tile_edges(materialize(hub_tiles.distinct()), texts, config)
    )
    cross_block_edges = _find_tile_edges(
        materialize(assign_cross_block_tiles(split_members, roots, config)),
        texts,
        config,
    )
    return roots.select(*alias_columns(a="node", b="root")).union(cross_block_edges)


def assign_cross_block_tiles(
    members: DataFrame, roots: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Assign each `node` to every `tile` (pair of blocks) in which it could still gain an edge.

    `members` must have `family`, `weight` and `rare` columns, and `roots` holds the components found
    so far. A component too large for one block gets dedicated blocks, which are never compared with
    each other. The rest of each family forms a residual group with a negative id, in which any pair
    of blocks may be compared.
    """
    with_roots = members.select("node", "family", "weight").join(roots, "node", "left")
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    large_components = _count_blocks_per_group(with_roots, "root", config).filter(
        F.col("n_blocks") > 1
    )
    with_block_counts = salted_join(
        with_roots, large_components, ["root"], "left", spread_by="node"
    )
    group = F.when(F.col("n_blocks").isNull(), -1 - F.col("family")).otherwise(
        F.col("root")
    )
    with_blocks = _assign_blocks(
        with_block_counts.select("node", "weight", group.alias("group")),
        "group",
        config,
    )

    with_bands = with_blocks.join(members.select("node", "rare"), "node")
    band_entries = with_bands.select(
        "node", "group", "block", F.explode("rare").alias("band")
    )
    band_entries = materialize(band_entries)
    target_blocks = band_entries.select(
        "band", *alias_columns(host_group="group", host="block")
    )
    target_blocks = materialize(target_blocks.distinct())
    # Join on groups before blocks so that a large component is never joined with its own blocks.
    target_groups = target_blocks.drop("host").distinct()
    group_matches = salted_join(
        band_entries, target_groups, ["band"], "inner", spread_by="node"
    )
    needs_comparison = (F.col("group") < 0) | (F.col("group") != F.col("host_group"))
    eligible_matches = materialize(group_matches.filter(needs_comparison))
    block_matches = salted_join(
        eligible_matches,
        target_blocks,
        ["band", "host_group"],
        "inner",
        spread_by="node",
    )
    tile = F.xxhash64(F.least("block", "host"), F.greatest("block", "host"))
    return block_matches.select("node", tile.alias("tile")).distinct()


def _find_tile_edges(
    tile_assignments: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return an edge from each `node` to the smallest node in its component within each `tile`.

    `tile_assignments` should already be materialized.
    """

    def compute_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        tile_texts = tile["text"].combine_chunks()
        nodes = tile["node"].to_numpy()
        shingles = shingle_sets(tile_texts, config.shingle_words, config.count_repeats)
        similar_pairs = np.nonzero(
            pairwise_weighted_jaccard(shingles) >= config.threshold
        )
        roots = nodes[find_local_components(len(nodes), *similar_pairs)]
        return pa.table({"a": nodes[roots != nodes], "b": roots[roots != nodes]})

    with_texts = salted_join(
        tile_assignments, texts, ["node"], "inner", spread_by="tile"
    )
    return with_texts.groupBy("tile").applyInArrow(compute_edges, "a long, b long")
