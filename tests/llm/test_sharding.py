"""Tests for shard assignment, rebalancing after tree changes, and shard I/O."""

import json
import math
import re
from collections import Counter
from pathlib import Path

import pytest
from xxhash import xxh64_intdigest

from funnelscope.llm.sharding import Shard, ShardTree, read_shards, write_shards
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, get_query_plan
from tests.support.compare import assert_same_rows, collect_sorted_tuples

N_KEYS = 40_000
EIGHT_SHARD_TREE = ShardTree.regular(8)


def measure_shard_movement(spark, old_tree, new_tree):
    """Return the fraction of keys for each (old shard, new shard) pair."""
    grouped = spark.range(N_KEYS).groupBy(
        old_tree.shard_of("id").alias("a"), new_tree.shard_of("id")
    )
    return {(old, new): count / N_KEYS for old, new, count in grouped.count().collect()}


def reference_shard_for_key(tree, key):
    """Return the key's shard by weighted rendezvous hashing, taking the lowest-scoring child at each level."""
    key_hash = 42 if key is None else xxh64_intdigest(str(key), 42)

    def rendezvous_score(path):
        weight = sum(
            shard.weight for shard in tree.shards if shard[: len(path)] == path
        )
        node_hash = xxh64_intdigest(
            key_hash.to_bytes(8, "little"), xxh64_intdigest(json.dumps(path), 42)
        )
        return -math.log(((node_hash >> 11) + 1) / 2**53) / tree.pinned.get(
            path, weight
        )

    path = ()
    for depth in (1, 2, 3):
        path = min(
            {shard[:depth] for shard in tree.shards if shard[: depth - 1] == path},
            key=rendezvous_score,
        )
    return path[-1]


def test_shard_assignment_matches_reference(spark):
    shards = ShardTree.regular(11).shards
    weighted_tree = ShardTree(
        tuple(shard._replace(weight=shard.number + 0.5) for shard in shards)
    )
    keys = [None, *range(-50, 1_000), 2**63 - 1]
    docs = documents(spark, [(key, None) for key in keys])
    for tree in (
        EIGHT_SHARD_TREE,
        weighted_tree,
        weighted_tree.with_shard(Shard("region-0", "rack-1", 40, weight=9)),
    ):
        actual_df = docs.select("doc_id", tree.shard_of("doc_id"))
        assert_same_rows(
            actual_df, [(key, reference_shard_for_key(tree, key)) for key in keys]
        )


def test_key_distribution_is_proportional_to_weights(spark):
    tree = ShardTree(
        tuple(
            shard._replace(weight=shard.number + 1) for shard in EIGHT_SHARD_TREE.shards
        )
    )
    expected = {(number, number): (number + 1) / 36 for number in range(8)}
    assert measure_shard_movement(
        spark, tree, ShardTree(tree.shards[::-1])
    ) == pytest.approx(expected, abs=0.007)


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    fractions = measure_shard_movement(spark, EIGHT_SHARD_TREE, ShardTree.regular(9))
    moved = {
        (old, new): fraction for (old, new), fraction in fractions.items() if old != new
    }
    assert moved == pytest.approx({(old, 8): 1 / 72 for old in range(8)}, abs=0.003)


def test_adding_shard_to_pinned_rack_moves_keys_only_within_rack(spark):
    expanded_tree = EIGHT_SHARD_TREE.with_shard(Shard("region-0", "rack-1", 8))
    assert {
        pair
        for pair in measure_shard_movement(spark, EIGHT_SHARD_TREE, expanded_tree)
        if pair[0] != pair[1]
    } == {(2, 8), (3, 8)}


def test_keys_move_only_toward_subtrees_that_gained_weight(spark):
    reweighted_tree = ShardTree(
        (EIGHT_SHARD_TREE.shards[0]._replace(weight=3), *EIGHT_SHARD_TREE.shards[1:])
    )
    for old, new in measure_shard_movement(spark, EIGHT_SHARD_TREE, reweighted_tree):
        assert old == new or any(new < size <= old for size in (1, 2, 4))


def test_rows_round_trip_with_contiguous_slots_in_id_order(large_scale, target, capsys):
    rows = (
        [(n, f"text {n}") for n in range(300)]
        + EDGE_CASE_DOCUMENTS
        + [(7, "hot")] * 150
    )
    docs = documents(large_scale, [*rows, (1, "long " * 200_000)])
    write_shards(docs, target, EIGHT_SHARD_TREE)
    stored_df = read_shards(large_scale, target)
    assert_same_rows(stored_df.select("row.*"), docs)
    assert stored_df.where(
        stored_df.shard != EIGHT_SHARD_TREE.shard_of("row.doc_id")
    ).isEmpty()
    assignments = collect_sorted_tuples(stored_df, "shard", "row.doc_id", "slot")
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    assert [slot for *_, slot in assignments] == [
        n for size in shard_sizes.values() for n in range(size)
    ]
    assert len(list(Path(target).glob("rows/shard=*"))) == 8
    assert not re.search("Python|Pandas|InArrow", get_query_plan(stored_df, capsys))


def test_handles_empty_input(spark, target):
    write_shards(documents(spark, []), target, EIGHT_SHARD_TREE)
    assert read_shards(spark, target).select("row.doc_id", "shard", "slot").isEmpty()


@pytest.mark.parametrize(
    "shards", [(), EIGHT_SHARD_TREE.shards * 2, (Shard("a", "b", 0, weight=0),)]
)
def test_rejects_invalid_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
