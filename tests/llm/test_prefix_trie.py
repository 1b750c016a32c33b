"""Tests for the prefix trie against an in-memory reference. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from funnelscope.llm import prefix_trie as tries
from funnelscope.llm.common import digests
from funnelscope.llm.prefix_trie import ShardingConfig, build_prefix_trie
from funnelscope.llm.queries import shared_prefixes
from tests.llm.support import least_id, table
from tests.support.compare import assert_same_rows, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
STATS_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def build_reference_trie(conversations):
    """Build one row per trie node from a mapping of conversation ID to (role, text) turns.

    The last column is a digest of the IDs of the conversations that end at the node.
    """
    children = defaultdict(dict)
    conv_ids = defaultdict(list)
    terminal_ids = defaultdict(list)
    edges = [None]
    for conv_id, turns in conversations.items():
        node = 0
        conv_ids[node].append(conv_id)
        for depth, turn in enumerate(turns, 1):
            if turn not in children[node]:
                children[node][turn] = len(edges)
                edges.append((node, depth, len(turn[1].encode())))
            node = children[node][turn]
            conv_ids[node].append(conv_id)
        terminal_ids[node].append(conv_id)
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    rows = []
    min_ids = {node: least_id(ids) for node, ids in conv_ids.items()}
    for node in sorted(conv_ids, reverse=True):
        parent, depth, n_bytes = edges[node] or (None, 0, 0)
        leaf_counts[node] += not children[node]
        saved_tokens[node] += (len(conv_ids[node]) - 1) * n_bytes
        leaf_counts[parent] += leaf_counts[node]
        saved_tokens[parent] += saved_tokens[node]
        joined_ids = ",".join(map(str, sorted(set(terminal_ids[node]) - {None})))
        stats = (
            len(conv_ids[node]),
            len(children[node]),
            leaf_counts[node],
            saved_tokens[node],
        )
        digest = sha256(joined_ids.encode()).hexdigest()
        rows.append((min_ids[node], depth, min_ids.get(parent), *stats, digest))
    return rows


def group_turns_by_conversation(rows):
    def sort_key(row):
        _, turn, role, text = row
        return (
            turn is not None,
            turn,
            sha256(f"{len(role)}:{role}:{text}".encode()).digest(),
        )

    conversations = defaultdict(list)
    for conv_id, _, *turn in sorted(
        ((*r[:2], r[2] or "", r[3] or "") for r in rows), key=sort_key
    ):
        conversations[conv_id].append(tuple(turn))
    return conversations


def test_matches_hand_computed_trie(spark):
    conversations = {
        3: ["Hi", "Héllo", "Bye"],
        10: ["Hi", "Héllo"],
        2: ["Hi", "Héllo"],
        4: ["Hi", "No"],
    }
    rows = [
        (n, turn, "user", text)
        for n, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    actual = collect_sorted_tuples(
        shared_prefixes(
            table(spark, rows, TURNS_SCHEMA), table(spark, [(1,)], "conv_id long")
        )
    )
    assert actual == [
        (*stats, sha256(terminal_ids).hexdigest())
        for *stats, terminal_ids in [
            (1, 0, None, 5, 1, 2, 18, b"1"),
            (2, 1, 1, 4, 2, 2, 18, b""),
            (2, 2, 2, 3, 1, 1, 12, b"2,10"),
            (3, 3, 2, 1, 0, 1, 0, b"3"),
            (4, 2, 2, 1, 0, 1, 0, b"4"),
        ]
    ]


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(max_shards=1),
        ShardingConfig(60, layer_turns=3),
        ShardingConfig(150, layer_turns=1),
    ],
)
def test_matches_reference_for_each_sharding_config(large_scale, sharding):
    rng = Random(1)
    turns = [
        ("user", "a"),
        ("user", "bé"),
        ("use", "ra"),
        (None, None),
        ("", ""),
        ("tool", "a"),
    ]
    rows = [
        (conv_id, turn, *rng.choices(turns, [8, 3, 1, 1, 1, 1])[0])
        for conv_id in [*range(-5, 250), None, 2**63 - 1]
        for turn in range(rng.randrange(10))
    ]
    rows += [(n, turn, "user", "copied") for n in range(300, 400) for turn in range(6)]
    rows += [*rows[:30], (7, None, "user", "first"), (7, 0, "user", "tied")]
    rows += [(8, 9, "", "long " * 99_999)]
    rows += [(None, turn, "user", "alone") for turn in range(20, 27)]
    conv_ids_df = table(large_scale, [(-9,), (-9,), (7,)], "conv_id long")
    nodes_df, terminals_df = build_prefix_trie(
        table(large_scale, rows, TURNS_SCHEMA), conv_ids_df, sharding
    )

    conversations = group_turns_by_conversation(rows) | {-9: []}
    assert_same_rows(
        nodes_df.select(*STATS_COLUMNS),
        [row[:-1] for row in build_reference_trie(conversations)],
    )
    depths_df = terminals_df.join(nodes_df.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert dict(collect_sorted_tuples(depths_df)) == {
        conv_id: len(conv_turns) for conv_id, conv_turns in conversations.items()
    }
    node_info = {
        node: info
        for node, *info in collect_sorted_tuples(nodes_df, "node", "parent", "depth")
    }
    assert all(
        node_info[parent][1] == depth - 1
        for parent, depth in node_info.values()
        if depth
    )


def test_long_and_heavily_duplicated_conversations_do_not_skew_shards(
    large_scale, monkeypatch
):
    rows = [(0, turn, "user", f"{turn % 7}") for turn in range(20_000)]
    rows += [(1, *row[1:]) for row in rows[:10_016]]
    rows += [(n, turn, "user", "copied") for n in range(2, 10_000) for turn in range(2)]
    original_sweep = tries._sweep

    def sweep_with_size_check(shard, skeleton):
        assert len(shard) < 2_500
        return original_sweep(shard, skeleton)

    monkeypatch.setattr(tries, "_sweep", sweep_with_size_check)
    nodes_df, terminals_df = build_prefix_trie(
        table(large_scale, rows, TURNS_SCHEMA), sharding=ShardingConfig(4_000)
    )
    hashed_df = nodes_df.join(
        digests.hash_sorted_values(terminals_df, "node", "conv_id"), "node", "left"
    )
    actual_df = hashed_df.select(
        *STATS_COLUMNS, F.coalesce("sha256", F.lit(sha256().hexdigest()))
    )
    assert_same_rows(actual_df, build_reference_trie(group_turns_by_conversation(rows)))


def test_empty_input_has_no_root_node(spark):
    assert shared_prefixes(table(spark, [], TURNS_SCHEMA)).isEmpty()
