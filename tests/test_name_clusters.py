"""Test name clustering against a brute-force pairwise comparison, using synthetic names."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from funnelscope.operators.components import connected_components
from funnelscope.operators.similarity import build_blocking_keys
from funnelscope.plans.history.quality import rep_name_clusters
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import edit, read_rows, write_warehouse


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def clusters_by_brute_force(source):
    noise_values = {row["noise_value"] for row in read_rows(source, "noise_values")}
    sdr_edits = [
        r
        for r in read_rows(source, "field_history")
        if r["field_event"] == "SDR Created By"
    ]
    sdr_names = {
        row[column] for row in sdr_edits for column in ("old_value", "new_value")
    }
    names = noise_values | sdr_names - {None, ""}
    clusters = {name: {name} for name in names}
    for a, b in combinations(names, 2):
        if (
            abs(len(a.lower()) - len(b.lower())) <= 2
            and edit_distance(a.lower(), b.lower()) <= 2
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (name, min(members), len(members), bool(members & noise_values))
        for name, members in clusters.items()
    ]


@pytest.fixture(scope="module")
def misspelled(tmp_path_factory):
    rng = Random(5)
    names = [
        "a",
        "XY",
        "xyzw",
        "İpek",
        "ipek",
        "ΟΔΟΣ",
        "οδος",
        "𝒜𝒜 Lee",
        "aa lee",
        " ",
        "",
        None,
    ]
    for length in [4, 5, 8, 20, 40, *range(61, 68), 72, 90] * 2:
        name = "sales desk " * (length // 22) + "".join(rng.choices("abx é", k=length))
        name = name[:length]
        for _ in range(5):
            names.append(name)
            for _ in range(rng.randint(1, 3)):
                pos = rng.choice([0, len(name), rng.randrange(len(name) + 1)])
                name = (
                    name[:pos]
                    + rng.choice(["", "q", "X"])
                    + name[pos + rng.randint(0, 1) :]
                )
    history = [edit("d", "2016-01-01", None, name, "SDR Created By") for name in names]
    return write_warehouse(tmp_path_factory.mktemp("names"), field_history=history)


@pytest.mark.parametrize("warehouse", ["misspelled", "sample", "empty"])
def test_clusters_match_brute_force(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    assert_same_rows(rep_name_clusters(spark, source), clusters_by_brute_force(source))


def test_blocking_keys_match_texts_iff_within_edit_distance_two(spark):
    rng = Random(7)
    texts = sorted(
        {"".join(rng.choices("aab c", k=rng.randint(1, 8))) for _ in range(350)}
    )
    members = defaultdict(set)
    leaders = defaultdict(set)
    nodes_df = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    for node, pattern, can_lead in collect_sorted_tuples(build_blocking_keys(nodes_df)):
        members[pattern].add(node)
        leaders[pattern].update([node] * can_lead)
    matched_pairs = {
        (min(a, b), max(a, b))
        for p in leaders
        for a in leaders[p]
        for b in members[p] - {a}
    }
    all_pairs = combinations(range(len(texts)), 2)
    assert matched_pairs == {
        (a, b) for a, b in all_pairs if edit_distance(texts[a], texts[b]) <= 2
    }


def test_blocking_key_count_stays_linear_for_long_near_duplicate_names(spark):
    base = "".join(Random(8).choices("abcdefgh ", k=100))
    letters = "ijklmnopqrstuvwxyz01"
    texts = [
        base[:pos] + letter + base[pos + 1 :]
        for pos in range(100)
        for letter in letters
    ]
    nodes_df = spark.createDataFrame(
        list(enumerate([*texts, "z" * 5_000])), "node long, text string"
    )
    assert build_blocking_keys(nodes_df).count() < 8 * len(base) * len(texts)


def test_long_chain_and_large_star_each_form_one_component(shuffling):
    chain = Random(6).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(500, 900)),
    ]
    components_df = connected_components(
        shuffling.createDataFrame(edges, "a int, b int")
    )
    expected = [(node, 0) for node in range(1, 120)] + [
        (node, 500) for node in range(501, 901)
    ]
    assert collect_sorted_tuples(components_df) == expected
