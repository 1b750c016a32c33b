"""Tests for Huffman code optimality and lossless token file round trips."""

import heapq
import os
from itertools import accumulate, product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelscope.llm.common.tokens import Vocabulary, load_word_vocabulary
from funnelscope.llm.huffman import HuffmanCode, compute_code_lengths
from funnelscope.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    token_ids_to_bytes,
    documents,
    random_text,
    token_ids,
    tokenizer,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples

SMALL_FRAME_LAYOUT = TokenFileLayout(max_code_bits=12, block_ids=16, frame_bytes=4_000)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**12), min_size=2, max_size=20))
def test_loose_length_limit_matches_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert compute_code_lengths(np.array(counts), 20) @ np.array(counts) == cost


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=7))
def test_tight_length_limit_matches_brute_force_optimum(counts):
    valid_lengths = [
        c for c in product((1, 2, 3), repeat=len(counts)) if sum(0.5**n for n in c) <= 1
    ]
    lengths = compute_code_lengths(np.array(counts), 3)
    assert tuple(lengths) in valid_lengths
    assert lengths @ np.array(counts) == (np.array(valid_lengths) @ counts).min()


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 0, 3, 1, 3], "u1"))
    bits, checkpoints = code.encode(np.array([3, 0, 2, 4]), 2)
    assert bits == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@pytest.mark.parametrize("limit", [6, 13, 24])
def test_blocks_decode_independently(limit):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), limit))
    ids = np.random.default_rng(1).integers(40, size=100_000)
    bits, checkpoints = code.encode(ids, 100)
    assert code.lengths.max() == limit
    assert (
        code.decode(bits, checkpoints[::-7], 100) == ids.reshape(-1, 100)[::-7]
    ).all()


@pytest.fixture(scope="module")
def written(large_scale, tmp_path_factory):
    random = Random(1)
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    rows = [
        (n, random_text(random, random.randrange(60)))
        for n in random.sample(range(900), 200)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (2**62, random_text(random, 30_000)),
        *[(5, "hot")] * 100,
    ]
    write_token_files(
        documents(large_scale, rows),
        output_dir,
        load_word_vocabulary(),
        SMALL_FRAME_LAYOUT,
    )
    return rows, output_dir


def test_documents_round_trip_in_id_order(spark, written):
    rows, output_dir = written
    actual = collect_sorted_tuples(
        read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
    )
    expected = [
        (doc_id, len(ids := token_ids(text)), token_ids_to_bytes(ids))
        for doc_id, text in rows
    ]
    assert_same_rows([row[1:] for row in actual], expected)
    assert [row[1:2] for row in actual] == collect_sorted_tuples(
        [row[:1] for row in rows]
    )
    *starts, n_ids = accumulate((row[2] for row in actual), initial=0)
    assert [row[0] for row in actual] == starts
    frames = spark.read.parquet(f"{output_dir}/manifest").collect()
    assert len({frame.file for frame in frames}) > 1
    assert sum(frame.size for frame in frames) < 2 * n_ids


def test_range_read_matches_filtered_full_scan(spark, written):
    expected_df = read_token_files(spark, written[1]).filter(
        "start >= 3001 AND start < 9000"
    )
    assert_same_rows(read_token_files(spark, written[1], 3_001, 9_000), expected_df)


def test_custom_tokenizer_round_trips_and_corruption_is_detected(spark, target):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(
        documents(spark, [(1, "Spaces  Count")]), target, Vocabulary(path, 70_000)
    )
    ids = tokenizer(path).encode("Spaces  Count", add_special_tokens=False).ids
    assert collect_sorted_tuples(read_token_files(spark, target), "ids") == [
        (token_ids_to_bytes([*ids, 70_000]),)
    ]
    # Deliberately corrupt the end of the file.
    (file,) = Path(target).glob("data/*.tok")
    file.write_bytes(file.read_bytes()[:-6] + b"broken")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, target).collect()


@pytest.mark.parametrize("n_docs", [0, 2])
def test_handles_empty_input_and_null_documents(spark, target, n_docs):
    docs_df = documents(spark, [(n, None) for n in range(n_docs)])
    write_token_files(docs_df, target, load_word_vocabulary())
    expected = [(n, n, 1, token_ids_to_bytes([1])) for n in range(n_docs)]
    assert collect_sorted_tuples(read_token_files(spark, target)) == expected
