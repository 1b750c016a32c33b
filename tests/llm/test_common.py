"""Tests for the helpers shared across operators."""

import os
import subprocess
import sys
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from funnelscope.llm.common import screens, tokens
from funnelscope.llm.common.bloom import BitSlicedBloomFilter
from funnelscope.llm.common.links import find_local_components
from funnelscope.llm.common.ranks import range_partition, with_rank
from funnelscope.llm.common.rows import join_decisions
from funnelscope.llm.common.shipping import use_small_batches
from funnelscope.llm.common.tokens import Encoder, Vocabulary, load_word_vocabulary
from funnelscope.llm.common.words import WordBatch, split_words
from funnelscope.llm.shingle_sets import shingle_sets
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    find_connected_components,
    documents,
    random_text,
    token_ids,
    tokenizer,
    words,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.metrics import run_and_measure

TEXT_LISTS = st.lists(
    st.none() | st.text("abAB é\n.\x00𝒜9", max_size=40), min_size=1, max_size=5
)
TOKENIZER_EDGE_CASES = st.sampled_from(
    ["<|endoftext|>", "'s", "Word", *"aİΣ .,!-'7\n\xa0\x1c\u0301\u0338"]
)


@settings(deadline=None, database=None)
@given(TEXT_LISTS, st.integers(1, 3))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    hashes, offsets = WordBatch(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).shingles(size)
    word_lists = map(words, texts)
    expected = [
        [tuple(doc_words[n : n + size]) for n in range(len(doc_words) - size + 1)]
        for doc_words in word_lists
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    all_shingles = sum(expected, [])
    assert (
        len(set(zip(hashes, all_shingles, strict=True)))
        == len(set(hashes))
        == len(set(all_shingles))
    )


def test_long_word_hash_covers_all_bytes_and_is_order_sensitive():
    texts = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a" * 500,
        "a" * 250 + "b" + "a" * 249,
    ]
    assert len(set(WordBatch(pa.array(texts)).hashes())) == 4


def test_split_words_matches_reference(spark):
    actual = (
        documents(spark, EDGE_CASE_DOCUMENTS)
        .select("text", split_words("text"))
        .collect()
    )
    assert all(doc_words == words(text) for text, doc_words in actual)


def test_ranks_are_contiguous_and_hot_key_is_split_across_partitions(large_scale):
    df = large_scale.range(0, 3_000, numPartitions=12).selectExpr(
        "IF(id % 3 > 0, NULL, id % 7) AS g", "IF(id % 3 > 0, 0, id) AS v"
    )
    ranked = collect_sorted_tuples(with_rank(df, ["g"], ["v"]), "g", "v", "rank")
    for group in {row[0] for row in ranked}:
        ranks = [rank for row_group, _, rank in ranked if row_group == group]
        assert ranks == list(range(len(ranks)))
    partition_sizes_df = (
        range_partition(df, "g", "v").groupBy(F.spark_partition_id()).count()
    )
    assert max(collect_sorted_tuples(partition_sizes_df, "count"))[0] < 1_200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_decisions_shuffles_only_candidate_rows(large_scale, monkeypatch, how):
    df = large_scale.range(20_000).selectExpr(
        "struct(nullif(id, 0) AS id) AS key", "id AS text"
    )
    decisions_df = df.filter("text % 20 = 0").selectExpr("key", "-text AS verdict")
    joined_df = join_decisions(df, decisions_df, how)
    expected_df = df.join(decisions_df, "key", how)
    assert run_and_measure(joined_df).shuffled_rows < 2_200
    assert_same_rows(joined_df.drop("key"), expected_df.drop("key"))
    monkeypatch.setattr(screens, "MAX_KEYS", 10)
    assert_same_rows(
        join_decisions(df, decisions_df, how).drop("key"), expected_df.drop("key")
    )


def test_preserves_user_configured_arrow_batch_size(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(conf_key, "9m")
    for session in (default_session, custom_session):
        use_small_batches(session)
    assert (default_session.conf.get(conf_key), custom_session.conf.get(conf_key)) == (
        "1m",
        "9m",
    )


def test_bloom_slices_contain_their_keys_and_match_estimated_false_positive_rate(spark):
    members_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS key", "int(id % 10) AS set"
    )
    bloom = BitSlicedBloomFilter.of(members_df, 10, max_bytes=1 << 14)
    arrow_table = members_df.toArrow()
    keys = arrow_table["key"].to_numpy().view(np.uint64)
    set_ids = arrow_table["set"].to_numpy()
    absent_keys = np.random.default_rng(1).integers(2**64, size=50_000, dtype=np.uint64)
    assert bloom.planes.nbytes <= 1 << 14
    for set_id, rate in enumerate(bloom.false_positive_rates()):
        plane, bit = divmod(set_id, 8)
        assert (bloom.masks(keys[set_ids == set_id], plane) >> bit & 1).all()
        assert (bloom.masks(absent_keys, plane) >> bit & 1).mean() == pytest.approx(
            rate, abs=0.01
        )


def test_local_connected_components_match_reference():
    rng = Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    roots = find_local_components(300, *np.array(edges).T)
    assert roots.tolist() == list(map(min, find_connected_components(300, edges)))


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        Encoder(spark, Vocabulary(path, 0, word_by_word=True))


def test_pickled_executor_code_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow\n"
        "sys.modules['funnelscope'] = None\n"
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b a b']), 2, True).sizes)"
    )
    command = [sys.executable, "-c", script]
    pickled_func = cloudpickle.dumps(shingle_sets)
    assert (
        subprocess.check_output(command, input=pickled_func, cwd=tmp_path).strip()
        == b"[2]"
    )


@pytest.fixture(scope="module")
def known_words():
    return tokens._CachedWordEncoder(
        tokenizer(load_word_vocabulary().path), capacity=64
    )


def test_token_ids_are_correct_when_word_cache_overflows(known_words):
    rng = Random(2)
    word_pool = [*random_text(rng, 300).split(), "", "a", "a\x00", "z" * 2_000]
    for n_words in [0, *[25] * 40, 200]:
        sampled_words = rng.choices(word_pool, k=n_words)
        actual = known_words.ids_of(pa.array(sampled_words, pa.string())).to_pylist()
        assert actual == [token_ids(word)[:-1] for word in sampled_words]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(TOKENIZER_EDGE_CASES | st.text(max_size=3)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(known_words, texts):
    word_lists = tokens._split_words(pa.array(texts, pa.string()))
    for text, doc_words in zip(texts, word_lists, strict=True):
        actual = known_words.ids_of(doc_words.values)
        assert actual.flatten().to_pylist() == token_ids(text)[:-1]


def test_token_ids_match_tokenizer_for_all_latin_letter_pairs(known_words):
    letters = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
    pairs = [first + second for first in letters for second in letters]
    actual = known_words.ids_of(pa.array(pairs)).flatten()
    assert actual.to_pylist() == token_ids(" ".join(pairs))[:-1]
