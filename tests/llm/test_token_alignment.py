"""Tests for token alignment against the tokenizers and a byte-overlap reference. Texts are synthetic."""

from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from funnelscope.llm import token_alignment, token_links, tokenizer_pair
from funnelscope.llm.common.tokens import load_word_vocabulary
from funnelscope.llm.queries import aligned_documents
from funnelscope.llm.token_alignment import TokenAlignment, find_best_counterparts
from funnelscope.llm.tokenizer_pair import (
    PairEncoder,
    TokenizerPair,
    load_tokenizer_pair,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text, table
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import read_rows

WHITESPACE_CHARS = (
    " \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
)
TOKENIZER_EDGE_CASES = st.sampled_from(
    [
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "'s",
        "word",
        "  ",
        *WHITESPACE_CHARS,
        *"aé7.▁漢𝒜",
    ]
)
STATS_COLUMNS = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"


@cache
def tokenizers():
    pair = load_tokenizer_pair()
    tokenizer_a = Tokenizer.from_file(pair.a_path)
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(pair.b_path)


def tokens(text):
    """Return a list of (token ID, byte length) pairs for each tokenizer.

    Tokenizer A is byte-level: each character of a token is one byte, and any text
    round-trips, so only tokenizer B needs a round-trip check.
    """
    tokenizer_a, tokenizer_b = tokenizers()
    pieces = tokenizer_b.encode(text or "", out_type=str)
    piece_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(tokenizer_b[piece])
            else piece.replace("▁", " ").encode()
        )
        for piece in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], []
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    a_tokens = list(zip(encoded.ids, map(len, encoded.tokens), strict=True))
    return a_tokens, list(
        zip(tokenizer_b.encode(text), map(len, piece_bytes), strict=True)
    )


def align_text(text):
    encodings = tokens(text)
    byte_to_token = [
        [n for n, (_, size) in enumerate(encoding) for _ in range(size)]
        for encoding in encodings
    ]
    links = [
        (encodings[0][a][0], encodings[1][b][0])
        for a, b in set(zip(*byte_to_token, strict=True))
    ]
    end_offsets = [
        list(accumulate(size for _, size in encoding)) for encoding in encodings
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    serialized = [
        "".join(
            f"{n}{' ' if end in shared_boundaries else ','}"
            for (n, _), end in zip(*tokens_and_offsets, strict=True)
        )
        for tokens_and_offsets in zip(encodings, end_offsets, strict=True)
    ]
    groups = ";".join(map("|".join, zip(*map(str.split, serialized), strict=True)))
    return (*map(len, encodings), len(shared_boundaries), len(links)), links, groups


def reference_alignment(rows):
    alignments = [align_text(text) for _, text in rows]
    counts = Counter(pair for _, links, _ in alignments for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    result = []
    for (doc_id, _), (stats, links, groups) in zip(rows, alignments, strict=True):
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        result.append(
            (doc_id, *stats, n_best, sum(counts[pair] for pair in links), groups)
        )
    return result, counts


@pytest.fixture(scope="module")
def encoder():
    return PairEncoder(load_tokenizer_pair(), capacity=64)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(TOKENIZER_EDGE_CASES | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    encodings = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    for text, *actual in zip(
        texts, *(encoding.to_pylist() for encoding in encodings), strict=True
    ):
        expected = [[n for n, _ in encoding] for encoding in tokens(text)]
        assert [np.frombuffer(ids, "<u2").tolist() for ids in actual] == expected


def test_identity_table_maps_tokens_with_identical_bytes(encoder):
    tokenizer_a, tokenizer_b = tokenizers()
    actual = encoder.tables.identity[
        [tokenizer_a.token_to_id(t) for t in ("Ġthe", "a", "Ċ", "<|endoftext|>")]
    ]
    assert actual.tolist() == [
        tokenizer_b["▁the"],
        tokenizer_b["a"],
        tokenizer_b["<0x0A>"],
        -1,
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_groups_counts_and_scores_match_reference(
    large_scale, monkeypatch, block_bytes
):
    for module in (token_links, tokenizer_pair):
        monkeypatch.setattr(module, "_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(token_alignment, "_PENDING_LINKS", block_bytes)
    rng = Random(1)
    rows = [(n, random_text(rng, n % 40, "aeéntsr1.")) for n in range(150)]
    # In runs of a repeated character, tokens with identical bytes can overlap without forming a group.
    rows += [
        (200 + n, f"x{char * n} {char * 4}") for n in range(1, 30) for char in "a-."
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (300, "not ▁ spelt back"),
        (301, random_text(rng, 20_000)),
    ]
    expected, counts = reference_alignment(rows)

    alignment = TokenAlignment(documents(large_scale, rows), load_tokenizer_pair())
    pair_counts_df = alignment.pair_counts()
    assert_same_rows(
        pair_counts_df.drop("is_identity"), [(*pair, n) for pair, n in counts.items()]
    )
    for broadcast_pairs in (1_000_000, 200, 0):
        joined_df = alignment.groups().join(
            alignment.scores(pair_counts_df, broadcast_pairs), "row"
        )
        assert_same_rows(joined_df.select(*STATS_COLUMNS, "groups"), expected)


def test_best_counterpart_has_highest_count_then_lowest_id(spark):
    counts_df = table(
        spark, [(1, 9, 5), (1, 8, 5), (1, 2, 4)], "a_id int, b_id int, n_documents int"
    )
    assert collect_sorted_tuples(find_best_counterparts(counts_df)) == [(1, 8, 5)]


def test_handles_empty_input_and_rejects_incompatible_tokenizer(spark):
    pair = load_tokenizer_pair()
    alignment = TokenAlignment(documents(spark, []), pair)
    assert (
        alignment.groups().isEmpty()
        and alignment.scores(alignment.pair_counts()).isEmpty()
    )
    with pytest.raises(ValueError, match="byte-level"):
        PairEncoder(TokenizerPair(load_word_vocabulary().path, pair.b_path))


def test_sample_documents_match_reference(spark, sample):
    source_dir = sample.replace("sf0.01", "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(source_dir, "documents")]
    expected = [
        (*stats, groups and sha256(groups.encode()).hexdigest())
        for *stats, groups in reference_alignment(rows)[0]
    ]
    assert_same_rows(aligned_documents(spark, source_dir), expected)
