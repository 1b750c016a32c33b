"""Tests for sequence packing against a sequential best-fit-decreasing reference."""

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelscope.llm.common.tokens import load_word_vocabulary
from funnelscope.llm.packing import (
    assemble_sequences,
    pack,
    plan_slots,
    tokenize_and_split,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    token_ids_to_bytes,
    documents,
    random_text,
    table,
    token_ids,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def reference_bin_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (fill for fill in fills if fill + length <= capacity), default=None
        )
        if best_fit is None:
            fills.append(length)
        else:
            fills[fills.index(best_fit)] += length
    return sorted(fills)


def check_contiguous_bin_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (first_sequence + n // per_sequence, offset + n % per_sequence * length, length)
        for length, _, n_pieces, first_sequence, per_sequence, offset in plan_slots(
            histogram, 30
        )
        for n in range(n_pieces)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert check_contiguous_bin_fills(placements) == reference_bin_fills(
        Counter(histogram).elements(), 30
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = Random(1)
    assert (
        len(plan_slots({n: rng.randrange(10**9) for n in range(1, 4097)}, 4096))
        < 20_000
    )


def test_splits_packs_and_assembles_documents(spark):
    rng = Random(2)
    rows = [
        (n, random_text(rng, rng.randrange(40))) for n in range(150)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(200, random_text(rng, 20_000)), (201, "a " * 63), (202, "a " * 64)]
    packed_df = pack(
        tokenize_and_split(documents(spark, rows), load_word_vocabulary(), 64), 64
    )
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(piece := ids[start : start + 64]),
            token_ids_to_bytes(piece),
        )
        for doc_id, ids in ((doc_id, token_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    placements = collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length", "ids"
    )
    lengths = [length for _, _, length, _ in placements]
    assert check_contiguous_bin_fills(
        row[:3] for row in placements
    ) == reference_bin_fills(lengths, 64)
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for sequence_id, offset, _, ids in placements
    )


def test_ranks_skewed_length_across_tasks_and_preserves_extra_columns(large_scale):
    lengths = [3] * 700 + list(range(1, 11)) * 20
    packed_df = pack(
        table(large_scale, [(length,) for length in lengths], "length int"), 10
    )
    placements = collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    assert check_contiguous_bin_fills(placements) == reference_bin_fills(lengths, 10)
    assert set(collect_sorted_tuples(packed_df, "rank", "row", "_slice")) == {
        ("extra",) * 3
    }


def test_handles_empty_input(spark):
    assert pack(
        tokenize_and_split(documents(spark, []), load_word_vocabulary())
    ).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(table(spark, [(0,), (None,), (11,), (5,)], "length int"), 10)
