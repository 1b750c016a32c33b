"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit-decreasing runs on the count per length. The
plan's size therefore depends only on the sequence length, not on the number of documents. Each
piece is then assigned to a planned slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.llm.common.arrays import (
    to_binary_array,
    sizes_to_offsets,
    expand_segments,
)
from funnelscope.llm.common.ranks import with_rank
from funnelscope.llm.common.rows import select_id_and_text, row_to_struct
from funnelscope.llm.common.tokens import Encoder, Vocabulary

SEQUENCE_LENGTH = 4096
MAX_SEQUENCE_LENGTH = 1 << 17


class SlotRange(NamedTuple):
    """Slots for equal-length pieces across consecutive sequences, with `per_sequence` in each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32). Each row is
    treated as a separate document, even with a null or duplicate id. Null or empty text yields only
    the end-of-text token. Other columns are ignored, and empty input returns no rows. Each text is
    tokenized in blocks of words and needs about 8x its size in additional memory.
    """
    encoder = Encoder(docs.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, token_ids, doc_offsets in encoder.encode(batches):
            doc_lengths = np.diff(doc_offsets)
            row_idx, piece_idx = expand_segments(-(-doc_lengths // capacity))
            piece_lengths = np.minimum(
                doc_lengths[row_idx] - piece_idx * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": piece_lengths,
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False),
                        sizes_to_offsets(piece_lengths),
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_batches, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and an `offset`, contiguous from 0.

    Other columns are preserved, but existing `sequence_id` and `offset` columns are overwritten.
    Duplicate rows each get their own slot, equal-length pieces are assigned in arbitrary order, and
    empty input returns no rows. Raises ValueError if a length is null, below 1 or above `capacity`.
    """
    if not 1 <= capacity <= MAX_SEQUENCE_LENGTH:
        raise ValueError(f"a sequence holds 1 to {MAX_SEQUENCE_LENGTH} tokens")
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    )
    ranked = with_rank(
        pieces.select(row_to_struct(pieces), valid_length.alias("length")), ["length"]
    )
    histogram = dict(ranked.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    with_slots = _assign_slots(ranked, plan_slots(histogram, capacity))
    slot_index = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.expr(
        "(rank - first_rank) div per_sequence"
    )
    offset = F.col("first_offset") + slot_index % F.col("per_sequence") * F.col(
        "length"
    )
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return with_slots.select(row.alias("row")).select("row.*")


def _assign_slots(ranked: DataFrame, plan: list[SlotRange]) -> DataFrame:
    """Add the slot range containing each piece's rank, by binary search over its length's ranges."""
    plan_array = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields))
    plan_df = ranked.sparkSession.createDataFrame(
        pa.table(list(plan_array.T), names=SlotRange._fields)
    )
    slot_ranges = F.sort_array(F.collect_list(F.struct(*SlotRange._fields[1:]))).alias(
        "runs"
    )
    rows = ranked.join(
        F.broadcast(plan_df.groupBy("length").agg(slot_ranges)), "length"
    )
    rows = rows.withColumn("found", F.lit(0))
    range_idx = F.col("found")
    max_ranges = int(np.bincount(plan_array[:, 0]).max(initial=0))
    for step in (1 << bit for bit in reversed(range(max_ranges.bit_length()))):
        can_advance = F.get("runs", range_idx + step)["first_rank"] <= F.col("rank")
        rows = rows.withColumn(
            "found", range_idx + F.when(can_advance, step).otherwise(0)
        )
    return rows.withColumn("run", F.get("runs", range_idx)).select(
        *ranked.columns, "run.*"
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit-decreasing on a length histogram, with the same fill as packing piece by piece.

    Identically filled sequences are tracked as one run. Each length adds at most three runs, and
    filling an entire run uses more than half its free space, so the plan has O(c log c) entries for
    capacity c.
    """
    open_runs: list[tuple[int, int, int]] = []
    plan, n_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        remaining = count
        while remaining:
            best_fit_idx = bisect_left(open_runs, (length,))
            is_new_run = best_fit_idx == len(open_runs)
            free_space, first_sequence, run_size = (
                (capacity, n_sequences, remaining)
                if is_new_run
                else open_runs.pop(best_fit_idx)
            )
            per_sequence = min(free_space // length, remaining)
            n_used = min(run_size, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    count - remaining,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= n_used * per_sequence
            if free_space > per_sequence * length:
                insort(
                    open_runs,
                    (free_space - per_sequence * length, first_sequence, n_used),
                )
            if is_new_run:
                n_sequences += n_used
            elif n_used < run_size:
                insort(
                    open_runs, (free_space, first_sequence + n_used, run_size - n_used)
                )
    return plan


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        *alias_columns(ids=token_ids, doc_ids="pieces.doc_id", offsets="pieces.offset"),
    )
