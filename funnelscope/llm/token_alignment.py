"""Align a corpus across two tokenizers to transfer labels, logits or embeddings between models.

A text is split into *groups* at the byte offsets where an A token and a B token both end. A *link*
is an A token and a B token whose byte ranges overlap. Most links are identity links, which map an
A id to the B id with the same bytes according to a precomputed array. Each task counts those in a
vocabulary-sized vector, so only non-identity links are shuffled, as id pairs with partial counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, total
from funnelscope.llm.common.arrays import (
    to_list_array,
    sizes_to_offsets,
    split_batches,
    tally,
)
from funnelscope.llm.common.rows import select_id_and_text
from funnelscope.llm.common.shipping import PortableBroadcast, use_small_batches
from funnelscope.llm.token_links import (
    TokenBatch,
    build_group_labels,
    iter_token_chunks,
)
from funnelscope.llm.tokenizer_pair import PairEncoder, TokenizerPair, TokenTables
from funnelscope.session import materialize

MAX_BROADCAST_PAIRS = 1_000_000

_PENDING_LINKS = 1 << 21
_MAX_REDUCERS = 64
_PAIR_KEY = ("a_id", "b_id")


class TokenAlignment:
    """Tokenizes `docs` once with both tokenizers and materializes the ids for alignment.

    Each row is a separate document, even if its `doc_id` is null or duplicated. A generated `row`
    id identifies it, and other columns are ignored. A text has no tokens if it is null or empty,
    or if it does not round-trip through both tokenizers. Special token strings are treated as plain
    text. Empty input gives empty results. Texts are processed in 1 MB blocks, and each text needs
    about twenty times its size in additional memory.
    """

    def __init__(self, docs: DataFrame, tokenizers: TokenizerPair) -> None:
        encoder = PairEncoder(tokenizers)
        self._tables = PortableBroadcast(docs.sparkSession, encoder.tables)
        encoder_bc = PortableBroadcast(docs.sparkSession, encoder)
        use_small_batches(docs.sparkSession)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, "text"):
                a_ids, b_ids = encoder_bc.value.encode(chunk["text"])
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "a_ids": a_ids, "b_ids": b_ids}
                )

        encoded_df = select_id_and_text(docs).mapInArrow(
            encode_partition, "doc_id long, a_ids binary, b_ids binary"
        )
        indexed_df = encoded_df.withColumn("row", F.monotonically_increasing_id())
        self._stored = materialize(indexed_df, compression="zstd")

    def groups(self) -> DataFrame:
        """Return `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links` and `groups` for each `row`.

        `groups` is a string listing each group's A ids and B ids in order: `a1,a2|b1;a3|b2,b3`.
        """
        tables_bc = self._tables

        def describe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels = build_group_labels(tables_bc.value)
            for chunk in iter_token_chunks(batches):
                columns = TokenBatch(chunk, tables_bc.value).describe(labels)
                yield pa.record_batch(
                    {"row": chunk["row"], "doc_id": chunk["doc_id"], **columns}
                )

        count_fields = "n_a long, n_b long, n_groups long, n_links long"
        return self._stored.mapInArrow(
            describe_partition, f"row long, doc_id long, {count_fields}, groups string"
        )

    def pair_counts(self) -> DataFrame:
        """Return the document frequency (`n_documents`) of each linked `a_id` and `b_id` pair.

        `is_identity` flags pairs whose tokens have the same bytes. The result is materialized.
        """
        tables_bc = self._tables

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _count_links(batches, tables_bc.value)

        partials_df = materialize(
            self._stored.mapInArrow(count_partition, "pairs array<long>, n array<long>")
        )
        b_vocab_size = len(tables_bc.value.b_sizes)
        is_vector = F.col("pairs").isNull()
        non_identity_df = (
            partials_df.filter(~is_vector)
            .select(F.inline(F.arrays_zip("pairs", "n")))
            .groupBy(
                *alias_columns(
                    a_id=F.expr(f"pairs div {b_vocab_size:d}"),
                    b_id=F.col("pairs") % b_vocab_size,
                )
            )
            .agg(*alias_columns(n_documents=F.sum("n"), is_identity=F.lit(False)))
        )
        a_to_b = tables_bc.value.identity.astype(np.int64)
        identity_counts = _sum_vectors(
            partials_df.filter(is_vector).select("n"), len(a_to_b)
        )
        a_ids = np.flatnonzero(identity_counts)
        identity_table = pa.table(
            {
                "a_id": a_ids,
                "b_id": a_to_b[a_ids],
                "n_documents": identity_counts[a_ids],
            }
        )
        identity_df = non_identity_df.sparkSession.createDataFrame(identity_table)
        return materialize(
            non_identity_df.unionByName(
                identity_df.withColumn("is_identity", F.lit(True))
            )
        )

    def scores(
        self, counts: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
    ) -> DataFrame:
        """Score how common each `row`'s links are, given this alignment's `pair_counts`.

        `count_sum` is the sum of the links' pair counts, and `n_best` is the number of links with
        the highest count for their A id, including ties. Two vectors and up to `broadcast_pairs` of
        the most frequent non-identity pairs are broadcast. Rarer pairs are looked up with a join.
        """
        lookup = _PairCountLookup.of(counts, self._tables.value, broadcast_pairs)
        lookup_bc = PortableBroadcast(counts.sparkSession, lookup)
        tables_bc = self._tables

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_token_chunks(batches):
                columns = lookup_bc.value.score(TokenBatch(chunk, tables_bc.value))
                yield pa.record_batch({"row": chunk["row"], **columns})

        rare_field = (
            "rare array<struct<a_id long, b_id long, n_links long, highest long>>"
        )
        scored_df = self._stored.mapInArrow(
            score_partition, f"row long, n_best long, count_sum long, {rare_field}"
        )
        if lookup.is_complete:
            return scored_df.drop("rare")
        scored_df = materialize(scored_df)
        n_links = F.col("n_links")
        doc_count = F.col("n_documents")
        rare_scores = alias_columns(
            n_best=F.when(doc_count == F.col("highest"), n_links),
            count_sum=n_links * doc_count,
        )
        rare_df = scored_df.select("row", F.inline("rare")).join(
            counts, list(_PAIR_KEY)
        )
        partials_df = scored_df.drop("rare").unionByName(
            rare_df.select("row", *rare_scores)
        )
        agg_exprs = alias_columns(n_best=total("n_best"), count_sum=total("count_sum"))
        return partials_df.groupBy("row").agg(*agg_exprs)


def find_best_counterparts(counts: DataFrame) -> DataFrame:
    """Return each A id's most frequently linked B id in `pair_counts`; ties go to the lowest id."""
    best = F.min(F.struct(-F.col("n_documents"), "b_id", "n_documents")).alias("best")
    return (
        counts.groupBy("a_id").agg(best).select("a_id", "best.b_id", "best.n_documents")
    )


def _count_links(
    batches: Iterator[pa.RecordBatch], tables: TokenTables
) -> Iterator[pa.RecordBatch]:
    """Count the documents that contain each link within one partition.

    Yields rows of non-identity `pairs` with their counts `n`, then one row with null `pairs` whose
    `n` is the vector of identity link counts.
    """

    def to_record_batch(pairs: np.ndarray | None, counts: np.ndarray) -> pa.RecordBatch:
        columns = (
            pa.array([values], pa.list_(pa.int64())) for values in (pairs, counts)
        )
        return pa.record_batch(list(columns), names=["pairs", "n"])

    identity_counts = np.zeros(len(tables.identity), np.int64)
    pending_keys = []
    for chunk in iter_token_chunks(batches):
        identity_links, non_identity_links = TokenBatch(chunk, tables).links()
        np.add.at(identity_counts, identity_links.keys, 1)
        if sum(map(len, pending_keys)) >= _PENDING_LINKS:
            yield to_record_batch(*tally(np.concatenate(pending_keys)))
            pending_keys = []
        pending_keys.append(non_identity_links.keys)
    if pending_keys:
        yield to_record_batch(*tally(np.concatenate(pending_keys)))
        yield to_record_batch(None, identity_counts)


def _sum_vectors(vectors_df: DataFrame, length: int) -> np.ndarray:
    """Sum the `n` arrays on the executors, so the driver collects a bounded number of vectors."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(length, np.int64)
        for batch in batches:
            totals += batch["n"].flatten().to_numpy().reshape(-1, length).sum(axis=0)
        yield pa.record_batch({"n": to_list_array(totals, np.array([0, length]))})

    n_reducers = min(
        vectors_df.sparkSession.sparkContext.defaultParallelism, _MAX_REDUCERS
    )
    partial_sums = (
        vectors_df.repartition(n_reducers)
        .mapInArrow(sum_batches, "n array<long>")
        .toArrow()
    )
    return next(sum_batches(partial_sums.to_batches()))["n"].flatten().to_numpy()


class _PairCountLookup(NamedTuple):
    """Broadcast pair counts: identity and max counts by A id, plus frequent non-identity pairs."""

    regular: np.ndarray
    highest: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    is_complete: bool

    @classmethod
    def of(
        cls, counts: DataFrame, tables: TokenTables, max_pairs: int
    ) -> _PairCountLookup:
        doc_count = F.col("n_documents")
        non_identity_df = counts.filter(~F.col("is_identity"))
        agg_exprs = alias_columns(
            regular=total(doc_count, where=F.col("is_identity")),
            highest=F.max(doc_count),
        )
        a_id_stats = counts.groupBy("a_id").agg(*agg_exprs).toArrow()
        vectors = np.zeros((2, len(tables.identity)), np.int64)
        vectors[:, a_id_stats["a_id"].to_numpy()] = (
            a_id_stats["regular"],
            a_id_stats["highest"],
        )

        # Bucket pairs by log2 of their count, and keep the top buckets that fit within max_pairs.
        buckets = non_identity_df.groupBy(F.length(F.bin(doc_count))).count()
        buckets = sorted(buckets.collect(), reverse=True)
        n_top_buckets = sum(
            size <= max_pairs for size in accumulate(size for _, size in buckets)
        )
        min_count = (
            1 << buckets[n_top_buckets][0] if n_top_buckets < len(buckets) else 0
        )
        pair_key = F.col("a_id") * len(tables.b_sizes) + F.col("b_id")
        frequent_df = non_identity_df.filter(doc_count >= min_count).select(
            pair_key.alias("pair"), doc_count
        )
        frequent_table = frequent_df.toArrow().sort_by("pair")
        # Append a sentinel larger than any key, so searchsorted always returns a valid index.
        pair_keys = np.append(frequent_table["pair"].to_numpy(), np.iinfo(np.int64).max)
        return cls(
            *vectors,
            pair_keys,
            np.append(frequent_table["n_documents"].to_numpy(), 0),
            min_count == 0,
        )

    def score(self, tokens: TokenBatch) -> dict[str, np.ndarray | pa.Array]:
        """Compute each row's `n_best` and `count_sum`, and return lookup misses in `rare`."""
        identity_links, non_identity_links = tokens.links()
        a_ids, b_ids = np.divmod(non_identity_links.keys, len(tokens.tables.b_sizes))
        lookup_idx = np.searchsorted(self.pairs, non_identity_links.keys)
        is_found = self.pairs[lookup_idx] == non_identity_links.keys
        n_best, count_sum = np.zeros((2, tokens.n_rows), np.int64)
        for links, link_a_ids, counts in (
            (identity_links, identity_links.keys, self.regular[identity_links.keys]),
            (non_identity_links, a_ids, self.pair_counts[lookup_idx] * is_found),
        ):
            np.add.at(
                n_best, links.rows, links.n_links * (counts == self.highest[link_a_ids])
            )
            np.add.at(count_sum, links.rows, links.n_links * counts)

        rare_idx = np.flatnonzero(~is_found)
        rare_idx = rare_idx[np.argsort(non_identity_links.rows[rare_idx])]
        fields = (
            a_ids[rare_idx],
            b_ids[rare_idx],
            non_identity_links.n_links[rare_idx],
            self.highest[a_ids[rare_idx]],
        )
        rare_links = pa.StructArray.from_arrays(
            fields, [*_PAIR_KEY, "n_links", "highest"]
        )
        row_offsets = sizes_to_offsets(
            np.bincount(non_identity_links.rows[rare_idx], minlength=tokens.n_rows)
        )
        return {
            "n_best": n_best,
            "count_sum": count_sum,
            "rare": to_list_array(rare_links, row_offsets),
        }
