"""Benchmark decontamination using a set-similarity join with prefix filtering.

Each window of a benchmark item is represented as a set of positional word shingles. With the
shingles sorted by ascending corpus frequency, a document span can only contain the window if it has
one of the first few, the *prefix*. Only prefix shingles are joined, so common phrases generate no
candidates. Length and position filters prune the candidates, and the rest are verified word by word.

The corpus is scanned twice and never shuffled: a bounded-size Bloom filter prefilters the shingles
to those that could match in the join. The benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record
from funnelscope.llm.common.arrays import to_list_array, sizes_to_offsets, split_batches
from funnelscope.llm.common.bloom import BitSlicedBloomFilter
from funnelscope.llm.common.rows import (
    KEY_TYPE,
    document_key,
    join_decisions,
    row_to_struct,
)
from funnelscope.llm.common.shipping import PortableBroadcast, use_small_batches
from funnelscope.llm.common.words import WordBatch, split_words
from funnelscope.operators.skew import salted_join
from funnelscope.session import materialize

_PROBES_SCHEMA = (
    "array<struct<token long, place long, context_start long, context string>>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Matching parameters and thresholds for contamination detection.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches a document span of the same length if at least a `containment` fraction of its shingles
    appear at the same positions; 1.0 requires an exact match. A document is contaminated if matches
    cover at least 1 / `one_in` of its words.
    """

    window_words: int = 13
    shingle_words: int = 5
    containment: float = 1.0
    one_in: int = 20

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "shingles must fit in a window, and containment lie in (0, 1]"
            )


DEFAULT_CONTAMINATION_RULE = ContaminationRule()


class _SearchResult(NamedTuple):
    """Scanned documents, verified window occurrences, and the window-to-item mapping."""

    scanned: DataFrame
    occurrences: DataFrame
    sources: DataFrame


def find_occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_CONTAMINATION_RULE,
) -> DataFrame:
    """Return distinct window matches as `doc_id`, `item_id`, `first_word` and `n_words`."""
    _, occurrences, window_items = _search_benchmark_windows(docs, benchmark, rule)
    span_cols = alias_columns(first_word="start", n_words="length")
    return (
        occurrences.join(window_items, "window_id")
        .select("key.doc_id", "item_id", *span_cols)
        .distinct()
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_CONTAMINATION_RULE,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and `contaminated` per row of `docs`.

    Null or empty text counts as zero words, in both documents and items. Rows with the same id are
    evaluated independently on their own text. Items with the same id, or a null id, count as one
    item. Other columns are ignored. Empty `docs` returns no rows, and an empty benchmark flags
    nothing. Each text is hashed in blocks and needs about seven times its size in additional memory.
    """
    scanned, occurrences, window_items = _search_benchmark_windows(
        docs, benchmark, rule
    )
    occurrences = materialize(occurrences)
    matched_items = (
        occurrences.select("key", "window_id")
        .distinct()
        .join(window_items, "window_id")
    )
    sorted_item_ids = F.sort_array(F.collect_set(F.struct("item_id"))["item_id"])
    items_per_doc = matched_items.groupBy("key").agg(sorted_item_ids.alias("item_ids"))
    empty_item_ids = F.array().cast(items_per_doc.schema["item_ids"].dataType)
    hits = _count_matched_words(occurrences).drop("n_words").join(items_per_doc, "key")
    report = scanned.select("key", "n_words").join(hits, "key", "left")
    filled_cols = alias_columns(
        n_hit=F.coalesce("n_hit", F.lit(0)),
        item_ids=F.coalesce("item_ids", empty_item_ids),
    )
    report = report.select("key.doc_id", "n_words", *filled_cols)
    return report.withColumn("contaminated", _is_contaminated(rule))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = DEFAULT_CONTAMINATION_RULE,
) -> DataFrame:
    """Drop the rows that `build_contamination_report` flags, leaving the rest unchanged."""
    hits = _count_matched_words(
        _search_benchmark_windows(docs, benchmark, rule).occurrences
    )
    contaminated_keys = materialize(hits.filter(_is_contaminated(rule)).select("key"))
    keyed_docs = docs.select(row_to_struct(docs), document_key().alias("key"))
    return join_decisions(keyed_docs, contaminated_keys, "left_anti").select("row.*")


def _is_contaminated(rule: ContaminationRule) -> Column:
    return (F.col("n_hit") > 0) & (rule.one_in * F.col("n_hit") >= F.col("n_words"))


def _count_matched_words(occurrences: DataFrame) -> DataFrame:
    """Count the word positions covered by a match, for each document that has one."""
    spans = F.collect_set(F.struct("start", "length"))
    covered_positions = F.transform(
        spans, lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)
    )
    n_hit = F.size(F.array_distinct(F.flatten(covered_positions))).cast("long")
    return occurrences.groupBy("key", "n_words").agg(n_hit.alias("n_hit"))


def _search_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> _SearchResult:
    use_small_batches(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), F.col("text").cast("string"))
    items = materialize(_shingle_benchmark_items(benchmark, rule))
    shingle_size = F.least(F.size("words"), F.lit(rule.shingle_words))
    sizes = [size for (size,) in items.select(shingle_size).distinct().collect()]

    benchmark_filter = _ShingleFilter(
        items.select(F.explode("tokens").alias("token")), sizes
    )
    windows = _build_windows(items, rule)
    prefixes = materialize(
        _select_prefix_tokens(
            windows, _count_corpus_shingles(texts, benchmark_filter), rule
        )
    )
    scanned = materialize(_extract_probes(texts, _ShingleFilter(prefixes, sizes), rule))
    probes = scanned.select("key", "n_words", F.inline("probes"))
    candidates = salted_join(probes, prefixes, ["token"], "inner", spread_by="key")
    window_items = windows.select(_window_id(), "item_id").distinct()
    return _SearchResult(scanned, _verify_candidates(candidates, rule), window_items)


def _window_id() -> Column:
    return F.unhex(F.md5(F.array_join("window", " "))).alias("window_id")


class _ShingleFilter:
    """Broadcast Bloom filter that tasks use to find shingles that may match the given tokens."""

    def __init__(self, tokens: DataFrame, sizes: list[int]) -> None:
        members = tokens.select(*alias_columns(key="token", set=F.lit(0)))
        self._filter = PortableBroadcast(
            tokens.sparkSession, BitSlicedBloomFilter.of(members)
        )
        self._sizes = sizes

    def passing(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, word position and token of each passing shingle, sorted by row."""
        matches = [np.zeros((3, 0), np.int64)]
        for size in self._sizes:
            tokens, offsets = words.shingles(size)
            hit_indices = np.flatnonzero(self._filter.value.masks(tokens))
            rows = np.searchsorted(offsets, hit_indices, "right") - 1
            matches.append(
                np.stack(
                    [
                        rows,
                        hit_indices - offsets[rows],
                        tokens[hit_indices].view(np.int64),
                    ]
                )
            )
        columns = np.hstack(matches)
        return tuple(columns[:, np.argsort(columns[0], kind="stable")])


def _shingle_benchmark_items(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Split items into `words` and shingle `tokens`. Items shorter than a shingle get one token."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        hashes, offsets = words.shingles(np.minimum(words.counts, rule.shingle_words))
        return to_list_array(hashes.view(np.int64), offsets)

    text = F.col("text").cast("string")
    columns = alias_columns(
        words=split_words(text), tokens=F.arrow_udf(hash_shingles, "array<long>")(text)
    )
    return benchmark.select("item_id", *columns).filter(F.size("words") > 0)


def _count_corpus_shingles(
    texts: DataFrame, shingle_filter: _ShingleFilter
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            tokens, counts = np.unique(
                shingle_filter.passing(WordBatch(chunk["text"]))[2], return_counts=True
            )
            yield pa.record_batch({"token": tokens, "n": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "token long, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def _build_windows(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Explode each item into sliding windows, with their words (`window`) and shingle `tokens`."""
    length = F.least(F.size("words"), F.lit(rule.window_words))
    n_shingles = rule.window_words - rule.shingle_words + 1
    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1),
        lambda pos: record(
            window=F.slice("words", pos, length),
            tokens=F.slice("tokens", pos, F.lit(n_shingles)),
        ),
    )
    return items.select("item_id", F.inline(windows))


def _select_prefix_tokens(
    windows: DataFrame, counts: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per distinct `window` and prefix `token`."""
    shingles = windows.select(
        "item_id", "window", F.posexplode("tokens").alias("offset", "token")
    )
    with_counts = salted_join(
        shingles, materialize(counts), ["token"], "left", spread_by="item_id"
    )
    sort_key = record(n=F.coalesce("n", F.lit(0)), token="token", offset="offset")
    sorted_shingles = with_counts.groupBy("window").agg(
        F.sort_array(F.collect_set(sort_key)).alias("shingles")
    )
    min_overlap = F.ceil(F.size("shingles") * rule.containment - 1e-9).cast("int")
    prefix = F.slice("shingles", F.lit(1), F.size("shingles") - min_overlap + 1)
    prefix_tokens = sorted_shingles.select(
        "window", min_overlap.alias("needed"), F.inline(prefix)
    )
    return prefix_tokens.filter(F.col("n") > 0).drop("n")


def _extract_probes(
    texts: DataFrame, shingle_filter: _ShingleFilter, rule: ContaminationRule
) -> DataFrame:
    """Return each document's `n_words` and candidate prefix tokens with their context words."""
    lookback = rule.window_words - rule.shingle_words

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            words = WordBatch(chunk["text"])
            rows, positions, tokens = shingle_filter.passing(words)
            starts = np.maximum(positions - lookback, 0)
            stops = np.minimum(positions + rule.window_words, words.counts[rows])
            contexts = map(
                words.passage, words.bounds[rows] + starts, words.bounds[rows] + stops
            )
            probes = pa.StructArray.from_arrays(
                [tokens, positions, starts, pa.array(contexts, pa.string())],
                ["token", "place", "context_start", "context"],
            )
            probes_per_row = to_list_array(
                probes, sizes_to_offsets(np.bincount(rows, minlength=len(chunk)))
            )
            yield pa.record_batch(
                {"key": chunk["key"], "n_words": words.counts, "probes": probes_per_row}
            )

    return texts.mapInArrow(
        scan_batches, f"key {KEY_TYPE}, n_words long, probes {_PROBES_SCHEMA}"
    )


def _verify_candidates(candidates: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Keep candidates whose aligned window is in bounds and meets the containment threshold."""
    start = F.col("place") - F.col("offset")
    length = F.size("window")
    in_bounds = candidates.filter((start >= 0) & (start + length <= F.col("n_words")))
    start_in_context = (start - F.col("context_start") + 1).cast("int")
    span = F.slice(
        F.split("context", " +"), F.greatest(start_in_context, F.lit(1)), length
    )
    spans = in_bounds.withColumns({"start": start, "length": length, "span": span})

    size = F.least(F.col("length"), F.lit(rule.shingle_words))
    positions = F.sequence(F.lit(1), F.col("length") - size + 1)
    overlap = F.filter(
        positions,
        lambda pos: F.slice("span", pos, size) == F.slice("window", pos, size),
    )
    is_exact_match = F.col("span") == F.col("window")
    is_contained = (
        is_exact_match if rule.containment == 1 else F.size(overlap) >= F.col("needed")
    )
    return spans.filter(is_contained).select(
        "key", "n_words", _window_id(), "start", "length"
    )
