"""Cross-document line deduplication (e.g. menus and footers), using only native Spark expressions.

1. Explode texts into lines and store the hash and position of each normalised line.
2. Count the distinct documents per hash.
3. For each document, collect the positions of lines whose count reaches the threshold.
4. Rebuild each affected text from its remaining lines.

The first three steps shuffle only hashes and positions. Counts are aggregated by hash and document
first, then by hash, so a line that appears in every document does not become a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import evaluate_once, alias_columns
from funnelscope.llm.common.rows import (
    document_key,
    select_id_and_text,
    join_decisions,
    skew_safe_join,
    row_to_struct,
)
from funnelscope.session import materialize

# The two halves of a line's 128-bit hash.
_HASH_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds for dropping repeated lines.

    A line is dropped if it has at least `min_chars` code points and appears in at least
    `min_documents` documents. Lines are compared and measured after trimming ASCII whitespace and
    lowercasing A-Z. With `keep_one`, the document with the largest id keeps all its copies of the
    line.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep_one: bool = True

    def __post_init__(self) -> None:
        if self.min_chars < 1 or self.min_documents < 2:
            raise ValueError(
                "a repeated line has a character or more, and two documents or more"
            )


DEFAULT_LINE_DEDUP_RULE = LineDedupRule()


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = DEFAULT_LINE_DEDUP_RULE
) -> DataFrame:
    """Remove repeated lines from `text`, adding `n_lines` (the original count) and `n_dropped`.

    Text is split on line feeds, and retained lines are not modified. Null or empty text counts as
    one empty line and is returned unchanged; text with every line dropped becomes an empty string.
    Rows with the same id count as one document, as do all rows with a null id, which sorts lowest.

    Other columns are preserved, but existing `n_lines` and `n_dropped` columns are overwritten.
    Empty input returns no rows. Each text, regardless of length, is processed in linear time by a
    single task that holds a few copies of it in memory.
    """
    dropped_positions = materialize(_find_dropped_positions(docs, rule))
    n_positions = dropped_positions.agg(F.sum(F.size("dropped"))).first()[0]
    keyed = docs.select(row_to_struct(docs), document_key().alias("key"))
    joined = join_decisions(keyed, dropped_positions, "left", n_positions)

    text = F.col("row.text").cast("string")
    n_lines = F.size("lines")
    with_lines = joined.select(
        "*", evaluate_once(lines=F.split(F.coalesce(text, F.lit("")), "\n"))
    )
    retained_positions = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    deduplicated_text = F.array_join(
        F.transform(retained_positions, lambda position: F.get("lines", position)), "\n"
    )
    row = (
        F.col("row")
        .withField(
            "text", F.when(F.col("dropped").isNull(), text).otherwise(deduplicated_text)
        )
        .withField("n_lines", n_lines.cast("long"))
        .withField(
            "n_dropped", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
        )
    )
    return with_lines.select(F.inline(F.array(row)))


def _find_dropped_positions(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return each affected document's `key` and the zero-based positions of its `dropped` lines."""
    lines = materialize(_hash_lines(docs, rule))
    agg_exprs = alias_columns(
        n_documents=F.count_distinct(F.struct("key.doc_id")), keeper=F.max("key.doc_id")
    )
    repeated = (
        lines.groupBy(*_HASH_COLUMNS)
        .agg(*agg_exprs)
        .filter(F.col("n_documents") >= rule.min_documents)
    )
    joined = skew_safe_join(
        lines, materialize(repeated), *_HASH_COLUMNS, spread_by="key"
    )
    should_drop = F.col("n_documents").isNotNull()
    if rule.keep_one:
        should_drop &= ~F.col("key.doc_id").eqNullSafe(F.col("keeper"))
    return (
        joined.filter(should_drop)
        .groupBy("key")
        .agg(F.collect_set("position").alias("dropped"))
    )


def _hash_lines(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the document `key`, `position` and hash of each line that meets `min_chars`."""
    keyed = select_id_and_text(docs).select(document_key().alias("key"), "text")
    lines = keyed.select(
        "key", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(whitespace))
    normalised = evaluate_once(
        line=F.translate(stripped, ascii_uppercase, ascii_lowercase)
    )
    hash_cols = alias_columns(high=F.xxhash64("line"), low=F.xxhash64(F.lit(1), "line"))
    return (
        lines.select("key", "position", normalised)
        .filter(F.length("line") >= rule.min_chars)
        .select("key", "position", *hash_cols)
    )
