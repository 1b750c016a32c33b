"""License detection by k-gram matching and diagonal voting, using only native Spark expressions.

Each word k-gram of a document is joined on its hash to an index of template k-grams. A match votes
for a *diagonal*: its position in the document minus its position in the template. An exact copy
puts all votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an
adjacent one, so each diagonal with a local maximum of votes is merged with its neighbours. The
resulting span is extended at both ends to best match the template, and is then verified by
word-level edit distance.

The corpus is read once and never shuffled: each vote carries the context words needed to verify it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import evaluate_once, alias_columns, record
from funnelscope.llm.common.literals import complex_literal
from funnelscope.llm.common.rows import document_key, select_id_and_text
from funnelscope.llm.common.words import WORD_PATTERN, split_words
from funnelscope.llm.license_texts import LICENSE_TEMPLATES, LicenseTemplate
from funnelscope.session import materialize

MAX_TEMPLATE_WORDS = 20_000
MAX_TOTAL_TEMPLATE_WORDS = 1_000_000

# For word-level edit distance, each word is encoded as one character, offset from this code point.
_UNKNOWN_WORD_CODEPOINT = 0x4E00


@dataclass(frozen=True)
class Scan:
    """License templates and fuzzy-matching thresholds for a scan.

    A span matches if it contains an exact k-gram match and its similarity (1 - edit distance /
    template word count) is at least `min_similarity`. Its diagonals may be up to `max_drift` words
    from the main one, and words more than `max_gap` past a matching k-gram count as edits.
    """

    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
    gram_words: int = 3
    min_similarity: float = 0.82
    max_drift: int = 8
    max_gap: int = 12

    def __post_init__(self) -> None:
        sizes = self.template_sizes
        if not sizes or min(sizes) == 0 or max(sizes) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"a scan needs templates of 1 to {MAX_TEMPLATE_WORDS} words"
            )
        if sum(sizes) > MAX_TOTAL_TEMPLATE_WORDS:
            raise ValueError(
                f"templates are broadcast, so {MAX_TOTAL_TEMPLATE_WORDS} words is their limit"
            )

    @property
    def template_sizes(self) -> list[int]:
        return [
            len(re.findall(WORD_PATTERN, template.text.lower()))
            for template in self.templates
        ]


DEFAULT_SCAN = Scan()


def find_licenses(docs: DataFrame, config: Scan = DEFAULT_SCAN) -> DataFrame:
    """Return `doc_id`, `n_words` and the sorted, verified license `spans` for each input row.

    Each span has `first_word` (zero-based), `n_words`, `label`, `is_phrase` and `similarity`. A span
    extends to the notice's boundary words if that adds no edits, and is otherwise as short as
    possible.

    Null or empty text has no words and no spans. Rows with a duplicate or null id are each matched
    on their own text. Other columns are ignored, and empty input returns no rows. Each text,
    regardless of length, is processed by a single task that holds all its words in memory.
    """
    templates = _build_templates_df(docs.sparkSession, config)
    votes_and_sentinels = materialize(_extract_votes(docs, templates, config))
    votes = votes_and_sentinels.filter(F.col("template").isNotNull())
    spans = _verify_candidates(_merge_diagonals(votes, config), templates, config)
    spans_by_doc = spans.groupBy("key").agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )
    rows = (
        votes_and_sentinels.filter(F.col("place") < 0)
        .select("key", "n_words")
        .join(spans_by_doc, "key", "left")
    )
    return rows.select(
        "key.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def summarize_licenses(matches: DataFrame) -> DataFrame:
    """Summarize `find_licenses` output as counts and labels. The `base` columns cover phrases only."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    phrases = F.filter("spans", lambda span: span["is_phrase"])
    return matches.select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=F.size(phrases).cast("long"),
            first_word=F.array_min(phrases["first_word"]),
            last_word=F.array_max(phrases["first_word"]),
            base_labels=format_labels(phrases),
            labels=format_labels(F.col("spans")),
            score=F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)),
        ),
    )


def _build_templates_df(spark: SparkSession, config: Scan) -> DataFrame:
    """Return one row per `template` with its words and maximum edit distance (`allows`)."""
    templates_literal = complex_literal(
        [template._asdict() for template in config.templates],
        "array<struct<label string, text string, is_phrase boolean, needs array<string>>>",
    )
    rows = spark.range(1, numPartitions=1).select(
        F.posexplode(templates_literal).alias("template", "given")
    )
    words = split_words("given.text")
    edit_budget = F.floor(F.size(words) * (1 - config.min_similarity) + 1e-9).cast(
        "int"
    )
    max_edits = F.when(F.col("given.is_phrase"), 0).otherwise(edit_budget)
    required_phrases = F.transform("given.needs", lambda phrase: split_words(phrase))
    derived_cols = alias_columns(
        template_words=words, allows=max_edits, needs=required_phrases
    )
    return rows.select("template", "given.label", "given.is_phrase", *derived_cols)


def _hash_ngram(
    words_col: str, position: Column, gram_size: Column, config: Scan
) -> Column:
    gram_words = (
        F.when(gram_size > i, F.get(words_col, position + i))
        for i in range(config.gram_words)
    )
    return F.xxhash64(gram_size, *gram_words)


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each word as one character. Words not in the template all map to the same character."""

    def encode_word(word: Column) -> Column:
        return F.hex(F.array_position("template_words", word) + _UNKNOWN_WORD_CODEPOINT)

    return F.decode(
        F.unhex(F.array_join(F.transform(words, encode_word), "")), "UTF-16BE"
    )


def _extract_votes(docs: DataFrame, templates: DataFrame, config: Scan) -> DataFrame:
    """Return each vote with its context words, plus a sentinel row (`place` = -1) per document."""
    n_words = F.size("template_words")
    position = F.col("place")
    gram_size = F.col("size")
    with_gram_size = templates.withColumn(
        "size", F.least(n_words, F.lit(config.gram_words))
    )
    with_positions = with_gram_size.withColumn(
        "place", F.explode(F.sequence(F.lit(0), n_words - gram_size))
    )
    gram_hash = _hash_ngram("template_words", position, gram_size, config)
    gram_index = with_positions.select(
        "template", "allows", *alias_columns(template_place=position, gram=gram_hash)
    )

    gram_sizes = sorted({min(n, config.gram_words) for n in config.template_sizes})
    doc_grams = (
        select_id_and_text(docs)
        .select(evaluate_once(key=document_key(), words=split_words("text")))
        .withColumn("size", F.explode(F.lit(gram_sizes)))
        .withColumn("place", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)))
        .withColumn(
            "gram",
            F.when(position >= 0, _hash_ngram("words", position, gram_size, config)),
        )
    )
    is_vote_or_sentinel = F.col("template").isNotNull() | (position < 0) & (
        gram_size == gram_sizes[0]
    )
    right_context = F.when(
        position >= 0, F.slice("words", position + 1, gram_size + config.max_gap)
    )
    # A match at the start of the template needs no left context: no notice words can precede it.
    max_lookback = F.when(
        F.col("template_place") > 0, F.col("template_place") + F.col("allows")
    )
    n_preceding = F.least(
        position, F.coalesce(max_lookback, F.lit(0)), F.lit(config.max_gap)
    )
    left_context = F.when(
        position >= 0, F.slice("words", position + 1 - n_preceding, n_preceding)
    )
    return (
        doc_grams.join(F.broadcast(gram_index), "gram", "left")
        .filter(is_vote_or_sentinel)
        .select(
            *("key", "template", "allows", "place", "template_place"),
            *alias_columns(
                n_words=F.size("words").cast("long"),
                behind=left_context,
                ahead=right_context,
            ),
            (position - F.col("template_place")).alias("diagonal"),
        )
    )


def _merge_diagonals(votes: DataFrame, config: Scan) -> DataFrame:
    """Merge each locally top-voted diagonal with its neighbours into one sorted `votes` array."""
    diagonals = votes.groupBy("key", "template", "allows", "diagonal").agg(
        F.collect_set(F.struct("place", "template_place", "behind", "ahead")).alias(
            "votes"
        )
    )
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    diagonal_stats = record(n_votes=F.size("votes"), diagonal="diagonal", votes="votes")
    within_drift = F.collect_list(diagonal_stats).over(
        window.rangeBetween(-config.max_drift, config.max_drift)
    )
    within_edit_budget = F.filter(
        "nearby", lambda x: F.abs(x["diagonal"] - F.col("diagonal")) <= F.col("allows")
    )
    peaks = diagonals.withColumn("nearby", within_drift).withColumn(
        "near", within_edit_budget
    )
    peaks = peaks.filter(F.array_max("near")["diagonal"] == F.col("diagonal"))
    merged_votes = F.sort_array(F.array_distinct(F.flatten("near.votes")))
    return peaks.select("key", "template", merged_votes.alias("votes"))


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, config: Scan
) -> DataFrame:
    """Reconstruct each span from its votes and keep those within the template's edit budget."""
    n_words = F.size("template_words")
    first_vote = F.col("votes")[0]
    last_vote = F.element_at("votes", -1)
    gram_size = F.least(n_words, F.lit(config.gram_words))

    def encode_segment(vote: Column, index: Column) -> Column:
        distance = F.get("votes", index + 1)["place"] - vote["place"]
        return F.rpad(
            _encode_words_as_chars(vote["ahead"]),
            F.coalesce(distance, gram_size),
            chr(_UNKNOWN_WORD_CODEPOINT),
        )

    # Count filter: a single edit breaks at most k k-grams.
    has_enough_votes = F.size("votes") >= n_words - gram_size + 1 - gram_size * F.col(
        "allows"
    )
    prefiltered = candidates.join(F.broadcast(templates), "template").filter(
        has_enough_votes
    )
    encoded_cols = evaluate_once(
        wanted=_encode_words_as_chars(F.col("template_words")),
        before=F.reverse(_encode_words_as_chars(first_vote["behind"])),
        covered=F.array_join(F.transform("votes", encode_segment), ""),
        after=F.substr(_encode_words_as_chars(last_vote["ahead"]), gram_size + 1),
    )
    # Match the left context in reverse, outward from the start of the span.
    reversed_prefix = F.reverse(F.left("wanted", first_vote["template_place"]))
    extension_cols = evaluate_once(
        lead=F.reverse(_find_closest_prefix("before", reversed_prefix)),
        tail=_find_closest_prefix(
            "after", F.substr("wanted", last_vote["template_place"] + gram_size + 1)
        ),
    )
    encoded_span = F.concat("lead", "covered", "tail")
    score_cols = evaluate_once(
        found=encoded_span, edits=F.levenshtein(encoded_span, "wanted")
    )
    scored = (
        prefiltered.select("*", encoded_cols)
        .select("*", extension_cols)
        .select("*", score_cols)
    )
    span = record(
        first_word=(first_vote["place"] - F.length("lead")).cast("long"),
        n_words=F.length("found").cast("long"),
        label="label",
        is_phrase="is_phrase",
        similarity=1 - F.col("edits") / n_words,
    )
    has_required_phrases = F.forall(
        "needs", lambda phrase: F.contains("found", _encode_words_as_chars(phrase))
    )
    is_within_budget = F.col("edits") <= F.col("allows")
    return scored.filter(is_within_budget & has_required_phrases).select(
        "key", span.alias("span")
    )


def _find_closest_prefix(context_col: str, target: Column) -> Column:
    """Return the prefix of the encoded context with the smallest edit distance to `target`.

    Ties prefer prefixes that end in the same word as `target`, then the shortest prefix.
    """

    def score_prefix(length: Column) -> Column:
        prefix = F.left(context_col, length)
        last_word_differs = F.right(prefix, F.lit(1)) != F.right(target, F.lit(1))
        return record(
            edits=F.levenshtein(prefix, target),
            ends_wrong=last_word_differs,
            start=prefix,
        )

    return F.array_min(
        F.transform(F.sequence(F.lit(0), F.length(context_col)), score_prefix)
    )["start"]
