"""Build training text by replaying chat event logs, using only native Spark expressions.

A log has one row per event. `conv_id`, `turn` and `slot` form the message key (a turn may have
several messages, such as parallel tool call results), `seq` orders its events, and `kind` is one of

- `message`, `edit`, `regenerate`: overwrite the message with `text`;
- `delta`: append the streamed `text` to the message;
- `delete`: remove the message, unless a later event of the first three kinds restores it.

The log is shuffled once, by conversation and *part*, a bounded range of its turns. Each part is
sorted, merged and rendered within its partition, so even a conversation with a large share of the
log is spread across the cluster. Skewed parts (more than `CROWD_EVENTS` events) take a slower path:
events of hot message keys are compacted, each message is merged separately, and the messages are
split by rank into chunks, numbered by the `piece` column.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import (
    ColumnLike,
    evaluate_once,
    alias_columns,
    record,
)
from funnelscope.llm.common.ranks import with_rank
from funnelscope.llm.common.rows import broadcast_if_small
from funnelscope.operators.skew import find_hot_keys
from funnelscope.session import materialize

TURNS_PER_PART = 64
CROWD_EVENTS = 4_096
MESSAGES_PER_CHUNK = 256

_MESSAGE_KEY = ("conv_id", "turn", "slot")
_EVENT_COLUMNS = ("seq", "is_delta", "kind", "text")
_MESSAGE_COLUMNS = ("turn", "first_seq", "role", "text")
_CHUNK_KEY = ("conv_id", "part", "piece")
_RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")

# Strings that common chat models interpret as control tokens.
RESERVED_CONTROL_TOKENS = (
    "<|",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker or reserved token. This prevents token injection and is reversible.
    """

    turn_start: str = "<|start|>"
    role_end: str = "<|message|>"
    turn_end: str = "<|end|>\n"
    reserved: tuple[str, ...] = RESERVED_CONTROL_TOKENS

    def __post_init__(self) -> None:
        markers = self.turn_start, self.role_end, self.turn_end
        if any(len(token) < 2 or "\\" in token for token in self._controls):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "the first character of a marker must not recur inside a marker"
            )
        if sum(
            other.startswith(marker) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("no marker may begin with another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: ColumnLike) -> Column:
        first_char_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self._controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: ColumnLike) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: ColumnLike) -> Column:
        """Parse rendered text into an array with the unescaped `role` and `text` of each turn."""

        def parse_turn(segment: Column) -> Column:
            role = F.substring_index(segment, self.role_end, 1)
            remainder = F.substring_index(segment, self.role_end, -1)
            text = F.substring_index(remainder, self.turn_end, 1)
            return record(role=self.unescape(role), text=self.unescape(text))

        segments = F.split(formatted, re.escape(self.turn_start))
        return F.transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def under_mask(self, formatted: ColumnLike, loss_spans: ColumnLike) -> Column:
        """Extract the unescaped text of each loss span."""
        return F.transform(
            loss_spans,
            lambda s: self.unescape(
                F.substring(formatted, s["start"] + 1, s["length"])
            ),
        )


PLAIN_TEMPLATE = ChatTemplate()


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert a table of complete messages (`conv_id`, `turn`, `role`, `text`) to an event log.

    Every row, including duplicates, becomes a message with a unique slot. All share the same `seq`,
    so messages within a turn are rendered in order of role and text. No shuffle is needed.
    """
    event_columns = alias_columns(
        slot=F.monotonically_increasing_id(), seq=F.lit(0), kind=F.lit("message")
    )
    return messages.select("conv_id", "turn", *event_columns, "role", "text")


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log and return the final state of each message that is not deleted.

    Output columns are `conv_id`, `part`, `piece`, `turn`, `slot`, `first_seq`, `role` and `text`.
    Events are deduplicated, and those with an unknown or null kind are dropped. Null text is
    treated as empty. The role is the last non-null role, or empty if there is none. A null `seq`
    sorts first but is ignored for `first_seq`. Ties on `seq` put deltas after the other kinds,
    then sort by kind and text. Message key columns are compared null-safely.
    """
    kind = F.col("kind")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    log = events.filter(kind.isin("delta", *_RESET_EVENT_KINDS)).select(
        *_MESSAGE_KEY,
        "role",
        *alias_columns(seq="seq", is_delta=kind == "delta", kind=kind, text=text),
    )
    part = _part(turns_per_part)
    keyed_events = log.withColumns(
        {"part": part, "place": record(conv_id="conv_id", part=part)}
    )
    part_counts = keyed_events.groupBy("place").count()
    skewed_parts = materialize(
        part_counts.filter(F.col("count") > CROWD_EVENTS).drop("count")
    )
    if skewed_parts.isEmpty():
        return _merge_events_by_part(keyed_events)

    skewed_keys = broadcast_if_small(skewed_parts)
    skewed_events = materialize(
        keyed_events.join(skewed_keys, "place", "left_semi").select(log.columns)
    )
    messages = materialize(
        _merge_events(_compact_skewed_events(skewed_events).withColumn("part", part))
    )
    ranked = with_rank(messages, ["conv_id", "part"], [*_MESSAGE_COLUMNS, "slot"])
    chunked = ranked.withColumn(
        "piece", F.expr(f"rank div {MESSAGES_PER_CHUNK:d}")
    ).drop("rank")
    return _merge_events_by_part(
        keyed_events.join(skewed_keys, "place", "left_anti")
    ).unionByName(chunked)


def _merge_events_by_part(log: DataFrame) -> DataFrame:
    """Merge events into messages partitioned by part, so that rendering needs no extra shuffle."""
    return _merge_events(log.repartition("conv_id", "part")).withColumn(
        "piece", F.lit(0).cast("long")
    )


def _merge_events(log: DataFrame) -> DataFrame:
    newest_first = Window.partitionBy("part", *_MESSAGE_KEY).orderBy(
        *map(F.desc, _EVENT_COLUMNS)
    )
    newer_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    is_current = F.count_if(~F.col("is_delta")).over(newer_events_window) == 0
    flagged = log.withColumn("current", F.when(is_current, F.struct(*_EVENT_COLUMNS)))
    merged = flagged.groupBy("part", *_MESSAGE_KEY).agg(
        *alias_columns(
            first_seq=F.min("seq"), role=F.coalesce(_last_role_agg()["role"], F.lit(""))
        ),
        F.sort_array(F.collect_set("current")).alias("events"),
    )
    active_messages = merged.filter(F.col("events")[0]["kind"] != "delete")
    return active_messages.withColumn("text", F.array_join("events.text", "")).drop(
        "events"
    )


def _part(turns_per_part: int) -> Column:
    return F.expr(f"(turn - pmod(turn, {turns_per_part:d})) div {turns_per_part:d}")


def _last_role_agg(*extra_columns: str) -> Column:
    """Aggregate to the `seq`, `role` and extra columns of the last event with a non-null role."""
    return F.max(
        F.when(F.col("role").isNotNull(), F.struct("seq", "role", *extra_columns))
    )


def _compact_skewed_events(log: DataFrame) -> DataFrame:
    """Drop superseded events for hot message keys without changing the merged messages.

    Each hot key keeps its first event, its last reset, its last event with a role, and the distinct
    deltas that may follow that reset. Hot keys are found by sampling, which never affects results.
    """
    key_hash = F.xxhash64(*_MESSAGE_KEY)
    hot_key_tiers = find_hot_keys(log.select(key_hash.alias("hashed")), "hashed")
    if not hot_key_tiers:
        return log
    is_hot_key = key_hash.isin([key for keys in hot_key_tiers.values() for key in keys])
    hot_events = log.filter(is_hot_key).withColumn("message", F.struct(*_MESSAGE_KEY))

    event = F.struct(*_EVENT_COLUMNS, "role")
    state_aggs = alias_columns(
        first=F.min(F.when(F.col("seq").isNotNull(), event)),
        reset=F.max(F.when(~F.col("is_delta"), event)),
        with_role=_last_role_agg(*_EVENT_COLUMNS[1:]),
    )
    states = materialize(hot_events.groupBy("message").agg(*state_aggs))
    retained_events = states.select("message.*", "first.*")
    for name in ("reset", "with_role"):
        retained_events = retained_events.unionByName(
            states.select("message.*", f"{name}.*")
        )

    resets = F.broadcast(
        states.select("message", F.col("reset.seq").alias("reset_seq"))
    )
    is_superseded = (F.col("seq") < F.col("reset_seq")).eqNullSafe(True)
    deltas = (
        hot_events.filter("is_delta")
        .join(resets, "message")
        .filter(~is_superseded)
        .select(log.columns)
    )
    compacted = deltas.distinct().unionByName(
        retained_events.filter(F.col("kind").isNotNull())
    )
    return log.filter(~is_hot_key).unionByName(compacted)


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = PLAIN_TEMPLATE,
    *,
    trained_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """Render `replay_events` output as `conv_id`, `part`, `piece`, `formatted` and `loss_spans`.

    Concatenating a conversation's rows by part and piece gives its full text; most have one row.
    Null turns go in a null part, which sorts first. Messages within a turn are ordered by
    `first_seq`, role and text. Each span covers the text of one message with a trained role. Its
    zero-based `start` and its `length` are measured in code points within the row.
    """
    header = F.concat(
        F.lit(template.turn_start), template.escape("role"), F.lit(template.role_end)
    )
    running_window = (
        Window.partitionBy(*_CHUNK_KEY)
        .orderBy(*_MESSAGE_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body = template.escape("text")
    suffix_length = len(template.turn_end)
    n_chars = F.length(header) + F.length(body) + suffix_length
    with_offsets = messages.withColumn("end", F.sum(n_chars).over(running_window))

    body_length = F.length("body")
    span = record(
        start=(F.col("end") - suffix_length - body_length).cast("int"),
        length=body_length,
    )
    turn = record(
        end="end",
        marked=F.concat(header, "body", F.lit(template.turn_end)),
        span=F.when(F.col("role").isin(*trained_roles), span),
    )
    sorted_turns = F.sort_array(F.collect_list(turn)).alias("turns")
    chunks = (
        with_offsets.withColumn("body", body).groupBy(*_CHUNK_KEY).agg(sorted_turns)
    )
    formatted = F.array_join("turns.marked", "")
    spans = F.array_compact("turns.span")
    return chunks.select(
        *_CHUNK_KEY, evaluate_once(formatted=formatted, loss_spans=spans)
    )


def format_chats(
    events: DataFrame, template: ChatTemplate = PLAIN_TEMPLATE
) -> DataFrame:
    """Replay an event log and render the result; see `replay_events` and `render_messages`.

    Extra columns are ignored, and an empty log returns no rows. Messages are never split, however
    long: each is rendered by a single task that holds a few copies of it in memory.
    """
    return render_messages(replay_events(events), template)


def find_multipart_conversations(
    rows: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each `conv_id` in an event log or message table that may render to multiple rows."""
    part_counts = rows.groupBy("conv_id", _part(turns_per_part)).count()
    may_split = (F.count("*") > 1) | (F.max("count") > MESSAGES_PER_CHUNK)
    return (
        part_counts.groupBy("conv_id")
        .agg(may_split.alias("split"))
        .filter("split")
        .drop("split")
    )


def audit_chats(
    parts: DataFrame,
    template: ChatTemplate = PLAIN_TEMPLATE,
    split: DataFrame | None = None,
) -> DataFrame:
    """Re-parse rendered parts, then count and hash each conversation's turns and masked text.

    Single-part conversations are hashed before the shuffle. SHA-256 is sequential, so unlike
    formatting, this collects the text of a multipart conversation into one row. If `parts` is not
    materialized, pass its log's `find_multipart_conversations` as `split` to avoid recomputing it.
    """
    if split is None:
        split = parts.groupBy("conv_id").count().filter(F.col("count") > 1)
    turns = template.parse("formatted")
    lines = F.transform(
        turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    masked = F.array_join(template.under_mask("formatted", "loss_spans"), "")
    n_chars = F.length("formatted").alias("n_chars")
    parsed = parts.select(
        *_CHUNK_KEY, n_chars, evaluate_once(lines=lines, masked=masked)
    )

    conversation_key = F.struct("conv_id")
    multipart_keys = broadcast_if_small(
        materialize(split.select(conversation_key.alias("split")))
    )
    is_single_part = F.col("split").isNull()
    transcript = F.array_join("lines", "")
    chunk = record(part="part", piece="piece", said=transcript, masked="masked")
    aggregated = (
        parsed.join(multipart_keys, conversation_key == F.col("split"), "left")
        .groupBy("conv_id")
        .agg(
            *alias_columns(
                n_turns=F.sum(F.size("lines")), loss_chars=F.sum(F.length("masked"))
            ),
            F.sum("n_chars").alias("formatted_chars"),
            F.max(
                F.when(
                    is_single_part, _build_digest_struct(transcript, F.col("masked"))
                )
            ).alias("digests"),
            F.sort_array(F.collect_list(F.when(~is_single_part, chunk))).alias(
                "pieces"
            ),
        )
    )
    multipart_digests = _build_digest_struct(
        F.array_join("pieces.said", ""), F.array_join("pieces.masked", "")
    )
    with_digests = aggregated.withColumn(
        "digests", F.coalesce("digests", multipart_digests)
    )
    return with_digests.select(
        *("conv_id", "n_turns", "digests.turns_sha256"),
        *("loss_chars", "digests.loss_sha256", "formatted_chars"),
    )


def _build_digest_struct(said: Column, masked: Column) -> Column:
    return record(turns_sha256=F.sha2(said, 256), loss_sha256=F.sha2(masked, 256))
