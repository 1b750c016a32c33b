"""Tests for replaying and rendering chat event logs. All conversations are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from funnelscope.llm import chat
from tests.llm.support import get_query_plan, table
from tests.support.compare import assert_same_rows, collect_sorted_tuples

EVENTS_SCHEMA = (
    "conv_id long, turn long, slot int, seq long, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def replay(events):
    texts, roles = {}, defaultdict(str)
    valid_events = {
        (*e[:6], e[6] or "") for e in events if e[4] not in ("typing", None)
    }
    for *key, _, _, role, _ in sorted(
        valid_events, key=lambda e: (e[3] or 0, e[5] or "")
    ):
        roles[*key] = role or roles[*key]
    updates = {
        (seq or 0, kind == "delta", kind, text, *key)
        for *key, seq, kind, _, text in valid_events
    }
    for _, is_delta, kind, text, *key in sorted(updates, key=lambda update: update[:4]):
        if not is_delta:
            texts[*key] = None if kind == "delete" else text
        elif texts.setdefault(tuple(key), "") is not None:
            texts[*key] += text
    events_by_seq_desc = sorted(
        (e for e in valid_events if e[3] is not None), key=lambda e: -e[3]
    )
    first_seqs = {event[:3]: event[3] for event in events_by_seq_desc}
    active_texts = {key: text for key, text in texts.items() if text is not None}
    return [
        (*key, first_seqs.get(key), roles[key], text)
        for key, text in active_texts.items()
    ]


def test_applies_deltas_edits_and_regenerations_to_rendered_text(spark):
    events = [
        (1, 1, 0, 8, "delta", None, "lo"),
        (1, 0, 0, 1, "message", "user", "Hy"),
        (1, 1, 0, 2, "message", "assistant", ""),
        (1, 1, 0, 3, "delta", None, "Pardon?"),
        (1, 0, 0, 5, "edit", None, "Hi </s>"),
        (1, 1, 0, 6, "regenerate", None, None),
        (1, 1, 0, 7, "delta", None, "Hel"),
        (1, 1, 0, 7, "delta", None, "Hel"),
        (1, 2, 0, 9, "message", "user", "Oops"),
        (1, 2, 0, 10, "delete", None, None),
    ]
    (row,) = chat.format_chats(table(spark, events, EVENTS_SCHEMA)).collect()
    assert row.formatted == (
        "<|start|>user<|message|>Hi <\\/s><|end|>\n<|start|>assistant<|message|>Hello<|end|>\n"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "Hello"
    ]


def test_random_log_with_ties_and_nulls_matches_reference(large_scale):
    rng = Random(2)
    kinds = ["delta"] * 5 + ["message", "edit", "regenerate", "delete", "typing", None]
    column_values = [1, 2, None], [0, 1, 2, None], range(4), [None, *range(1, 9)], kinds
    column_values += ["user", "assistant", None], ["a", "b", "cd", "", None]
    events = [tuple(map(rng.choice, column_values)) for _ in range(400)]
    replayed_df = chat.replay_events(
        table(large_scale, events + events[:50], EVENTS_SCHEMA)
    )
    assert_same_rows(replayed_df.drop("part", "piece"), replay(events))


def test_skewed_messages_are_compacted_and_match_reference(
    large_scale, capsys, monkeypatch
):
    monkeypatch.setattr(chat, "CROWD_EVENTS", 500)
    rng = Random(4)
    kinds = ["delta"] * 9 + ["edit", "regenerate"]
    kinds_by_hot_key = {
        (1, 0, 0): kinds,
        (1, 1, 0): ["delta"],
        (None, None, 0): kinds,
        (2, 0, 0): kinds,
    }
    seqs = [None, *range(1, 300)]
    roles = ["user", "tool", *[None] * 50]
    texts = ["a", "bc", None]
    events = [
        (*message_key, *map(rng.choice, (seqs, message_kinds, roles, texts)))
        for message_key, message_kinds in kinds_by_hot_key.items()
        for _ in range(600)
    ]
    events += [
        (2, 0, 0, 300, "delete", None, None),
        (1, 2, 0, 1, "message", "user", "calm"),
    ]
    replayed_df = chat.replay_events(table(large_scale, events, EVENTS_SCHEMA))
    assert "Union" in get_query_plan(replayed_df, capsys)
    assert_same_rows(replayed_df.drop("part", "piece"), replay(events))


def test_messages_within_a_turn_are_ordered_by_first_event(spark):
    events = [
        (1, 0, 7, 1, "message", "tool", "z"),
        (1, 0, 3, 2, "message", "tool", "a"),
        (1, 0, 7, 3, "edit", None, "y"),
    ]
    (row,) = chat.format_chats(table(spark, events, EVENTS_SCHEMA)).collect()
    assert re.findall(r"message\|>(.)", row.formatted) == ["y", "a"]


def test_format_chats_uses_a_single_shuffle(large_scale, capsys):
    rows = [(n % 3, n, "user", "Hi") for n in range(9)]
    events_df = chat.messages_to_events(table(large_scale, rows, MESSAGES_SCHEMA))
    assert (
        len(
            re.findall(
                r"\) Exchange", get_query_plan(chat.format_chats(events_df), capsys)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "template", [chat.PLAIN_TEMPLATE, chat.ChatTemplate("[TURN]", "[SAYS] ", "[END]")]
)
def test_text_round_trips_and_loss_mask_covers_only_assistant_messages(spark, template):
    rng = Random(3)
    fragments = [
        *chat.RESERVED_CONTROL_TOKENS,
        template.turn_start,
        template.role_end,
        template.turn_end,
    ]
    fragments += ["\\", "<", "[", "|", "\n", "\r", "$1", "𝒜", "é", "\x00", "ok"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "assistant", None, "<|end|>\n"]
    rows = [(n % 9, n // 12, rng.choice(roles), generate_text()) for n in range(300)]
    rows += [
        (0, turn, "assistant", generate_text()) for turn in range(-70, 150)
    ] + rows[:9]
    rows += [(None, None, "assistant", None), (1, None, "user", "long " * 100_000)]
    messages_df = table(spark, rows, MESSAGES_SCHEMA)
    formatted_df = chat.format_chats(chat.messages_to_events(messages_df), template)

    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in collect_sorted_tuples(rows):
        turns_by_conv[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(content.encode()).hexdigest() for content in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    for multipart_df in (None, chat.find_multipart_conversations(messages_df)):
        assert_same_rows(
            chat.audit_chats(formatted_df, template, multipart_df).drop(
                "formatted_chars"
            ),
            expected,
        )

    rendered = collect_sorted_tuples(formatted_df, "conv_id", "formatted")
    assert sum(conv_id == 0 for conv_id, _ in rendered) == 5
    full_text = "".join(formatted for _, formatted in rendered)
    assert (
        full_text.count(template.turn_start)
        == full_text.count(template.turn_end)
        == len(rows)
    )
    assert "</s>" not in full_text and "[INST]" not in full_text


@pytest.mark.parametrize("turn", ["7L", "bigint(NULL)"])
def test_oversized_turn_is_rendered_in_chunks_across_partitions(large_scale, turn):
    message_exprs = (
        f"{turn} AS turn",
        "'assistant' AS role",
        "string(id % 1000) AS text",
    )
    messages_df = large_scale.range(200_001).selectExpr(
        "least(id, 1) AS conv_id", *message_exprs
    )
    chunks_df = chat.format_chats(chat.messages_to_events(messages_df))
    chunk_sizes = collect_sorted_tuples(
        chunks_df.select(F.spark_partition_id(), F.size("loss_spans"))
    )
    assert (
        len(dict(chunk_sizes)) == 4
        and max(size for _, size in chunk_sizes) == chat.MESSAGES_PER_CHUNK
    )

    loss_text = "".join(sorted(str(n % 1000) for n in range(200_000)))
    audit_df = chat.audit_chats(
        chunks_df, split=chat.find_multipart_conversations(messages_df)
    )
    assert collect_sorted_tuples(audit_df, "n_turns", "loss_sha256") == [
        (1, sha256(b"0").hexdigest()),
        (200_000, sha256(loss_text.encode()).hexdigest()),
    ]


def test_empty_log_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    assert chat.audit_chats(
        chat.format_chats(table(spark, [], EVENTS_SCHEMA))
    ).isEmpty()
    events_df = table(spark, [(1, 0, 0, 0, "message", "user", "Hi")], EVENTS_SCHEMA)
    assert not re.search(
        "Python|Pandas|InArrow", get_query_plan(chat.format_chats(events_df), capsys)
    )


@pytest.mark.parametrize(
    "markers", [("<", "<b", "<c"), ("<<a", "<b", "<c"), ("<a", "<ab", "<c")]
)
def test_template_rejects_markers_that_allow_injection(markers):
    with pytest.raises(ValueError):
        chat.ChatTemplate(*markers)
