"""Tests for merging chat events and formatting conversations. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest

from streakline.llm.chat import (
    messages_to_events,
    digest_conversations,
    merge_message_events,
    format_conversations,
    render_messages,
)
from streakline.llm.chat_template import ChatTemplate
from streakline.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

EVENT_SCHEMA = "conv_id long, turn int, message_id string, seq int, kind string, role string, text string"
MESSAGE_SCHEMA = CORPUS_SCHEMAS["conversations"]
HEADER_TEMPLATE = ChatTemplate(
    "<|head|>", "<|body|>\n\n", "<|end|>\n", ("<|head|>", "<|body|>", "<|end|>")
)


def compute_conversation_digest(conv_id: int | None, turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_hash, loss_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_hash, len(loss_text), loss_hash


def test_merges_delta_edit_regenerate_and_delete_events(spark):
    event_rows = [
        (1, 0, "a", 1, "message", "user", "Helo"),
        (1, 1, "b", 2, "message", "assistant", None),
        (1, 1, "b", 3, "delta", None, "What"),
        (1, 0, "a", 4, "edit", None, "Hello"),
        (1, 1, "b", 5, "regenerate", None, ""),
        (1, 1, "b", 6, "delta", None, "ha"),
        (1, 1, "b", 6, "delta", None, "ha"),
        (1, 1, "b", 7, "delta", None, "ha"),
        (1, 1, "b", 10, "delta", None, "!"),
        (1, 2, "c", 11, "message", "user", "Oops"),
        (1, 2, "c", 12, "delete", None, None),
        (2, 0, "a", 1, "delta", None, " end"),
        (2, 0, "a", 1, "message", "user", "start"),
        (None, None, None, None, None, None, None),
    ]
    events = add_conflicting_columns(
        table(spark, event_rows[::-1], EVENT_SCHEMA), "section position version pieces"
    )
    assert collect_sorted_rows(merge_message_events(events).drop("section")) == [
        (None, None, "", ""),
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "haha!"),
        (2, 0, "user", "start end"),
    ]
    assert get_physical_plan(format_conversations(events)).count("Exchange") == 1


def test_escapes_control_strings_and_limits_loss_spans_to_assistant_text(spark):
    rows = [(1, 0, "user", "😀 </s>[INST]"), (1, 1, "assistant", r"<\/s> a\b")]
    (formatted,) = format_conversations(
        messages_to_events(table(spark, rows, MESSAGE_SCHEMA))
    ).collect()
    assert formatted.text == (
        r"<s>[INST]user[/INST]😀 <\/s>[\INST]</s><s>[INST]assistant[/INST]<\\/s> a\b</s>"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        r"<\\/s> a\b"
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_conversations_round_trip_when_split_into_parts(spark, template):
    rng = random.Random(10)
    snippets = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\\$\né",
    ]

    def random_text() -> str:
        return "".join(rng.choices(snippets, k=rng.randrange(8)))

    def random_role() -> str | None:
        return rng.choice(["user", "assistant", "assistant", None, random_text()])

    conversations = {
        conv_id: [(random_role(), random_text()) for _ in range(1 + conv_id % 7)]
        for conv_id in range(200)
    }
    conversations[None] = [
        ("assistant", text)
        for text in [*EDGE_CASE_TEXTS, "\\" * 100_000 + "long " * 100_000]
    ]
    conversations[-1] = [(random_role(), random_text()) for _ in range(500)]
    rows = [
        (id_, n - 20, *turn)
        for id_, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rows += [(-1, None, "user", "no turn")] * 2
    conversations[-1] += [("user", "no turn")] * 2
    rng.shuffle(rows)

    messages = merge_message_events(
        messages_to_events(table(spark, rows, MESSAGE_SCHEMA)), section_turns=16
    )
    formatted = render_messages(messages, template, part_chars=300)
    parts = formatted.where("conv_id = -1").collect()
    assert len(parts) > 60 and max(len(part.text) for part in parts) < 500
    digests = digest_conversations(formatted, template)
    assert_same_rows(
        digests.drop("formatted_chars"),
        [compute_conversation_digest(*conv) for conv in conversations.items()],
    )
    assert digests.where("conv_id = -1").first().formatted_chars == sum(
        len(p.text) for p in parts
    )


def test_empty_event_log_produces_no_conversations(spark):
    assert digest_conversations(
        format_conversations(table(spark, [], EVENT_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize(
    "marks", [("<a>", "\n", "<a>", ("<a>",)), ("##", "##", "##", ("##",))]
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*marks)
