"""Build training text from the event logs of a chat service.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of its target message, a sequence
number ``seq``, a ``kind``, a ``role`` and a ``text``. The event kinds are:

- ``delta`` appends its text to the message;
- ``delete`` deletes the message;
- ``message``, ``edit``, ``regenerate`` and any other kind replace the message text.

Partitioning the log by conversation, sorting it, merging events into final messages and rendering
them takes a single shuffle. Very long conversations are split into *sections* of turns, which are
distributed across tasks, and their text is split into *parts* of bounded size.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from streakline.functions.columns import full_partition_frame, cumulative_frame
from streakline.llm.chat_template import ChatTemplate

_SECTION_KEYS = ("conv_id", "section")
_MESSAGE_KEYS = (*_SECTION_KEYS, "turn", "message_id")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 1000


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert complete messages (``conv_id``, ``turn``, ``role``, ``text``) to one event each.

    Every row gets its own message id, so duplicate rows are preserved.
    """
    message_id = F.monotonically_increasing_id()
    event_cols = {"message_id": message_id, "seq": F.lit(0), "kind": F.lit("message")}
    return messages.select("conv_id", "turn", "role", "text").withColumns(event_cols)


def merge_message_events(events: DataFrame, section_turns: int = 1024) -> DataFrame:
    """Merge events into the final ``role`` and ``text`` of each message.

    Each output row also has the message's ``conv_id``, ``section`` and ``turn``.

    Events are deduplicated and ordered by ``seq``, with nulls first and deltas last on ties. Each
    message takes its last non-null role. A null role or text becomes an empty string, and a null
    conversation, turn or message id is treated as a regular key value.
    """
    is_delta = F.col("kind").eqNullSafe("delta")
    message_window = Window.partitionBy(*_MESSAGE_KEYS).orderBy(
        "seq", is_delta, "kind", "text", "role"
    )
    section = F.call_function("div", F.col("turn").cast("long"), F.lit(section_turns))
    versioned_events = (
        events.withColumn("section", section)
        .select(*_MESSAGE_KEYS, "seq", "kind", "role", "text")
        .repartition(*_SECTION_KEYS)
        .distinct()
        .select(
            *_MESSAGE_KEYS,
            "kind",
            "text",
            F.last("role", ignorenulls=True)
            .over(full_partition_frame(message_window))
            .alias("role"),
            F.row_number().over(message_window).alias("position"),
            F.count_if(~is_delta)
            .over(cumulative_frame(message_window))
            .alias("version"),
            F.count_if(~is_delta)
            .over(full_partition_frame(message_window))
            .alias("last_version"),
        )
    )
    fragments = F.sort_array(F.collect_list(F.struct("position", "kind", "text")))
    return (
        versioned_events.where(F.col("version") == F.col("last_version"))
        .groupBy(*_MESSAGE_KEYS, F.coalesce("role", F.lit("")).alias("role"))
        .agg(fragments.alias("pieces"))
        .where(~F.col("pieces")[0]["kind"].eqNullSafe("delete"))
        .select(
            *_SECTION_KEYS,
            "turn",
            "role",
            F.array_join("pieces.text", "").alias("text"),
        )
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    part_chars: int = 2**20,
) -> DataFrame:
    """Render merged messages as ``conv_id``, ``section``, ``part``, ``text`` and ``loss_spans``.

    A typical conversation fits in one row. To reassemble a longer one, concatenate its rows ordered
    by section (nulls last) and part. A part ends with the turn that crosses a ``part_chars``
    boundary. Messages with a null turn come last, and ties within a turn are broken by role and
    text. ``loss_spans`` holds the ``start`` and ``end`` offsets of each ``loss_role`` message body,
    in code points relative to the row's text.
    """
    role = template.escape(F.col("role"))
    body = template.escape(F.col("text"))
    turn_header = F.concat(F.lit(template.turn_start), role, F.lit(template.text_start))
    cumulative_window = cumulative_frame(
        Window.partitionBy(*_SECTION_KEYS).orderBy("turn", "role", "text")
    )
    turns_with_offsets = (
        messages.withColumns({"opening": turn_header, "body": body})
        .withColumn("formatted", F.concat("opening", "body", F.lit(template.turn_end)))
        .withColumn(
            "at",
            F.sum(F.length("formatted")).over(cumulative_window)
            - F.length("formatted"),
        )
    )

    start = F.col("at") + F.length("opening")
    span = F.struct(start.alias("start"), (start + F.length("body")).alias("end"))
    parts = turns_with_offsets.groupBy(
        *_SECTION_KEYS, F.floor(F.col("at") / part_chars).alias("part")
    ).agg(
        F.min("at").alias("origin"),
        F.sort_array(F.collect_list(F.struct("at", "formatted"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == loss_role, span))).alias(
            "spans"
        ),
    )
    loss_spans = F.expr(
        "transform(spans, s -> (s.start - origin AS start, s.end - origin AS end))"
    )
    text = F.array_join("turns.formatted", "")
    return parts.select(
        *_SECTION_KEYS, "part", text.alias("text"), loss_spans.alias("loss_spans")
    )


def format_conversations(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build training text from an event log via ``merge_message_events`` and ``render_messages``."""
    return render_messages(merge_message_events(events), template)


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and checksum formatted conversations for reconciliation against their source.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256``, over each turn's role and text, both
    newline-terminated; ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss
    spans; and ``formatted_chars``. Hashing is order-dependent, so all parts of a conversation are
    streamed through a single task in constant memory.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        conversations = groupby(parts, itemgetter("conv_id"))
        digests = (
            {"conv_id": conv_id, **_digest_conversation(conv_parts, template)}
            for conv_id, conv_parts in conversations
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)

    sort_keys = "conv_id", F.col("section").asc_nulls_last(), "part"
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.read_turns(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
