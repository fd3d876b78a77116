"""Chat formatting from event logs: replay deltas, edits and regenerations into final messages, then render them.

A log has one row per event: ``conv_id``, ``seq`` (its order in the conversation), ``message`` (the position of the
message it applies to), ``kind``, ``role`` and ``text``. The event kinds are

- ``start``, which opens a message with its role and initial text,
- ``delta``, which appends streamed text,
- ``edit`` and ``regenerate``, which replace the accumulated text with their own, and
- ``delete``, which removes the message until a later event restarts it.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from saletide.functions.arrays import bind_once
from saletide.llm.documents import text_or_empty
from saletide.operators.skew import HotKeys, repartition_for_compute
from saletide.operators.timelines import with_group_row_number
from saletide.workspace import ship_package

EVENT_KINDS = ("start", "edit", "regenerate", "delete", "delta")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
MESSAGES_PER_PART = 512

_PART_KEYS = ("conv_id", "part")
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


def escape(text: Column) -> Column:
    """Escape control tokens by inserting an extra backslash between each ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def number_turns(turns: DataFrame) -> DataFrame:
    """Assign 1-based ``message`` positions to completed turns (``conv_id``, ``turn``, ``role``, ``text``).

    Each row is one message. Rows are ordered by ``turn``, which may be any numeric or time type, then by role and
    text. Null turns and roles sort last, null text is treated as empty, and other columns are dropped. Numbering
    of a very large conversation is distributed across the cluster, even if all its rows have the same turn.
    """
    turns_df = turns.select("conv_id", "turn", "role", text_or_empty().alias("text"))
    order_by = [F.asc_nulls_last("turn"), F.asc_nulls_last("role"), "text"]
    return with_group_row_number(
        turns_df, HotKeys.find(turns_df, ["conv_id"]), order_by, "message"
    )


def replay_events(
    events: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Return the final state of each message: ``conv_id``, ``part``, ``message``, ``role`` and ``text``.

    Conversations are split into parts of ``messages_per_part`` positions to spread very large ones over many
    tasks. Rendering reuses that partitioning. Superseded events are dropped before a message is assembled.

    Events may arrive out of order, and duplicates are applied once. Ties on ``seq`` are broken by the order of
    ``EVENT_KINDS``, then by text; a null ``seq`` sorts first. A message takes the first non-null role in its events.
    Null texts and missing roles become empty strings. Events with a null or unknown kind are ignored, as are other
    columns. Rows with a null ``conv_id`` form one conversation, and a null ``message`` is a conversation's last
    message. An empty log produces no messages.
    """
    kind_rank = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    event = F.struct(
        "seq",
        kind_rank.alias("rank"),
        "kind",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part = F.call_function("div", F.col("message"), F.lit(messages_per_part))
    valid_df = events.where(kind_rank > 0).select(
        "conv_id", part.alias("part"), "message", "role", event.alias("event")
    )

    message_window = Window.partitionBy(*_PART_KEYS, "message")
    last_restart = F.max(F.when(F.col("event.kind") != "delta", F.col("event"))).over(
        message_window
    )
    non_null_role = F.when(F.col("role").isNotNull(), F.struct("event.seq", "role"))
    role = F.coalesce(F.min(non_null_role).over(message_window)["role"], F.lit(""))
    annotated_df = valid_df.repartition(*_PART_KEYS).withColumns(
        {"restart": last_restart, "role": role}
    )
    is_current = F.col("restart").isNull() | (F.col("event") >= F.col("restart")) & (
        F.col("restart.kind") != "delete"
    )
    text = F.array_join(F.array_sort(F.collect_set("event"))["text"], "")
    return (
        annotated_df.where(is_current)
        .groupBy(*_PART_KEYS, "message", "role")
        .agg(text.alias("text"))
    )


def render_messages(messages: DataFrame) -> DataFrame:
    """Render messages as one row per conversation and part, with ``formatted`` text and a ``loss_mask``.

    Concatenating a conversation's parts in order, nulls last, gives its full text. The mask lists the UTF-8 byte
    ranges (``start``, ``end``) of the assistant's texts within the part. Texts are escaped and roles are
    percent-encoded, so neither can inject a turn.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    turns_df = messages.select(
        *_PART_KEYS, "message", "role", header.alias("header"), body.alias("body")
    )
    turn = F.concat("header", "body", F.lit(TURN_END))
    body_end = F.sum(F.octet_length(turn)).over(
        Window.partitionBy(*_PART_KEYS).orderBy("message")
    ) - len(TURN_END)
    span = F.struct((F.col("end") - F.octet_length("body")).alias("start"), "end")
    sorted_turns = F.array_sort(F.collect_list(F.struct("message", turn.alias("turn"))))
    return (
        turns_df.withColumn("end", body_end)
        .groupBy(*_PART_KEYS)
        .agg(
            F.array_join(sorted_turns["turn"], "").alias("formatted"),
            F.array_sort(
                F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span))
            ).alias("loss_mask"),
        )
    )


def format_chats(
    events: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Convert an event log to training text in one shuffle, using ``replay_events`` and ``render_messages``."""
    return render_messages(replay_events(events, messages_per_part))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original roles and texts."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, re.escape(TURN_END)), lambda turn: turn != ""),
        parse_turn,
    )


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text covered by a loss mask, unescaped and concatenated."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            F.substr(data, span["start"] + 1, span["end"] - span["start"]).cast(
                "string"
            )
        )

    segments = bind_once(
        formatted.cast("binary"),
        lambda data: F.transform(loss_mask, lambda span: extract_span(data, span)),
    )
    return F.array_join(segments, "")


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        totals = {name: total + part[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, lambda part: part["conv_id"])
    )
    for rows in batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(list(rows), _DIGEST_SCHEMA)


def audit_chats(rendered: DataFrame) -> DataFrame:
    """Parse rendered chats and return per-conversation counts and SHA-256 digests of turns and loss-masked text.

    Each turn is hashed as role, newline, text, newline. Hashing is sequential, so a conversation's parts are
    streamed in order and never held in memory all at once.
    """
    parsed_df = rendered.select(
        F.col("conv_id").cast("long"),
        "part",
        parse_turns(F.col("formatted")).alias("parsed"),
        extract_masked_text(F.col("formatted"), F.col("loss_mask")).alias("trained"),
        F.length("formatted").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "parsed",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts_df = parsed_df.select(
        *_PART_KEYS,
        F.size("parsed").alias("n_turns"),
        F.array_join(serialized_turns, "").cast("binary").alias("turns"),
        F.length("trained").alias("loss_chars"),
        F.col("trained").cast("binary").alias("loss"),
        "formatted_chars",
    )
    ship_package(rendered.sparkSession)
    sorted_df = repartition_for_compute(parts_df, "conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    return sorted_df.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))
