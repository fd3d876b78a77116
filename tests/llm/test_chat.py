import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from saletide.llm.chat import (
    EVENT_KINDS,
    audit_chats,
    replay_events,
    format_chats,
    extract_masked_text,
    number_turns,
    parse_turns,
)
from saletide.operators.skew import MIN_HOT_ROWS_SETTING
from tests.llm.corpora import make_df

# All chat turns in this module are synthetic test data.
EVENTS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "seq": pa.int64(), "message": pa.int64()}
    | dict.fromkeys(("kind", "role", "text"), pa.string())
)


def make_start_events(turns, conv_id=1):
    return [
        (conv_id, n, n, "start", role, text) for n, (role, text) in enumerate(turns)
    ]


def test_applies_deltas_edits_and_regenerations_to_messages(spark):
    steps = [
        (0, "start", "user", "Helo"),
        (1, "start", "assistant", ""),
        (1, "delta", None, "Wha"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi "),
        (2, "start", "user", "oops"),
        (1, "delta", None, "thére"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
    ]
    events = [(1, seq, *step) for seq, step in enumerate(steps)] * 2
    random.Random(0).shuffle(events)
    (chat,) = format_chats(make_df(spark, events, EVENTS_SCHEMA)).collect()
    assert (
        chat.formatted
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi thére<|im_end|>\n"
    )
    assert [
        chat.formatted.encode()[span.start : span.end].decode()
        for span in chat.loss_mask
    ] == ["Hi thére"]


def test_texts_and_roles_round_trip_without_delimiter_injection(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "im_end",
        "<|im_end|>\n",
        "<|im_start|>",
        "\n",
        "$1",
        "%",
        "+",
        " ",
        "😀",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(400)
    ]
    turns = [
        (rng.choice(["user", "assistant", rng.choice(fuzz_texts)]), text)
        for text in fuzz_texts
    ]
    formatted_col = F.col("formatted")
    chats_df = format_chats(make_df(spark, make_start_events(turns), EVENTS_SCHEMA))
    text, parsed, loss_text = chats_df.select(
        formatted_col,
        parse_turns(formatted_col),
        extract_masked_text(formatted_col, F.col("loss_mask")),
    ).first()
    assert text.count("<|") == 2 * len(turns)
    assert [tuple(turn) for turn in parsed] == turns
    assert loss_text == "".join(text for role, text in turns if role == "assistant")


def test_long_conversation_is_formatted_in_parts_with_digests_over_all_parts(spark):
    turns = [("assistant" if n % 2 else "user", f"é{n}") for n in range(300)] + [
        ("assistant", "long " * 200_000)
    ]
    chats_df = format_chats(
        make_df(spark, make_start_events(turns), EVENTS_SCHEMA), messages_per_part=16
    )
    assert chats_df.count() == 19
    (audit,) = audit_chats(chats_df).collect()
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert (
        audit.turns_sha256
        == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    )
    assert audit.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()
    assert (audit.n_turns, audit.loss_chars) == (301, len(loss_text))
    assert audit.formatted_chars == sum(
        len(f"<|im_start|>{r}\n{t}<|im_end|>\n") for r, t in turns
    )


def test_handles_edge_case_events(spark):
    events = [
        (None, 1, 0, "start", None, None),
        (1, 5, 0, "delta", None, "b"),
        (1, 5, 0, "delta", None, "a"),
        (1, 5, 0, "start", "user", ">"),
        (1, None, 0, "edit", None, "early"),
        (1, 6, 0, None, None, "ignored"),
        (1, 7, 0, "typing", None, "ignored"),
        (1, 8, None, "delta", "assistant", "never started"),
    ]
    events_df = make_df(spark, events, EVENTS_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("part", "event", "restart")}
    )
    messages = {
        (row.conv_id, row.message): (row.role, row.text)
        for row in replay_events(events_df).collect()
    }
    assert messages == {
        (None, 0): ("", ""),
        (1, 0): ("user", ">ab"),
        (1, None): ("assistant", "never started"),
    }
    assert {
        row.conv_id: row.n_turns
        for row in audit_chats(format_chats(events_df)).collect()
    } == {None: 1, 1: 2}


def test_empty_event_log_returns_no_chats(spark):
    assert audit_chats(format_chats(make_df(spark, [], EVENTS_SCHEMA))).collect() == []


def test_formatting_shuffles_once(spark):
    plan = (
        format_chats(make_df(spark, make_start_events([("user", "a")]), EVENTS_SCHEMA))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1


def test_numbers_turns_in_order_with_extreme_values_ties_and_skew(spark, configure):
    configure(MIN_HOT_ROWS_SETTING, 50)
    timestamp_ns = 1_800_000_000_000_000_000
    conversations = {
        1: [(timestamp_ns + n, "user", "hi") for n in range(3)],
        2: [
            (-(2**63), "user", None),
            *[(0, "user", text) for text in "aabcde"],
            (0, None, ""),
            (None, "user", "z"),
        ],
        None: [(7, "user", f"{n:03}") for n in range(600)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    numbered_df = number_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )
    assert {(row.conv_id, row.message): row[1:4] for row in numbered_df.collect()} == {
        (conv_id, number): (turn, role, text or "")
        for conv_id, turns in conversations.items()
        for number, (turn, role, text) in enumerate(turns, 1)
    }


def test_random_event_logs_match_sequential_replay(spark):
    rng = random.Random(3)
    kinds = [*EVENT_KINDS, "delta", "delta"]
    events = [
        (rng.randrange(40), n, rng.randrange(9), rng.choice(kinds), "user", f"{n} ")
        for n in range(2000)
    ]
    texts = {}
    for conv_id, _, message, kind, _, text in events:
        previous_text = texts.get((conv_id, message), "")
        appended = None if previous_text is None else previous_text + text
        texts[conv_id, message] = {"delete": None, "delta": appended}.get(kind, text)
    messages = replay_events(
        make_df(spark, rng.sample(events + events[::3], k=2667), EVENTS_SCHEMA),
        messages_per_part=4,
    ).collect()
    assert {(row.conv_id, row.message): row.text for row in messages} == {
        key: value for key, value in texts.items() if value
    }
