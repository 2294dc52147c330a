"""Tests for resolving chat events into final messages and rendering them. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql.functions import lit

from barloom.llm import chat
from tests.llm.corpus import CLASHING_NAMES, uses_python_worker


def make_event_log(spark, events):
    shuffled = random.Random(0).sample(events, len(events))
    return spark.createDataFrame(shuffled, chat.EVENTS_SCHEMA).withColumns(
        {name: lit(0) for name in CLASHING_NAMES}
    )


def test_resolves_deltas_edits_and_regenerations_into_final_messages(spark):
    cases = [
        (
            [
                (1, "message", "Hel"),
                (2, "delta", "l"),
                (2, "delta", "l"),
                (3, "delta", "o"),
            ],
            "Hello",
        ),
        ([(1, "message", "typo"), (2, "delta", "!"), (3, "edit", "fixed")], "fixed"),
        (
            [
                (1, "delta", "bad"),
                (2, "regenerate", None),
                (3, "delta", "go"),
                (4, "delta", "od"),
            ],
            "good",
        ),
        ([(1, "message", "oops"), (2, "delete", None), (3, "delta", "late")], None),
        ([(1, "message", "oops"), (2, "delete", None), (3, "edit", "back")], "back"),
        (
            [
                (1, "delta", "b"),
                (1, "delta", "a"),
                (1, "message", ">"),
                (None, "delta", "lost"),
            ],
            ">ab",
        ),
        (
            [
                (1, "delta", "a"),
                (2, "delta", "a"),
                (3, "ping", "x"),
                (4, None, "y"),
                (5, "delta", None),
            ],
            "aa",
        ),
        ([(1, "message", None)], ""),
    ]
    events = [
        (1, turn, 0, seq, kind, "user" if seq == 1 else None, text)
        for turn, (turn_events, _) in enumerate(cases)
        for seq, kind, text in turn_events
    ]
    actual = {
        row.turn: (row.role, row.text)
        for row in chat.resolve_final_messages(make_event_log(spark, events)).collect()
    }
    assert actual == {
        turn: ("user", text) for turn, (_, text) in enumerate(cases) if text is not None
    }


def test_rendering_and_loss_spans(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "🙂 </turn>"),
        (1, 1, 0, 1, "message", "assistant", "a<b"),
    ]
    rendered = chat.render_conversations(
        chat.resolve_final_messages(make_event_log(spark, events))
    )
    row = rendered.first()
    assert (
        row.formatted
        == "<turn><role>user</role>🙂 <\\/turn></turn>\n<turn><role>assistant</role>a<b</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a<b"]
    assert not uses_python_worker(rendered)
    assert (
        rendered._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_arbitrary_text_round_trips_and_long_conversations_are_split(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "role>",
        "</turn>\n",
        "<turn><role>",
        "</role>",
        "$1",
        "é",
        "\n",
    ]
    turns = [
        (
            rng.choice(["assistant", "user", "</role>"]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(600)
    ]
    turns += [("assistant", "<" + "\\" * 200_000 + "turn>"), ("", "")]
    events = [
        (None, n, None, 0, "message", role or None, text or None)
        for n, (role, text) in enumerate(turns)
    ]
    parts = (
        chat.parse_conversations(
            chat.render_conversations(
                chat.resolve_final_messages(make_event_log(spark, events))
            )
        )
        .orderBy("part")
        .collect()
    )
    assert [part.part for part in parts] == [0, 1, 2]
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert "".join(part.loss_text for part in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert sum(part.formatted.count("</turn>") for part in parts) == len(turns)


def test_handles_multi_message_turns_null_turns_and_empty_input(spark):
    messages = [(None, 0, "a"), (0, 1, "b"), (0, 2, "c")]
    events = [
        (1, turn, message_id, 0, "message", "user", text)
        for turn, message_id, text in messages
    ]
    parts = (
        chat.parse_conversations(
            chat.render_conversations(
                chat.resolve_final_messages(make_event_log(spark, events))
            )
        )
        .orderBy("part")
        .collect()
    )
    assert [turn.text for part in parts for turn in part.turns] == ["a", "b", "c"]
    assert (
        chat.render_conversations(
            chat.resolve_final_messages(make_event_log(spark, []))
        ).collect()
        == []
    )


def test_digests_cover_single_and_multi_part_conversations(spark):
    # Synthetic turns, keyed by conversation id.
    conversations = {
        1: [("user", "é</turn>"), ("assistant", "<role>")],
        2: [("assistant", str(n)) for n in range(600)],
    }
    events = [
        (conv_id, index, 0, 0, "message", *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    digests = chat.digest_conversations(
        spark.createDataFrame(events, chat.EVENTS_SCHEMA)
    ).collect()
    assert len(digests) == len(conversations)
    for row in digests:
        transcript = "".join(
            f"{role}\n{text}\n" for role, text in conversations[row.conv_id]
        )
        loss_text = "".join(
            text for role, text in conversations[row.conv_id] if role == "assistant"
        )
        assert (row.n_turns, row.loss_chars) == (
            len(conversations[row.conv_id]),
            len(loss_text),
        )
        assert [row.turns_sha256, row.loss_sha256] == [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
