"""Reconstruct conversations from event logs and render them for training, using only built-in Spark functions.

An event log follows ``EVENTS_SCHEMA``. A message is keyed by its conversation, its ``turn`` and a ``message_id`` that
orders the messages within a turn. Events are applied to their message in ``seq`` order, according to their ``kind``:

- ``message``, ``edit`` and ``regenerate`` overwrite the text (with an empty one if it has not been streamed yet);
- ``delta`` appends its text;
- ``delete`` removes the message until a later event replaces it.

The log is shuffled once. Conversations are partitioned and rendered in *parts* with a fixed number of turns, so no
task or row has to hold an entire long conversation. Nearly every conversation fits in a single part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lag,
    last,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from barloom.operators.series import join_skewed

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
REPLACING_KINDS = ("message", "edit", "regenerate", "delete")
TURNS_PER_PART = 256

# Each turn is rendered as <turn><role>ROLE</role>TEXT</turn> followed by a newline.
BEFORE_ROLE = "<turn><role>"
BEFORE_TEXT = "</role>"
AFTER_TEXT = "</turn>\n"
MARKER_LOOKAHEAD = r"(?=\\*+/?(?:turn|role)>)"


def escape(text: Column) -> Column:
    """Insert a backslash after the ``<`` of each marker, including already escaped ones, so escaping is reversible."""
    return regexp_replace(text, "<" + MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text exactly."""
    return regexp_replace(text, r"<\\" + MARKER_LOOKAHEAD, "<")


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Redelivered events are deduplicated, and events with a null or unknown kind are ignored. A null ``seq`` sorts
    first. For equal ``seq``, replacements are applied before deltas, and remaining ties are broken by kind, text and
    role. The role is the last non-null one, or empty if there is none; null text is treated as empty. Null keys are
    grouped like any other value, and extra columns are ignored.
    """
    message_key = ["conv_id", "part", "turn", "message_id"]
    is_replacement = col("kind").isin(*REPLACING_KINDS)
    event = struct("seq", "kind", "text", "role")
    event_window = Window.partitionBy(*message_key).orderBy(
        "seq", ~is_replacement, "kind", "text", "role"
    )
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        events.filter(is_replacement | (col("kind") == "delta"))
        .select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
        .withColumn("part", floor(col("turn") / turns_per_part))
        .repartition("conv_id", "part")
        .withColumn("step", row_number().over(event_window))
        .withColumn("redelivered", lag(event).over(event_window).eqNullSafe(event))
        .withColumn(
            "last_replaced",
            F.max(when(is_replacement, col("step")).otherwise(0)).over(full_window),
        )
        .withColumn("last_role", last("role", ignorenulls=True).over(full_window))
        .filter((col("step") >= col("last_replaced")) & ~col("redelivered"))
        .groupBy(*message_key)
        .agg(
            coalesce(F.max("last_role"), lit("")).alias("role"),
            array_join(
                sort_array(collect_list(struct("step", "text")))["text"], ""
            ).alias("text"),
            bool_or(col("kind") == "delete").alias("withdrawn"),
        )
        .filter(~col("withdrawn"))
        .drop("withdrawn")
    )


def render_conversations(
    messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render the output of ``resolve_final_messages`` as one row per conversation and ``part``.

    Each row has the ``formatted`` text and its ``loss_spans``. A span holds the ``start`` and exclusive ``end``
    offsets, in code points, of the escaped text of one ``trained_role`` turn. Concatenating a conversation's parts in
    order gives its full rendering. A null role or text is treated as empty, and empty input returns no rows.
    """
    header = concat(
        lit(BEFORE_ROLE), escape(coalesce("role", lit(""))), lit(BEFORE_TEXT)
    )
    cumulative_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "message_id"
    )
    end_offset = F.sum(length("rendered")).over(cumulative_window) - len(AFTER_TEXT)
    span = struct((col("end") - length("body")).alias("start"), "end")
    return (
        messages.withColumn("body", escape(coalesce("text", lit(""))))
        .withColumn("rendered", concat(header, "body", lit(AFTER_TEXT)))
        .withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            array_join(
                sort_array(collect_list(struct("end", "rendered")))["rendered"], ""
            ).alias("formatted"),
            sort_array(collect_list(when(col("role") == trained_role, span))).alias(
                "loss_spans"
            ),
        )
    )


def parse_conversations(rendered: DataFrame) -> DataFrame:
    """Parse rendered conversations, adding ``turns`` (role and text) and the unescaped ``loss_text`` of their spans.

    All rows are preserved. An empty rendering yields no turns, and a null rendering yields null ``turns``.
    """
    formatted = col("formatted")

    def parse_turn(chunk: Column) -> Column:
        role = substr(substring_index(chunk, BEFORE_TEXT, 1), lit(len(BEFORE_ROLE) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(chunk, BEFORE_TEXT, -1)).alias("text"),
        )

    def extract_span(span: Column) -> Column:
        return unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    chunks = array_remove(split(formatted, AFTER_TEXT), "")
    return rendered.withColumns(
        {
            "turns": transform(chunks, parse_turn),
            "loss_text": array_join(transform("loss_spans", extract_span), ""),
        }
    )


def digest_conversations(events: DataFrame) -> DataFrame:
    """Resolve, render and parse an event log, then compute counts and checksums for each conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and ``loss_sha256`` hashes the text
    selected by the loss mask. SHA-256 needs the whole conversation, so multi-part conversations are hashed after the
    shuffle that gathers their parts; all others are hashed before it. An empty log returns no rows.
    """
    parts = parse_conversations(render_conversations(resolve_final_messages(events)))
    outside_first_part = ~col("turn").between(0, TURNS_PER_PART - 1).eqNullSafe(True)
    multipart_convs = (
        events.filter(outside_first_part)
        .select("conv_id", lit(True).alias("spread"))
        .distinct()
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    texts = {"lines": array_join(lines, ""), "loss_text": col("loss_text")}
    payloads = [
        when(col("spread"), text).otherwise(sha2(text, 256)).alias(name)
        for name, text in texts.items()
    ]

    def finalize_hash(name: str) -> Column:
        concatenated = array_join(col("parts")[name], "")
        return when(col("spread"), sha2(concatenated, 256)).otherwise(concatenated)

    return (
        join_skewed(parts, multipart_convs, ["conv_id"], "left", salt_by="part")
        .groupBy("conv_id", "spread")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("loss_text")).alias("loss_chars"),
            F.sum(length("formatted")).alias("formatted_chars"),
            sort_array(collect_list(struct("part", *payloads))).alias("parts"),
        )
        .withColumns(
            {
                "turns_sha256": finalize_hash("lines"),
                "loss_sha256": finalize_hash("loss_text"),
            }
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
        )
    )
