"""Streaming jobs that deliver feed messages and edits of stored bars to subscribers exactly once.

``relay_messages``, ``maintain_board`` and ``apply_edits_and_notify`` take a streaming DataFrame and return a writer
that can be started with any trigger. The matching ``stream_*`` function replays a stored log: it appends the log to an
inbox directory in several batches, and the query stops after each one and resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    from_json,
    inline,
    lit,
    split_part,
    struct,
    substring,
    to_date,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from barloom.files import list_file_names
from barloom.functions.clock import format_iso_timestamp
from barloom.operators.series import (
    arrival_batches,
    with_id_blocks,
    with_previous_values,
)
from barloom.plans.edits import apply_edits
from barloom.plans.messages import KEEP_NULLS_OPTIONS, bar_message_fields
from barloom.sources.history import read_catalog, ensure_history_table
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    EDITS_SCHEMA,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    HISTORY_KEY,
    NON_FINITE,
    VALUE_FIELDS,
    VALUES,
)
from barloom.storage import (
    compact,
    read_current_rows,
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
)
from barloom.streaming.state import create_stateful_session
from barloom.tables import any_null, list_published_loads

RELAYED_MESSAGE_SCHEMA = "msg_id bigint, instrument bigint, channel string, epoch_text string, payload string"
OUTBOX = f"msg_id bigint, symbol string, {HISTORY_SCHEMA}"
MESSAGE_KEY = ["msg_id", "instrument"]

# Schemas of a published message as read by subscribers, and of its JSON payload.
CHANNEL_SCHEMA = "channel string, msg_id bigint, payload string"
PAYLOAD_SCHEMA = "Instrument bigint, Epoch string, Open double, High double, Low double, Close double, Volume double, Trades bigint"
BOARD_SCHEMA = (
    "instrument bigint, channel string, message_count bigint, incomplete_count bigint, "
    f"epoch timestamp_ntz, msg_id bigint, {VALUE_FIELDS}"
)

NOTIFICATIONS_SCHEMA = "edit_id bigint, op string, instrument bigint, epoch timestamp_ntz, old_close double, new_close double"


def relay_messages(
    messages: DataFrame, catalog: DataFrame, out_dir: str
) -> DataStreamWriter:
    """Publish every bar version of each catalog symbol to ``relayed_messages`` as JSON, on that symbol's ``channel``.

    The directory is written by Spark's streaming file sink, whose commit log lets any batch or streaming reader see
    each message exactly once. The feed may redeliver a message after an arbitrary delay, which rules out
    watermark-based deduplication. Instead, each micro-batch appends its new messages to an outbox table partitioned by
    arrival day, and the sink then drains the outbox.
    """
    spark = messages.sparkSession
    outbox = f"{out_dir}/relay_outbox"
    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        new_messages = batch.drop("received_at").distinct().join(symbols, "symbol")
        if list_finished_loads(spark, outbox):
            min_msg_id, max_msg_id, days = batch.agg(
                F.min("msg_id"), F.max("msg_id"), collect_set("day")
            ).first()
            sent_messages = spark.read.schema(OUTBOX).parquet(
                *list_finished_loads(spark, outbox, days)
            )
            new_messages = new_messages.join(
                sent_messages.filter(col("msg_id").between(min_msg_id, max_msg_id)),
                MESSAGE_KEY,
                "left_anti",
            )
        new_messages.hint("rebalance", "day").write.partitionBy("day").parquet(
            resolve_load_folder(spark, outbox)
        )
        _drain_outbox(spark, outbox, out_dir)
        compact(spark, outbox, MESSAGE_KEY, if_due=True)

    stream = messages.replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS).withColumn(
        "day", to_date("received_at")
    )
    return stream.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", f"{out_dir}/progress/relay"
    )


def _drain_outbox(spark: SparkSession, outbox: str, out_dir: str) -> None:
    """Stream new outbox files to the sink. Only the outbox's writer calls this, so any unfinished load has failed."""
    published_loads = {
        load.rpartition("/")[2] for load in list_published_loads(spark, outbox)
    }
    failed_loads = [
        name
        for name in list_file_names(spark, f"{outbox}/load=*-*")
        if name not in published_loads
    ]
    messages = (
        spark.readStream.schema(OUTBOX)
        .parquet(f"{outbox}/load=*-*", recursiveFileLookup=True)
        .filter(
            ~split_part("_metadata.file_path", lit("/"), lit(-3)).isin(failed_loads)
        )
        .select(
            *MESSAGE_KEY,
            col("symbol").alias("channel"),
            format_iso_timestamp(col("epoch")).alias("epoch_text"),
            to_json(bar_message_fields(), KEEP_NULLS_OPTIONS).alias("payload"),
        )
    )
    writer = messages.writeStream.option(
        "checkpointLocation", f"{out_dir}/progress/relay_sink"
    ).trigger(availableNow=True)
    writer.start(f"{out_dir}/relayed_messages", "parquet").awaitTermination()


def stream_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed through ``relay_messages`` and return all published messages."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/stream-relay-{uuid4().hex}"
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")
    catalog = read_catalog(spark, data_dir)

    for batch in arrival_batches(feed, "msg_id"):
        batch.write.mode("append").parquet(f"{out_dir}/feed_inbox")
        messages = spark.readStream.schema(FEED_SCHEMA).parquet(f"{out_dir}/feed_inbox")
        relay_messages(messages, catalog, out_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    return spark.read.schema(RELAYED_MESSAGE_SCHEMA).parquet(
        f"{out_dir}/relayed_messages"
    )


def maintain_board(published_messages: DataFrame, out_dir: str) -> DataStreamWriter:
    """Consume published messages and upsert each instrument's latest bar and message counts into ``board``.

    Only ``channel``, ``msg_id`` and ``payload`` are read. The latest bar is the message with the highest ``msg_id`` at
    the latest epoch, nulls included, so a late message for an older bar changes only the counts. Spark's state store
    holds one row per instrument, and partial aggregation combines a hot key's messages before the shuffle. A retried
    micro-batch starts from the same state and upserts the same rows. Payloads without an instrument are skipped.
    """
    spark = published_messages.sparkSession
    table = f"{out_dir}/board"

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        count_columns = ["message_count", "incomplete_count"]
        bar_columns = (f"latest.{name}" for name in ("epoch", "msg_id", *VALUES))
        batch.select(
            "instrument", "latest.channel", *count_columns, *bar_columns
        ).write.parquet(resolve_load_folder(spark, table))
        compact(spark, table, ["instrument"], if_due=True)

    return (
        published_messages.select(
            "channel", "msg_id", inline(array(from_json("payload", PAYLOAD_SCHEMA)))
        )
        .toDF("channel", "msg_id", *HISTORY_KEY, *VALUES)
        .filter(col("instrument").isNotNull())
        .withColumn("epoch", substring("epoch", 1, 19).try_cast("timestamp_ntz"))
        .groupBy("instrument")
        .agg(
            count("*").alias("message_count"),
            count_if(any_null(VALUES)).alias("incomplete_count"),
            F.max(struct("epoch", "msg_id", "channel", *VALUES)).alias("latest"),
        )
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{out_dir}/progress/board")
    )


def stream_channel_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 8
) -> DataFrame:
    """Publish the stored feed in ``num_batches`` batches, run ``maintain_board`` periodically and return the board."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/stream-board-{uuid4().hex}"
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")
    catalog = read_catalog(spark, data_dir)
    subscriber_session = create_stateful_session(spark)

    batches = arrival_batches(feed, "msg_id", num_batches)
    for batch_number, batch in enumerate(batches, start=1):
        batch.write.mode("append").parquet(f"{out_dir}/feed_inbox")
        messages = spark.readStream.schema(FEED_SCHEMA).parquet(f"{out_dir}/feed_inbox")
        relay_messages(messages, catalog, out_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
        if batch_number % 3 == 0 or batch_number == len(batches):
            published_messages = subscriber_session.readStream.schema(
                CHANNEL_SCHEMA
            ).parquet(f"{out_dir}/relayed_messages")
            maintain_board(published_messages, out_dir).trigger(
                availableNow=True
            ).start().awaitTermination()
    return read_current_rows(spark, f"{out_dir}/board", BOARD_SCHEMA, ["instrument"])


def apply_edits_and_notify(
    edits: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    subscriber: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Apply edits arriving in ``edit_id`` order to ``ohlcvt``, and notify ``subscriber`` of each applied edit.

    The subscriber is called with a batch's notifications, including each bar's ``old_close`` and ``new_close``, and
    the batch's run ID. After a failure, the same batch may be redelivered with the same run ID.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        run_id, outcomes = apply_edits(batch, catalog, out_dir)
        op = col("op")
        applied_edits = with_id_blocks(
            outcomes.filter(col("outcome") == "applied"), "edit_id"
        )
        applied_edits = applied_edits.withColumn(
            "new_close", when(op != "delete", col("close"))
        )
        edits_with_previous = with_previous_values(
            applied_edits,
            HISTORY_KEY,
            "block",
            ["edit_id"],
            {"edited_close": col("new_close")},
        )
        old_close = when(op != "insert", coalesce("edited_close", "stored_close"))
        subscriber(
            edits_with_previous.select(
                "edit_id", "op", *HISTORY_KEY, old_close.alias("old_close"), "new_close"
            ),
            run_id,
        )
        compact(
            edits.sparkSession, f"{out_dir}/edit_outcomes", ["edit_id"], if_due=True
        )
        compact(
            edits.sparkSession, f"{out_dir}/ohlcvt", HISTORY_KEY, if_due=True, spare=1
        )

    stream = edits.replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{out_dir}/progress/edits"
    )


def record_edits(edits: DataFrame, data_dir: str, out_dir: str) -> DataStreamWriter:
    """Return an ``apply_edits_and_notify`` writer that edits a copy of the history and stores ``notifications``."""
    spark = edits.sparkSession
    catalog = read_catalog(spark, data_dir)
    ensure_history_table(spark, data_dir, f"{out_dir}/ohlcvt")

    def write_notifications(notifications: DataFrame, run_id: str) -> None:
        notifications.write.mode("ignore").parquet(
            resolve_load_folder(spark, f"{out_dir}/notifications", run_id)
        )
        compact(spark, f"{out_dir}/notifications", ["edit_id"], if_due=True)

    return apply_edits_and_notify(edits, catalog, out_dir, write_notifications)


def stream_edit_subscription(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored edit log through ``record_edits`` and return all notifications."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/stream-edits-{uuid4().hex}"
    edit_log = spark.read.schema(EDITS_SCHEMA).parquet(f"{data_dir}/bar_edits.parquet")

    for batch in arrival_batches(edit_log, "edit_id"):
        batch.write.mode("append").parquet(f"{out_dir}/edit_inbox")
        edits = spark.readStream.schema(EDITS_SCHEMA).parquet(f"{out_dir}/edit_inbox")
        record_edits(edits, data_dir, out_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    return spark.read.schema(NOTIFICATIONS_SCHEMA).parquet(
        *list_finished_loads(spark, f"{out_dir}/notifications")
    )
