"""Replicate a stored table to another location, such as a secondary site or an analytics store.

A replica starts from a snapshot of the table and then receives only incremental changes. It is a regular stored table:
its writes are validated and published, and it can itself be compacted, subscribed to and replicated.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import DataStreamWriter

from barloom.plans.edits import replay_bar_edits
from barloom.plans.upserts import upsert_bars
from barloom.sources.csv_files import csv_bulk_load
from barloom.sources.history import ensure_history_table
from barloom.sources.schemas import HISTORY_SCHEMA, HISTORY_KEY
from barloom.storage import (
    compact,
    read_current_rows,
    ensure_checkpoint_dir,
    list_finished_loads,
)
from barloom.streaming.changes import OPENING_ROWS, has_committed_batch, subscribe
from barloom.tables import Layout, get_table_layout, resumed_run, write_load


def maintain_replica(
    spark: SparkSession,
    table: str,
    replica: str,
    subscription_name: str = "replica",
    layout: Layout | None = None,
) -> DataStreamWriter:
    """Return a writer that keeps the ``replica`` directory in sync with ``table`` through the named subscription.

    Each replica needs a unique subscription name and must have no other writer. Each batch is written as one load, so
    readers always see a consistent snapshot of the source table, and a batch redelivered after a failure is skipped.
    Non-finite values are replicated as null, matching how jobs read them.
    """
    if replica.rstrip("/") == table.rstrip("/"):
        raise ValueError(f"{table} cannot be its own replica")
    if has_committed_batch(spark, table, subscription_name) and not list_finished_loads(
        spark, replica
    ):
        raise ValueError(
            f"{replica} lacks what the subscription {subscription_name!r} has already delivered; give it a new name"
        )
    _, key = layout or get_table_layout(table)

    def apply_changes(changes: DataFrame, batch_name: str) -> None:
        if batch_name == OPENING_ROWS:
            write_load(
                changes.drop("write_no", "change"), replica, key, batch_name, bulk=True
            )
        else:
            write_load(net_changes(changes, key), replica, key, batch_name)
            compact(spark, replica, key, if_due=True, spare=1)

    return subscribe(
        spark, table, subscription_name, apply_changes, layout, with_opening_rows=True
    )


def net_changes(changes: DataFrame, key: list[str]) -> DataFrame:
    """Return the latest change for each key in a batch, as a row to upsert with a ``deleted`` flag."""
    flagged_changes = changes.withColumn("deleted", col("change") == "delete").drop(
        "change"
    )
    value_columns = [
        name for name in flagged_changes.columns if name not in ("write_no", *key)
    ]
    return flagged_changes.groupBy(*key).agg(
        *(max_by(name, "write_no").alias(name) for name in value_columns)
    )


def stream_table_replica(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replicate ``ohlcvt`` after a bulk load, sync again after the edits and the feed merge, and return the replica."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/table-replica-{uuid4().hex}"
    table = ensure_history_table(spark, data_dir, f"{out_dir}/ohlcvt")
    replica = f"{out_dir}/replica/ohlcvt"

    with resumed_run(spark, out_dir, "replicated-writes") as run_id:
        csv_bulk_load(spark, data_dir, out_dir, run=f"{run_id}-files")
        replica_writer = maintain_replica(spark, table, replica).trigger(
            availableNow=True
        )
        replica_writer.start().awaitTermination()
        replay_bar_edits(spark, data_dir, out_dir)
        upsert_bars(spark, data_dir, out_dir, f"{run_id}-feed")
        replica_writer.start().awaitTermination()
    return read_current_rows(spark, replica, HISTORY_SCHEMA, HISTORY_KEY)
