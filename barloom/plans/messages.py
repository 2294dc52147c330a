"""Export bars to downstream systems as JSON: one message per bar, one per instrument and day, or archived documents.

A channel is a folder that receives one load of text files per run, with one message per line. Epochs are formatted as
``yyyy-MM-ddTHH:mm:ssZ``, and missing or non-finite numbers are serialised as null.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    sort_array,
    struct,
    to_date,
    to_json,
)

from barloom.functions.clock import format_iso_timestamp
from barloom.operators.series import arrival_batches
from barloom.sources.history import read_catalog, read_history
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    FEED_SCHEMA,
    NON_FINITE,
    VALUE_FIELDS,
    VALUES,
)
from barloom.storage import (
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
)

DOCUMENT_SCHEMA = f"instrument bigint, epoch_text string, {VALUE_FIELDS}"
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def bar_message_fields(value_columns: Sequence[str] = VALUES) -> Column:
    """Build the message struct in the order subscribers expect: ``Instrument``, ``Epoch``, then capitalised values."""
    return struct(
        col("instrument").alias("Instrument"),
        format_iso_timestamp(col("epoch")).alias("Epoch"),
        *(col(name).alias(name.capitalize()) for name in value_columns),
    )


def publish_bar_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every stored bar to ``bar_channel``, ordered by instrument and epoch, and return the messages."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/bar-messages-{uuid4().hex}"
    history = read_history(spark, data_dir)

    # Serialise after the sort so that only the much smaller numeric columns are shuffled.
    text_columns = format_iso_timestamp(col("epoch")).alias("epoch_text"), to_json(
        bar_message_fields(), KEEP_NULLS_OPTIONS
    ).alias("payload")
    messages = (
        history.orderBy("instrument", "epoch")
        .select("instrument", "epoch", *text_columns)
        .checkpoint()
    )
    messages.select("payload").write.text(
        resolve_load_folder(spark, f"{out_dir}/bar_channel")
    )
    return messages


def publish_bulk_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one epoch-ordered JSON array per instrument and day to ``bulk_channel``, and return the messages.

    Message size is bounded by one day of one-minute bars, regardless of the length of the instrument's history.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/bulk-messages-{uuid4().hex}"
    history = read_history(spark, data_dir)

    sorted_bars = sort_array(
        collect_list(struct("epoch", bar_message_fields().alias("members")))
    )
    messages = (
        history.withColumn("bar_date", to_date("epoch"))
        .repartition("instrument", "bar_date")
        .groupBy("instrument", "bar_date")
        .agg(
            count("*").alias("bar_count"),
            format_iso_timestamp(F.min("epoch")).alias("first_epoch"),
            format_iso_timestamp(F.max("epoch")).alias("last_epoch"),
            to_json(sorted_bars["members"], KEEP_NULLS_OPTIONS).alias("payload"),
        )
        .checkpoint()
    )
    messages.select("payload").write.text(
        resolve_load_folder(spark, f"{out_dir}/bulk_channel")
    )
    return messages


def append_bar_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Append all feed messages for instruments in the catalog to ``bar_documents``, and return the full archive.

    The archive keeps all versions and duplicates. Messages are appended in ``num_batches`` batches, in arrival order.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/bar-documents-{uuid4().hex}"
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    archive_dir = f"{out_dir}/bar_documents"
    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))
    for batch in arrival_batches(feed, "msg_id", num_batches):
        documents = batch.join(symbols, "symbol").withColumn(
            "epoch_text", format_iso_timestamp(col("epoch"))
        )
        documents.select("instrument", "epoch_text", *VALUES).write.json(
            resolve_load_folder(spark, archive_dir)
        )
    return spark.read.schema(DOCUMENT_SCHEMA).json(
        list_finished_loads(spark, archive_dir)
    )
