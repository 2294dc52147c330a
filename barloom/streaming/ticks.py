"""Structured Streaming jobs that aggregate trade ticks into one-minute bars and volume buckets.

Each ``maintain_*`` function takes a streaming DataFrame of ticks and returns a writer that works with any trigger.
The matching ``stream_*`` function replays stored ticks: it appends them to an input directory in several batches,
stopping the query after each one and resuming from its checkpoint. Only ticks with a price and a positive quantity
are used, and they are deduplicated by ``tick_id``, so reprocessing a micro-batch after a failure is idempotent.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from barloom.functions.clock import MINUTE, floor_time
from barloom.operators.series import (
    arrival_batches,
    in_touched_bins,
    join_skewed,
    with_id_blocks,
)
from barloom.plans.buckets import (
    EXACT_VOLUME_TYPE,
    BUCKET_SERIES_KEY,
    scale_bucket_sizes,
    plan_bucket_series,
    count_full_buckets,
)
from barloom.sources.schemas import (
    BUCKET_SIZES_SCHEMA,
    HISTORY_SCHEMA,
    HISTORY_KEY,
    NON_FINITE,
    PRICE_FIELDS,
    PRICE_COLUMNS,
    TICK_DOUBLE_COLUMNS,
    TICKS_SCHEMA,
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
from barloom.streaming.state import append_to_state_table, create_stateful_session

ALLOWED_LATENESS = 10 * MINUTE

BUCKET_KEY = [*BUCKET_SERIES_KEY, "bucket_no"]
BUCKET_FIELDS = "instrument bigint, vpin bigint, bucket_no bigint, epoch timestamp_ntz"
CLOSED_BUCKETS_SCHEMA = f"{BUCKET_FIELDS}, {VALUE_FIELDS}"
# ``traded`` is the instrument's cumulative volume up to and including the bucket's last ``tick_id``.
NEWEST_BUCKETS_SCHEMA = f"{BUCKET_FIELDS}, {PRICE_FIELDS}, volume {EXACT_VOLUME_TYPE}, trades bigint, traded {EXACT_VOLUME_TYPE}, tick_id bigint"


def _trades_with_minute_epoch(ticks: DataFrame) -> DataFrame:
    """Filter ticks to valid trades and add the ``epoch`` of each trade's one-minute bar."""
    return (
        ticks.replace(NON_FINITE, None, TICK_DOUBLE_COLUMNS)
        .filter(col("price").isNotNull() & (col("qty") > 0))
        .select(
            "tick_id",
            "instrument",
            "ts",
            "price",
            "qty",
            floor_time(col("ts"), MINUTE).alias("epoch"),
        )
    )


def _trade_bar_aggregates() -> list[Column]:
    """Return the OHLCV and trade count aggregations for a bar. Timestamp ties are broken by ``tick_id``."""
    sort_key = struct("ts", "tick_id")
    return [
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        F.sum("qty").alias("volume"),
        count("*").alias("trades"),
    ]


def maintain_tick_bars(ticks: DataFrame, out_dir: str) -> DataStreamWriter:
    """Upsert one-minute bars into ``tick_bars``, accepting arbitrarily late ticks.

    Trades are stored in a table partitioned by day, from which each micro-batch recomputes the affected minutes.
    """
    spark = ticks.sparkSession
    trades_table = f"{out_dir}/trades"

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        new_trades, days = append_to_state_table(
            batch.dropDuplicates(["tick_id"]),
            trades_table,
            ["ts", "tick_id"],
            time="ts",
        )
        trades = spark.read.schema(batch.schema).parquet(
            *list_finished_loads(spark, trades_table, days)
        )
        bars = (
            in_touched_bins(trades, new_trades, ["instrument"], MINUTE, time="ts")
            .dropDuplicates(["tick_id"])
            .groupBy(*HISTORY_KEY)
            .agg(*_trade_bar_aggregates())
        )
        bars.write.parquet(resolve_load_folder(spark, f"{out_dir}/tick_bars"))
        compact(spark, f"{out_dir}/tick_bars", HISTORY_KEY, if_due=True)

    stream = _trades_with_minute_epoch(ticks)
    return stream.writeStream.foreachBatch(upsert).option(
        "checkpointLocation", f"{out_dir}/progress/tick_bars"
    )


def stream_tick_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored ticks through ``maintain_tick_bars`` and return the final bars."""
    out_dir = (
        out_dir or f"{ensure_checkpoint_dir(spark)}/stream-tick-bars-{uuid4().hex}"
    )
    stored_ticks = spark.read.schema(TICKS_SCHEMA).parquet(f"{data_dir}/ticks.parquet")

    for batch in arrival_batches(stored_ticks, "tick_id"):
        batch.write.mode("append").parquet(f"{out_dir}/tick_inbox")
        ticks = spark.readStream.schema(TICKS_SCHEMA).parquet(f"{out_dir}/tick_inbox")
        maintain_tick_bars(ticks, out_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    return read_current_rows(spark, f"{out_dir}/tick_bars", HISTORY_SCHEMA, HISTORY_KEY)


def maintain_watermarked_tick_bars(
    ticks: DataFrame, out_dir: str, lateness: int = ALLOWED_LATENESS
) -> DataStreamWriter:
    """Upsert one-minute bars into ``watermarked_tick_bars``, accepting ticks up to ``lateness`` seconds out of order.

    Spark's state store deduplicates ticks and holds open bars until the watermark passes them, so micro-batches need
    no table reads. Ticks that arrive after their bar has closed are written to ``late_ticks`` for ``repair_tick_bars``.
    """
    spark = ticks.sparkSession
    bars_table = f"{out_dir}/watermarked_tick_bars"
    late_table = f"{out_dir}/late_ticks"
    ensure_checkpoint_dir(spark)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.checkpoint()
        updated_bars = batch.filter(col("tick_id").isNull()).select(
            *HISTORY_KEY, *VALUES
        )
        updated_bars.write.parquet(resolve_load_folder(spark, bars_table))
        compact(spark, bars_table, HISTORY_KEY, if_due=True)

        # The watermark drops whole minutes, so a tick whose bar was not updated is either late or a duplicate.
        dropped_ticks = batch.filter(col("tick_id").isNotNull()).join(
            updated_bars, HISTORY_KEY, "left_anti"
        )
        dropped_ticks.drop(*VALUES).distinct().write.parquet(
            resolve_load_folder(spark, late_table)
        )
        compact(spark, late_table, ["tick_id"], if_due=True)

    trades = _trades_with_minute_epoch(ticks)
    # Watermarks need a time-zone-aware timestamp, and a direct cast would depend on the session time zone.
    unix_seconds = (col("epoch") - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    )
    return (
        trades.withColumn("minute", timestamp_seconds(unix_seconds))
        .withWatermark("minute", f"{lateness + MINUTE} seconds")
        .dropDuplicates(["tick_id", "minute"])
        .groupBy(*HISTORY_KEY, "minute")
        .agg(*_trade_bar_aggregates())
        .drop("minute")
        .unionByName(trades, allowMissingColumns=True)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out_dir}/progress/watermarked_tick_bars")
    )


def repair_tick_bars(source_ticks: DataFrame, out_dir: str) -> DataFrame:
    """Recompute every bar that has a late tick and return all bars. Run as a batch job while the stream is stopped.

    A late tick may duplicate one that was already counted, so the affected minutes are recomputed from
    ``source_ticks``, the stream's full input.
    """
    spark = source_ticks.sparkSession
    table = f"{out_dir}/watermarked_tick_bars"
    late_ticks = spark.read.schema(TICKS_SCHEMA).parquet(
        *list_finished_loads(spark, f"{out_dir}/late_ticks")
    )
    trades = _trades_with_minute_epoch(
        in_touched_bins(source_ticks, late_ticks, ["instrument"], MINUTE, time="ts")
    )
    repaired_bars = (
        trades.dropDuplicates(["tick_id"])
        .groupBy(*HISTORY_KEY)
        .agg(*_trade_bar_aggregates())
    )
    repaired_bars.write.parquet(resolve_load_folder(spark, table))
    return read_current_rows(spark, table, HISTORY_SCHEMA, HISTORY_KEY)


def stream_watermarked_tick_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Replay the stored ticks through ``maintain_watermarked_tick_bars``, then repair and return the bars."""
    out_dir = (
        out_dir or f"{ensure_checkpoint_dir(spark)}/stream-watermarked-{uuid4().hex}"
    )
    stored_ticks = spark.read.schema(TICKS_SCHEMA).parquet(f"{data_dir}/ticks.parquet")
    stream_session = create_stateful_session(spark)

    for batch in arrival_batches(stored_ticks, "tick_id"):
        batch.write.mode("append").parquet(f"{out_dir}/tick_inbox")
        ticks = stream_session.readStream.schema(TICKS_SCHEMA).parquet(
            f"{out_dir}/tick_inbox"
        )
        maintain_watermarked_tick_bars(ticks, out_dir, lateness).trigger(
            availableNow=True
        ).start().awaitTermination()
    return repair_tick_bars(
        spark.read.schema(TICKS_SCHEMA).parquet(f"{out_dir}/tick_inbox"), out_dir
    )


def maintain_volume_buckets(
    ticks: DataFrame, bucket_sizes: DataFrame, out_dir: str
) -> DataStreamWriter:
    """Write completed volume buckets to ``closed_buckets``. Ticks must arrive in ``tick_id`` order.

    Trades are never split across buckets. Each micro-batch saves the latest bucket per series to ``newest_buckets``,
    and the next one resumes from that table's last load. This avoids a stateful operator, which would route all of a
    high-volume instrument's trades through one task. A series whose volume or bucket number would overflow is recorded
    in ``uncut_series`` and is not processed further.
    """
    spark = ticks.sparkSession
    state_table = f"{out_dir}/newest_buckets"
    rejected_table = f"{out_dir}/uncut_series"
    ensure_checkpoint_dir(spark)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        previous_buckets = spark.read.schema(NEWEST_BUCKETS_SCHEMA).parquet(
            *list_finished_loads(spark, state_table)[-1:]
        )
        high_water_marks = previous_buckets.groupBy("instrument").agg(
            F.max("tick_id").alias("last_seen"), F.max("traded").alias("traded_before")
        )
        new_trades = (
            join_skewed(
                with_id_blocks(batch, "tick_id").distinct(),
                high_water_marks,
                ["instrument"],
                "left",
                "tick_id",
            )
            .filter(col("last_seen").isNull() | (col("tick_id") > col("last_seen")))
            .checkpoint()
        )

        total_volume = zeroifnull(F.max("traded_before")).cast("double") + F.sum("qty")
        already_rejected = read_current_rows(
            spark, rejected_table, "instrument bigint, vpin bigint", BUCKET_SERIES_KEY
        )
        series_plan = plan_bucket_series(
            new_trades.groupBy("instrument").agg(total_volume.alias("total")),
            bucket_sizes,
        )
        series_plan = series_plan.join(
            already_rejected, BUCKET_SERIES_KEY, "left_anti"
        ).checkpoint()
        valid_series = series_plan.filter(col("reason").isNull())
        rejected_series = series_plan.filter(col("reason").isNotNull())
        if not rejected_series.isEmpty():
            rejected_series.write.parquet(resolve_load_folder(spark, rejected_table))
        trades = join_skewed(
            new_trades,
            valid_series.select("instrument").distinct(),
            ["instrument"],
            "left_semi",
            "tick_id",
        )
        trades = trades.withColumn("volume", col("qty").try_cast(EXACT_VOLUME_TYPE))

        # Compute cumulative volume within each block of ids, offset by the total of the preceding blocks.
        preceding_blocks = (
            Window.partitionBy("instrument")
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_offsets = (
            trades.groupBy("instrument", "block")
            .agg(F.sum("volume").alias("volume"))
            .select(
                "instrument",
                "block",
                F.sum("volume").over(preceding_blocks).alias("before_block"),
            )
        )
        block_running_sum = F.sum("volume").over(
            Window.partitionBy("instrument", "block").orderBy("tick_id")
        )
        cumulative_volume = (
            zeroifnull("traded_before") + zeroifnull("before_block") + block_running_sum
        )
        cumulative_trades = trades.join(
            block_offsets, ["instrument", "block"]
        ).withColumn("traded", cumulative_volume)
        scale = col("scale")
        threshold = col("threshold")

        # Convert each trade to a single-trade bucket per bucket size, so it can be unioned with the previous buckets.
        single_trade_buckets = (
            join_skewed(
                cumulative_trades, valid_series, ["instrument"], salt_by="tick_id"
            )
            .withColumn(
                "bucket_no",
                count_full_buckets((col("traded") - col("volume")) * scale, threshold),
            )
            .withColumns(
                {
                    "epoch": col("ts"),
                    "trades": lit(1),
                    **dict.fromkeys(PRICE_COLUMNS, col("price")),
                }
            )
            .select(*previous_buckets.columns)
        )
        buckets = (
            previous_buckets.unionByName(single_trade_buckets)
            .groupBy(*BUCKET_KEY)
            .agg(
                F.max("epoch").alias("epoch"),
                min_by("open", "tick_id").alias("open"),
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                max_by("close", "tick_id").alias("close"),
                F.sum("volume").alias("volume"),
                F.sum("trades").alias("trades"),
                F.max("traded").alias("traded"),
                F.max("tick_id").alias("tick_id"),
            )
            .checkpoint()
        )

        closed_buckets = (
            buckets.join(scale_bucket_sizes(bucket_sizes), "vpin")
            .filter(
                count_full_buckets(col("traded") * scale, threshold) > col("bucket_no")
            )
            .withColumn("volume", col("volume").cast("double"))
        )
        closed_buckets.select(*BUCKET_KEY, "epoch", *VALUES).write.parquet(
            resolve_load_folder(spark, f"{out_dir}/closed_buckets")
        )
        compact(spark, f"{out_dir}/closed_buckets", BUCKET_KEY, if_due=True)

        latest_buckets = buckets.groupBy(*BUCKET_SERIES_KEY).agg(
            *(
                max_by(name, "bucket_no").alias(name)
                for name in buckets.columns
                if name not in BUCKET_SERIES_KEY
            )
        )
        latest_buckets.write.parquet(resolve_load_folder(spark, state_table))
        compact(spark, state_table, BUCKET_SERIES_KEY, if_due=True)

    stream = _trades_with_minute_epoch(ticks).drop("epoch")
    return stream.writeStream.foreachBatch(upsert).option(
        "checkpointLocation", f"{out_dir}/progress/live_buckets"
    )


def stream_volume_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored ticks through ``maintain_volume_buckets`` and return all closed buckets."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/stream-buckets-{uuid4().hex}"
    stored_ticks = spark.read.schema(TICKS_SCHEMA).parquet(f"{data_dir}/ticks.parquet")
    bucket_sizes = spark.read.schema(BUCKET_SIZES_SCHEMA).parquet(
        f"{data_dir}/vpin_sizes.parquet"
    )

    for batch in arrival_batches(stored_ticks, "tick_id"):
        batch.write.mode("append").parquet(f"{out_dir}/tick_inbox")
        ticks = spark.readStream.schema(TICKS_SCHEMA).parquet(f"{out_dir}/tick_inbox")
        maintain_volume_buckets(ticks, bucket_sizes, out_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    return read_current_rows(
        spark, f"{out_dir}/closed_buckets", CLOSED_BUCKETS_SCHEMA, BUCKET_KEY
    )
