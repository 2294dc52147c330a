"""Streaming jobs that incrementally maintain bars, differenced closes, premiums and modes from the feed.

Each ``maintain_*`` function takes a streaming DataFrame of feed messages and returns a writer that can be started with
any trigger. The matching ``stream_*`` function replays a stored log: it appends the log to an inbox directory in
several batches, and the query stops after each one and resumes from its checkpoint.

A bar may be corrected days later and late data is never dropped, so a watermark cannot bound the state store.
Instead, bar versions are stored in a table partitioned by day, and each micro-batch reads only the partitions it
needs. Each stream compacts its own tables as it runs.
Every write is an upsert, so retrying a micro-batch after a failure is idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce
from operator import or_
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    flatten,
    lit,
    max_by,
    sequence,
    to_date,
    try_divide,
    unix_date,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from barloom.functions.clock import DAY, MINUTE, floor_time
from barloom.operators.fracdiff import apply_filters, difference_bars, weights
from barloom.operators.modes import decompose_modes
from barloom.operators.pairs import find_exact_pairs
from barloom.operators.series import (
    arrival_batches,
    in_touched_bins,
    resample,
    resample_to_resolutions,
    task_count,
)
from barloom.parameters import (
    DEFAULT_FDIM,
    DEFAULT_THRESH,
    FEED_SOURCE,
    RESOLUTIONS,
    Parameters,
    resolution_seconds,
)
from barloom.sources.feed import current_bars, get_latest_current_bars
from barloom.sources.history import read_catalog
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    EMD_SCHEMA,
    FDIM_TYPE,
    FEED_SCHEMA,
    FFD_KEY,
    HISTORY_KEY,
    NON_FINITE,
    PAIR_KEY,
    PAIR_FIELDS,
    PRICE_COLUMNS,
    VALUE_FIELDS,
)
from barloom.storage import (
    compact,
    read_current_rows,
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
)
from barloom.streaming.state import append_to_state_table
from barloom.tables import write_load

SYMBOL_KEY = ["symbol", "epoch"]
SYMBOL_DAY = ["symbol", "day"]
VERSION_KEY = [*SYMBOL_KEY, "msg_id"]
RESAMPLED_KEY = ["symbol", "resolution", "epoch"]
SYMBOL_FIELDS = "symbol string, epoch timestamp_ntz"

CURRENT_BARS = f"instrument bigint, epoch timestamp_ntz, msg_id bigint, {VALUE_FIELDS}"
RESAMPLED_BARS = (
    f"symbol string, resolution string, epoch timestamp_ntz, {VALUE_FIELDS}"
)
SERVED_BARS = f"{SYMBOL_FIELDS}, live_close double, live_volume double, close double, volume double, late_messages bigint"
SERVED_MESSAGES = f"{SYMBOL_FIELDS}, msg_id bigint, close double, volume double"
CLOSE_VERSIONS = f"{SYMBOL_FIELDS}, msg_id bigint, close double"
PRICED_DAYS = "symbol string, day date, is_priced boolean"
DIFFERENCED_CLOSES = f"{SYMBOL_FIELDS}, ffd_close double"
LIVE_PREMIUMS = f"{PAIR_FIELDS}, epoch timestamp_ntz, premium_index double"
LOOKBACKS = "instrument bigint, full_from timestamp_ntz, days array<date>"


def maintain_current_bars(
    messages: DataFrame, catalog: DataFrame, out_dir: str
) -> DataStreamWriter:
    """Upsert the latest version of each bar into ``current_bars`` for every instrument in the catalog.

    Messages whose symbol is not in the catalog are quarantined in ``unlisted_messages``, keyed by ``msg_id``.
    """
    spark = messages.sparkSession
    table = f"{out_dir}/current_bars"
    unlisted_table = f"{out_dir}/unlisted_messages"
    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        bars = current_bars(batch.join(symbols, "symbol"), ["instrument"])
        if list_finished_loads(spark, table):
            # Only stored rows at or above the batch's minimum msg_id can supersede its rows. When ids arrive in
            # order, Parquet predicate pushdown skips all stored rows.
            min_msg_id, days = batch.agg(
                F.min("msg_id"), collect_set(to_date("epoch"))
            ).first()
            stored_bars = spark.read.schema(CURRENT_BARS).parquet(
                *list_finished_loads(spark, table, days)
            )
            candidates = stored_bars.filter(col("msg_id") >= min_msg_id)
            key_conditions = [bars[name] == candidates[name] for name in HISTORY_KEY]
            bars = bars.join(
                candidates,
                [*key_conditions, candidates["msg_id"] >= bars["msg_id"]],
                "left_anti",
            )
        output_df = bars.withColumn("day", to_date("epoch")).hint("rebalance", "day")
        output_df.sortWithinPartitions("day", *HISTORY_KEY).write.partitionBy(
            "day"
        ).parquet(resolve_load_folder(spark, table))
        compact(spark, table, HISTORY_KEY, if_due=True)

        unlisted_messages = batch.join(symbols, "symbol", "left_anti").distinct()
        unlisted_messages.write.parquet(resolve_load_folder(spark, unlisted_table))
        compact(spark, unlisted_table, ["msg_id"], if_due=True)

    stream = messages.replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    return stream.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", f"{out_dir}/progress/current_bars"
    )


def stream_bar_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed through ``maintain_current_bars`` and return the resulting table."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/stream-bars-{uuid4().hex}"
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")
    catalog = read_catalog(spark, data_dir)

    for batch in arrival_batches(feed, "msg_id"):
        batch.write.mode("append").parquet(f"{out_dir}/feed_inbox")
        messages = spark.readStream.schema(FEED_SCHEMA).parquet(f"{out_dir}/feed_inbox")
        maintain_current_bars(messages, catalog, out_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    return read_current_rows(
        spark, f"{out_dir}/current_bars", CURRENT_BARS, HISTORY_KEY
    )


def maintain_resampled_bars(
    messages: DataFrame, out_dir: str, resolutions: Collection[str] = tuple(RESOLUTIONS)
) -> DataStreamWriter:
    """Upsert each symbol's bars at the given resolutions into ``resampled_bars``.

    A correction must replace the previous version's contribution to a sum, so affected bins are recomputed from
    their minute bars.
    """
    spark = messages.sparkSession
    versions_table = f"{out_dir}/resampled_bar_versions"
    max_bin_seconds = max(map(resolution_seconds, resolutions))

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        new_versions, days = append_to_state_table(
            current_bars(batch, ["symbol"]), versions_table, VERSION_KEY
        )
        versions = spark.read.schema(new_versions.schema).parquet(
            *list_finished_loads(spark, versions_table, days)
        )

        # Bins never span days, so a single shuffle by day covers both deduplication and every resolution.
        affected_versions = in_touched_bins(
            versions, new_versions, ["symbol"], max_bin_seconds
        ).withColumn("day", to_date("epoch"))
        minute_bars = current_bars(
            affected_versions.repartition(task_count(versions), *SYMBOL_DAY), SYMBOL_DAY
        )
        bars = resample_to_resolutions(
            minute_bars, SYMBOL_DAY, resolutions, F.max("msg_id").alias("msg_id")
        ).drop("day")
        # Skip bins whose messages all predate this batch, since they are unchanged.
        changed_bars = bars.filter(
            col("msg_id") >= new_versions.agg(F.min("msg_id")).scalar()
        ).drop("msg_id")
        changed_bars.write.parquet(
            resolve_load_folder(spark, f"{out_dir}/resampled_bars")
        )
        compact(spark, f"{out_dir}/resampled_bars", RESAMPLED_KEY, if_due=True)

    stream = messages.replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    return stream.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", f"{out_dir}/progress/resampled_bars"
    )


def stream_resample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed through ``maintain_resampled_bars`` and return the resulting bars."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/stream-resample-{uuid4().hex}"
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")

    for batch in arrival_batches(feed, "msg_id"):
        batch.write.mode("append").parquet(f"{out_dir}/feed_inbox")
        messages = spark.readStream.schema(FEED_SCHEMA).parquet(f"{out_dir}/feed_inbox")
        maintain_resampled_bars(messages, out_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    return read_current_rows(
        spark, f"{out_dir}/resampled_bars", RESAMPLED_BARS, RESAMPLED_KEY, whole=True
    )


def maintain_served_bars(
    messages: DataFrame,
    out_dir: str,
    seconds: int = 5 * MINUTE,
    allowed_lateness: int = 10 * MINUTE,
) -> DataStreamWriter:
    """Update ``served_bars`` from on-time messages only, so that a served bar eventually stops changing.

    Messages received more than ``allowed_lateness`` seconds after their bin ends are routed to ``late_messages`` for
    ``repair_served_bars``. Lateness depends only on the message, not on micro-batch boundaries.
    """
    spark = messages.sparkSession
    on_time_table = f"{out_dir}/punctual_versions"
    is_late = col("received_at") > floor_time(col("epoch"), seconds) + timedelta(
        seconds=seconds + allowed_lateness
    )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        late_messages = batch.filter(is_late).drop("received_at").distinct()
        late_messages.write.parquet(
            resolve_load_folder(spark, f"{out_dir}/late_messages")
        )
        compact(spark, f"{out_dir}/late_messages", ["msg_id"], if_due=True)

        new_versions, days = append_to_state_table(
            current_bars(batch.filter(~is_late), ["symbol"]), on_time_table, VERSION_KEY
        )
        versions = spark.read.schema(SERVED_MESSAGES).parquet(
            *list_finished_loads(spark, on_time_table, days)
        )

        minute_bars = current_bars(
            in_touched_bins(versions, new_versions, ["symbol"], seconds), ["symbol"]
        )
        live_bars = resample(minute_bars, ["symbol"], seconds).withColumns(
            {
                "live_close": col("close"),
                "live_volume": col("volume"),
                "late_messages": lit(0).cast("bigint"),
            }
        )
        live_bars.write.parquet(resolve_load_folder(spark, f"{out_dir}/served_bars"))
        compact(spark, f"{out_dir}/served_bars", SYMBOL_KEY, if_due=True)

    stream = messages.replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS).drop(
        "open", "high", "low", "trades"
    )
    return stream.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", f"{out_dir}/progress/served_bars"
    )


def repair_served_bars(
    spark: SparkSession, out_dir: str, seconds: int = 5 * MINUTE
) -> DataFrame:
    """Recompute every served bar that has a late message and return all bars.

    Run this batch job only while the stream is stopped. Afterwards, ``close`` and ``volume`` reflect all messages,
    while ``live_close`` and ``live_volume`` retain the values originally served.
    """
    late_messages = read_current_rows(
        spark, f"{out_dir}/late_messages", SERVED_MESSAGES, ["msg_id"]
    )
    days = late_messages.agg(collect_set(to_date("epoch"))).first()[0]
    versions = spark.read.schema(SERVED_MESSAGES).parquet(
        *list_finished_loads(spark, f"{out_dir}/punctual_versions", days)
    )
    on_time_messages = in_touched_bins(versions, late_messages, ["symbol"], seconds)

    messages = on_time_messages.withColumn("is_late", lit(False)).unionByName(
        late_messages.withColumn("is_late", lit(True))
    )
    on_time_msg_id = when(~col("is_late"), col("msg_id"))
    minute_bars = current_bars(
        messages,
        ["symbol"],
        max_by("close", on_time_msg_id).alias("live_close"),
        max_by("volume", on_time_msg_id).alias("live_volume"),
        count_if("is_late").alias("late_messages"),
    )
    repaired_bars = resample(
        minute_bars,
        ["symbol"],
        seconds,
        max_by("live_close", when(col("live_close").isNotNull(), col("epoch"))).alias(
            "live_close"
        ),
        coalesce(F.sum("live_volume"), lit(0)).alias("live_volume"),
        F.sum("late_messages").alias("late_messages"),
    )
    repaired_bars.write.parquet(resolve_load_folder(spark, f"{out_dir}/served_bars"))
    return read_current_rows(spark, f"{out_dir}/served_bars", SERVED_BARS, SYMBOL_KEY)


def stream_late_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed through ``maintain_served_bars``, apply late messages and return the repaired table."""
    out_dir = (
        out_dir or f"{ensure_checkpoint_dir(spark)}/stream-late-repair-{uuid4().hex}"
    )
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")

    for batch in arrival_batches(feed, "msg_id"):
        batch.write.mode("append").parquet(f"{out_dir}/feed_inbox")
        messages = spark.readStream.schema(FEED_SCHEMA).parquet(f"{out_dir}/feed_inbox")
        maintain_served_bars(messages, out_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    return repair_served_bars(spark, out_dir)


def maintain_differenced_closes(
    messages: DataFrame,
    out_dir: str,
    fdim: float = DEFAULT_FDIM,
    thresh: float = DEFAULT_THRESH,
) -> DataStreamWriter:
    """Upsert each symbol's fractionally differenced one-minute close into ``differenced_closes``.

    A micro-batch rewrites only the rows that depend on its minutes, up to one filter length after the next close, and
    deletes rows whose close was retracted. The small ``priced_days`` table identifies the gaps across which a close is
    forward-filled, and therefore which partitions to read. Only the days needed for the batch's symbols are merged
    and sorted.
    """
    spark = messages.sparkSession
    filter_weights = weights(fdim, thresh)
    ensure_checkpoint_dir(spark)
    table = f"{out_dir}/differenced_closes"
    versions_table = f"{out_dir}/close_versions"
    days_table = f"{out_dir}/priced_days"
    symbol_day_key = ["symbol", "day"]
    day_col = to_date("epoch").alias("day")
    filter_days = math.ceil((len(filter_weights) - 1) * MINUTE / DAY)

    def read_minute_bars(symbol_days: DataFrame, days: list[date]) -> DataFrame:
        versions = spark.read.schema(CLOSE_VERSIONS).parquet(
            *list_finished_loads(spark, versions_table, days)
        )
        matching_versions = versions.select("*", day_col).join(
            symbol_days, symbol_day_key, "left_semi"
        )
        return resample(current_bars(matching_versions, ["symbol"]), ["symbol"], MINUTE)

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        new_versions, days = append_to_state_table(
            current_bars(batch, ["symbol"]), versions_table, VERSION_KEY
        )
        affected_days = new_versions.select("symbol", day_col).distinct()
        day_flags = (
            read_minute_bars(affected_days, days)
            .groupBy("symbol", day_col)
            .agg((count("close") > 0).alias("is_priced"))
        )
        day_flags.write.parquet(resolve_load_folder(spark, days_table))
        compact(spark, days_table, symbol_day_key, if_due=True)

        symbol_window = Window.partitionBy("symbol")
        priced_day = when(col("is_priced"), col("day"))
        later_days_window = symbol_window.orderBy(desc("day")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        before_filter_window = symbol_window.orderBy(unix_date("day")).rangeBetween(
            Window.unboundedPreceding, -filter_days - 1
        )
        day_ranges = array(
            sequence("carried_from", "carried_from"),
            sequence(date_sub("day", filter_days), date_add("day", filter_days)),
            sequence("carried_to", date_add("carried_to", filter_days)),
        )
        required_days = (
            spark.read.schema(f"{PRICED_DAYS}, load string")
            .option("basePath", days_table)
            .parquet(*list_finished_loads(spark, days_table))
            .join(affected_days.select("symbol").distinct(), "symbol", "left_semi")
            .groupBy(*symbol_day_key)
            .agg(max_by("is_priced", "load").alias("is_priced"))
            .withColumn("carried_from", F.max(priced_day).over(before_filter_window))
            .withColumn("carried_to", F.min(priced_day).over(later_days_window))
            .join(affected_days, symbol_day_key)
            .select("symbol", explode(flatten(array_compact(day_ranges))).alias("day"))
            .checkpoint()
        )

        # Store the change flag in the "open" price column so it is forward-filled and filtered exactly like the close.
        change_flags = new_versions.select(
            "symbol",
            floor_time(col("epoch"), MINUTE).alias("epoch"),
            lit(1.0).alias("open"),
        )
        flagged_bars = (
            read_minute_bars(
                required_days, required_days.agg(collect_set("day")).first()[0]
            )
            .join(change_flags.distinct(), SYMBOL_KEY, "left")
            .dropna(how="all", subset=["open", "close"])
            .fillna(0.0, "open")
        )
        filters = {
            "ffd_close": ("close", filter_weights),
            "changed_terms": ("open", np.ones(len(filter_weights))),
        }
        recomputed_closes = (
            apply_filters(flagged_bars.checkpoint(), ["symbol"], MINUTE, filters)
            .filter(col("changed_terms") > 0)
            .select(
                *SYMBOL_KEY, "ffd_close", col("ffd_close").isNull().alias("deleted")
            )
        )
        recomputed_closes.write.parquet(resolve_load_folder(spark, table))
        compact(spark, table, SYMBOL_KEY, if_due=True)

    stream = messages.replace(NON_FINITE, None, "close").select(
        *SYMBOL_KEY, "msg_id", "close"
    )
    return stream.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", f"{out_dir}/progress/differenced"
    )


def stream_ffd(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed through ``maintain_differenced_closes`` and return the resulting table."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/stream-ffd-{uuid4().hex}"
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")

    for batch in arrival_batches(feed, "msg_id"):
        batch.write.mode("append").parquet(f"{out_dir}/feed_inbox")
        messages = spark.readStream.schema(FEED_SCHEMA).parquet(f"{out_dir}/feed_inbox")
        maintain_differenced_closes(messages, out_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    return read_current_rows(
        spark, f"{out_dir}/differenced_closes", DIFFERENCED_CLOSES, SYMBOL_KEY
    )


def maintain_premiums(
    messages: DataFrame, catalog: DataFrame, out_dir: str
) -> DataStreamWriter:
    """Upsert the one-minute premium of each spot/futures pair matched by exact name into ``live_premiums``.

    Either leg may arrive first, with an arbitrary delay, and a correction updates or deletes the row. A stream-stream
    join could not handle either case without unbounded state.
    """
    spark = messages.sparkSession
    versions_table = f"{out_dir}/leg_versions"
    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))
    legs = find_exact_pairs(catalog).withColumn("instrument", explode(array(*PAIR_KEY)))

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        latest_bars = current_bars(
            batch.join(symbols, "symbol").join(legs, "instrument"),
            [*PAIR_KEY, "instrument"],
        )
        new_versions, days = append_to_state_table(
            latest_bars, versions_table, ["epoch", *PAIR_KEY, "instrument", "msg_id"]
        )
        versions = spark.read.schema(new_versions.schema).parquet(
            *list_finished_loads(spark, versions_table, days)
        )

        is_spot = col("instrument") == col("spot_instrument")
        has_close = col("close").isNotNull()
        spot_close = max_by("close", when(is_spot & has_close, col("epoch")))
        futures_close = max_by("close", when(~is_spot & has_close, col("epoch")))
        premiums = (
            current_bars(
                in_touched_bins(versions, new_versions, PAIR_KEY, MINUTE),
                [*PAIR_KEY, "instrument"],
            )
            .groupBy(*PAIR_KEY, window("epoch", "1 minute").start.alias("minute"))
            .agg(
                (try_divide(futures_close - spot_close, spot_close) * 100).alias(
                    "premium_index"
                )
            )
            .withColumnRenamed("minute", "epoch")
            .withColumn("deleted", col("premium_index").isNull())
        )
        premiums.write.parquet(resolve_load_folder(spark, f"{out_dir}/live_premiums"))
        compact(spark, f"{out_dir}/live_premiums", [*PAIR_KEY, "epoch"], if_due=True)

    stream = messages.replace(NON_FINITE, None, "close").select(
        *SYMBOL_KEY, "msg_id", "close"
    )
    return stream.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", f"{out_dir}/progress/live_premiums"
    )


def stream_premium(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed through ``maintain_premiums`` and return the resulting table."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/stream-premium-{uuid4().hex}"
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")
    catalog = read_catalog(spark, data_dir)

    for batch in arrival_batches(feed, "msg_id"):
        batch.write.mode("append").parquet(f"{out_dir}/feed_inbox")
        messages = spark.readStream.schema(FEED_SCHEMA).parquet(f"{out_dir}/feed_inbox")
        maintain_premiums(messages, catalog, out_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    return read_current_rows(
        spark, f"{out_dir}/live_premiums", LIVE_PREMIUMS, [*PAIR_KEY, "epoch"]
    )


def maintain_modes(
    messages: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    parameters: Parameters = Parameters(),
) -> DataStreamWriter:
    """Update the ``emd`` table by decomposing the lookback window of each instrument affected by a micro-batch.

    A single new bar can change every mode of its series, so the entire window is recomputed. Rows that have left the
    window retain their last values, and a row is deleted if any of its bar's prices becomes null. ``lookbacks`` tracks
    the days each instrument's window covers, for partition pruning, and where a full window starts, so that earlier
    changes trigger no recomputation.
    """
    spark = messages.sparkSession
    ensure_checkpoint_dir(spark)
    table = f"{out_dir}/emd"
    versions_table = f"{out_dir}/price_versions"
    lookbacks_table = f"{out_dir}/lookbacks"
    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))
    lookback = replace(parameters, source=FEED_SOURCE).lookback_minutes

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        latest_bars = current_bars(batch.join(symbols, "symbol"), ["instrument"])
        new_versions, _ = append_to_state_table(
            latest_bars, versions_table, [*HISTORY_KEY, "msg_id"]
        )
        required_days = (
            new_versions.groupBy("instrument")
            .agg(
                F.max("epoch").alias("last_change"),
                collect_set(to_date("epoch")).alias("changed_days"),
            )
            .join(
                read_current_rows(spark, lookbacks_table, LOOKBACKS, ["instrument"]),
                "instrument",
                "left",
            )
            .filter(
                col("full_from").isNull() | (col("last_change") >= col("full_from"))
            )
            .withColumn(
                "day",
                explode(array_union("changed_days", coalesce("days", "changed_days"))),
            )
            .filter(col("full_from").isNull() | (col("day") >= to_date("full_from")))
            .select("instrument", "day")
            .checkpoint()
        )
        days = required_days.agg(collect_set("day")).first()[0]
        if not days:
            return

        versions = spark.read.schema(new_versions.schema).parquet(
            *list_finished_loads(spark, versions_table, days)
        )
        matching_versions = versions.withColumn("day", to_date("epoch")).join(
            required_days, ["instrument", "day"], "left_semi"
        )
        minute_bars = get_latest_current_bars(
            matching_versions, ["instrument"], lookback
        )
        lookback_start = F.min(when(col("recency") == lookback, col("epoch"))).alias(
            "full_from"
        )
        bars = resample(
            minute_bars, ["instrument", "day"], parameters.seconds, lookback_start
        ).checkpoint()

        differenced = difference_bars(
            bars,
            ["instrument"],
            parameters.seconds,
            [parameters.fdim],
            parameters.thresh,
        )
        closes = differenced.select(*HISTORY_KEY, "close")
        modes = decompose_modes(
            closes, ["instrument"], parameters.max_modes, longest=lookback
        ).drop("close")

        has_null_price = reduce(or_, (col(name).isNull() for name in PRICE_COLUMNS))
        tombstones = bars.filter(has_null_price).select(
            *HISTORY_KEY, lit(True).alias("deleted")
        )
        changes = modes.unionByName(tombstones, allowMissingColumns=True).withColumns(
            {
                "resolution": lit(parameters.resolution),
                "fdim": lit(parameters.fdim).cast(FDIM_TYPE),
            }
        )
        write_load(changes, table, FFD_KEY)
        compact(spark, table, FFD_KEY, if_due=True, spare=1)

        lookback_aggs = F.min("full_from").alias("full_from"), collect_set("day").alias(
            "days"
        )
        bars.groupBy("instrument").agg(*lookback_aggs).write.parquet(
            resolve_load_folder(spark, lookbacks_table)
        )
        compact(spark, lookbacks_table, ["instrument"], if_due=True)

    stream = messages.replace(NON_FINITE, None, PRICE_COLUMNS).select(
        *SYMBOL_KEY, "msg_id", *PRICE_COLUMNS
    )
    return stream.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", f"{out_dir}/progress/emd"
    )


def stream_mode_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored feed through ``maintain_modes`` and return the resulting table."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/stream-modes-{uuid4().hex}"
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")
    catalog = read_catalog(spark, data_dir)

    for batch in arrival_batches(feed, "msg_id"):
        batch.write.mode("append").parquet(f"{out_dir}/feed_inbox")
        messages = spark.readStream.schema(FEED_SCHEMA).parquet(f"{out_dir}/feed_inbox")
        maintain_modes(messages, catalog, out_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    return read_current_rows(spark, f"{out_dir}/emd", EMD_SCHEMA, FFD_KEY, whole=True)
