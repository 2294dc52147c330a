"""Read the feed log: current bars, per-symbol lookback windows and traffic statistics.

The upstream store sends a one-minute bar while it is still open, again when it closes and again on every correction.
Any message may be delivered twice. The message with the highest ``msg_id`` is the current version of a bar.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    row_number,
    to_date,
    xxhash64,
)

from barloom.functions.clock import HOUR, MINUTE
from barloom.operators.series import join_skewed, task_count, with_id_blocks
from barloom.parameters import DEFAULT_LOOKBACK, Parameters
from barloom.sources.schemas import BAR_DOUBLE_COLUMNS, FEED_SCHEMA, NON_FINITE, VALUES
from barloom.storage import ensure_checkpoint_dir

# 2^16 HyperLogLog registers give distinct counts a standard error of 0.4%.
SKETCH_BITS = 16

# Series are ranked by lookback start date. Each of these ranks begins a group that shares one lower bound in the scan.
BOUND_RANKS = (0, 1, 4, 16, 64, 256)


def current_bars(
    messages: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate messages to the latest version of each bar, keeping its ``msg_id`` and values, including nulls.

    Uses an aggregation rather than a ranking window, so partial aggregation reduces a frequently sent bar to one row
    per task before the shuffle.
    """
    latest_values = [
        max_by(name, "msg_id").alias(name)
        for name in VALUES
        if name in messages.columns
    ]
    return messages.groupBy(*keys, "epoch").agg(
        F.max("msg_id").alias("msg_id"), *latest_values, *extra_aggs
    )


def get_latest_current_bars(
    messages: DataFrame, keys: Sequence[str], limit: Column | int
) -> DataFrame:
    """Return the latest ``limit`` current bars per series, with their ``day`` and a newest-first ``recency`` rank.

    The lookback of a sparse series can start arbitrarily early, so bars are first counted per day using only the key
    columns. This gives each series a start date, and values are read and shuffled only from that date on. For the
    filter to be pushed down to the scan, the first key must identify a series and be a column of the log. Each sort
    covers a single day.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    series_day_keys = [*keys, "day"]
    epoch = col("epoch")
    minute = F.minute("epoch")
    dated_messages = messages.withColumn("day", to_date(epoch))
    cumulative_bars = F.sum("bars").over(Window.partitionBy(*keys).orderBy(desc("day")))
    # Encode the minutes of each hour as a bitmask, so only one row per series and hour is shuffled.
    lookback_days = (
        dated_messages.groupBy(*series_day_keys, epoch - minute.cast("interval minute"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("bigint"), minute)).alias(
                "minutes"
            )
        )
        .groupBy(*series_day_keys)
        .agg(F.sum(bit_count("minutes")).alias("bars"))
        .withColumn("later_bars", cumulative_bars - col("bars"))
        .filter(col("later_bars") < limit)
        .withColumn("first_day", F.min("day").over(Window.partitionBy(*keys)))
        .checkpoint()
    )
    start_days = lookback_days.filter(col("day") == col("first_day")).select(
        *keys, "first_day"
    )

    # Give the few series with the earliest start dates separate bounds, so they do not widen the scan for the rest.
    earliest_starts = (
        start_days.select(keys[0], col("first_day").cast("string"))
        .orderBy("first_day")
        .take(BOUND_RANKS[-1] + 1)
    )
    ranks = [rank for rank in BOUND_RANKS if rank < len(earliest_starts)]
    scan_filter = lit(False)
    for rank, next_rank in zip_longest(ranks, ranks[1:]):
        in_group = (
            col(keys[0]).isin([row[0] for row in earliest_starts[rank:next_rank]])
            if next_rank
            else lit(True)
        )
        scan_filter |= in_group & (
            epoch >= lit(earliest_starts[rank]["first_day"]).cast("timestamp_ntz")
        )

    candidates = join_skewed(
        dated_messages.filter(scan_filter),
        start_days,
        keys,
        salt_by="msg_id",
        stored=True,
    )
    rank_in_day = row_number().over(
        Window.partitionBy(*series_day_keys).orderBy(desc("epoch"))
    )
    return (
        current_bars(candidates.filter(col("day") >= col("first_day")), series_day_keys)
        .withColumn("recency", rank_in_day)
        .join(lookback_days.select(*series_day_keys, "later_bars"), series_day_keys)
        .withColumn("recency", col("later_bars") + col("recency"))
        .filter(col("recency") <= limit)
        .drop("later_bars")
    )


def feed_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each bar in the log, with the number of ``versions`` sent."""
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    return current_bars(
        feed.drop("received_at").distinct(), ["symbol"], count("*").alias("versions")
    )


def lookback_bars(
    spark: SparkSession,
    data_dir: str,
    resolution: str = "1Min",
    lookback: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Return each symbol's latest one-minute bars, enough to build ``lookback`` bars at the given resolution.

    The limit is a bar count rather than a duration, so the lookback extends across market closures and outages.
    """
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    limit = Parameters(resolution, lookback=lookback).lookback_minutes
    return get_latest_current_bars(feed, ["symbol"], limit).select(
        "symbol", "epoch", "recency", *VALUES
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-symbol counts of redeliveries, revisions and out-of-order messages, and the delay after bar close.

    A scheduled run picks up a late bar only while it is within the lookback, so use these metrics to size the lookback.
    A message is out of order if an earlier message for the same symbol had a later epoch.
    """
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")

    # Nearly every message and bar forms its own group, so scale the partition count with the log's row count.
    num_partitions = task_count(feed)

    # Compute the running maximum within each block of ids, seeded with the maximum of the symbol's preceding blocks.
    feed_with_blocks = with_id_blocks(feed, "msg_id", num_partitions).withColumn(
        "block", col("block").cast("int")
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_seeds = (
        feed_with_blocks.groupBy("symbol", "block")
        .agg(F.max("epoch").alias("newest"))
        .withColumn(
            "before_block",
            F.max("newest").over(preceding_rows.partitionBy("symbol").orderBy("block")),
        )
        .repartition(num_partitions, "symbol", "block")
    )
    block_running_max = F.max("epoch").over(
        preceding_rows.partitionBy("symbol", "block").orderBy("msg_id")
    )
    messages = (
        feed_with_blocks.repartition(num_partitions, "symbol", "block")
        .groupBy("symbol", "block", "msg_id", "epoch", "received_at")
        .agg(count("*").alias("copies"))
        .join(block_seeds.hint("merge"), ["symbol", "block"])
        .withColumn("newest_before", greatest("before_block", block_running_max))
        .withColumn(
            "delay", (col("received_at") - col("epoch")).cast("decimal(18,6)") - MINUTE
        )
    )

    partial_stats = messages.groupBy("symbol", "block", "epoch").agg(
        count("*").alias("versions"),
        F.sum("copies").alias("copies"),
        count_if(col("epoch") < col("newest_before")).alias("out_of_order"),
        count_if(col("delay") > HOUR).alias("over_hour"),
        F.max("delay").alias("delay"),
    )
    count_aggs = (
        F.sum(name).alias(name)
        for name in ("versions", "copies", "out_of_order", "over_hour")
    )
    by_bar = partial_stats.repartition(num_partitions, "symbol", "epoch").groupBy(
        "symbol", "epoch"
    )
    bar_stats = by_bar.agg(*count_aggs, F.max("delay").alias("delay"))
    return bar_stats.groupBy("symbol").agg(
        F.sum("versions").alias("messages"),
        F.sum(col("copies") - col("versions")).alias("redelivered"),
        count_if(col("versions") > 1).alias("revised_bars"),
        F.sum("out_of_order").alias("out_of_order"),
        F.sum("over_hour").alias("over_hour"),
        F.max("delay").cast("double").alias("max_delay_seconds"),
    )


def feed_coverage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the approximate daily and cumulative distinct bar counts for each arrival date.

    Each day is aggregated into one HyperLogLog sketch. Sketches are mergeable, so the running total needs no rescan.
    """
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")
    daily_sketches = feed.groupBy(to_date("received_at").alias("received_date")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("symbol", "epoch"), SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("received_date"))
    return daily_sketches.select(
        "received_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("day_bars"),
        hll_sketch_estimate(cumulative_sketch).alias("total_bars"),
    )


def busiest_symbols(
    spark: SparkSession, data_dir: str, min_percent: int = 2
) -> DataFrame:
    """Return the symbols that account for at least ``min_percent`` of the log's rows.

    ``estimated_rows`` is exact: symbol cardinality is low and counts are partially aggregated before the shuffle, so
    no approximation is needed.
    """
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")
    counts = feed.groupBy("symbol").agg(count("*").alias("estimated_rows"))
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return counts_with_total.filter(
        col("estimated_rows") * 100 >= col("total_rows") * min_percent
    )
