"""Time bar jobs: resampling, gap filling, and aggregating ticks into one-minute bars.

Bins are aligned to midnight, labelled by their start, and exclude their end.
"""

from __future__ import annotations

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    when,
    window,
)

from barloom.functions.clock import bin_number, bin_start
from barloom.operators.series import (
    resample,
    resample_to_resolutions,
    with_previous_values,
)
from barloom.parameters import RESOLUTIONS, resolution_seconds
from barloom.sources.feed import current_bars
from barloom.sources.history import read_history
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    BARS_SCHEMA,
    BARS_KEY,
    FEED_SCHEMA,
    NON_FINITE,
    PRICE_COLUMNS,
    TICK_DOUBLE_COLUMNS,
    TICKS_SCHEMA,
)
from barloom.storage import read_current_rows, ensure_checkpoint_dir
from barloom.tables import write_load

# Gaps are exploded in chunks of this many bins, so a multi-year gap never has to fit in a single array.
GAP_CHUNK_BINS = 8_192


def resample_feed(
    spark: SparkSession, data_dir: str, resolution: str = "1H"
) -> DataFrame:
    """Resample the feed per symbol, with ``bar_count`` as the number of deduplicated minute bars in each bin."""
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    minute_bars = current_bars(feed, ["symbol"])
    return resample(
        minute_bars,
        ["symbol"],
        resolution_seconds(resolution),
        count("*").alias("bar_count"),
    )


def bars_all_resolutions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resolutions: Collection[str] = tuple(RESOLUTIONS),
) -> DataFrame:
    """Resample the history to the given resolutions, upsert it into ``bars`` in one write, and return that table."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/all-resolutions-{uuid4().hex}"
    history = read_history(spark, data_dir)

    write_load(
        resample_to_resolutions(history, ["instrument"], resolutions),
        f"{out_dir}/bars",
        BARS_KEY,
    )
    return read_current_rows(spark, f"{out_dir}/bars", BARS_SCHEMA, BARS_KEY)


def resample_with_gaps(
    spark: SparkSession, data_dir: str, resolution: str = "15Min"
) -> DataFrame:
    """Resample the history to a dense calendar. Empty bins have ``is_gap``, null prices, and zero volume and trades."""
    history = read_history(spark, data_dir)
    seconds = resolution_seconds(resolution)

    # The previous bar is either in the same day or is the last bar of the instrument's previous non-empty day.
    with_day = history.withColumn("day", to_date("epoch"))
    instrument_window = Window.partitionBy("instrument").orderBy("day")
    previous_day_bins = (
        with_day.groupBy("instrument", "day")
        .agg(bin_number(F.max("epoch"), seconds).alias("last_bin"))
        .select(
            "instrument",
            "day",
            lag("last_bin").over(instrument_window).alias("bin_before_day"),
        )
    )
    day_window = Window.partitionBy("instrument", "day").orderBy("bin")
    with_previous = (
        resample(with_day, ["instrument", "day"], seconds)
        .withColumn("bin", bin_number(col("epoch"), seconds))
        .join(previous_day_bins, ["instrument", "day"])
        .withColumn(
            "previous_bin", coalesce(lag("bin").over(day_window), "bin_before_day")
        )
    )

    is_gap = col("slot") < col("bin")
    return _with_gap_slots(with_previous).select(
        "instrument",
        bin_start(col("slot"), seconds).alias("epoch"),
        *(when(~is_gap, col(name)).alias(name) for name in PRICE_COLUMNS),
        when(is_gap, 0).otherwise(col("volume")).alias("volume"),
        when(is_gap, 0).otherwise(col("trades")).alias("trades"),
        is_gap.alias("is_gap"),
    )


def forward_fill_bars(
    spark: SparkSession, data_dir: str, resolution: str = "1Min"
) -> DataFrame:
    """Resample the history to a dense calendar and forward-fill each price column. Gaps have zero volume and trades.

    ``close_age`` is the number of bins since the last observed close, so consumers can detect stale prices.
    """
    history = read_history(spark, data_dir)
    seconds = resolution_seconds(resolution)

    # Repartition by day once so that the resampling and the forward-fill window share a shuffle.
    partitioned = history.withColumn("day", to_date("epoch")).repartition(
        "instrument", "day"
    )
    bars = resample(partitioned, ["instrument", "day"], seconds).withColumn(
        "bin", bin_number(col("epoch"), seconds)
    )
    fill_exprs = {
        "previous_bin": col("bin"),
        "previous_close_bin": when(col("close").isNotNull(), col("bin")),
        **{f"previous_{name}": col(name) for name in PRICE_COLUMNS},
    }
    with_previous = with_previous_values(
        bars, ["instrument"], "day", ["bin"], fill_exprs
    )

    is_gap = col("slot") < col("bin")
    close_age = when(
        is_gap | col("close").isNull(), col("slot") - col("previous_close_bin")
    ).otherwise(0)
    return _with_gap_slots(with_previous).select(
        "instrument",
        bin_start(col("slot"), seconds).alias("epoch"),
        *(
            coalesce(when(~is_gap, col(name)), f"previous_{name}").alias(name)
            for name in PRICE_COLUMNS
        ),
        when(is_gap, 0).otherwise(col("volume")).alias("volume"),
        when(is_gap, 0).otherwise(col("trades")).alias("trades"),
        close_age.alias("close_age"),
    )


def _with_gap_slots(bars: DataFrame) -> DataFrame:
    """Explode each bar into one row per ``slot`` in ``(previous_bin, bin]``.

    Each bar generates the rows for the gap before it, so the added rows are never shuffled.
    """
    first_slot = coalesce(col("previous_bin") + 1, "bin")
    chunks = bars.withColumn(
        "piece", explode(sequence(first_slot, "bin", lit(GAP_CHUNK_BINS)))
    )
    return chunks.withColumn(
        "slot",
        explode(sequence("piece", least(col("piece") + GAP_CHUNK_BINS - 1, "bin"))),
    )


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars from trades with a price and a positive quantity. ``tick_id`` breaks timestamp ties."""
    ticks = (
        spark.read.schema(TICKS_SCHEMA)
        .parquet(f"{data_dir}/ticks.parquet")
        .replace(NON_FINITE, None, TICK_DOUBLE_COLUMNS)
    )
    sort_key = struct("ts", "tick_id")
    return (
        ticks.filter(col("price").isNotNull() & (col("qty") > 0))
        .select("tick_id", "instrument", "ts", "price", "qty")
        .dropDuplicates(["tick_id"])
        .groupBy("instrument", window("ts", "1 minute").start.alias("epoch"))
        .agg(
            min_by("price", sort_key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", sort_key).alias("close"),
            F.sum("qty").alias("volume"),
            count("*").alias("trades"),
        )
    )
