"""Skew-resistant resampling, window operations and joins that never load a whole series into one task.

One instrument may account for a third of all rows, which ``Window.partitionBy("instrument")`` would send to a single
task. Each series is therefore split into blocks: days or id ranges. Windows run within a block, and state from
earlier blocks comes from a second window over one pre-aggregated row per block. Blocks are derived from row values,
so they are deterministic across task retries. Keys and blocks must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    last,
    lit,
    max_by,
    min_by,
    octet_length,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    struct,
    to_date,
    when,
    window,
)

from barloom.functions.clock import floor_time, resolution_seconds_map
from barloom.parameters import resolution_seconds
from barloom.storage import ensure_checkpoint_dir

LAG_CHUNK_SIZE = 8_192

# The quantile sketch grows with the number of blocks, so the count is capped and blocks get larger instead.
ID_BLOCKS_PER_TASK, MAX_ID_BLOCKS = 8, 20_000

# Broadcast thresholds for a summary: row count, and total bytes in its variable-width columns.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20
BROADCAST_ROWS_CONF = "spark.barloom.joins.broadcastRows"
VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")

# Target rows per task for steps that buffer their rows in memory.
ROWS_PER_TASK = 200_000
ROWS_PER_TASK_CONF = "spark.barloom.tasks.rows"

# Salts are hash-partitioned, so the load is balanced only if each salt is a small fraction of a task.
SALTS_PER_SHARE = 4


def task_count(df: DataFrame, fan_out: int = 1) -> int:
    """Return the number of tasks needed if each row expands to ``fan_out`` rows, with at least one per core."""
    spark = df.sparkSession
    required_tasks = math.ceil(
        df.count()
        * fan_out
        / int(spark.conf.get(ROWS_PER_TASK_CONF, str(ROWS_PER_TASK)))
    )
    return max(required_tasks, spark.sparkContext.defaultParallelism)


def merged_values(columns: Sequence[str]) -> list[Column]:
    """Return the aggregates that merge bars into a longer bar, ignoring nulls, for the bar values in ``columns``."""
    aggs = {
        "open": min_by("open", when(col("open").isNotNull(), col("epoch"))),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": max_by("close", when(col("close").isNotNull(), col("epoch"))),
        "volume": coalesce(F.sum("volume"), lit(0)),
        "trades": coalesce(F.sum("trades"), lit(0)),
    }
    return [agg.alias(name) for name, agg in aggs.items() if name in columns]


def resample(
    bars: DataFrame, keys: Sequence[str], seconds: Column | int, *extra_aggs: Column
) -> DataFrame:
    """Resample to one bar per series and non-empty, midnight-aligned bin, with ``epoch`` set to the bin start.

    Aggregates whichever of the six bar value columns are present, plus ``extra_aggs``. All of them are partially
    aggregated before the shuffle.
    """
    epoch = col("epoch")
    bin_start = (
        window(epoch, f"{seconds} seconds").start
        if isinstance(seconds, int)
        else floor_time(epoch, seconds)
    )
    return (
        bars.groupBy(*keys, bin_start.alias("bin_start"))
        .agg(*merged_values(bars.columns), *extra_aggs)
        .withColumnRenamed("bin_start", "epoch")
    )


def resample_to_resolutions(
    bars: DataFrame,
    keys: Sequence[str],
    resolutions: Iterable[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Resample to several resolutions, labelled by a ``resolution`` column. An unknown name raises ``ValueError``.

    Only the two finest resolutions read the input. The rest roll up from the second finest, so rows are exploded only
    after most have been aggregated away. ``extra_aggs`` must therefore support re-aggregation, as ``max`` does.
    """
    finest, *coarser = sorted(set(resolutions), key=resolution_seconds)
    group_keys = [*keys, "resolution"]
    finest_bars = resample(
        bars.withColumn("resolution", lit(finest)),
        group_keys,
        resolution_seconds(finest),
        *extra_aggs,
    )
    if not coarser:
        return finest_bars
    base_bars = resample(bars, keys, resolution_seconds(coarser[0]), *extra_aggs)
    exploded = base_bars.select(
        "*", explode(resolution_seconds_map(coarser)).alias("resolution", "bin_seconds")
    )
    return finest_bars.unionByName(
        resample(exploded, group_keys, col("bin_seconds"), *extra_aggs)
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Add ``seq``, the 1-based row number by ``epoch`` within each series, and ``series_rows``, the series' row count.

    With a ``limit``, at most that many rows are kept per series. Days beyond the limit are counted but never sorted.
    """
    sort_order = desc if newest_first else asc
    series_window = Window.partitionBy(*keys)
    day_keys = [*keys, "_day"]
    with_day = df.withColumn("_day", to_date("epoch"))
    day_offsets = (
        with_day.groupBy(*day_keys)
        .count()
        .withColumn(
            "_offset",
            F.sum("count").over(series_window.orderBy(sort_order("_day")))
            - col("count"),
        )
        .withColumn("series_rows", F.sum("count").over(series_window))
        .drop("count")
    )
    day_row_number = row_number().over(
        Window.partitionBy(*day_keys).orderBy(sort_order("epoch"))
    )
    if limit is not None:
        day_offsets = day_offsets.filter(col("_offset") < limit)
    numbered = (
        with_day.join(day_offsets, day_keys)
        .withColumn("seq", col("_offset") + day_row_number)
        .drop("_day", "_offset")
    )
    return numbered if limit is None else numbered.filter(col("seq") <= limit)


def with_id_blocks(
    log_df: DataFrame, id_column: str, tasks: int | None = None
) -> DataFrame:
    """Add a ``block`` column that increases with the log's id, for processing that must follow arrival order.

    Ids may be dense, sparse or clustered, so fixed-width blocks would be skewed. Splitting at quantiles gives blocks
    of roughly equal size, with several per task. ``tasks`` defaults to the number of shuffle partitions.
    """
    tasks = tasks or int(log_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(tasks * ID_BLOCKS_PER_TASK, MAX_ID_BLOCKS)
    quantiles = log_df.approxQuantile(
        id_column,
        [block / num_blocks for block in range(1, num_blocks)],
        0.5 / num_blocks,
    )
    splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
    return Bucketizer(splits=splits, inputCol=id_column, outputCol="block").transform(
        log_df
    )


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    block_column: str,
    order_by: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``exprs`` with its last non-null value over all preceding rows of the series.

    ``order_by`` must sort a series without ties, and ``block_column``, such as the day, must increase in that order.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_in_block = preceding.partitionBy(*keys, block_column).orderBy(*order_by)
    preceding_blocks = preceding.partitionBy(*keys).orderBy(block_column)

    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    opening_values = (
        df.groupBy(*keys, block_column)
        .agg(
            *(
                max_by(expr, when(expr.isNotNull(), sort_key)).alias(name)
                for name, expr in exprs.items()
            )
        )
        .select(
            *keys,
            block_column,
            *(
                last(name, True).over(preceding_blocks).alias(f"_opening_{name}")
                for name in exprs
            ),
        )
    )
    return (
        df.withColumns(
            {
                name: last(expr, True).over(preceding_in_block)
                for name, expr in exprs.items()
            }
        )
        .join(opening_values, [*keys, block_column], "left")
        .withColumns({name: coalesce(name, f"_opening_{name}") for name in exprs})
        .select(*df.columns, *exprs)
    )


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    columns: Sequence[str],
    num_lags: int,
) -> DataFrame:
    """Add lag columns ``<name>_1``, ``<name>_2``..., keeping rows whose ``num_lags`` preceding positions all exist.

    ``position`` is an integer column that is unique within a series. Windows run over chunks of positions, and the
    last rows of each chunk are replicated into the next one to provide its lookback.
    """
    row_chunk = floor(col(position) / LAG_CHUNK_SIZE)
    last_chunk = floor((col(position) + num_lags) / LAG_CHUNK_SIZE)
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(position)
    lag_columns = {
        f"{name}_{lag}": F.lag(name, lag).over(chunk_window)
        for name in columns
        for lag in range(1, num_lags + 1)
    }
    return (
        df.withColumn("_chunk", explode(sequence(row_chunk, last_chunk)))
        .withColumns(
            {
                **lag_columns,
                "_unbroken": F.lag(position, num_lags).over(chunk_window)
                == col(position) - num_lags,
            }
        )
        .filter(col("_unbroken") & (col("_chunk") == row_chunk))
        .drop("_chunk", "_unbroken")
    )


def in_touched_bins(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    seconds: int,
    time: str = "epoch",
) -> DataFrame:
    """Return the stored rows in the same series and bin as any of the ``changes``, for incremental recomputation.

    The overall time span of the changes is applied as a filter first, so Parquet can skip row groups outside it.
    """
    bin_start = window(time, f"{seconds} seconds").start
    span_start = changes.agg(floor_time(F.min(time), seconds)).scalar()
    span_end = changes.agg(
        floor_time(F.max(time), seconds) + timedelta(seconds=seconds)
    ).scalar()
    affected_bins = changes.select(*keys, bin_start.alias("_bin")).distinct()
    return (
        stored.filter((col(time) >= span_start) & (col(time) < span_end))
        .withColumn("_bin", bin_start)
        .join(affected_bins, [*keys, "_bin"], "left_semi")
        .drop("_bin")
    )


def join_skewed(
    facts: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: str = "epoch",
    stored: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join a fact table with skewed join keys to a computed summary that has few rows per key.

    Spark cannot estimate the summary's size at planning time, so it would shuffle the facts by key. It also keeps
    that plan whenever a later step groups by the same key, which leaves a hot key in one task. This function
    materializes and measures the summary first, and broadcasts it if it is small. Otherwise it counts the facts by
    key. Only keys with more than half an average partition's rows are salted, using the ``salt_by`` column, and only
    their summary rows are replicated.

    ``how`` is inner, left, left_semi or left_anti. Set ``stored`` to skip checkpointing a summary that is read directly
    from files or from a checkpoint. ``tasks``, if given, sets the number of partitions for a shuffle join.
    """
    spark, on = facts.sparkSession, list(on)
    ensure_checkpoint_dir(spark)
    summary = summary if stored else summary.checkpoint()
    var_width_columns = [
        col(name).cast("string")
        for name, dtype in summary.dtypes
        if dtype.startswith(VARIABLE_WIDTH_TYPES)
    ]
    num_rows, num_bytes = summary.agg(
        count("*"), F.sum(octet_length(concat_ws("", *var_width_columns)))
    ).first()
    if (
        num_rows <= int(spark.conf.get(BROADCAST_ROWS_CONF, str(BROADCAST_ROWS)))
        and (num_bytes or 0) <= BROADCAST_BYTES
    ):
        return facts.join(broadcast(summary), on, how)

    # On average, fewer than two keys per partition can exceed the threshold, which bounds the hot key broadcast.
    key_counts = facts.groupBy(*on).agg(count("*").alias("_rows"))
    skew_threshold = key_counts.agg(
        F.sum("_rows") / (2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    ).scalar()
    salt_counts = key_counts.select(
        *on, ceil(SALTS_PER_SHARE * col("_rows") / skew_threshold).alias("_salts")
    )
    hot_keys = salt_counts.filter(col("_salts") > SALTS_PER_SHARE).checkpoint()
    num_salts = coalesce("_salts", lit(1))
    salted = facts.join(broadcast(hot_keys), on, "left").withColumn(
        "_salt", pmod(F.hash(salt_by), num_salts)
    )
    salt_values = explode(sequence(lit(0), num_salts - 1))
    replicated = summary.join(broadcast(hot_keys), on, "left").withColumn(
        "_salt", salt_values
    )
    salted, replicated = salted.drop("_salts"), replicated.drop("_salts")
    if tasks:
        salted, replicated = (
            df.repartition(tasks, *on, "_salt").hint("merge")
            for df in (salted, replicated)
        )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def arrival_batches(
    log_df: DataFrame, order_column: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split a log into at most ``num_batches`` similarly sized batches, by consecutive ranges of ``order_column``."""
    percentiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        log_df.agg(percentile_approx(order_column, percentiles, 100)).first()[0]
        if percentiles
        else None
    )
    batches, remaining = [], log_df
    for boundary in sorted(set(boundaries or [])):
        batches.append(remaining.filter(col(order_column) <= boundary))
        remaining = log_df.filter(col(order_column) > boundary)
    return [*batches, remaining]
