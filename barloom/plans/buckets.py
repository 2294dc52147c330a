"""Volume buckets (bars that close on a volume threshold rather than a time interval) and their derived metrics.

A series is one instrument at one bucket size (``vpin``). Trade sides are classified by the tick rule, and toxicity
is the VPIN measure of Easley, Lopez de Prado and O'Hara (2012). Volumes are summed as decimals, so that bucket
boundaries do not depend on Spark's summation order.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    last,
    least,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    regexp_extract,
    rint,
    row_number,
    sequence,
    shiftright,
    struct,
    substring_index,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from barloom.functions.clock import MINUTE, bin_number
from barloom.operators.modes import TRAILING_MEASURES, add_trailing_modes
from barloom.operators.series import join_skewed, with_row_numbers, with_previous_values
from barloom.sources.history import (
    incremental_read,
    read_buckets,
    read_history,
    ensure_bucket_table,
)
from barloom.sources.schemas import (
    BUCKET_SIZES_SCHEMA,
    BUCKET_VALUE_COLUMNS,
    BUCKETS,
    BUCKETS_KEY,
    NON_FINITE,
    PRICE_COLUMNS,
    TICK_DOUBLE_COLUMNS,
    TICKS_SCHEMA,
)
from barloom.storage import (
    read_current_rows,
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
)
from barloom.tables import write_load

BUCKET_SERIES_KEY = ["instrument", "vpin"]
EXACT_VOLUME_TYPE = "decimal(38,6)"
SMALLEST_VOLUME, LARGEST_VOLUME = 1e-6, 1e31
CHUNK_ROWS = 8_192

# Number of trailing closes decomposed per row: 32 for buckets of volume 1000, and 128 for any other size.
LARGE_BUCKET_VOLUME = 1000
LARGE_BUCKET_LAG = 32
DEFAULT_LAG = 128

# The 39-column bucket mode schema that legacy consumers expect.
MODE_SLOTS = 9
MODE_COLUMNS = [
    f"{measure}_{slot}" for measure in TRAILING_MEASURES for slot in range(MODE_SLOTS)
]
QUOTE_COLUMNS = ["ask", "bid", "last"]
BUCKET_MODE_VALUES = [
    "volume",
    "trades",
    *(f"imf_{name}" for name in MODE_COLUMNS),
    *PRICE_COLUMNS,
    *QUOTE_COLUMNS,
]
BUCKET_MODES_SCHEMA = ", ".join(
    [
        "instrument bigint, vpin bigint, epoch timestamp_ntz",
        *(f"{name} double" for name in BUCKET_MODE_VALUES),
    ]
)


def scale_bucket_sizes(sizes: DataFrame) -> DataFrame:
    """Return the finite, positive bucket sizes as ``vpin``, ``scale`` and ``threshold``, without losing precision.

    Volumes have six decimal places. A threshold with more is multiplied by ``scale``, a power of ten, as are the
    volumes compared against it.
    """
    threshold_str = col("threshold").cast("string")
    exponent = zeroifnull(regexp_extract(threshold_str, "E(.+)", 1).try_cast("int"))
    shift = greatest(
        length(regexp_extract(threshold_str, r"\.([0-9]*[1-9])", 1)) - exponent - 6,
        lit(0),
    )
    scaled_threshold = concat_ws(
        "E", substring_index(threshold_str, "E", 1), exponent + shift
    ).try_cast(EXACT_VOLUME_TYPE)
    # No supported volume fills even one bucket at or above this threshold, so capping does not change the result.
    max_threshold = lit(2 * LARGEST_VOLUME).cast(EXACT_VOLUME_TYPE)
    return sizes.filter((col("threshold") > 0) & (col("threshold") < math.inf)).select(
        col("id").alias("vpin"),
        concat_ws("E", lit(1), shift).try_cast("decimal(38,0)").alias("scale"),
        least(scaled_threshold, max_threshold).alias("threshold"),
    )


def plan_bucket_series(
    totals_df: DataFrame, sizes: DataFrame, numbered: bool = True
) -> DataFrame:
    """Pair each instrument's ``total`` volume with each size from ``scale_bucket_sizes``.

    A series that would overflow is flagged with a ``reason``, so it can be skipped without failing the others. With
    ``numbered``, bucket numbers must also fit in 64 bits. If ``totals_df`` has a ``vpin`` column, each total is joined
    to that size only.
    """
    scaled_total = col("total") * col("scale").cast("double")
    reason = when(
        scaled_total.isNull() | (scaled_total >= LARGEST_VOLUME), "too_many_digits"
    )
    if numbered:
        reason = reason.when(
            scaled_total / col("threshold").cast("double") >= 9e18, "too_many_buckets"
        )
    if "vpin" in totals_df.columns:
        return totals_df.join(scale_bucket_sizes(sizes), "vpin").withColumn(
            "reason", reason
        )
    all_sizes = (
        scale_bucket_sizes(sizes)
        .agg(collect_list(struct("vpin", "scale", "threshold")))
        .scalar()
    )
    series_df = totals_df.withColumn("sizes", all_sizes).select(
        "instrument", "total", inline("sizes")
    )
    return series_df.withColumn("reason", reason)


def count_full_buckets(volume: Column, threshold: Column) -> Column:
    """Return the integer quotient of a decimal volume and a bucket threshold.

    Decimal division is slow. Where doubles are precise enough to find the nearest bucket boundary, decimals are only
    used to check which side of it the volume falls on.
    """
    nearest_boundary = rint(volume.cast("double") / threshold.cast("double")).try_cast(
        "bigint"
    )
    quotient = nearest_boundary - (nearest_boundary * threshold > volume).cast("int")
    return when(nearest_boundary < 10**14, quotient).otherwise(
        call_function("div", volume, threshold)
    )


def _with_cumulative_volume_and_side(
    trades_df: DataFrame, order_col: str, keys: Sequence[str] = ("instrument",)
) -> DataFrame:
    """Add the cumulative volume before each row (``start``) and its tick-rule side (``buys``).

    The input needs ``block``, ``price`` and a decimal ``size``. An uptick is a buy, a downtick is a sell, and an
    unchanged price keeps the previous side; the first row is a buy. Both columns are computed within each block, then
    across blocks with each block treated as a single trade. Only rows whose price has not changed since the start of
    their block take their side from the cross-block pass.
    """
    price = col("price")
    block_key = [*keys, "block"]
    block_window = Window.partitionBy(*block_key).orderBy(order_col)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    uptick = when(price != col("previous_price"), price > col("previous_price"))
    within_block_df = (
        trades_df.withColumn("previous_price", F.lag("price").over(block_window))
        .withColumn("start", F.sum("size").over(cumulative_window) - col("size"))
        .withColumn("buys", last(uptick, ignorenulls=True).over(cumulative_window))
    )

    cross_block_window = Window.partitionBy(*keys).orderBy("block")
    prior_blocks_window = cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_uptick = when(price != col("opening_price"), price > col("opening_price"))
    opening_state_df = (
        within_block_df.groupBy(*block_key)
        .agg(
            F.sum("size").alias("size"),
            *(max_by(name, order_col).alias(name) for name in ("price", "buys")),
        )
        .withColumn("opening_price", F.lag("price").over(cross_block_window))
        .select(
            *block_key,
            "opening_price",
            coalesce(F.sum("size").over(prior_blocks_window), lit(0)).alias(
                "opening_volume"
            ),
            last(coalesce("buys", opening_uptick), ignorenulls=True)
            .over(prior_blocks_window)
            .alias("opening_side"),
        )
    )
    return (
        within_block_df.join(opening_state_df, block_key)
        .withColumn("start", col("opening_volume") + col("start"))
        .withColumn("buys", coalesce("buys", opening_uptick, "opening_side", lit(True)))
    )


def volume_bar_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    instruments: Collection[int] | None = None,
    sizes: Mapping[int, float] | None = None,
    bar_table: str | None = None,
    bucket_table: str | None = None,
    resume: bool = False,
    run: str | None = None,
) -> DataFrame:
    """Aggregate stored bars into volume buckets of the given sizes (default: all configured) and insert the new ones.

    A bar is never split: it is assigned to the bucket in which it starts. The ``vpin_ohlcv`` table is initialized from
    the stored buckets, and existing rows are never updated. Returns the full table, with ``inserted`` true on the added
    rows. A series whose volume overflows the decimal type is reported in ``uncut_series``.

    With ``resume``, only existing series are extended, each from the bars after its latest bucket.
    ``bar_table`` and ``bucket_table`` override the default tables, and a named ``run`` makes the load idempotent.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/bucket-load-{uuid4().hex}"
    sizes_df = spark.read.schema(BUCKET_SIZES_SCHEMA).parquet(
        f"{data_dir}/vpin_sizes.parquet"
    )
    if sizes is not None:
        if not all(0 < threshold < math.inf for threshold in sizes.values()):
            raise ValueError(f"bucket sizes must be finite and positive: {dict(sizes)}")
        sizes_df = spark.createDataFrame(
            [(vpin, float(size)) for vpin, size in sizes.items()], BUCKET_SIZES_SCHEMA
        )

    table = ensure_bucket_table(
        spark, data_dir, bucket_table or f"{out_dir}/vpin_ohlcv"
    )
    if resume:
        history_df = incremental_read(spark, data_dir, bar_table, table)
        keys = BUCKET_SERIES_KEY
    else:
        history_df = read_history(spark, data_dir, bar_table)
        keys = ["instrument"]
    if instruments is not None:
        history_df = history_df.filter(col("instrument").isin(list(instruments)))

    valid_bars_df = history_df.dropna(subset=PRICE_COLUMNS).filter(col("volume") > 0)
    totals_df = valid_bars_df.groupBy(*keys).agg(F.sum("volume").alias("total"))
    # Clamp thresholds to SMALLEST_VOLUME: at or below it, every bar gets its own bucket anyway.
    sizes_df = sizes_df.filter(col("threshold") > 0)
    sizes_df = sizes_df.withColumn(
        "threshold", greatest("threshold", lit(SMALLEST_VOLUME))
    )
    planned_df = plan_bucket_series(totals_df, sizes_df, numbered=False).checkpoint()
    skipped_df = planned_df.filter(col("reason").isNotNull())
    skipped_df.write.mode("ignore").parquet(
        resolve_load_folder(spark, f"{out_dir}/uncut_series", run)
    )
    series_df = planned_df.filter(col("reason").isNull())

    trades_df = join_skewed(
        valid_bars_df, series_df, keys, "left_semi", stored=True
    ).withColumns(
        {
            "block": to_date("epoch"),
            "price": col("close"),
            "size": col("volume").try_cast(EXACT_VOLUME_TYPE),
        }
    )
    start = col("start") * col("scale")
    threshold = col("threshold")
    fits_bigint = start.cast("double") / threshold.cast("double") < 1e18
    bucket_start = when(
        fits_bigint, count_full_buckets(start, threshold) * threshold
    ).otherwise(start - start % threshold)
    buckets_df = (
        join_skewed(
            _with_cumulative_volume_and_side(trades_df, "epoch", keys),
            series_df,
            keys,
            stored=True,
        )
        .groupBy(*BUCKET_SERIES_KEY, bucket_start)
        .agg(
            min_by("open", "epoch").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "epoch").alias("close"),
            F.sum("size").alias("volume"),
            F.sum(when(col("buys"), col("size")).otherwise(0)).alias("buy_volume"),
            F.sum(when(col("buys"), 0).otherwise(col("size"))).alias("sell_volume"),
            F.sum("trades").alias("trades"),
            F.max("epoch").alias("epoch"),
        )
        .select(
            *BUCKETS_KEY, *(col(name).cast("double") for name in BUCKET_VALUE_COLUMNS)
        )
    )
    new_buckets_df = buckets_df.join(
        read_current_rows(spark, table, BUCKETS, BUCKETS_KEY), BUCKETS_KEY, "left_anti"
    )
    write_load(
        new_buckets_df.withColumn("inserted", lit(True)), table, BUCKETS_KEY, run
    )
    return read_current_rows(
        spark, table, f"{BUCKETS}, inserted boolean", BUCKETS_KEY
    ).fillna(False, "inserted")


def tick_volume_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build full buckets of exactly equal volume from ticks, splitting each trade across the buckets it overlaps.

    A series whose volume or bucket numbers would overflow is reported in ``uncut_series``.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/tick-buckets-{uuid4().hex}"
    ticks_df = (
        spark.read.schema(TICKS_SCHEMA)
        .parquet(f"{data_dir}/ticks.parquet")
        .replace(NON_FINITE, None, TICK_DOUBLE_COLUMNS)
    )
    sizes_df = spark.read.schema(BUCKET_SIZES_SCHEMA).parquet(
        f"{data_dir}/vpin_sizes.parquet"
    )

    # Tick density is unbounded, so blocks come from a range-partitioned sort, which splits even a burst of ticks with
    # the same timestamp. Range boundaries depend on sampling, so checkpoint the ranks before using them.
    ranked_ticks_df = (
        ticks_df.filter(col("price").isNotNull() & (col("qty") > 0))
        .select("tick_id", "instrument", "ts", "price", "qty")
        .dropDuplicates(["tick_id"])
        .orderBy("instrument", "ts", "tick_id")
        .select(
            "instrument",
            "ts",
            "price",
            "qty",
            monotonically_increasing_id().alias("rank"),
        )
        .checkpoint()
        .withColumns(
            {
                "block": shiftright("rank", 16),
                "size": col("qty").try_cast(EXACT_VOLUME_TYPE),
            }
        )
    )
    planned_df = plan_bucket_series(
        ranked_ticks_df.groupBy("instrument").agg(F.sum("qty").alias("total")), sizes_df
    ).checkpoint()
    planned_df.filter(col("reason").isNotNull()).write.parquet(
        resolve_load_folder(spark, f"{out_dir}/uncut_series")
    )
    series_df = planned_df.filter(col("reason").isNull())
    trades_df = join_skewed(
        ranked_ticks_df,
        series_df.select("instrument").distinct(),
        ["instrument"],
        "left_semi",
        salt_by="rank",
    )

    start = col("start")
    end = col("start") + col("size")
    threshold = col("threshold")
    bucket_start = col("bucket_no") * threshold
    # A large trade can span many buckets, so explode in two steps to avoid building one huge array.
    split_trades_df = (
        join_skewed(
            _with_cumulative_volume_and_side(trades_df, "rank"),
            series_df,
            ["instrument"],
            salt_by="rank",
        )
        .filter(col("size") > 0)
        .withColumns({name: col(name) * col("scale") for name in ("start", "size")})
        .withColumn(
            "last_no",
            count_full_buckets(
                end - lit(SMALLEST_VOLUME).cast(EXACT_VOLUME_TYPE), threshold
            ),
        )
        .withColumn(
            "from_no",
            explode(
                sequence(
                    count_full_buckets(start, threshold), "last_no", lit(CHUNK_ROWS)
                )
            ),
        )
        .withColumn("to_no", least(col("from_no") + CHUNK_ROWS - 1, "last_no"))
        .withColumn("bucket_no", explode(sequence("from_no", "to_no")))
        .withColumn(
            "overlap",
            least(end, bucket_start + threshold) - greatest(start, bucket_start),
        )
    )
    overlap = col("overlap")
    buckets_df = split_trades_df.groupBy(*BUCKET_SERIES_KEY, "bucket_no").agg(
        F.max("ts").alias("epoch"),
        min_by("price", "rank").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", "rank").alias("close"),
        F.sum(when(col("buys"), overlap).otherwise(0))
        .cast("double")
        .alias("buy_volume"),
        F.sum(when(col("buys"), 0).otherwise(overlap))
        .cast("double")
        .alias("sell_volume"),
        F.sum(overlap.cast("double") / col("size").cast("double")).alias("trades"),
        bool_or(end >= bucket_start + threshold).alias("is_full"),
    )
    return buckets_df.filter(col("is_full")).drop("is_full")


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's p50, p90 and p99 trade size with a mergeable sketch, to help choose bucket sizes."""
    ticks_df = spark.read.schema(TICKS_SCHEMA).parquet(f"{data_dir}/ticks.parquet")
    quantiles_df = (
        ticks_df.filter((col("qty") > 0) & (col("qty") < math.inf))
        .select("tick_id", "instrument", "qty")
        .distinct()
        .groupBy("instrument")
        .agg(
            count("*").alias("tick_count"),
            percentile_approx("qty", [0.5, 0.9, 0.99], 10_000).alias("found"),
        )
    )
    quantiles = col("found")
    return quantiles_df.select(
        "instrument",
        "tick_count",
        quantiles[0].alias("p50"),
        quantiles[1].alias("p90"),
        quantiles[2].alias("p99"),
    )


def bucket_series(
    spark: SparkSession,
    data_dir: str,
    instrument: int | None = None,
    vpin: int | None = None,
    bucket_table: str | None = None,
) -> DataFrame:
    """Return the stored buckets, optionally filtered, with a per-series ``seq`` and the fill time in whole seconds."""
    buckets_df = read_buckets(spark, data_dir, bucket_table)
    sizes_df = spark.read.schema(BUCKET_SIZES_SCHEMA).parquet(
        f"{data_dir}/vpin_sizes.parquet"
    )
    if instrument is not None:
        buckets_df = buckets_df.filter(col("instrument") == instrument)
    if vpin is not None:
        buckets_df = buckets_df.filter(col("vpin") == vpin)

    # Partition by day to avoid sorting a whole series. Each day continues from the prior days' count and last epoch.
    dated_df = buckets_df.withColumn("day", to_date("epoch"))
    cross_day_window = Window.partitionBy(*BUCKET_SERIES_KEY).orderBy("day")
    day_offsets_df = (
        dated_df.groupBy(*BUCKET_SERIES_KEY, "day")
        .agg(count("*").alias("buckets"), F.max("epoch").alias("last_epoch"))
        .select(
            *BUCKET_SERIES_KEY,
            "day",
            (F.sum("buckets").over(cross_day_window) - col("buckets")).alias(
                "buckets_before"
            ),
            F.lag("last_epoch").over(cross_day_window).alias("epoch_before"),
        )
    )
    day_window = Window.partitionBy(*BUCKET_SERIES_KEY, "day").orderBy("epoch")
    opened_at = coalesce(F.lag("epoch").over(day_window), "epoch_before")
    return (
        dated_df.join(day_offsets_df, [*BUCKET_SERIES_KEY, "day"])
        .withColumn("seq", col("buckets_before") + row_number().over(day_window))
        .withColumn("fill_seconds", (col("epoch") - opened_at).cast("bigint"))
        .join(sizes_df.withColumnRenamed("id", "vpin"), "vpin", "left")
        .select(*BUCKETS_KEY, *BUCKET_VALUE_COLUMNS, "threshold", "seq", "fill_seconds")
    )


def order_flow_toxicity(
    spark: SparkSession, data_dir: str, span: int = 50
) -> DataFrame:
    """Compute VPIN (absolute imbalance / volume) per series over a rolling ``span`` buckets with valid side volumes."""
    buckets_df = read_buckets(spark, data_dir)
    buy = col("buy_volume")
    sell = col("sell_volume")
    imbalance_df = buckets_df.filter(
        (buy >= 0) & (buy < math.inf) & (sell >= 0) & (sell < math.inf)
    ).select(
        *BUCKETS_KEY, (buy - sell).alias("imbalance"), (buy + sell).alias("both_sides")
    )

    # The window is partitioned into chunks. Each chunk's last rows are replicated into the next one as lookback.
    own_chunk = floor(col("seq") / CHUNK_ROWS)
    last_chunk = floor((col("seq") + span - 1) / CHUNK_ROWS)
    rolling_window = (
        Window.partitionBy(*BUCKET_SERIES_KEY, "chunk")
        .orderBy("seq")
        .rowsBetween(1 - span, Window.currentRow)
    )
    imbalance_ratio = try_divide(
        F.sum(F.abs("imbalance")).over(rolling_window),
        F.sum("both_sides").over(rolling_window),
    )
    return (
        with_row_numbers(imbalance_df, BUCKET_SERIES_KEY)
        .withColumn("chunk", explode(sequence(own_chunk, last_chunk)))
        .withColumn("toxicity", when(col("seq") >= span, imbalance_ratio))
        .filter(col("chunk") == own_chunk)
        .select(*BUCKETS_KEY, "imbalance", "toxicity")
    )


def bucket_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instrument's latest trade and latest two-sided quote as of each bucket's close.

    The as-of join unions ticks and buckets into one series, so its cost is linear regardless of how old the match is.
    """
    buckets_df = read_buckets(spark, data_dir)
    ticks_df = (
        spark.read.schema(TICKS_SCHEMA)
        .parquet(f"{data_dir}/ticks.parquet")
        .replace(NON_FINITE, None, TICK_DOUBLE_COLUMNS)
    )

    last_epochs_df = buckets_df.groupBy("instrument").agg(
        F.max("epoch").alias("last_epoch")
    )
    filtered_ticks_df = join_skewed(
        ticks_df, last_epochs_df, ["instrument"], salt_by="tick_id"
    ).filter(col("ts") <= col("last_epoch"))

    trade_id = when(col("price").isNotNull(), col("tick_id"))
    quote_id = when(col("bid").isNotNull() & col("ask").isNotNull(), col("tick_id"))
    latest_per_ts_df = filtered_ticks_df.groupBy(
        "instrument", col("ts").alias("epoch")
    ).agg(
        max_by("price", trade_id).alias("tick_price"),
        max_by("bid", quote_id).alias("tick_bid"),
        max_by("ask", quote_id).alias("tick_ask"),
    )
    unioned_df = buckets_df.select(*BUCKETS_KEY).unionByName(
        latest_per_ts_df, allowMissingColumns=True
    )

    as_of_columns = {
        "last_price": col("tick_price"),
        "last_ts": when(col("tick_price").isNotNull(), col("epoch")),
        "bid": col("tick_bid"),
        "ask": col("tick_ask"),
        "quote_ts": when(col("tick_bid").isNotNull(), col("epoch")),
    }
    # Ticks have a null vpin and nulls sort first, so a bucket sorts after ticks with the same timestamp. Ticks are far
    # denser than bars, so use 15-minute blocks.
    binned_df = unioned_df.withColumn(
        "quarter_hour", bin_number(col("epoch"), 15 * MINUTE)
    )
    matched_df = with_previous_values(
        binned_df, ["instrument"], "quarter_hour", ["epoch", "vpin"], as_of_columns
    )
    return matched_df.filter(col("vpin").isNotNull()).select(
        *BUCKETS_KEY, *as_of_columns
    )


def bucket_mode_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bucket_table: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Append the latest mode values of each bucket's trailing closes to ``bucket_modes``, and return the table.

    Each run resumes after the latest written row of each series and gives the same result as a single full run.
    Buckets have no quotes, so ``ask``, ``bid`` and ``last`` are null.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/bucket-modes-{uuid4().hex}"
    buckets_df = read_buckets(spark, data_dir, bucket_table)
    sizes_df = spark.read.schema(BUCKET_SIZES_SCHEMA).parquet(
        f"{data_dir}/vpin_sizes.parquet"
    )

    lag = when(col("threshold") == LARGE_BUCKET_VOLUME, LARGE_BUCKET_LAG).otherwise(
        DEFAULT_LAG
    )
    series_df = (
        buckets_df.filter(col("close").isNotNull())
        .drop("buy_volume", "sell_volume")
        .join(sizes_df.select(col("id").alias("vpin"), lag.alias("lag")), "vpin")
    )

    table = f"{out_dir}/bucket_modes"
    if list_finished_loads(spark, table):
        existing_df = spark.read.schema(BUCKET_MODES_SCHEMA).parquet(
            *list_finished_loads(spark, table), recursiveFileLookup=True
        )
        watermarked_df = join_skewed(
            series_df,
            existing_df.groupBy(*BUCKET_SERIES_KEY).agg(
                F.max("epoch").alias("done_until")
            ),
            BUCKET_SERIES_KEY,
            "left",
        )
        is_processed = coalesce(col("epoch") <= col("done_until"), lit(False))
        # The first new windows need the last lag - 1 processed rows as lookback.
        processed_df = with_row_numbers(
            watermarked_df.filter(is_processed),
            BUCKET_SERIES_KEY,
            newest_first=True,
            limit=DEFAULT_LAG,
        )
        lookback_df = processed_df.filter(col("seq") < col("lag")).select(
            *series_df.columns
        )
        series_df = (
            watermarked_df.filter(~is_processed)
            .select(*series_df.columns)
            .unionByName(lookback_df)
            .checkpoint()
        )

    modes_df = (
        add_trailing_modes(
            series_df, BUCKET_SERIES_KEY, "close", col("lag"), MODE_SLOTS
        )
        .withColumnsRenamed({name: f"imf_{name}" for name in MODE_COLUMNS})
        .withColumns(dict.fromkeys(QUOTE_COLUMNS, lit(None).cast("double")))
        .fillna(0, ["volume", "trades"])
        .select(*BUCKETS_KEY, *BUCKET_MODE_VALUES)
    )
    write_load(modes_df, table, BUCKETS_KEY, run)
    return read_current_rows(spark, table, BUCKET_MODES_SCHEMA, BUCKETS_KEY)
