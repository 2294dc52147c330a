"""End-to-end jobs that resample bars, apply fractional differencing (FFD) and EMD, and compute pair premiums.

Each job processes all its instruments in one run and upserts into these month-partitioned tables in its output folder:

    bars           by instrument, resolution, epoch          the six bar values, from the feed only
    ffd            by instrument, resolution, fdim, epoch    the same six values, fractionally differenced
    emd            by instrument, resolution, fdim, epoch    16 modes of the differenced close, in 64 columns
    premium_index  by both legs, resolution, epoch           premium of the futures close over spot, in percent

A one-minute feed run also merges its bars into the history table, making them visible to later runs and all readers.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import timedelta
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    try_divide,
    when,
)

from barloom.files import list_file_names
from barloom.functions.clock import MINUTE, resolution_seconds_map
from barloom.operators.fracdiff import difference_bars
from barloom.operators.modes import decompose_modes
from barloom.operators.pairs import find_exact_pairs, pair_validation_status, premiums
from barloom.operators.series import (
    join_skewed,
    with_row_numbers,
    resample,
    resample_to_resolutions,
)
from barloom.parameters import FEED_SOURCE, HISTORY_SOURCE, RESOLUTIONS, Parameters
from barloom.plans.buckets import bucket_mode_table, bucket_series, volume_bar_load
from barloom.plans.edits import replay_bar_edits
from barloom.plans.quality import RESULT_TABLES, check_result_tables, summarise_loads
from barloom.plans.upserts import (
    MERGED_HISTORY,
    daily_bar_collect,
    merge_bars,
    upsert_bars,
)
from barloom.sources.csv_files import csv_bulk_load
from barloom.sources.feed import get_latest_current_bars
from barloom.sources.feed_index import (
    indexed_symbols,
    lookback_messages,
    update_feed_index,
)
from barloom.sources.history import read_catalog, read_history, ensure_history_table
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    BARS_SCHEMA,
    BARS_KEY,
    BUCKET_VALUE_COLUMNS,
    BUCKETS,
    BUCKETS_KEY,
    EMD_SCHEMA,
    FDIM_TYPE,
    FEED_SCHEMA,
    FFD_SCHEMA,
    FFD_KEY,
    FFD_SERIES_KEY,
    HISTORY_SCHEMA,
    HISTORY_KEY,
    IMF_COLUMNS,
    NON_FINITE,
    PAIR_KEY,
    PREMIUM_SCHEMA,
    PREMIUM_KEY,
    PRICE_COLUMNS,
    VALUES,
)
from barloom.storage import (
    read_current_rows,
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
    load_number,
)
from barloom.tables import get_table_layout, find_run_load, resumed_run, write_load

BAR_SERIES_KEY = ["instrument", "resolution"]

REFRESHED_FFD_SCHEMA = f"{FFD_SCHEMA}, run_no int"
FINISHED_RUNS_SCHEMA = "run_no int, ffd_rows bigint, finished_at timestamp"


def run_instruments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    parameters: Parameters = Parameters(),
    instruments: Collection[int] | DataFrame | None = None,
    bar_table: str | None = None,
    run: str | None = None,
    catalog_table: str | None = None,
    feed_index: str | None = None,
) -> DataFrame:
    """Run the main job: upsert ``ffd`` and ``emd``, plus ``bars`` if the source is the feed. Return the run's bars.

    ``instruments`` is a collection of ids or a DataFrame with an ``instrument`` column, and defaults to all. Input that
    could not be processed is reported in ``short_series``, ``unlisted_symbols`` and, for a collection of ids,
    ``instruments_without_bars``. A restart with the same ``run`` name skips the tables already written.

    ``bar_table`` and ``catalog_table`` override the data folder's history and catalog. A one-minute feed run merges
    its bars into ``bar_table``, or else into the output folder's history table if one exists. Coarser resolutions are
    never merged into history. With a ``feed_index`` folder, the job reads only the days in its lookback window.
    """
    ensure_checkpoint_dir(spark)
    if run is not None:
        _register_run(spark, out_dir, run, repr(parameters))
    from_feed = parameters.source == FEED_SOURCE
    lookback = parameters.lookback_minutes

    def filter_instruments(df: DataFrame) -> DataFrame:
        if isinstance(instruments, DataFrame):
            return join_skewed(
                df, instruments, ["instrument"], "left_semi", salt_by=df.columns[1]
            )
        return (
            df
            if instruments is None
            else df.filter(col("instrument").isin(list(instruments)))
        )

    if from_feed:
        catalog = read_catalog(spark, data_dir, catalog_table)
        symbols = catalog.select(
            col("id").alias("instrument"), col("name").alias("symbol")
        )
        if feed_index:
            update_feed_index(spark, data_dir, feed_index)
            feed = lookback_messages(
                filter_instruments(symbols).withColumn("lookback_bars", lit(lookback)),
                feed_index,
            )
            unlisted = indexed_symbols(spark, feed_index).join(
                symbols, "symbol", "left_anti"
            )
        else:
            feed = spark.read.schema(FEED_SCHEMA).parquet(
                f"{data_dir}/feed_bars.parquet"
            )
            unlisted = (
                feed.join(symbols, "symbol", "left_anti")
                .groupBy("symbol")
                .agg(count("*").alias("messages"))
            )
        unlisted.write.mode("ignore").parquet(
            resolve_load_folder(spark, f"{out_dir}/unlisted_symbols", run)
        )
        bars = _fetch_bars(feed, filter_instruments(symbols), parameters).checkpoint()
        valid_bars = bars.dropna(subset=PRICE_COLUMNS)
        write_load(valid_bars, f"{out_dir}/bars", BARS_KEY, run)
        history_table = bar_table or f"{out_dir}/ohlcvt"
        has_history = bar_table or list_file_names(
            spark, f"{history_table}{{,.parquet}}"
        )
        if (
            parameters.seconds == MINUTE
            and has_history
            and history_table.rstrip("/") != f"{out_dir}/bars"
        ):
            merge_bars(
                valid_bars, ensure_history_table(spark, data_dir, history_table), run
            )
    else:
        minute_bars = filter_instruments(read_history(spark, data_dir, bar_table))
        if lookback is not None:
            minute_bars = with_row_numbers(
                minute_bars, ["instrument"], newest_first=True, limit=lookback
            )
        resampled = resample(minute_bars, ["instrument"], parameters.seconds)
        bars = resampled.withColumn(
            "resolution", lit(parameters.resolution)
        ).checkpoint()

    differenced = difference_bars(
        bars, BAR_SERIES_KEY, parameters.seconds, [parameters.fdim], parameters.thresh
    )
    closes = _upsert_ffd_and_emd(
        differenced, out_dir, run, parameters.max_modes, lookback
    )

    bar_counts = bars.groupBy(*BAR_SERIES_KEY).agg(count("*").alias("bar_count"))
    short_series = bar_counts.join(
        closes.select(*BAR_SERIES_KEY).distinct(), BAR_SERIES_KEY, "left_anti"
    )
    short_series.write.mode("ignore").parquet(
        resolve_load_folder(spark, f"{out_dir}/short_series", run)
    )
    if isinstance(instruments, Collection):
        requested = spark.createDataFrame(
            [(instrument,) for instrument in set(instruments)], "instrument bigint"
        )
        without_bars = requested.join(bar_counts, "instrument", "left_anti")
        without_bars.write.parquet(
            resolve_load_folder(spark, f"{out_dir}/instruments_without_bars")
        )
    return bars


def _fetch_bars(
    feed: DataFrame, symbols: DataFrame, parameters: Parameters
) -> DataFrame:
    """Return the feed's lookback window for each ``instrument`` and ``symbol``, resampled to the run's resolution."""
    messages = feed.replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS).join(
        symbols, "symbol", "left_semi"
    )
    minute_bars = get_latest_current_bars(
        messages, ["symbol"], parameters.lookback_minutes
    )
    # The bars are already partitioned by day and bins never span days, so also grouping by day avoids a shuffle.
    return (
        resample(minute_bars, ["symbol", "day"], parameters.seconds)
        .join(symbols, "symbol")
        .select(
            "instrument",
            lit(parameters.resolution).alias("resolution"),
            "epoch",
            *VALUES,
        )
    )


def _upsert_ffd_and_emd(
    differenced: DataFrame,
    out_dir: str,
    run: str | None,
    max_modes: int,
    max_series_length: int | None = None,
) -> DataFrame:
    """Upsert ``ffd``, decompose the written closes into ``emd``, and return those closes."""
    spark = differenced.sparkSession
    ffd_load = write_load(differenced, f"{out_dir}/ffd", FFD_KEY, run)
    # On a late restart the load may already be compacted and expired, in which case the closes are recomputed.
    if list_file_names(spark, ffd_load):
        differenced = spark.read.schema(FFD_SCHEMA).parquet(ffd_load)
    closes = differenced.select(*FFD_KEY, "close")

    if not find_run_load(spark, f"{out_dir}/emd", run):
        modes = decompose_modes(
            closes, FFD_SERIES_KEY, max_modes, longest=max_series_length
        ).drop("close")
        write_load(modes, f"{out_dir}/emd", FFD_KEY, run)
    return closes


def _register_run(spark: SparkSession, out_dir: str, run: str, settings: str) -> None:
    """Record a named run's settings in ``run_settings``; raise ``ValueError`` if it resumes with different ones."""
    settings_dir = resolve_load_folder(spark, f"{out_dir}/run_settings", run)
    if settings_dir not in list_finished_loads(spark, f"{out_dir}/run_settings"):
        spark.range(1, numPartitions=1).select(lit(settings)).write.text(settings_dir)
    elif (stored_settings := spark.read.text(settings_dir).first()[0]) != settings:
        raise ValueError(
            f"run {run!r} was begun with {stored_settings}; give a new name to a run with {settings}"
        )


def run_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    parameters: Parameters = Parameters(),
    pairs: DataFrame | None = None,
    bar_table: str | None = None,
    feed_index: str | None = None,
) -> None:
    """Run the main job for both legs of the given instrument id pairs, and upsert their ``premium_index``.

    ``pairs`` defaults to all exact name matches in the catalog. Both legs are processed even if the pair is invalid.
    The premium does not depend on either leg's differenced series, but the names must pass pair validation. Pairs
    that fail validation, or have no bars for a leg, are reported in ``skipped_pairs``.
    """
    ensure_checkpoint_dir(spark)
    catalog = read_catalog(spark, data_dir)
    if pairs is None:
        pair_statuses = find_exact_pairs(catalog).withColumn("verdict", lit("valid"))
    else:
        spots = catalog.select(
            col("id").alias("spot_instrument"), col("name").alias("spot_name")
        )
        futures = catalog.select(
            col("id").alias("futures_instrument"), col("name").alias("futures_name")
        )
        spot_name = col("spot_name")
        futures_name = col("futures_name")
        is_unlisted = spot_name.isNull() | futures_name.isNull()
        pair_statuses = (
            pairs.select(*PAIR_KEY)
            .distinct()
            .join(spots, "spot_instrument", "left")
            .join(futures, "futures_instrument", "left")
            .withColumn(
                "verdict",
                when(is_unlisted, "unlisted").otherwise(
                    pair_validation_status(spot_name, futures_name)
                ),
            )
        )
    pair_statuses = pair_statuses.select(*PAIR_KEY, "verdict").checkpoint()

    legs = pair_statuses.select(explode(array(*PAIR_KEY)).alias("instrument"))
    bars = run_instruments(
        spark, data_dir, out_dir, parameters, legs, bar_table, feed_index=feed_index
    )

    pair_premiums = premiums(
        bars, pair_statuses.filter(col("verdict") == "valid")
    ).select(*PREMIUM_KEY, "premium_index")
    write_load(pair_premiums, f"{out_dir}/premium_index", PREMIUM_KEY)

    legs_with_bars = bars.select("instrument", lit(True).alias("has_bars")).distinct()
    spot_missing = col("has_spot").isNull()
    futures_missing = col("has_futures").isNull()
    # Most catalog pairs have no bars for either leg, so report that case only for explicitly requested pairs.
    skip_reason = (
        when(col("verdict") != "valid", col("verdict"))
        .when(spot_missing & futures_missing, None if pairs is None else "no_bars")
        .when(spot_missing, "no_spot_bars")
        .when(futures_missing, "no_futures_bars")
    )
    skipped_pairs = (
        pair_statuses.join(
            legs_with_bars.toDF("spot_instrument", "has_spot"),
            "spot_instrument",
            "left",
        )
        .join(
            legs_with_bars.toDF("futures_instrument", "has_futures"),
            "futures_instrument",
            "left",
        )
        .select(*PAIR_KEY, skip_reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    skipped_pairs.write.parquet(resolve_load_folder(spark, f"{out_dir}/skipped_pairs"))


def feed_instrument_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main job on the feed's last week of one-minute bars, and return each stored bar with its mode totals.

    ``mode_count`` and ``mode_sum`` are the count and sum of a row's modes; the sum reconstructs ``ffd_close``.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/feed-flow-{uuid4().hex}"
    parameters = Parameters()
    run_instruments(spark, data_dir, out_dir, parameters)

    matches_fdim = col("fdim") == lit(parameters.fdim).cast(FDIM_TYPE)
    bars = read_current_rows(spark, f"{out_dir}/bars", BARS_SCHEMA, BARS_KEY).filter(
        col("resolution") == parameters.resolution
    )
    differenced = read_current_rows(
        spark, f"{out_dir}/ffd", FFD_SCHEMA, FFD_KEY
    ).filter(matches_fdim)
    modes = read_current_rows(spark, f"{out_dir}/emd", EMD_SCHEMA, FFD_KEY).filter(
        matches_fdim
    )
    return (
        bars.join(
            differenced.select(*BARS_KEY, col("close").alias("ffd_close")),
            BARS_KEY,
            "left",
        )
        .join(_aggregate_modes(modes), BARS_KEY, "left")
        .select(
            "instrument", "epoch", *PRICE_COLUMNS, "ffd_close", "mode_count", "mode_sum"
        )
    )


def history_instrument_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bar_table: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Run the main job on all history at five-minute resolution, and return the ``ffd`` rows with their mode totals."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/history-flow-{uuid4().hex}"
    parameters = Parameters("5Min", HISTORY_SOURCE)
    run_instruments(spark, data_dir, out_dir, parameters, bar_table=bar_table, run=run)

    matches_params = (col("resolution") == parameters.resolution) & (
        col("fdim") == lit(parameters.fdim).cast(FDIM_TYPE)
    )
    differenced = read_current_rows(
        spark, f"{out_dir}/ffd", FFD_SCHEMA, FFD_KEY
    ).filter(matches_params)
    modes = read_current_rows(spark, f"{out_dir}/emd", EMD_SCHEMA, FFD_KEY).filter(
        matches_params
    )
    return differenced.join(_aggregate_modes(modes), FFD_KEY, "left")


def bar_store_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Bulk-load CSV files, replay edits and merge the feed into one ``ohlcvt`` table, then run the history flow on it.

    Each job reads the table as the previous job left it. After an interruption, the next call resumes without
    repeating any write, as does any call that reuses a ``run`` name. Returns each five-minute bin of the final table
    with its bar counts by last writer, its differenced close and its mode totals.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/bar-store-{uuid4().hex}"
    table = f"{out_dir}/ohlcvt"
    with resumed_run(spark, out_dir, "bar-store", run) as run_name:
        if not find_run_load(spark, f"{out_dir}/loaded_files", f"{run_name}-files"):
            csv_bulk_load(spark, data_dir, out_dir, run=f"{run_name}-files")
        if not find_run_load(spark, table, f"{run_name}-feed"):
            replay_bar_edits(spark, data_dir, out_dir)
            upsert_bars(spark, data_dir, out_dir, f"{run_name}-feed")
        differenced = history_instrument_flow(spark, data_dir, out_dir, table, run_name)

    # Writes replace whole rows, so only the last writer's audit column is non-null.
    audit_columns = {
        "loaded_bars": "file_name",
        "edited_bars": "last_edit_id",
        "fed_bars": "outcome",
    }
    bars = read_current_rows(
        spark,
        table,
        f"{HISTORY_SCHEMA}, file_name string, last_edit_id bigint, outcome string",
        HISTORY_KEY,
    )
    writer_counts = [
        count(column).alias(alias) for alias, column in audit_columns.items()
    ]
    unchanged_count = (count("*") - sum(map(count, audit_columns.values()))).alias(
        "kept_bars"
    )
    mode_totals = differenced.select(
        *HISTORY_KEY, col("close").alias("ffd_close"), "mode_count", "mode_sum"
    )
    return (
        resample(
            bars, ["instrument"], RESOLUTIONS["5Min"], unchanged_count, *writer_counts
        )
        .select(*HISTORY_KEY, "kept_bars", *audit_columns, "close", "volume")
        .join(mode_totals, HISTORY_KEY, "left")
    )


def feed_history_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Run the main job at one-minute resolution on the feed, which extends ``ohlcvt``, and then on that full history.

    The second run differences across the boundary between old and new bars, and overwrites the first run's results.
    Returns the bar table with each row's merge ``outcome`` and its stored differenced close.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/feed-history-{uuid4().hex}"
    table = f"{out_dir}/ohlcvt"
    parameters = Parameters()
    with resumed_run(spark, out_dir, "feed-history", run) as run_name:
        for source in (FEED_SOURCE, HISTORY_SOURCE):
            source_params = replace(parameters, source=source)
            run_instruments(
                spark,
                data_dir,
                out_dir,
                source_params,
                bar_table=table,
                run=f"{run_name}-{source}",
            )

    matches_params = (col("resolution") == parameters.resolution) & (
        col("fdim") == lit(parameters.fdim).cast(FDIM_TYPE)
    )
    differenced = read_current_rows(
        spark, f"{out_dir}/ffd", FFD_SCHEMA, FFD_KEY
    ).filter(matches_params)
    bars = read_current_rows(spark, table, MERGED_HISTORY, HISTORY_KEY).fillna(
        "kept", "outcome"
    )
    return bars.join(
        differenced.select(*HISTORY_KEY, col("close").alias("ffd_close")),
        HISTORY_KEY,
        "left",
    )


def bucket_store_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Ingest the last day's bars into ``ohlcvt``, then incrementally update ``vpin_ohlcv`` and ``bucket_modes``.

    After an interruption, the next call resumes without repeating any write. Returns every bucket with its position in
    its series, whether a job ``inserted`` it, and the count and sum of its stored mode values.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/bucket-store-{uuid4().hex}"
    bar_table = f"{out_dir}/ohlcvt"
    bucket_table = f"{out_dir}/vpin_ohlcv"
    with resumed_run(spark, out_dir, "bucket-store", run) as run_name:
        if not find_run_load(spark, bucket_table, run_name):
            daily_bar_collect(
                spark, data_dir, out_dir, bar_table=bar_table, run=run_name
            )
            volume_bar_load(
                spark, data_dir, out_dir, bar_table=bar_table, resume=True, run=run_name
            )
        modes = bucket_mode_table(spark, data_dir, out_dir, bucket_table, run_name)

    insert_flags = read_current_rows(
        spark, bucket_table, f"{BUCKETS}, inserted boolean", BUCKETS_KEY
    ).drop(*BUCKET_VALUE_COLUMNS)
    imf_columns = [name for name in modes.columns if name.startswith("imf_imf_")]
    return (
        bucket_series(spark, data_dir, bucket_table=bucket_table)
        .drop("threshold")
        .join(insert_flags.filter(col("inserted")), BUCKETS_KEY, "left")
        .fillna(False, "inserted")
        .join(_aggregate_modes(modes, BUCKETS_KEY, imf_columns), BUCKETS_KEY, "left")
    )


def _aggregate_modes(
    modes: DataFrame, key: list[str] = FFD_KEY, imf_columns: list[str] = IMF_COLUMNS
) -> DataFrame:
    """Return the count and sum of each row's modes. Below the mode limit, the sum reconstructs the input signal."""
    return modes.select(
        *key,
        sum(col(name).isNotNull().cast("int") for name in imf_columns).alias(
            "mode_count"
        ),
        sum(coalesce(name, lit(0.0)) for name in imf_columns).alias("mode_sum"),
    )


def pair_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pair job on five-minute feed bars, and return each premium with the differenced closes of both legs."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/pair-flow-{uuid4().hex}"
    parameters = Parameters("5Min")
    run_pairs(spark, data_dir, out_dir, parameters)

    pair_premiums = read_current_rows(
        spark, f"{out_dir}/premium_index", PREMIUM_SCHEMA, PREMIUM_KEY
    )
    closes = (
        read_current_rows(spark, f"{out_dir}/ffd", FFD_SCHEMA, FFD_KEY)
        .filter(col("fdim") == lit(parameters.fdim).cast(FDIM_TYPE))
        .select(*BARS_KEY, "close")
    )
    spot = closes.withColumnsRenamed(
        {"instrument": "spot_instrument", "close": "spot_ffd_close"}
    )
    futures = closes.withColumnsRenamed(
        {"instrument": "futures_instrument", "close": "futures_ffd_close"}
    )
    return (
        pair_premiums.join(spot, ["spot_instrument", "resolution", "epoch"], "left")
        .join(futures, ["futures_instrument", "resolution", "epoch"], "left")
        .select(*PREMIUM_KEY, "premium_index", "spot_ffd_close", "futures_ffd_close")
    )


def universe_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: str | None = None,
    resolutions: Collection[str] = tuple(RESOLUTIONS),
    parameters: Parameters = Parameters(),
    bar_table: str | None = None,
) -> DataFrame:
    """Backfill and validate ``ffd``, ``emd`` and ``premium_index`` from all history, and return row counts per series.

    Only the differencing order, threshold and mode limit of ``parameters`` apply. A restart with the same ``run`` name
    skips completed writes and computes the rest from the same staged bars; it fails if the parameters differ. Without
    a run name, every call starts a new backfill.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/backfill-{uuid4().hex}"
    if run is not None:
        _register_run(spark, out_dir, run, f"{parameters} at {sorted(resolutions)}")
    history = read_history(spark, data_dir, bar_table)
    catalog = read_catalog(spark, data_dir)

    staging_dir = resolve_load_folder(spark, f"{out_dir}/staged_bars", run)
    resample_to_resolutions(history, ["instrument"], resolutions).write.mode(
        "ignore"
    ).parquet(staging_dir)
    bars = spark.read.schema(BARS_SCHEMA).parquet(staging_dir)

    pair_premiums = premiums(bars, find_exact_pairs(catalog)).select(
        *PREMIUM_KEY, "premium_index"
    )
    write_load(pair_premiums, f"{out_dir}/premium_index", PREMIUM_KEY, run)

    # Only bars with no null prices yield differenced rows, so these counts also bound the series length for EMD.
    has_prices = reduce(and_, (col(name).isNotNull() for name in PRICE_COLUMNS))
    bar_counts = (
        bars.groupBy(*BAR_SERIES_KEY)
        .agg(count_if(has_prices).alias("bar_rows"))
        .checkpoint()
    )
    max_series_length = bar_counts.agg(F.max("bar_rows")).first()[0]

    seconds = resolution_seconds_map()[col("resolution")]
    differenced = difference_bars(
        bars, BAR_SERIES_KEY, seconds, [parameters.fdim], parameters.thresh
    )
    _upsert_ffd_and_emd(
        differenced, out_dir, run, parameters.max_modes, max_series_length
    )

    load_summaries, table_summaries = {}, {}
    for name in RESULT_TABLES:
        table = f"{out_dir}/{name}"
        loads = list_finished_loads(spark, table)
        load_summaries[name] = summarise_loads(spark, table, loads[-1:]).checkpoint()
        table_summaries[name] = _add_retained_rows(load_summaries[name], table, loads)
    check_result_tables(spark, data_dir, out_dir, summaries=load_summaries)

    matches_fdim = col("fdim") == lit(parameters.fdim).cast(FDIM_TYPE)
    row_count = F.sum("live_rows")
    span_seconds = (F.max("last_epoch") - F.min("first_epoch")).cast("bigint")
    ffd_counts = (
        table_summaries["ffd"]
        .filter(matches_fdim)
        .groupBy(*BAR_SERIES_KEY)
        .agg(row_count.alias("ffd_rows"))
    )
    emd_counts = (
        table_summaries["emd"]
        .filter(matches_fdim)
        .groupBy(*BAR_SERIES_KEY)
        .agg(
            row_count.alias("emd_rows"),
            try_divide(row_count, span_seconds).alias("sample_rate"),
        )
    )
    premium_counts = (
        table_summaries["premium_index"]
        .groupBy(col("futures_instrument").alias("instrument"), "resolution")
        .agg(row_count.alias("premium_rows"))
    )
    return (
        bar_counts.join(ffd_counts, BAR_SERIES_KEY, "left")
        .join(emd_counts, BAR_SERIES_KEY, "left")
        .join(premium_counts, BAR_SERIES_KEY, "left")
        .fillna(0, ["ffd_rows", "emd_rows", "premium_rows"])
    )


def _add_retained_rows(summary: DataFrame, table: str, loads: list[str]) -> DataFrame:
    """Union the latest load's summary with one entry for each row of earlier ``loads`` that it did not overwrite."""
    spark, (schema, key) = summary.sparkSession, get_table_layout(table)
    *earlier_loads, latest_load = loads
    retained = (
        read_current_rows(
            spark,
            table,
            schema,
            key,
            before=max(map(load_number, earlier_loads), default=0) + 1,
        )
        .join(spark.read.schema(schema).parquet(latest_load), key, "left_anti")
        .withColumns(
            {
                "live_rows": lit(1),
                "first_epoch": col("epoch"),
                "last_epoch": col("epoch"),
            }
        )
    )
    columns = [*key[:-1], "live_rows", "first_epoch", "last_epoch"]
    return summary.select(*columns).unionByName(retained.select(*columns))


def refresh_bars(
    feed: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    run_no: int,
    parameters: Parameters = Parameters(),
) -> DataFrame:
    """Stage the run's bars in the output folder, then upsert and return them. This is the first step of ``refresh``."""
    if parameters.source != FEED_SOURCE:
        raise ValueError(
            "a refresh reads the feed; use run_instruments for the stored history"
        )
    spark = feed.sparkSession
    run = f"refresh-{run_no}"
    _register_run(spark, out_dir, run, repr(parameters))
    staging_dir = resolve_load_folder(spark, f"{out_dir}/staged_bars", run)
    if staging_dir not in list_finished_loads(spark, f"{out_dir}/staged_bars"):
        symbols = catalog.select(
            col("id").alias("instrument"), col("name").alias("symbol")
        )
        _fetch_bars(feed, symbols, parameters).write.parquet(staging_dir)

    bars = spark.read.schema(BARS_SCHEMA).parquet(staging_dir)
    write_load(bars.dropna(subset=PRICE_COLUMNS), f"{out_dir}/bars", BARS_KEY, run)
    return bars


def refresh(
    feed: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    run_no: int,
    parameters: Parameters = Parameters(),
) -> None:
    """Upsert ``bars`` and ``ffd`` from the messages received so far, and record the scheduled run in ``finished_runs``.

    Lookback windows overlap, so late and corrected bars overwrite earlier results. Each table is written once per run
    number, from bars that are staged first. This makes a run idempotent: it can be interrupted at any point and
    restarted with the same result, even after more messages have arrived.
    """
    spark = feed.sparkSession
    run = f"refresh-{run_no}"
    bars = refresh_bars(feed, catalog, out_dir, run_no, parameters)

    differenced = difference_bars(
        bars, BAR_SERIES_KEY, parameters.seconds, [parameters.fdim], parameters.thresh
    )
    ffd_load = write_load(
        differenced.withColumn("run_no", lit(run_no)), f"{out_dir}/ffd", FFD_KEY, run
    )

    written_rows = spark.read.schema(FFD_SCHEMA).parquet(ffd_load)
    run_record = written_rows.select(
        lit(run_no).alias("run_no"),
        count("*").alias("ffd_rows"),
        current_timestamp().alias("finished_at"),
    )
    run_record.write.mode("ignore").parquet(
        resolve_load_folder(spark, f"{out_dir}/finished_runs", run)
    )


def scheduled_refresh_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the last two runs of a twelve-hourly ``refresh`` with a one-day lookback; return the differenced closes.

    The second run stops after writing its bars and is then restarted, simulating recovery from an application failure.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/refresh-{uuid4().hex}"
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")
    catalog = read_catalog(spark, data_dir)
    parameters = Parameters(lookback=1_440)

    first_run_at = feed.agg(F.max("received_at") - timedelta(hours=12)).scalar()
    refresh(
        feed.filter(col("received_at") <= first_run_at), catalog, out_dir, 1, parameters
    )
    refresh_bars(feed, catalog, out_dir, 2, parameters)
    refresh(feed, catalog, out_dir, 2, parameters)

    differenced = read_current_rows(
        spark, f"{out_dir}/ffd", REFRESHED_FFD_SCHEMA, FFD_KEY
    )
    return differenced.select(
        "instrument", "epoch", col("close").alias("ffd_close"), "run_no"
    )
