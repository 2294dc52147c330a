"""Data quality checks: integrity constraints, bar validation, and reconciliation of the feed with the history."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnan,
    least,
    lit,
    struct,
    substring,
    to_date,
    when,
    window,
)

from barloom.functions.clock import DAY, MINUTE, bin_number, bin_start
from barloom.parameters import RESOLUTIONS
from barloom.sources.feed import current_bars
from barloom.sources.history import read_raw_table, read_catalog, read_history
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    BUCKET_SIZES_SCHEMA,
    BUCKETS,
    BUCKETS_KEY,
    EDITS_SCHEMA,
    EXCHANGES_SCHEMA,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    HISTORY_KEY,
    INSTRUMENTS_SCHEMA,
    NON_FINITE,
    TICKS_SCHEMA,
    VALUES,
    WRITABLE_INPUTS,
)
from barloom.storage import (
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
)
from barloom.tables import any_null, get_table_layout

RESULT_TABLES = ["ffd", "emd", "premium_index"]


def _make_raw_table_reader(
    spark: SparkSession, data_dir: str, bar_table: str | None, bucket_table: str | None
) -> Callable[[str, str], DataFrame]:
    """Return a function that reads an input table by name and schema, without cleaning it.

    If given, ``bar_table`` and ``bucket_table`` are read in place of ``ohlcvt`` and ``vpin_ohlcv``.
    """
    table_paths = {"ohlcvt": bar_table, "vpin_ohlcv": bucket_table}

    def read_table(table: str, schema: str) -> DataFrame:
        if table in WRITABLE_INPUTS:
            return read_raw_table(spark, data_dir, table, table_paths.get(table))
        return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")

    return read_table


def key_repeats(
    spark: SparkSession,
    data_dir: str,
    bar_table: str | None = None,
    bucket_table: str | None = None,
) -> DataFrame:
    """Count duplicates for each declared unique key and for the deduplication keys of the feed and tick logs."""
    unique_keys = [
        ("exchanges", EXCHANGES_SCHEMA, ["id"]),
        ("instruments", INSTRUMENTS_SCHEMA, ["id"]),
        ("instruments", INSTRUMENTS_SCHEMA, ["exchange_id", "name"]),
        ("ohlcvt", HISTORY_SCHEMA, HISTORY_KEY),
        ("vpin_ohlcv", BUCKETS, BUCKETS_KEY),
        ("feed_bars", FEED_SCHEMA, ["symbol", "epoch"]),
        ("ticks", TICKS_SCHEMA, ["tick_id"]),
    ]
    read_table = _make_raw_table_reader(spark, data_dir, bar_table, bucket_table)
    results = []
    for table, schema, key in unique_keys:
        rows_per_key = read_table(table, schema).groupBy(*key).count()
        results.append(
            rows_per_key.select(
                lit(table).alias("table_name"),
                lit(",".join(key)).alias("key_columns"),
                coalesce(F.sum("count"), lit(0)).alias("row_count"),
                count("*").alias("key_count"),
                count_if(col("count") > 1).alias("repeated_keys"),
                coalesce(F.max("count"), lit(0)).alias("most_rows"),
            )
        )
    return reduce(DataFrame.unionByName, results)


def orphan_references(
    spark: SparkSession,
    data_dir: str,
    bar_table: str | None = None,
    bucket_table: str | None = None,
) -> DataFrame:
    """Find foreign key values that reference a nonexistent exchange, instrument, symbol or bucket size.

    Rows are aggregated by foreign key before the join, so high-volume instruments do not skew it.
    """
    catalog = read_catalog(spark, data_dir)
    exchanges = spark.read.schema(EXCHANGES_SCHEMA).parquet(
        f"{data_dir}/exchanges.parquet"
    )
    bucket_sizes = spark.read.schema(BUCKET_SIZES_SCHEMA).parquet(
        f"{data_dir}/vpin_sizes.parquet"
    )
    foreign_keys = [
        ("instruments", INSTRUMENTS_SCHEMA, "exchange_id", exchanges.select("id")),
        ("vpin_ohlcv", BUCKETS, "vpin", bucket_sizes.select("id")),
        ("ohlcvt", HISTORY_SCHEMA, "instrument", catalog.select("id")),
        ("vpin_ohlcv", BUCKETS, "instrument", catalog.select("id")),
        ("ticks", TICKS_SCHEMA, "instrument", catalog.select("id")),
        ("bar_edits", EDITS_SCHEMA, "instrument", catalog.select("id")),
        ("feed_bars", FEED_SCHEMA, "symbol", catalog.select("name")),
    ]
    read_table = _make_raw_table_reader(spark, data_dir, bar_table, bucket_table)
    results = []
    for table, schema, column, parent_keys in foreign_keys:
        child_rows = read_table(table, schema).filter(col(column).isNotNull())
        orphans = (
            child_rows.groupBy(column)
            .count()
            .join(parent_keys.toDF(column), column, "left_anti")
        )
        results.append(
            orphans.select(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                col(column).cast("string").alias("missing_value"),
                col("count").alias("row_count"),
            )
        )
    return reduce(DataFrame.unionByName, results)


def missing_values(
    spark: SparkSession,
    data_dir: str,
    bar_table: str | None = None,
    bucket_table: str | None = None,
) -> DataFrame:
    """Count nulls per bar table and value column, plus the NaNs, infinities and zeros that NOT NULL would allow."""
    count_exprs = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(isnan(name) | col(name).isin(math.inf, -math.inf)).alias(
                "non_finite_count"
            ),
            count_if(col(name) == 0).alias("zero_count"),
        )
        for name in VALUES
    ]
    read_table = _make_raw_table_reader(spark, data_dir, bar_table, bucket_table)
    results = []
    for table, schema in [
        ("feed_bars", FEED_SCHEMA),
        ("ohlcvt", HISTORY_SCHEMA),
        ("vpin_ohlcv", BUCKETS),
    ]:
        bars = read_table(table, schema)
        column_counts = bars.agg(array(*count_exprs).alias("counts"))
        results.append(
            column_counts.select(lit(table).alias("table_name"), inline("counts"))
        )
    return reduce(DataFrame.unionByName, results)


def summarise_loads(spark: SparkSession, table: str, loads: list[str]) -> DataFrame:
    """Summarise the given loads of a result table in a single scan, with one row per series (the key without epoch).

    ``row_count``, ``repeated_keys`` and ``unfilled_keys`` are computed on each load as written, before merging.
    ``live_rows``, ``first_epoch`` and ``last_epoch`` exclude rows marked as ``deleted``.
    """
    schema, key = get_table_layout(table)
    reader = spark.read.schema(f"{schema}, deleted boolean, load string")
    raw_rows = (
        reader.option("basePath", table).parquet(*loads) if loads else reader.parquet()
    )
    load_number = substring("load", 1, 10).cast("bigint")
    live_epoch = when(col("live") > 0, col("epoch"))
    return (
        raw_rows.groupBy(load_number, *key)
        .agg(
            count("*").alias("count"),
            count_if(~col("deleted").eqNullSafe(True)).alias("live"),
        )
        .groupBy(*key[:-1])
        .agg(
            F.sum("count").alias("row_count"),
            count_if(col("count") > 1).alias("repeated_keys"),
            F.sum(when(any_null(key), col("count"))).alias("unfilled_keys"),
            F.sum("live").alias("live_rows"),
            F.min(live_epoch).alias("first_epoch"),
            F.max(live_epoch).alias("last_epoch"),
        )
    )


def check_result_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    latest_only: bool = False,
    summaries: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate ``ffd``, ``emd`` and ``premium_index``, and write the violation counts to ``constraint_violations``.

    Each load is checked as written, since merging loads would hide duplicate keys. Duplicate keys, null keys and
    unknown resolutions raise ``ValueError``. Instruments missing from the catalog are only reported, as the history
    may contain them.

    A job validating its own output can pass ``latest_only`` so that the cost does not grow with earlier runs. If it
    has already run ``summarise_loads``, it can pass ``summaries``, keyed by table name, to avoid rereading the tables.
    """
    catalog = read_catalog(spark, data_dir)

    results = []
    for table in RESULT_TABLES:
        if summaries:
            summary = summaries[table]
        else:
            loads = list_finished_loads(spark, f"{out_dir}/{table}")
            summary = summarise_loads(
                spark, f"{out_dir}/{table}", loads[-1:] if latest_only else loads
            )
        instrument_columns = [
            name for name in summary.columns if name.endswith("instrument")
        ]
        is_unlisted = any_null([f"listed_{name}" for name in instrument_columns])
        is_unknown_resolution = col("resolution").isNull() | ~col("resolution").isin(
            *RESOLUTIONS
        )

        for name in instrument_columns:
            catalog_ids = catalog.select(col("id").alias(f"listed_{name}"))
            summary = summary.join(
                catalog_ids, col(name) == col(f"listed_{name}"), "left"
            )
        results.append(
            summary.select(
                lit(table).alias("table_name"),
                *(
                    F.sum(name).alias(name)
                    for name in ("row_count", "repeated_keys", "unfilled_keys")
                ),
                F.sum(when(is_unlisted, col("row_count"))).alias(
                    "unlisted_instruments"
                ),
                F.sum(when(is_unknown_resolution, col("row_count"))).alias(
                    "unknown_resolutions"
                ),
            )
        )
    report = reduce(DataFrame.unionByName, results).fillna(0)
    report_dir = resolve_load_folder(spark, f"{out_dir}/constraint_violations")
    report.write.parquet(report_dir)

    report = spark.read.schema(report.schema).parquet(report_dir)
    violations = report.filter(
        greatest("repeated_keys", "unfilled_keys", "unknown_resolutions") > 0
    ).collect()
    if violations:
        raise ValueError(f"tables in {out_dir} break their constraints: {violations}")
    return report


def bar_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the feed's current bars and return the invalid ones, with a flag for each check.

    Each run validates the whole feed and writes a new load of ``screened_bars``, partitioned into ``table=clean`` and
    ``table=quarantine``. A single write produces both partitions, so every bar is in exactly one. Zero and negative
    prices are valid, since rates can cross zero.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/bar-quarantine-{uuid4().hex}"
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    listed_symbols = catalog.select(
        col("name").alias("symbol"), lit(True).alias("is_listed")
    ).distinct()
    error_flags = {
        "unlisted": col("is_listed").isNull(),
        "off_minute": col("epoch") != window("epoch", "1 minute").start,
        "incomplete": reduce(or_, (col(name).isNull() for name in VALUES)),
        "bad_range": (col("high") < greatest("low", "open", "close"))
        | (col("low") > least("open", "close")),
        "negative_size": (col("volume") < 0) | (col("trades") < 0),
    }
    flagged_bars = (
        current_bars(feed, ["symbol"])
        .join(listed_symbols, "symbol", "left")
        .withColumns(error_flags)
        .fillna(False, list(error_flags))
        .withColumn(
            "table", when(greatest(*error_flags), "quarantine").otherwise("clean")
        )
        .drop("is_listed")
    )
    load_dir = resolve_load_folder(spark, f"{out_dir}/screened_bars")
    flagged_bars.write.partitionBy("table").parquet(load_dir)

    saved_bars = spark.read.schema(flagged_bars.schema).parquet(load_dir)
    return saved_bars.filter(col("table") == "quarantine").select(
        "symbol", "epoch", "msg_id", *error_flags
    )


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between each instrument's stored closes and count the missing minutes that the feed could backfill."""
    history = read_history(spark, data_dir)
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    messages = feed.join(
        catalog.select(col("id").alias("instrument"), col("name").alias("symbol")),
        "symbol",
    )
    day = bin_number(col("epoch"), DAY).alias("day")
    minute = bin_number(col("epoch"), MINUTE).alias("minute")
    stored_minutes = (
        history.dropna(subset="close")
        .select("instrument", day, minute)
        .withColumn("covered", col("minute"))
    )
    feed_minutes = (
        current_bars(messages, ["instrument"])
        .dropna(subset="close")
        .select("instrument", day, minute)
    )

    # For each minute in either source, find the previous stored minute in the same day, falling back to earlier days.
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    last_stored_before_day = (
        stored_minutes.unionByName(
            messages.select("instrument", day), allowMissingColumns=True
        )
        .groupBy("instrument", "day")
        .agg(F.max("covered").alias("covered"))
        .withColumn(
            "before_day",
            F.max("covered").over(
                preceding_rows.partitionBy("instrument").orderBy("day")
            ),
        )
        .drop("covered")
    )
    last_stored_in_day = F.max("covered").over(
        preceding_rows.partitionBy("instrument", "day").orderBy("minute")
    )
    all_minutes = (
        stored_minutes.unionByName(feed_minutes, allowMissingColumns=True)
        .repartition("instrument", "day")
        .groupBy("instrument", "day", "minute")
        .agg(F.max("covered").alias("covered"))
        .join(last_stored_before_day, ["instrument", "day"])
        .withColumn("since", coalesce(last_stored_in_day, "before_day"))
    )

    # Rows with the same ``since`` form one gap: its feed-only minutes, followed by the stored minute that ends it.
    is_feed_only = col("covered").isNull()
    gaps = (
        all_minutes.filter(
            col("since").isNotNull()
            & (is_feed_only | (col("minute") > col("since") + 1))
        )
        .groupBy("instrument", "since")
        .agg(
            F.max("covered").alias("until"),
            count_if(is_feed_only).alias("fillable_minutes"),
        )
        .filter(col("until").isNotNull())
    )
    return gaps.select(
        "instrument",
        bin_start(col("since") + 1, MINUTE).alias("gap_start"),
        bin_start(col("until") - 1, MINUTE).alias("gap_end"),
        (col("until") - col("since") - 1).alias("missing_minutes"),
        "fillable_minutes",
    )


def feed_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history-only, feed-only, matching and mismatched bars per instrument and day."""
    history = read_history(spark, data_dir)
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))
    feed_bars = current_bars(feed.join(symbols, "symbol"), ["instrument"])
    stored_values = col("stored")
    feed_values = col("fed")
    return (
        history.select(*HISTORY_KEY, struct(*VALUES).alias("stored"))
        .join(
            feed_bars.select(*HISTORY_KEY, struct(*VALUES).alias("fed")),
            HISTORY_KEY,
            "full",
        )
        .groupBy("instrument", to_date("epoch").alias("bar_date"))
        .agg(
            count_if(feed_values.isNull()).alias("stored_only"),
            count_if(stored_values.isNull()).alias("feed_only"),
            count_if(stored_values == feed_values).alias("equal_bars"),
            count_if(stored_values != feed_values).alias("differing_bars"),
        )
    )
