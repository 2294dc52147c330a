"""Upsert feed data into keyed tables: minute bars, their rollups, differenced series and premiums.

Each upsert is written as a single table load, so it is atomic for readers, and rerunning it leaves the same values.
A minute bar table that does not exist yet is initialized from the stored history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from datetime import timedelta
from functools import reduce
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    struct,
    to_json,
    trunc,
    when,
    zeroifnull,
)

from barloom.functions.clock import MINUTE
from barloom.operators.fracdiff import difference_bars
from barloom.operators.pairs import find_exact_pairs, premiums
from barloom.operators.series import in_touched_bins, resample
from barloom.parameters import resolution_seconds
from barloom.plans.messages import KEEP_NULLS_OPTIONS, bar_message_fields
from barloom.sources.feed import current_bars
from barloom.sources.history import (
    normalize_bar_schema,
    read_catalog,
    read_history,
    ensure_history_table,
)
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    BARS_SCHEMA,
    BARS_KEY,
    BUCKET_VALUE_COLUMNS,
    BUCKETS,
    FEED_SCHEMA,
    FFD_SCHEMA,
    FFD_KEY,
    HISTORY_SCHEMA,
    HISTORY_KEY,
    NON_FINITE,
    PREMIUM_SCHEMA,
    PREMIUM_KEY,
    PRICE_FIELDS,
    STORED_TABLES,
    VALUES,
)
from barloom.storage import (
    read_current_rows,
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
    load_number,
)
from barloom.tables import any_null, write_load

MERGED_HISTORY = f"{HISTORY_SCHEMA}, outcome string"

# Schema for legacy consumers, in which the trade count column is named "number".
LEGACY_BARS = f"instrument bigint, epoch timestamp_ntz, {PRICE_FIELDS}, volume double, number bigint"
LEGACY_VALUES = [*BAR_DOUBLE_COLUMNS, "number"]

# PostgreSQL allows at most 65,535 bind parameters per statement.
PARAMETERS_PER_STATEMENT = 30_000


def validate_feed_bars(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the current feed bars, one row per matching ``instrument``, with a rejection ``reason`` if invalid."""
    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))
    reason = when(col("instrument").isNull(), "unlisted_symbol").when(
        any_null(VALUES), "missing_value"
    )
    return (
        current_bars(feed, ["symbol"])
        .join(symbols, "symbol", "left")
        .withColumn("reason", reason)
    )


def merge_bars(bars: DataFrame, table: str, run: str | None = None) -> None:
    """Upsert minute bars into a bar table, setting each row's ``outcome`` to ``inserted`` or ``updated``.

    Only the month partitions of the incoming bars are read. Bars that an earlier merge wrote with the same values
    are skipped, so the merge is idempotent and overlapping lookback windows write only new or changed rows.
    """
    months = bars.agg(collect_set(trunc("epoch", "month").cast("string"))).first()[0]
    existing = read_current_rows(
        bars.sparkSession, table, MERGED_HISTORY, HISTORY_KEY, col("month").isin(months)
    )
    merged_values = when(col("outcome").isNotNull(), struct(*VALUES)).alias(
        "merged_values"
    )
    changed = (
        bars.select(*HISTORY_KEY, *VALUES)
        .join(
            existing.select(
                *HISTORY_KEY, merged_values, lit("updated").alias("outcome")
            ),
            HISTORY_KEY,
            "left",
        )
        .filter(~struct(*VALUES).eqNullSafe(col("merged_values")))
        .drop("merged_values")
        .fillna("inserted", "outcome")
    )
    write_load(changed, table, HISTORY_KEY, run)


def upsert_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Merge the current feed bars into ``ohlcvt``, writing incomplete and unlisted bars to ``rejected_bars``.

    Returns the full table, with ``outcome`` set to ``inserted``, ``updated`` or ``kept`` for each row. When restarted
    with the same ``run`` name, the job skips writes that already completed.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/upsert-bars-{uuid4().hex}"
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    table = ensure_history_table(spark, data_dir, f"{out_dir}/ohlcvt")
    bars = validate_feed_bars(feed, catalog).checkpoint()
    rejected = bars.filter(col("reason").isNotNull())
    rejected.write.mode("ignore").parquet(
        resolve_load_folder(spark, f"{out_dir}/rejected_bars", run)
    )

    merge_bars(bars.filter(col("reason").isNull()), table, run)
    return read_current_rows(spark, table, MERGED_HISTORY, HISTORY_KEY).fillna(
        "kept", "outcome"
    )


def daily_bar_collect(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = 1,
    bar_table: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Upsert the feed's last ``days`` into ``legacy_bars`` and publish each bar as JSON to ``legacy_bar_channel``.

    If a shared ``bar_table`` is given, the bars are written there instead, using the current schema. Invalid bars
    go to ``skipped_bars``. Returns the written bars, with ``replaced`` set to true where the key already existed.
    When restarted with the same ``run`` name, the job skips writes that already completed.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/daily-collect-{uuid4().hex}"
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )

    if bar_table:
        table = ensure_history_table(spark, data_dir, bar_table)
        schema = HISTORY_SCHEMA
        count_column = "trades"
    else:
        table = f"{out_dir}/legacy_bars"
        schema = LEGACY_BARS
        count_column = "number"
        if not list_finished_loads(spark, table):
            legacy_history = read_history(spark, data_dir).withColumnRenamed(
                "trades", count_column
            )
            write_load(legacy_history, table, HISTORY_KEY, bulk=True)

    is_recent = col("epoch") > feed.agg(F.max("epoch") - timedelta(days=days)).scalar()
    bars = validate_feed_bars(
        feed.filter(is_recent), read_catalog(spark, data_dir)
    ).checkpoint()
    skipped = bars.filter(col("reason").isNotNull()).withColumnRenamed(
        "trades", "number"
    )
    skipped.write.mode("ignore").parquet(
        resolve_load_folder(spark, f"{out_dir}/skipped_bars", run)
    )

    valid_bars = bars.filter(col("reason").isNull()).select(*HISTORY_KEY, *VALUES)
    load_dir = write_load(
        valid_bars.withColumnRenamed("trades", count_column), table, HISTORY_KEY, run
    )
    written = (
        spark.read.schema(schema)
        .parquet(load_dir)
        .drop("month")
        .withColumnRenamed(count_column, "number")
    )

    messages = written.orderBy(*HISTORY_KEY).select(
        to_json(bar_message_fields(LEGACY_VALUES), KEEP_NULLS_OPTIONS)
    )
    messages.write.mode("ignore").text(
        resolve_load_folder(spark, f"{out_dir}/legacy_bar_channel", run)
    )

    previous_bars = read_current_rows(
        spark, table, schema, HISTORY_KEY, before=load_number(load_dir)
    ).filter(is_recent)
    existing_keys = previous_bars.select(*HISTORY_KEY, lit(True).alias("replaced"))
    return written.join(existing_keys, HISTORY_KEY, "left").fillna(False, "replaced")


def rollup_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resolution: str = "1H",
) -> DataFrame:
    """Merge the feed into ``ohlcvt``, then recompute only the affected rollups in ``bars``.

    The result matches a full rebuild. Returns the recomputed bars, each with its previous close as ``old_close``.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/rollup-repair-{uuid4().hex}"
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)
    seconds = resolution_seconds(resolution)

    minute_table = ensure_history_table(spark, data_dir, f"{out_dir}/ohlcvt")
    rollup_table = f"{out_dir}/bars"
    matches_resolution = col("resolution") == resolution
    if (
        read_current_rows(spark, rollup_table, BARS_SCHEMA, BARS_KEY)
        .filter(matches_resolution)
        .isEmpty()
    ):
        initial_rollup = resample(
            read_current_rows(spark, minute_table, HISTORY_SCHEMA, HISTORY_KEY),
            ["instrument"],
            seconds,
        )
        write_load(
            initial_rollup.withColumn("resolution", lit(resolution)),
            rollup_table,
            BARS_KEY,
            bulk=True,
        )
    previous_rollup = read_current_rows(
        spark, rollup_table, BARS_SCHEMA, BARS_KEY
    ).filter(matches_resolution)

    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))
    valid_bars = (
        current_bars(feed.join(symbols, "symbol"), ["instrument"])
        .drop("msg_id")
        .dropna()
    )
    merge_dir = write_load(valid_bars, minute_table, HISTORY_KEY)

    merged = spark.read.schema(HISTORY_SCHEMA).parquet(merge_dir)
    minute_bars = in_touched_bins(
        read_current_rows(spark, minute_table, HISTORY_SCHEMA, HISTORY_KEY),
        merged,
        ["instrument"],
        seconds,
    )
    rebuilt = resample(minute_bars, ["instrument"], seconds).withColumn(
        "resolution", lit(resolution)
    )
    repair_dir = write_load(rebuilt, rollup_table, BARS_KEY)

    repaired = (
        spark.read.schema(BARS_SCHEMA).parquet(repair_dir).drop("resolution", "month")
    )
    return repaired.join(
        previous_rollup.select(*HISTORY_KEY, col("close").alias("old_close")),
        HISTORY_KEY,
        "left",
    )


def upsert_ffd(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    orders: Sequence[float] = (0.3, 0.5),
    refreshed_orders: Sequence[float] = (0.3,),
) -> DataFrame:
    """Load the five-minute ``ffd`` table from the history at ``orders``, then upsert feed data at ``refreshed_orders``.

    The differencing order is part of the key, so other orders are unchanged. Returns each row's close and load number.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/upsert-ffd-{uuid4().hex}"
    history = read_history(spark, data_dir)
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))
    feed_bars = current_bars(feed.join(symbols, "symbol"), ["instrument"])

    table = f"{out_dir}/ffd"
    for load_no, (minute_bars, load_orders) in enumerate(
        [(history, orders), (feed_bars, refreshed_orders)], start=1
    ):
        bars = resample(minute_bars, ["instrument"], 5 * MINUTE)
        differenced = difference_bars(bars, ["instrument"], 5 * MINUTE, load_orders)
        rows = differenced.withColumns(
            {"resolution": lit("5Min"), "load_no": lit(load_no)}
        )
        write_load(rows, table, FFD_KEY, bulk=load_no == 1)

    return read_current_rows(
        spark, table, f"{FFD_SCHEMA}, load_no int", FFD_KEY
    ).select(*FFD_KEY, "close", "load_no")


def upsert_premium(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the one-minute ``premium_index`` table from the history, then upsert premiums computed from the feed.

    Returns the table, with the number of the load that last wrote each row.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/upsert-premium-{uuid4().hex}"
    history = read_history(spark, data_dir)
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))
    feed_bars = current_bars(feed.join(symbols, "symbol"), ["instrument"])
    pairs = find_exact_pairs(catalog)

    table = f"{out_dir}/premium_index"
    for load_no, minute_bars in enumerate([history, feed_bars], start=1):
        pair_premiums = premiums(minute_bars, pairs, ["1Min"])
        rows = pair_premiums.select(
            *PREMIUM_KEY, "premium_index", lit(load_no).alias("load_no")
        )
        write_load(rows, table, PREMIUM_KEY, bulk=load_no == 1)

    return read_current_rows(
        spark, table, f"{PREMIUM_SCHEMA}, load_no int", PREMIUM_KEY
    )


def migrate_legacy_tables(
    legacy_bars: DataFrame,
    legacy_buckets: DataFrame,
    catalog: DataFrame,
    sizes: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Upsert legacy bars and buckets into the current tables, normalizing their decimal types and column names.

    Rows with an unknown instrument or bucket size, and bars with missing values, go to ``unmigrated_<table>`` with a
    reason; buckets may have missing values. Returns control totals per table and instrument from the written data.
    """
    spark = catalog.sparkSession
    known_instruments = catalog.select(
        col("id").alias("instrument"), lit(True).alias("is_listed")
    )
    known_sizes = sizes.select(
        col("id").alias("vpin"), lit(True).alias("is_known_size")
    )

    bars = normalize_bar_schema(legacy_bars).withColumn(
        "reason", when(any_null(VALUES), "missing_value")
    )
    buckets = normalize_bar_schema(legacy_buckets, BUCKETS).join(
        known_sizes, "vpin", "left"
    )
    buckets = buckets.withColumn(
        "reason", when(col("is_known_size").isNull(), "unknown_size")
    )
    reason = (
        when(col("is_listed").isNull(), "unknown_instrument")
        .when(col("epoch").isNull(), "missing_key")
        .otherwise(col("reason"))
    )

    results = []
    for table, rows, value_columns in [
        ("ohlcvt", bars, VALUES),
        ("vpin_ohlcv", buckets, BUCKET_VALUE_COLUMNS),
    ]:
        schema, key = STORED_TABLES[table]
        validated = rows.join(known_instruments, "instrument", "left").select(
            *key, *value_columns, reason.alias("reason")
        )
        rejected_dir = resolve_load_folder(spark, f"{out_dir}/unmigrated_{table}")
        validated.filter(col("reason").isNotNull()).write.parquet(rejected_dir)
        accepted = validated.filter(col("reason").isNull()).drop("reason")
        load_dir = write_load(accepted, f"{out_dir}/{table}", key, bulk=True)

        migrated = (
            spark.read.schema(schema).parquet(load_dir).select(*HISTORY_KEY, *VALUES)
        )
        rejected = spark.read.schema("instrument bigint, reason string").parquet(
            rejected_dir
        )
        results.append(
            migrated.unionByName(rejected, allowMissingColumns=True).withColumn(
                "table_name", lit(table)
            )
        )

    return (
        reduce(DataFrame.unionByName, results)
        .groupBy("table_name", "instrument")
        .agg(
            count("epoch").alias("migrated_rows"),
            count("reason").alias("rejected_rows"),
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            zeroifnull(F.sum("volume")).alias("volume"),
            zeroifnull(F.sum("trades")).alias("trades"),
        )
    )


def upsert_into_database(
    rows: DataFrame,
    connect: Callable[[], Any],
    table: str,
    key: Sequence[str],
    replace: bool = True,
    connections: int = 8,
    placeholder: str = "%s",
) -> int:
    """Upsert rows, unique by ``key``, into a database that supports ``INSERT ... ON CONFLICT``, such as PostgreSQL.

    Spark's JDBC writer can only append or overwrite. Here, each of ``connections`` tasks calls ``connect`` to open a
    DB-API connection and writes its partition of keys in one transaction, so task retries are idempotent. If
    ``replace`` is false, existing rows are left unchanged. Returns the number of rows sent.
    """
    quoted = {
        name: '"{}"'.format(name.replace('"', '""')) for name in (table, *rows.columns)
    }
    assignments = ", ".join(
        f"{quoted[name]} = EXCLUDED.{quoted[name]}"
        for name in rows.columns
        if name not in key
    )
    insert = f"INSERT INTO {quoted[table]} ({', '.join(quoted[name] for name in rows.columns)})"
    on_conflict = f"ON CONFLICT ({', '.join(quoted[name] for name in key)})"
    action = f"DO UPDATE SET {assignments}" if replace else "DO NOTHING"
    row_template = f"({', '.join([placeholder] * len(rows.columns))})"
    rows_per_statement = PARAMETERS_PER_STATEMENT // len(rows.columns)

    def upsert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_sent = 0
        with closing(connect()) as connection, closing(connection.cursor()) as cursor:
            for batch in batches:
                for start in range(0, len(batch), rows_per_statement):
                    records = batch.slice(start, rows_per_statement).to_pylist()
                    statement = f"{insert} VALUES {', '.join([row_template] * len(records))} {on_conflict} {action}"
                    cursor.execute(
                        statement,
                        [value for record in records for value in record.values()],
                    )
                rows_sent += len(batch)
            connection.commit()
        yield pa.record_batch({"sent": [rows_sent]})

    partition_counts = rows.repartition(connections, *key).mapInArrow(
        upsert_partition, "sent bigint"
    )
    return partition_counts.agg(F.sum("sent")).first()[0] or 0
