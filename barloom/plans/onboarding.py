"""Register feed symbols missing from the catalog, and backfill the bars previously rejected for having no instrument."""

from __future__ import annotations

import string
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    rtrim,
    substring_index,
    translate,
    when,
)

from barloom.operators.series import join_skewed
from barloom.plans.upserts import validate_feed_bars, merge_bars
from barloom.sources.history import read_catalog, read_history, ensure_history_table
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    EXCHANGES_SCHEMA,
    FEED_SCHEMA,
    INSTRUMENTS_SCHEMA,
    NON_FINITE,
)
from barloom.storage import (
    read_current_rows,
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
)

ONBOARDED_CATALOG_SCHEMA = f"{INSTRUMENTS_SCHEMA}, onboarded boolean"
MAX_ID = 2**63 - 1


def validate_new_symbols(
    symbols: DataFrame, catalog: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Return the distinct ``symbols`` missing from the catalog, with a ``status`` and, if valid, an ``exchange_id``.

    A ``lookalike`` differs only in ASCII case or trailing spaces from a catalog name, or from a symbol that sorts
    before it. The prefix before the first underscore must match an exchange name, or the status is
    ``unknown_exchange``. All other symbols get the status ``registered`` and the lowest matching exchange id.
    """
    symbol = col("symbol")
    normalized_names = catalog.select(
        _normalize_name("name").alias("form"), lit(True).alias("is_taken")
    ).distinct()
    exchange_lookup = exchanges.groupBy(col("name").alias("prefix")).agg(
        F.min("id").alias("exchange_id")
    )
    is_lookalike = col("is_taken").isNotNull() | (
        symbol != F.min(symbol).over(Window.partitionBy("form"))
    )
    status = when(is_lookalike, "lookalike").when(
        col("exchange_id").isNull(), "unknown_exchange"
    )
    return (
        symbols.join(catalog.select(col("name").alias("symbol")), "symbol", "left_anti")
        .withColumn("form", _normalize_name("symbol"))
        .withColumn(
            "prefix", when(symbol.contains("_"), substring_index(symbol, "_", 1))
        )
        .join(normalized_names, "form", "left")
        .join(exchange_lookup, "prefix", "left")
        .withColumn("status", status.otherwise("registered"))
        .withColumn(
            "exchange_id", when(col("status") == "registered", col("exchange_id"))
        )
        .select(*symbols.columns, "status", "exchange_id")
    )


def _normalize_name(col_name: str) -> Column:
    return rtrim(translate(col_name, string.ascii_uppercase, string.ascii_lowercase))


def assign_new_ids(new_instruments: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Assign consecutive ids, ordered by exchange and name, from the highest gap in ``used_ids`` that fits all rows.

    New ids start after the highest used id, unless that would overflow ``MAX_ID``.
    """
    bounds = new_instruments.sparkSession.range(1).select(
        explode(lit([0, MAX_ID]).cast("array<bigint>"))
    )
    reserved_ids = used_ids.union(bounds).distinct().toDF("id")
    decimal_id = col("id").cast("decimal(20,0)")
    # Both unpartitioned windows stay small: they process one row per instrument or exchange, not per bar.
    gaps = reserved_ids.withColumn(
        "free", lead(decimal_id).over(Window.orderBy("id")) - decimal_id - 1
    )
    base_id = (
        gaps.filter(col("free") >= new_instruments.agg(count("*")).scalar())
        .agg(F.max("id"))
        .scalar()
    )
    offset = F.sum("count").over(Window.orderBy("exchange_id")) - col("count")
    offsets = (
        new_instruments.groupBy("exchange_id")
        .count()
        .select("exchange_id", offset.alias("offset"))
    )
    row_number = F.row_number().over(Window.partitionBy("exchange_id").orderBy("name"))
    numbered = new_instruments.join(offsets, "exchange_id").withColumn(
        "place", col("offset") + row_number
    )
    return numbered.select((base_id + col("place")).alias("id"), "name", "exchange_id")


def instrument_onboarding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add new feed symbols to ``instruments``, then merge their bars into ``ohlcvt``.

    Both tables are initialized as copies of the source tables, and existing rows are never modified. Instruments
    registered by this job are flagged in the catalog, so a restart or rerun reuses their ids and only backfills their
    bars. Incomplete bars are written to ``rejected_bars``. Returns one row per symbol that is or was missing from the
    catalog, with its status, ids, distinct epoch count and stored bar count.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/onboarding-{uuid4().hex}"
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    exchanges = spark.read.schema(EXCHANGES_SCHEMA).parquet(
        f"{data_dir}/exchanges.parquet"
    )

    bar_table = ensure_history_table(spark, data_dir, f"{out_dir}/ohlcvt")
    catalog_table = f"{out_dir}/instruments"
    if not list_finished_loads(spark, catalog_table):
        read_catalog(spark, data_dir).write.parquet(
            resolve_load_folder(spark, catalog_table)
        )
    catalog = read_catalog(spark, data_dir, catalog_table)

    symbols = (
        feed.groupBy("symbol")
        .agg(count_distinct("epoch").alias("feed_epochs"))
        .checkpoint()
    )
    validated = validate_new_symbols(symbols, catalog, exchanges).checkpoint()
    new_instruments = validated.filter(col("status") == "registered").select(
        col("symbol").alias("name"), "exchange_id"
    )
    if not new_instruments.isEmpty():
        # The history may contain orphaned bars, whose instrument ids must not be reused for new instruments.
        used_ids = catalog.select("id").union(
            read_history(spark, data_dir, bar_table).select("instrument")
        )
        catalog_inserts = assign_new_ids(new_instruments, used_ids).withColumn(
            "onboarded", lit(True)
        )
        catalog_inserts.write.parquet(resolve_load_folder(spark, catalog_table))

    onboarded = read_current_rows(
        spark, catalog_table, ONBOARDED_CATALOG_SCHEMA, ["id"]
    ).filter(col("onboarded"))
    registered = onboarded.select(
        col("name").alias("symbol"), "exchange_id", col("id").alias("instrument")
    )
    messages = join_skewed(
        feed, registered, ["symbol"], "left_semi", salt_by="msg_id", stored=True
    )
    bars = validate_feed_bars(messages, onboarded).checkpoint()
    bars.filter(col("reason").isNotNull()).write.parquet(
        resolve_load_folder(spark, f"{out_dir}/rejected_bars")
    )
    merge_bars(bars.filter(col("reason").isNull()), bar_table)

    bar_counts = (
        read_history(spark, data_dir, bar_table)
        .groupBy("instrument")
        .agg(count("*").alias("loaded_bars"))
    )
    return (
        symbols.join(registered, "symbol")
        .join(bar_counts, "instrument", "left")
        .withColumn("status", lit("registered"))
        .unionByName(
            validated.filter(col("status") != "registered"), allowMissingColumns=True
        )
        .select(
            "symbol",
            "status",
            "exchange_id",
            "instrument",
            "feed_epochs",
            "loaded_bars",
        )
        .fillna(0, "loaded_bars")
    )
