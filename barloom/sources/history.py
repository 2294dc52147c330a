"""Read the stored one-minute history: time-ordered scans, head and tail reads, incremental reads and summaries."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    to_date,
    trunc,
    unix_micros,
)
from pyspark.sql.types import StructType

from barloom.bucketing import read_monthly_counts
from barloom.files import list_file_names
from barloom.operators.series import join_skewed, with_row_numbers
from barloom.sources.schemas import (
    BUCKETS,
    BUCKETS_KEY,
    EXCHANGES_SCHEMA,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    HISTORY_KEY,
    NON_FINITE,
    STORED_TABLES,
    VALUES,
    WRITABLE_INPUTS,
)
from barloom.storage import read_current_rows, list_finished_loads, load_number
from barloom.tables import write_load

# Maps legacy column names to their current names.
OLDER_NAMES = {
    "number": "trades",
    "buyvolume": "buy_volume",
    "sellvolume": "sell_volume",
}

# Maximum number of instruments per month to push down as a scan filter, so that Parquet skips the others.
FEW_INSTRUMENTS = 32


def normalize_bar_schema(rows: DataFrame, schema: str = HISTORY_SCHEMA) -> DataFrame:
    """Conform bars from another store, such as ``spark.read.jdbc(...)``, to the current column names, order and types.

    Column names are case-insensitive and may be the legacy ``OLDER_NAMES``. Decimals become doubles, timezone-aware
    timestamps become ``timestamp_ntz`` in UTC, and NaN and infinities become null.
    """
    names = [name.lower() for name in rows.columns]
    target_schema = StructType.fromDDL(schema)
    rows = rows.toDF(
        *(
            name if OLDER_NAMES.get(name, name) in names else OLDER_NAMES[name]
            for name in names
        )
    )
    missing = [name for name in target_schema.names if name not in rows.columns]
    if missing:
        raise ValueError(
            f"not a bar table: no column named {', '.join(missing)} among {rows.columns}"
        )

    if dict(rows.dtypes)["epoch"] == "timestamp":
        since_unix_epoch = (
            unix_micros("epoch").cast("decimal(19,0)") / 1_000_000
        ).cast("interval second")
        rows = rows.withColumn(
            "epoch", lit("1970-01-01").cast("timestamp_ntz") + since_unix_epoch
        )
    typed_rows = rows.select(
        *(col(field.name).cast(field.dataType) for field in target_schema)
    )
    return typed_rows.replace(
        NON_FINITE,
        None,
        [name for name, dtype in typed_rows.dtypes if dtype == "double"],
    )


def resolve_keyed_table(
    spark: SparkSession, data_dir: str, name: str, location: str | None = None
) -> str | None:
    """Return the path of the keyed table that overrides an input, or None if the input is plain Parquet.

    An explicit ``location`` counts as a keyed table as soon as a load has started in it. Otherwise, the table ``name``
    in the data directory overrides ``<name>.parquet`` once a load has finished. Anything a job writes to the data
    directory is therefore visible to all later jobs.
    """
    if location:
        return location if list_file_names(spark, f"{location}/load=*") else None
    return (
        f"{data_dir}/{name}"
        if list_finished_loads(spark, f"{data_dir}/{name}")
        else None
    )


def read_raw_table(
    spark: SparkSession, data_dir: str, name: str, location: str | None = None
) -> DataFrame:
    """Read the current rows of one of the ``WRITABLE_INPUTS``, preserving NaN values and duplicate keys."""
    schema, key = WRITABLE_INPUTS[name]
    if not (table := resolve_keyed_table(spark, data_dir, name, location)):
        return spark.read.schema(schema).parquet(
            location or f"{data_dir}/{name}.parquet"
        )
    return (
        _read_minute_bars(spark, table)
        if name == "ohlcvt"
        else read_current_rows(spark, table, schema, key)
    )


def read_catalog(
    spark: SparkSession, data_dir: str, catalog_table: str | None = None
) -> DataFrame:
    """Read the instruments, including later registrations. See ``resolve_keyed_table`` for ``catalog_table``."""
    return read_raw_table(spark, data_dir, "instruments", catalog_table)


def read_history(
    spark: SparkSession, data_dir: str, bar_table: str | None = None
) -> DataFrame:
    """Read the current one-minute bars in the current schema, with missing numeric values as null.

    ``bar_table`` is either a keyed table (see ``resolve_keyed_table``) or plain Parquet in any schema that
    ``normalize_bar_schema`` accepts. If the table has several resolutions, only the one-minute bars are read.
    """
    if table := resolve_keyed_table(spark, data_dir, "ohlcvt", bar_table):
        return read_minute_bar_partitions(spark, table)
    rows = spark.read.parquet(bar_table or f"{data_dir}/ohlcvt.parquet")
    return normalize_bar_schema(
        rows.filter(_is_minute_bar()) if "resolution" in rows.columns else rows
    )


def read_minute_bar_partitions(
    spark: SparkSession,
    table: str,
    months: Column | bool = True,
    as_of: float = math.inf,
) -> DataFrame:
    """Read one-minute bars from the selected ``month`` partitions of a keyed table, as of load number ``as_of``."""
    return normalize_bar_schema(_read_minute_bars(spark, table, months, as_of + 1))


def read_buckets(
    spark: SparkSession, data_dir: str, bucket_table: str | None = None
) -> DataFrame:
    """Read the current volume buckets, with missing numbers as null. See ``resolve_keyed_table`` for ``bucket_table``."""
    return normalize_bar_schema(
        read_raw_table(spark, data_dir, "vpin_ohlcv", bucket_table), BUCKETS
    )


def ensure_history_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Initialize a keyed table of one-minute bars from the history if it does not exist, and return its path."""
    if not list_finished_loads(spark, table):
        _initialize_table(read_history(spark, data_dir), table, HISTORY_KEY)
    return table


def ensure_bucket_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Initialize a keyed table from the current volume buckets if it does not exist, and return its path."""
    if not list_finished_loads(spark, table):
        _initialize_table(read_buckets(spark, data_dir), table, BUCKETS_KEY)
    return table


def _initialize_table(rows: DataFrame, table: str, key: list[str]) -> None:
    if list_file_names(rows.sparkSession, f"{table}/*.parquet"):
        raise ValueError(
            f"{table} holds plain Parquet, which jobs only read; name a new folder or a written table"
        )
    write_load(rows, table, key, bulk=True)


def _is_minute_bar() -> Column:
    return col("resolution").isNull() | (col("resolution") == "1Min")


def _read_minute_bars(
    spark: SparkSession,
    table: str,
    months: Column | bool = True,
    before: float = math.inf,
) -> DataFrame:
    rows = read_current_rows(
        spark,
        table,
        f"{HISTORY_SCHEMA}, resolution string",
        HISTORY_KEY,
        months,
        _is_minute_bar(),
        before,
    )
    return rows.drop("resolution")


def read_head_or_tail(
    spark: SparkSession,
    data_dir: str,
    limit: int,
    newest: bool,
    series: Sequence[str],
    bar_table: str | None = None,
) -> DataFrame:
    """Read a superset of the ``limit`` newest or oldest bars of each ``series``, either per instrument or overall.

    For a keyed table, monthly row counts are accumulated from the requested end to prune partitions. No further months
    are read for a series once it is guaranteed to have enough rows, allowing for deletes in later loads. Months needed
    by only a few sparse or inactive instruments are filtered to those instruments. Any other table is scanned in full.
    """
    table = resolve_keyed_table(spark, data_dir, "ohlcvt", bar_table)
    loads = list_finished_loads(spark, table) if table else []
    if not loads or not (
        base_counts := read_monthly_counts(
            spark, loads[0], "instrument bigint, resolution string"
        )
    ):
        return read_history(spark, data_dir, bar_table)

    month = trunc("epoch", "month").alias("month")
    is_deleted = col("deleted").eqNullSafe(True)
    change_counts = (
        spark.read.schema(
            "instrument bigint, epoch timestamp_ntz, resolution string, deleted boolean"
        )
        .parquet(*loads[1:], recursiveFileLookup=True)
        .filter(_is_minute_bar())
        .groupBy(*HISTORY_KEY)
        .agg(bool_or(is_deleted).alias("deleted"))
        .groupBy("instrument", month)
        .agg(
            count_if(~is_deleted).alias("written"),
            count_if(is_deleted).alias("removed"),
        )
    )
    month_window = Window.partitionBy(*series).orderBy(
        desc("month") if newest else "month"
    )
    required_months = (
        base_counts.filter(_is_minute_bar())
        .join(change_counts, ["instrument", "month"], "full")
        .fillna(0)
        .groupBy(*series, "month")
        .agg(F.sum(greatest(col("count") - col("removed"), "written")).alias("sure"))
        .withColumn("found_before", F.sum("sure").over(month_window) - col("sure"))
        .filter(col("found_before") < limit)
    )

    def read_months(months: list[date]) -> DataFrame:
        return read_minute_bar_partitions(
            spark, table, col("month").isin(months), load_number(loads[-1])
        )

    if not series:
        return read_months(required_months.agg(collect_set("month")).first()[0])
    rank_in_month = row_number().over(Window.partitionBy("month").orderBy("instrument"))
    capped_instruments = required_months.withColumn("place", rank_in_month).filter(
        col("place") <= FEW_INSTRUMENTS + 1
    )
    instruments_by_month = dict(
        capped_instruments.groupBy("month").agg(collect_list("instrument")).collect()
    )
    sparse_months = {
        month: ids
        for month, ids in instruments_by_month.items()
        if len(ids) <= FEW_INSTRUMENTS
    }
    is_sparse = col("instrument").isin(sorted(set().union(*sparse_months.values())))
    dense_months = [
        month for month in instruments_by_month if month not in sparse_months
    ]
    return (
        read_months(list(instruments_by_month))
        .filter(is_sparse)
        .unionByName(read_months(dense_months).filter(~is_sparse))
    )


def instrument_history(
    spark: SparkSession,
    data_dir: str,
    instruments: Collection[int] | None = None,
    bar_table: str | None = None,
) -> DataFrame:
    """Return the full history of all or selected instruments, with a time-ordered ``seq`` per instrument.

    Instrument and exchange names are null when they have no match in the catalog.
    """
    history = read_history(spark, data_dir, bar_table)
    catalog = read_catalog(spark, data_dir)
    exchanges = spark.read.schema(EXCHANGES_SCHEMA).parquet(
        f"{data_dir}/exchanges.parquet"
    )
    if instruments is not None:
        history = history.filter(col("instrument").isin(list(instruments)))

    name_lookup = catalog.withColumnsRenamed(
        {"id": "instrument", "name": "instrument_name"}
    ).join(
        exchanges.withColumnsRenamed({"id": "exchange_id", "name": "exchange_name"}),
        "exchange_id",
        "left",
    )
    return (
        with_row_numbers(history, ["instrument"])
        .join(name_lookup, "instrument", "left")
        .select(
            "instrument", "instrument_name", "exchange_name", "seq", "epoch", *VALUES
        )
    )


def history_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars with a global sequence number ``seq`` in replay order: by epoch, then by instrument.

    Each sort covers only the bars of one epoch, at most one per instrument. An epoch's starting offset is the
    cumulative count of earlier days plus earlier epochs on the same day.
    """
    history = read_history(spark, data_dir)

    epoch_counts = history.groupBy("epoch").count().withColumn("day", to_date("epoch"))
    day_offsets = (
        epoch_counts.groupBy("day")
        .agg(F.sum("count").alias("count"))
        .select(
            "day",
            (F.sum("count").over(Window.orderBy("day")) - col("count")).alias(
                "before_day"
            ),
        )
    )
    offset_in_day = F.sum("count").over(
        Window.partitionBy("day").orderBy("epoch")
    ) - col("count")
    epoch_offsets = epoch_counts.join(day_offsets, "day").select(
        "epoch", (col("before_day") + offset_in_day).alias("offset")
    )

    rank_in_epoch = row_number().over(Window.partitionBy("epoch").orderBy("instrument"))
    return history.join(epoch_offsets, "epoch").select(
        (col("offset") + rank_in_epoch).alias("seq"), "instrument", "epoch", *VALUES
    )


def oldest_bars(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10_000,
    bar_table: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` bars in replay order. Each task keeps only its top N rows, avoiding a full sort."""
    history = read_head_or_tail(
        spark, data_dir, limit, newest=False, series=[], bar_table=bar_table
    )
    seq = row_number().over(Window.orderBy("epoch", "instrument")).cast("bigint")
    return (
        history.orderBy("epoch", "instrument")
        .limit(limit)
        .select(seq.alias("seq"), "instrument", "epoch", *VALUES)
    )


def newest_bars(
    spark: SparkSession, data_dir: str, limit: int = 100, bar_table: str | None = None
) -> DataFrame:
    """Return the latest ``limit`` bars per instrument, with a newest-first ``recency`` rank.

    Up to the window group limit threshold, Spark applies the limit within each task, so very little is shuffled. Above
    it, a window would send each instrument's entire history to a single task, so the bars are numbered per day instead.
    """
    history = read_head_or_tail(
        spark, data_dir, limit, newest=True, series=["instrument"], bar_table=bar_table
    )
    if limit <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        seq = row_number().over(Window.partitionBy("instrument").orderBy(desc("epoch")))
        latest_bars = history.withColumn("seq", seq).filter(col("seq") <= limit)
    else:
        latest_bars = with_row_numbers(
            history, ["instrument"], newest_first=True, limit=limit
        )
    return latest_bars.select(
        "instrument", col("seq").cast("int").alias("recency"), "epoch", *VALUES
    )


def incremental_read(
    spark: SparkSession,
    data_dir: str,
    bar_table: str | None = None,
    bucket_table: str | None = None,
) -> DataFrame:
    """Return the unprocessed bars for each volume bucket series, meaning those after its latest bucket.

    A series with no buckets yet returns no rows, rather than its instrument's full history.
    """
    history = read_history(spark, data_dir, bar_table)
    buckets = read_buckets(spark, data_dir, bucket_table)

    resume_points = buckets.groupBy("instrument", "vpin").agg(
        F.max("epoch").alias("resume_epoch")
    )
    return (
        join_skewed(history, resume_points, ["instrument"])
        .filter(col("epoch") > col("resume_epoch"))
        .select("instrument", "vpin", "resume_epoch", "epoch", *VALUES)
    )


def latest_epochs(
    spark: SparkSession,
    data_dir: str,
    bar_table: str | None = None,
    bucket_table: str | None = None,
) -> DataFrame:
    """Return each listed instrument's history, feed and bucket high-water marks, for resuming after a restart.

    ``pending_bars`` counts the feed bars newer than the history, and ``table_epoch`` is the latest epoch in the whole
    history.
    """
    history = read_head_or_tail(
        spark, data_dir, 1, newest=True, series=["instrument"], bar_table=bar_table
    )
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_bars.parquet")
    buckets = read_buckets(spark, data_dir, bucket_table)
    catalog = read_catalog(spark, data_dir)

    history_watermarks = history.groupBy("instrument").agg(
        F.max("epoch").alias("stored_epoch")
    )
    bucket_watermarks = buckets.groupBy("instrument").agg(
        F.max("epoch").alias("bucket_epoch")
    )
    symbols = catalog.select(col("id").alias("instrument"), col("name").alias("symbol"))
    listed_instruments = symbols.join(history_watermarks, "instrument", "left")

    is_pending = col("stored_epoch").isNull() | (col("epoch") > col("stored_epoch"))
    feed_watermarks = (
        join_skewed(
            feed.select("symbol", "epoch").distinct(), listed_instruments, ["symbol"]
        )
        .groupBy("instrument")
        .agg(
            F.max("epoch").alias("feed_epoch"),
            count_if(is_pending).alias("pending_bars"),
        )
    )
    return (
        listed_instruments.join(feed_watermarks, "instrument", "left")
        .join(bucket_watermarks, "instrument", "left")
        .dropna(how="all", subset=["stored_epoch", "feed_epoch", "bucket_epoch"])
        .select(
            "instrument",
            "stored_epoch",
            "feed_epoch",
            "bucket_epoch",
            coalesce("pending_bars", lit(0)).alias("pending_bars"),
            history_watermarks.agg(F.max("stored_epoch")).scalar().alias("table_epoch"),
        )
    )


def exchange_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange with its number of listed instruments and a summary of their stored history."""
    history = read_history(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    exchanges = spark.read.schema(EXCHANGES_SCHEMA).parquet(
        f"{data_dir}/exchanges.parquet"
    )

    instrument_stats = history.groupBy(col("instrument").alias("id")).agg(
        count("*").alias("bar_count"),
        F.sum("trades").alias("trades"),
        F.min("epoch").alias("first_epoch"),
        F.max("epoch").alias("last_epoch"),
    )
    exchange_stats = (
        catalog.join(instrument_stats, "id", "left")
        .groupBy("exchange_id")
        .agg(
            count("*").alias("listed"),
            count("bar_count").alias("with_bars"),
            F.sum("bar_count").alias("bar_count"),
            F.sum("trades").alias("trades"),
            F.min("first_epoch").alias("first_epoch"),
            F.max("last_epoch").alias("last_epoch"),
        )
    )
    return (
        exchanges.withColumnRenamed("id", "exchange_id")
        .join(exchange_stats, "exchange_id", "left")
        .fillna(0, ["listed", "with_bars", "bar_count", "trades"])
    )


def read_range(
    spark: SparkSession,
    out_dir: str,
    table: str = "ohlcvt",
    instrument: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read one of the ``STORED_TABLES`` in time order, filtered by instrument and the time range ``[start, end)``.

    Each filter is optional. A premium matches on either of its legs. Month partitions outside the range are pruned,
    and because the files are sorted, Parquet skips the pages of other instruments.
    """
    schema, key = STORED_TABLES[table]
    row_filter = month_filter = lit(True)
    if instrument is not None:
        row_filter = reduce(
            or_,
            (col(name) == instrument for name in key if name.endswith("instrument")),
        )
    if start is not None:
        row_filter &= col("epoch") >= lit(str(start)).cast("timestamp_ntz")
        month_filter &= col("month") >= start.date().replace(day=1)
    if end is not None:
        row_filter &= col("epoch") < lit(str(end)).cast("timestamp_ntz")
        month_filter &= col("month") <= end.date()
    return (
        read_current_rows(spark, f"{out_dir}/{table}", schema, key, month_filter)
        .filter(row_filter)
        .orderBy("epoch", *key)
    )
