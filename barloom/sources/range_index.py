"""Incrementally maintain an index of partial bars for a keyed bar table, and use it to answer time range queries.

The index is a separate keyed table, partitioned by level. An update reads the keys of all loads published since the
previous update, whichever job wrote them, and rewrites only the bins that cover those keys: ten rows for one corrected
bar. It scans only the bar table's months around the changes and the index levels from ``ranges.BLOCK_LEVEL`` up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode, greatest, lit, trunc

from barloom.files import leave_marker, list_file_names
from barloom.functions.clock import ORIGIN
from barloom.operators.ranges import (
    PARTIAL_BARS_SCHEMA,
    PARTIAL_KEY,
    stale_block_bounds,
    build_partial_bars,
    aggregate_ranges,
    recompute_stale_bars,
    find_stale_bins,
)
from barloom.sources.history import read_minute_bar_partitions
from barloom.storage import (
    compact,
    read_current_rows,
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
    load_number,
)
from barloom.tables import list_published_loads


def update_range_index(spark: SparkSession, table: str, index: str) -> int:
    """Update the ``index`` of a bar ``table`` and return the number of the last indexed load.

    The index does not block the table's retention: if a load is removed before it is indexed, all bins are rebuilt.
    The update is idempotent, so it is safe to retry after an interruption at any point.
    """
    latest_load = max(map(load_number, list_finished_loads(spark, table)), default=0)
    last_indexed_load = max(
        map(int, list_file_names(spark, f"{index}/indexed/[0-9]*")), default=0
    )
    if latest_load <= last_indexed_load:
        return last_indexed_load

    existing_bins = read_current_rows(spark, index, PARTIAL_BARS_SCHEMA, PARTIAL_KEY)
    pending_loads = [
        load
        for load in list_published_loads(spark, table)
        if last_indexed_load < load_number(load) <= latest_load
    ]
    if (
        last_indexed_load
        and pending_loads
        and all(list_file_names(spark, f"{load}/_SUCCESS") for load in pending_loads)
    ):
        ensure_checkpoint_dir(spark)
        changed_keys = spark.read.schema(
            "instrument bigint, epoch timestamp_ntz"
        ).parquet(*pending_loads, recursiveFileLookup=True)
        stale_bins = find_stale_bins(changed_keys).checkpoint()
        updated_bins = recompute_stale_bars(
            stale_bins,
            read_minute_bar_partitions(
                spark,
                table,
                _month_partition_filter(stale_block_bounds(stale_bins)),
                latest_load,
            ),
            existing_bins,
        )
    else:
        rebuilt_bins = build_partial_bars(
            read_minute_bar_partitions(spark, table, as_of=latest_load)
        )
        updated_bins = existing_bins.select(*PARTIAL_KEY).join(
            rebuilt_bins, PARTIAL_KEY, "full"
        )

    writer = updated_bins.withColumn(
        "deleted", col("bar_count").isNull()
    ).write.partitionBy("level")
    writer.mode("ignore").parquet(
        resolve_load_folder(spark, index, f"loads-to-{latest_load}")
    )
    leave_marker(spark, f"{index}/indexed/{latest_load:010d}")
    compact(spark, index, PARTIAL_KEY, if_due=True, spare=1)
    return latest_load


def indexed_range_totals(
    ranges: DataFrame, keys: Sequence[str], table: str, index: str
) -> DataFrame:
    """Update the index and run ``aggregate_ranges`` on the table's current snapshot, unaffected by later writes.

    Individual bars are read only from the months in which a range starts or ends.
    """
    spark = ranges.sparkSession
    as_of = update_range_index(spark, table, index)
    range_bounds = array(greatest("start", lit(ORIGIN).cast("timestamp_ntz")), "end")
    minute_bars = read_minute_bar_partitions(
        spark,
        table,
        _month_partition_filter(ranges.select(explode(range_bounds).alias("epoch"))),
        as_of,
    )
    return aggregate_ranges(
        ranges,
        keys,
        minute_bars,
        read_current_rows(spark, index, PARTIAL_BARS_SCHEMA, PARTIAL_KEY),
    )


def _month_partition_filter(epochs: DataFrame) -> Column:
    """Build a filter for the ``month`` partitions containing any given ``epoch``. Months are few enough to collect."""
    months = epochs.agg(collect_set(trunc("epoch", "month").cast("string"))).first()[0]
    return col("month").cast("string").isin(months)
