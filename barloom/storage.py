"""Storage for job outputs: keyed, merge-on-read tables built on plain Parquet directories.

A table is a directory with one subdirectory per *load*. A job upserts by appending its rows as the next load, and
readers take the latest row for each key, so write cost depends on the size of the change, not of the table. A load is
committed only once it has a ``_SUCCESS`` marker, which makes writes atomic. Rows within a load are unique by key, a
table has one writer at a time, and files are never overwritten or deleted. Within a load, bar tables are partitioned
by ``month`` and streaming lookup tables by ``day``.
"""

from __future__ import annotations

import math
import re
import tempfile
from collections.abc import Collection, Iterable
from datetime import date
from functools import cache, partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import StructType

from barloom.bucketing import MARK_SUCCESS_CONF, read_bucketed, write_bucketed_base
from barloom.files import folder_bytes, leave_marker, list_file_names

# A load's name contains its number and run name. A snapshot's contains the last and first load numbers it covers.
LOAD_NAME = re.compile(
    r"load=(?P<number>\d{10})(-(?P<run>[\w-]+)|_snapshot_((?P<first>\d{10})_)?\w+)"
)
LOADS_PER_SNAPSHOT, LARGE_LOAD_BYTES = 8, 64 << 20

# Maximum row count for tracking overwritten rows in broadcast bitmaps. Limits the bitmaps to about 70 MB.
MARKED_ROWS = 250_000_000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure the shared ``spark.checkpoint.dir`` directory for ``checkpoint()`` and return its path.

    The setting is optional only in local mode: on a cluster, a temporary directory would be lost with its node.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="barloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_load_folder(spark: SparkSession, table: str, run: str | None = None) -> str:
    """Return the output path for a table's next load.

    If ``run`` has already committed a load, return that load's path instead. Writing to it with ``mode("ignore")``
    makes a restarted run idempotent.
    """
    # Some clusters disable the _SUCCESS marker, and a load without one would never be read.
    spark.conf.set(MARK_SUCCESS_CONF, "true")
    if run is not None and not re.fullmatch(r"[\w-]+", run, re.ASCII):
        raise ValueError(
            f"a run's name may hold only letters, digits, '-' and '_', not {run!r}"
        )
    existing_loads = list(
        filter(
            None, map(LOAD_NAME.fullmatch, list_file_names(spark, f"{table}/load=*"))
        )
    )
    for load in existing_loads:
        if (
            run
            and load["run"] == run
            and list_file_names(spark, f"{table}/{load[0]}/_SUCCESS")
        ):
            return f"{table}/{load[0]}"
    return f"{table}/load={int(existing_loads[-1]['number']) + 1 if existing_loads else 1:010d}-{run or uuid4().hex[:8]}"


def load_number(folder: str) -> int:
    """Parse the load number from a path. For a snapshot, this is the number of the last load it covers."""
    return int(LOAD_NAME.fullmatch(folder.rpartition("/")[2])["number"])


def list_finished_loads(
    spark: SparkSession,
    table: str,
    days: Collection[date] | None = None,
    before: float = math.inf,
) -> list[str]:
    """List the committed loads not covered by a later snapshot, oldest first.

    ``before`` lists the table as it was before that load number. With ``days``, return only those partition paths.
    """
    paths, covered_from = [], math.inf
    for load in filter(
        None,
        map(LOAD_NAME.fullmatch, reversed(list_file_names(spark, f"{table}/load=*"))),
    ):
        first = int(load["number"] if load["run"] else load["first"] or 1)
        if (
            first < covered_from
            and int(load["number"]) < before
            and list_file_names(spark, f"{table}/{load[0]}/_SUCCESS")
        ):
            paths, covered_from = [f"{table}/{load[0]}", *paths], first
    if days is None:
        return paths
    day_partitions = {f"day={day}" for day in days}
    return [
        f"{load}/{name}"
        for load in paths
        for name in list_file_names(spark, f"{load}/day=*")
        if name in day_partitions
    ]


def read_current_rows(
    spark: SparkSession,
    table: str,
    schema: str,
    key: list[str],
    months: Column | bool = True,
    where: Column | bool = True,
    before: float = math.inf,
    whole: bool = False,
) -> DataFrame:
    """Merge a table's loads and return the latest row for each key, unless that row is a ``deleted`` tombstone.

    Only loads numbered below ``before`` are read, and later writes do not affect the returned DataFrame. Filters on
    key columns are pushed down to the scans, and ``months``, a predicate on the ``month`` column, prunes partitions.
    ``where`` is applied before the merge, so rows that fail it are treated as never written. Pass ``whole`` when
    reading all rows and columns: keys are then compared eagerly, and no value column is shuffled.
    """
    loads = list_finished_loads(spark, table, before=before)
    columns = StructType.fromDDL(schema).names
    if not loads:
        return spark.createDataFrame([], schema).limit(0)
    read_schema = StructType.fromDDL(
        f"{schema}, deleted boolean, load string, month date"
    )
    reader = spark.read.schema(read_schema).option("basePath", table)
    predicate = (col("month").isNull() | months) & where
    if (
        whole
        and len(loads) > 1
        and sum(reader.parquet(load).count() for load in loads[:-1]) <= MARKED_ROWS
    ):
        df = _drop_overwritten_rows(
            [reader.parquet(load).filter(predicate) for load in loads],
            key,
            [*columns, "deleted"],
        )
        return df.filter(~col("deleted").eqNullSafe(True)).select(*columns)
    df = (
        read_bucketed(spark, loads[0], read_schema)
        or reader.parquet(loads[0]).select(*read_schema.names)
    ).filter(predicate)
    if len(loads) > 1:
        # The base load is most of the table, so it skips the window, and its unchanged months also skip the anti join.
        partitions = {
            load: list_file_names(spark, f"{load}/[^_.]*") for load in loads[1:]
        }
        non_monthly_loads = [
            load
            for load in loads[1:]
            if not all(name.startswith("month=") for name in partitions[load])
        ]
        load_groups = filter(
            None,
            (
                non_monthly_loads,
                [load for load in loads[1:] if load not in non_monthly_loads],
            ),
        )
        scans = (
            reader.parquet(*group).select(*read_schema.names) for group in load_groups
        )
        changes_df = reduce(DataFrame.unionByName, scans).filter(predicate)
        latest_df = _latest_per_key(changes_df, key) if len(loads) > 2 else changes_df
        changed_partitions = set().union(*partitions.values())
        unchanged_months = [
            name.partition("=")[2]
            for name in list_file_names(spark, f"{loads[0]}/month=*")
            if name not in changed_partitions
        ]
        if unchanged_months and not non_monthly_loads:
            is_unchanged = (
                col("month").cast("string").isin(unchanged_months).eqNullSafe(True)
            )
            latest_df = latest_df.unionByName(df.filter(is_unchanged))
            df = df.filter(~is_unchanged)
        df = latest_df.unionByName(df.join(changes_df, key, "left_anti"))
    return df.filter(~col("deleted").eqNullSafe(True)).select(*columns)


def compact(
    spark: SparkSession,
    table: str,
    key: list[str],
    if_due: bool = False,
    spare: int = 0,
) -> list[str]:
    """Compact a table into one snapshot sorted by key, so that reads no longer need a merge.

    Streaming jobs pass ``if_due`` after each write. Loads are then merged only once they cover ``LOADS_PER_SNAPSHOT``
    times as many writes as the oldest of them, and the latest load is always excluded. Both the load count and write
    amplification thus grow logarithmically with the stream's age. The oldest ``spare`` loads, such as a bulk copy, are
    skipped. So is a large load, such as a backfill, until the loads it would be merged with reach its size in total.

    Safe to run concurrently with the table's writer. Returns the merged paths that are now in ``list_expired_loads``.
    """
    loads = list_finished_loads(spark, table)[: -1 if if_due else None]
    loads, boundaries = loads[spare:], [0, *map(load_number, loads)][spare:]
    get_size = cache(partial(folder_bytes, spark))
    while if_due and loads and not _is_compaction_due(boundaries, map(get_size, loads)):
        loads, boundaries = loads[1:], boundaries[1:]
    listing_df = (
        spark.read.schema("load string").option("basePath", table).parquet(*loads)
        if len(loads) > 1
        else None
    )
    if listing_df is None or not listing_df.inputFiles():
        return []
    df = _latest_per_key(
        spark.read.options(basePath=table, mergeSchema=True).parquet(*loads), key
    ).drop("load")
    if boundaries[0] == 0 and "deleted" in df.columns:
        df = df.filter(~col("deleted").eqNullSafe(True)).drop("deleted")
    partition_columns = listing_df.drop("load").columns
    snapshot_path = f"{table}/load={boundaries[-1]:010d}_snapshot_{boundaries[0] + 1:010d}_{uuid4().hex[:8]}"
    if boundaries[0] == 0 and partition_columns == ["month"]:
        write_bucketed_base(df.repartition(*key), snapshot_path, key)
        leave_marker(spark, f"{snapshot_path}/_SUCCESS")
    else:
        df.orderBy(*partition_columns, *key).write.partitionBy(
            *partition_columns
        ).parquet(snapshot_path)
    return [load for load in list_expired_loads(spark, table) if load in loads]


def list_expired_loads(spark: SparkSession, table: str) -> list[str]:
    """List the load paths that no new reader or subscriber needs, for use by the table owner's retention policy."""
    subscriber_dirs = [
        f"{table}/subscribers/{name}"
        for name in list_file_names(spark, f"{table}/subscribers/*")
    ]
    offsets = [
        max(map(int, list_file_names(spark, f"{path}/notified/[0-9]*")), default=0)
        for path in subscriber_dirs
    ]
    required_loads = list_finished_loads(
        spark, table, before=min(offsets, default=math.inf) + 1
    )
    all_loads = [
        f"{table}/{name}" for name in list_file_names(spark, f"{table}/load=*")
    ]
    superseded_loads = [
        load
        for load in all_loads
        if required_loads
        and load_number(load) <= load_number(required_loads[-1])
        and load not in required_loads
    ]
    return [
        load for load in superseded_loads if list_file_names(spark, f"{load}/_SUCCESS")
    ]


def _is_compaction_due(boundaries: list[int], sizes: Iterable[int]) -> bool:
    if boundaries[-1] - boundaries[0] < LOADS_PER_SNAPSHOT * (
        boundaries[1] - boundaries[0]
    ):
        return False
    *other_sizes, largest_size = sorted(sizes)
    return largest_size <= max(sum(other_sizes), LARGE_LOAD_BYTES)


def _drop_overwritten_rows(
    load_dfs: list[DataFrame], key: list[str], columns: list[str]
) -> DataFrame:
    """Union Parquet scans, given oldest first, dropping rows whose key appears in a later scan.

    Overwritten rows are identified from the keys and recorded by row index in per-file bitmaps (deletion vectors),
    with 64 rows per word and 64 words per page.
    """
    ensure_checkpoint_dir(load_dfs[0].sparkSession)
    position_columns = col("_metadata.file_path").alias("_path"), col(
        "_metadata.row_index"
    ).alias("_row")
    *older_df, latest_df = (
        df.select(*columns, lit(i).alias("_load"), *position_columns)
        for i, df in enumerate(load_dfs)
    )
    older_df = reduce(DataFrame.union, older_df)
    file_ids_df = (
        older_df.select("_path")
        .distinct()
        .withColumn("_file", monotonically_increasing_id())
        .checkpoint()
    )
    older_df = older_df.join(broadcast(file_ids_df), "_path")

    word_index = shiftright("_row", 6)
    page_index = shiftright("_row", 12)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("_row") % 64).cast("int")
    )
    keys_df = older_df.select(*key, "_load", "_file", "_row").unionByName(
        latest_df.select(*key, "_load"), True
    )
    bitmaps_df = (
        keys_df.withColumn(
            "_newest", F.max("_load").over(Window.partitionBy(*reversed(key)))
        )
        .filter(col("_load") < col("_newest"))
        .groupBy("_file", page_index.alias("_page"), word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
        .groupBy("_file", "_page")
        .agg(map_from_entries(collect_list(struct("_word", "_bits"))).alias("_words"))
        .checkpoint()
    )
    joined_df = older_df.withColumn("_page", page_index).join(
        broadcast(bitmaps_df), ["_file", "_page"], "left"
    )
    retained_df = joined_df.filter(
        zeroifnull(try_element_at("_words", word_index)).bitwiseAND(bit_mask) == 0
    )
    return latest_df.select(*columns).union(retained_df.select(*columns))


def _latest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    # Reverse the key: Spark sorts fastest on a high-cardinality leading column, and keys end with their most granular.
    latest_load = F.max("load").over(Window.partitionBy(*reversed(key)))
    return (
        rows.withColumn("newest_load", latest_load)
        .filter(col("load") == col("newest_load"))
        .drop("newest_load")
    )
