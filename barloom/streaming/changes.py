"""Change data capture (CDC) for stored tables: subscribers receive each insert, update and delete once, from any job.

The stream reads the table's ``published`` log, which lists only committed writes and never snapshots. The
subscription computes changes by diffing a write's rows against the previous table state, so it adds no overhead for
writers, and compaction neither adds nor hides changes. Each subscription stores its offsets in the table's
``subscribers`` directory, which ``storage.list_expired_loads`` checks for loads that are still unread.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode_outer,
    lag,
    lit,
    map_from_arrays,
    regexp_extract,
    row_number,
    size,
    struct,
    substring,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from barloom.files import leave_marker, list_file_names
from barloom.plans.edits import replay_bar_edits
from barloom.plans.upserts import upsert_bars
from barloom.sources.csv_files import csv_bulk_load
from barloom.sources.history import ensure_history_table
from barloom.sources.schemas import HISTORY_KEY, NON_FINITE, VALUE_FIELDS
from barloom.storage import (
    LOAD_NAME,
    compact,
    read_current_rows,
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
    load_number,
)
from barloom.tables import (
    ONLY_NEW_KEYS,
    Layout,
    any_null,
    get_table_layout,
    list_published_loads,
    resumed_run,
)

BAR_CHANGES = f"write_no int, instrument bigint, epoch timestamp_ntz, change string, {VALUE_FIELDS}"

# Name of the initial snapshot batch, which contains the table as of the subscription's creation.
OPENING_ROWS = "opening-rows"


def read_table_changes(
    spark: SparkSession, table: str, first: int, last: int, layout: Layout | None = None
) -> DataFrame:
    """Return the changes made by loads ``first`` to ``last``, with ``load_no``, key, ``change`` and value columns.

    ``change`` is ``insert``, ``update`` or ``delete``, and deletes carry the row's previous values. Writing identical
    values or deleting a missing key produces no change. Non-finite numbers become null, and comparison is null-safe.
    Only the affected months of the previous state are read, or none if all the loads are marked ``ONLY_NEW_KEYS``.
    Raises ``FileNotFoundError`` if a required load has been deleted.
    """
    schema, key = layout or get_table_layout(table)
    value_columns = [
        name for name in StructType.fromDDL(schema).names if name not in key
    ]
    loads = _list_loads_to_compare(spark, table, first, last)
    only_new_keys = all(
        list_file_names(spark, f"{load}/{ONLY_NEW_KEYS}") for load in loads
    )
    earlier_loads = (
        [] if only_new_keys else list_finished_loads(spark, table, before=first)
    )
    versions_df = _read_row_versions(spark, table, loads, earlier_loads, (schema, key))

    old, new = col("old"), col("new")
    if len(loads) > 1:
        # A key has at most one row per load, so window size is bounded by the number of loads in the batch.
        key_window = Window.partitionBy(*key).orderBy("load_no")
        previous_values = when(row_number().over(key_window) == 1, old).otherwise(
            lag(new).over(key_window)
        )
        versions_df = versions_df.withColumn("old", previous_values)
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return versions_df.filter(~old.eqNullSafe(new)).select(
        "load_no",
        *key,
        change_type.alias("change"),
        *(coalesce(new, old)[name].alias(name) for name in value_columns),
    )


def _read_row_versions(
    spark: SparkSession,
    table: str,
    loads: list[str],
    earlier: list[str],
    layout: Layout,
) -> DataFrame:
    """Return each row of ``loads`` with its ``load_no``, key, ``new`` values and ``old`` values from ``earlier``.

    The earlier loads are not merged first, as that would scan the corrections twice and shuffle the bucketed base.
    """
    schema, key = layout
    value_struct = struct(
        *(name for name in StructType.fromDDL(schema).names if name not in key)
    )
    new = when(~col("deleted").eqNullSafe(True), value_struct).alias("new")
    partitions = {
        name for load in loads for name in list_file_names(spark, f"{load}/[^_.]*")
    }
    months = [
        name.removeprefix("month=") for name in partitions if name.startswith("month=")
    ]
    is_month_partitioned = len(months) == len(partitions)
    month_filter = (
        col("month").cast("string").isin(months) if is_month_partitioned else True
    )

    written_df = _read_load_rows(spark, loads, schema)
    base_upper_bound = load_number(earlier[0]) + 1 if earlier else 0
    base_df = _nullify_non_finite(
        read_current_rows(
            spark, table, schema, key, month_filter, before=base_upper_bound
        )
    )
    correction_paths = [
        f"{load}/{name}"
        for load in earlier[1:]
        for name in list_file_names(spark, f"{load}/[^_.]*")
        if name in partitions
        or not (is_month_partitioned and name.startswith("month="))
    ]
    if not correction_paths:
        return written_df.select("load_no", *key, new).join(
            base_df.select(*key, value_struct.alias("old")), key, "left"
        )

    key_window = Window.partitionBy(*key)
    load_no = col("load_no")
    corrections_df = _read_load_rows(spark, correction_paths, schema).filter(
        ~any_null(key)
    )
    if len(earlier) > 2:
        corrections_df = corrections_df.withColumn(
            "newest", F.max(load_no).over(key_window)
        ).filter(load_no == col("newest"))

    # Union the corrections to share the written rows' shuffle and sort. A join would add a third sort to the same task.
    corrected_df = (
        written_df.unionByName(
            corrections_df.select(*key, struct(new).alias("correction")),
            allowMissingColumns=True,
        )
        .withColumn("corrections", collect_list("correction").over(key_window))
        .filter(load_no.isNotNull())
        .select("load_no", *key, new, "corrections")
    )
    join_condition = [
        size("corrections") == 0,
        *(corrected_df[name] == base_df[name] for name in key),
    ]
    old = when(base_df[key[0]].isNotNull(), value_struct).otherwise(
        col("correction.new")
    )
    return (
        corrected_df.join(base_df, join_condition, "left")
        .withColumn("correction", explode_outer("corrections"))
        .select(
            "load_no", *(corrected_df[name] for name in key), "new", old.alias("old")
        )
    )


def _read_load_rows(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read loads, or their partitions or files, including each row's ``load_no`` and ``deleted`` flag."""
    df = _nullify_non_finite(
        spark.read.schema(f"{schema}, deleted boolean").parquet(
            *paths, recursiveFileLookup=True
        )
    )
    return df.withColumn(
        "load_no",
        regexp_extract("_metadata.file_path", r".*/load=(\d+)", 1).cast("int"),
    )


def opening_rows(
    spark: SparkSession, table: str, last: int, layout: Layout | None = None
) -> DataFrame:
    """Return an initial snapshot of the table as of load ``last``, with each row an ``insert`` with ``write_no`` 0.

    Unlike replaying the changes up to that load, this does not require any expired loads.
    """
    schema, key = layout or get_table_layout(table)
    _list_loads_to_compare(spark, table, last + 1, last)
    df = _nullify_non_finite(
        read_current_rows(spark, table, schema, key, before=last + 1)
    )
    return df.select(
        lit(0).alias("write_no"),
        *key,
        lit("insert").alias("change"),
        *df.drop(*key).columns,
    )


def _nullify_non_finite(rows: DataFrame) -> DataFrame:
    return rows.replace(
        NON_FINITE, None, [name for name, dtype in rows.dtypes if dtype == "double"]
    )


def _list_loads_to_compare(
    spark: SparkSession, table: str, first: int, last: int
) -> list[str]:
    """List the published loads from ``first`` to ``last``, validating that they and all earlier data still exist."""
    published_loads = [
        load for load in list_published_loads(spark, table) if load_number(load) <= last
    ]
    loads = [
        load
        for load in published_loads
        if load_number(load) >= first and list_file_names(spark, f"{load}/_SUCCESS")
    ]
    missing_numbers = set(map(load_number, published_loads))
    for load in [*list_finished_loads(spark, table, before=first), *loads]:
        match = LOAD_NAME.fullmatch(load.rpartition("/")[2])
        missing_numbers -= set(
            range(
                int(match["number"] if match["run"] else match["first"] or 1),
                int(match["number"]) + 1,
            )
        )
    if missing_numbers:
        raise FileNotFoundError(
            f"load {min(missing_numbers)} of {table} was deleted before it expired, so changes are unknown"
        )
    return loads


def subscribe(
    spark: SparkSession,
    table: str,
    name: str,
    subscriber: Callable[[DataFrame, str], None],
    layout: Layout | None = None,
    from_start: bool = False,
    with_opening_rows: bool = False,
) -> DataStreamWriter:
    """Create or resume the subscription ``name`` and return a stream writer that can be started with any trigger.

    The subscription covers writes committed after its creation, or all writes with ``from_start``. ``subscriber``
    receives each batch's ``read_table_changes`` output, with writes numbered from 1 as ``write_no``, and the batch
    name. After a failure, a batch may be redelivered under the same name. ``layout`` gives the schema and key of a
    table whose directory name is not in ``STORED_TABLES``.

    A long-lived table's earliest writes will have expired. Subscribers that need the full table should use
    ``with_opening_rows`` instead, which delivers an initial snapshot as a separate batch before any changes.
    """
    if not re.fullmatch(r"[\w-]+", name, re.ASCII):
        raise ValueError(
            f"a subscription's name may hold only letters, digits, '-' and '_', not {name!r}"
        )
    layout, state_dir = layout or get_table_layout(table), f"{table}/subscribers/{name}"
    latest_offset = max(map(load_number, list_published_loads(spark, table)), default=0)
    if not list_file_names(spark, f"{state_dir}/notified/[0-9]*"):
        leave_marker(
            spark, f"{state_dir}/notified/{0 if from_start else latest_offset:010d}"
        )
    start_offset = int(list_file_names(spark, f"{state_dir}/notified/[0-9]*")[0])

    def notify_subscriber(batch_df: DataFrame, _batch_id: int) -> None:
        # Process every write since the committed offset, preserving order even if a file listing missed an entry.
        committed_offset = int(
            list_file_names(spark, f"{state_dir}/notified/[0-9]*")[-1]
        )
        if (
            with_opening_rows
            and 0 < start_offset == committed_offset
            and not list_file_names(spark, f"{state_dir}/{OPENING_ROWS}")
        ):
            subscriber(opening_rows(spark, table, start_offset, layout), OPENING_ROWS)
            leave_marker(spark, f"{state_dir}/{OPENING_ROWS}")
        end_offset = (
            batch_df.agg(F.max(substring("value", 1, 10).cast("int"))).first()[0] or 0
        )
        subscribed_numbers = [
            number
            for number in map(load_number, list_published_loads(spark, table))
            if number > start_offset
        ]
        if not (
            pending_numbers := [
                number
                for number in subscribed_numbers
                if committed_offset < number <= end_offset
            ]
        ):
            return
        write_no_map = map_from_arrays(
            lit(pending_numbers),
            lit([subscribed_numbers.index(number) + 1 for number in pending_numbers]),
        )
        changes_df = read_table_changes(
            spark, table, pending_numbers[0], pending_numbers[-1], layout
        )
        numbered_df = changes_df.withColumn(
            "load_no", write_no_map[col("load_no")]
        ).withColumnRenamed("load_no", "write_no")
        subscriber(numbered_df, f"loads-{pending_numbers[0]}-to-{pending_numbers[-1]}")
        leave_marker(spark, f"{state_dir}/notified/{pending_numbers[-1]:010d}")

    leave_marker(spark, f"{table}/published/_FOLLOWED")
    log_df = spark.readStream.text(f"{table}/published")
    return log_df.writeStream.foreachBatch(notify_subscriber).option(
        "checkpointLocation", f"{state_dir}/progress"
    )


def has_committed_batch(spark: SparkSession, table: str, name: str) -> bool:
    """Return whether the named subscription has committed a batch. Committed batches are never redelivered."""
    state_dir = f"{table}/subscribers/{name}"
    return (
        OPENING_ROWS in list_file_names(spark, f"{state_dir}/*")
        or len(list_file_names(spark, f"{state_dir}/notified/[0-9]*")) > 1
    )


def record_changes(
    spark: SparkSession,
    table: str,
    out_dir: str,
    name: str = "changes",
    layout: Layout | None = None,
) -> DataStreamWriter:
    """Subscribe to a table and write each batch of changes idempotently to the table ``name`` in ``out_dir``."""
    _, key = layout or get_table_layout(table)

    def write_batch(changes_df: DataFrame, batch_name: str) -> None:
        changes_df.write.mode("ignore").parquet(
            resolve_load_folder(spark, f"{out_dir}/{name}", batch_name)
        )
        compact(spark, f"{out_dir}/{name}", ["write_no", *key], if_due=True)

    return subscribe(spark, table, name, write_batch, layout)


def stream_table_subscription(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Capture and return all changes to ``ohlcvt`` across a bulk load, edit replay, compaction and feed upsert.

    The subscription is stopped during each write and resumes from its checkpoint.
    """
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/table-changes-{uuid4().hex}"
    table = ensure_history_table(spark, data_dir, f"{out_dir}/ohlcvt")
    subscription = record_changes(spark, table, out_dir).trigger(availableNow=True)

    with resumed_run(spark, out_dir, "followed-writes") as run:
        csv_bulk_load(spark, data_dir, out_dir, run=f"{run}-files")
        subscription.start().awaitTermination()
        replay_bar_edits(spark, data_dir, out_dir)
        compact(spark, table, HISTORY_KEY, spare=1)
        subscription.start().awaitTermination()
        upsert_bars(spark, data_dir, out_dir, f"{run}-feed")
        subscription.start().awaitTermination()
    return spark.read.schema(BAR_CHANGES).parquet(
        *list_finished_loads(spark, f"{out_dir}/changes")
    )
