"""The single write path for the bar and result tables, following the write-audit-publish pattern.

Constraint violations are counted as observed metrics during the write, so validation needs no second scan. A valid
load then gets a ``_SUCCESS`` marker and an entry in the table's ``published`` folder. Subscribers consume this commit
log, which also keeps a record of a named run after retention has deleted its load. A rejected load never gets a
marker, so it is invisible to readers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, trunc, zeroifnull

from barloom.bucketing import MARK_SUCCESS_CONF, write_bucketed_base
from barloom.files import leave_marker, list_file_names
from barloom.parameters import RESOLUTIONS
from barloom.sources.schemas import STORED_TABLES
from barloom.storage import list_finished_loads, resolve_load_folder

# A table's DDL schema and its key columns.
Layout = tuple[str, list[str]]

# Loads are mostly high-cardinality doubles, which Snappy does not compress and dictionary encoding makes larger.
LOAD_FORMAT = {"compression": "zstd", "parquet.enable.dictionary": False}

# Optional marker file for an insert-only load: the writer verified that none of its keys were already in the table.
ONLY_NEW_KEYS = "_ONLY_NEW_KEYS"


class ConstraintViolation(ValueError):
    """Raised when a load fails validation. ``findings`` holds the input row count (``offered``) and violation counts."""

    def __init__(self, folder: str, findings: dict[str, int]):
        super().__init__(
            f"{folder} breaks its table's constraints and was not published: {findings}"
        )
        self.findings = findings


def get_table_layout(table: str) -> Layout:
    """Look up a table's schema and key columns in ``STORED_TABLES`` by its folder name."""
    name = table.rstrip("/").rpartition("/")[2]
    if name not in STORED_TABLES:
        raise ValueError(
            f"{table} is not named after one of {', '.join(STORED_TABLES)}; give its columns and key"
        )
    return STORED_TABLES[name]


def any_null(columns: list[str]) -> Column:
    """Return a predicate that is true when any of the given columns is null."""
    return reduce(or_, (col(name).isNull() for name in columns))


def unknown_resolution(key: list[str]) -> Column:
    """Return a predicate for unsupported resolutions. It is false if ``resolution`` is null or not part of the key."""
    return (
        col("resolution").isin(*RESOLUTIONS).eqNullSafe(False)
        if "resolution" in key
        else lit(False)
    )


def write_load(
    rows: DataFrame,
    table: str,
    key: list[str],
    run: str | None = None,
    bulk: bool = False,
) -> str:
    """Upsert ``rows``, which must be unique by ``key``, as the table's next load and return the load's folder.

    A null key or unknown resolution raises ``ConstraintViolation`` and leaves the table unchanged. Writes are idempotent
    per named ``run``. Set ``bulk`` when the rows will make up most of a new table, to write them as its bucketed base.
    """
    spark = rows.sparkSession
    if existing_load := find_run_load(spark, table, run):
        return existing_load
    counts = {
        "offered": F.count("*"),
        "null_keys": count_if(any_null(key)),
        "bad_resolutions": count_if(unknown_resolution(key)),
    }
    folder = resolve_load_folder(spark, table, run)
    write_if_valid(rows, folder, key, counts, bulk)
    return folder


def write_if_valid(
    rows: DataFrame,
    folder: str,
    key: list[str],
    counts: Mapping[str, Column],
    bulk: bool = False,
) -> dict[str, int]:
    """Write a load while observing the ``counts`` metrics, and publish it if all except ``offered`` are zero.

    Columns prefixed with an underscore are only used by the metrics and are not stored. Files are partitioned by month
    and sorted by key, so time-range reads benefit from partition pruning and Parquet can skip other instruments.
    """
    spark = rows.sparkSession
    table = folder.rpartition("/")[0]
    observation = Observation()
    is_base = bulk and not list_finished_loads(spark, table)
    # Observe the metrics after the last shuffle, where Spark does not double-count retried tasks.
    rows_with_month = (
        (rows.repartition(*key) if is_base else rows)
        .observe(
            observation,
            *(zeroifnull(count).alias(name) for name, count in counts.items()),
        )
        .drop(*(name for name in rows.columns if name.startswith("_")))
        .withColumn("month", trunc("epoch", "month"))
    )
    if is_base:
        write_bucketed_base(rows_with_month, folder, key, **LOAD_FORMAT)
    else:
        writer = rows_with_month.sortWithinPartitions("month", *key).write.partitionBy(
            "month"
        )
        writer.options(**LOAD_FORMAT, **{MARK_SUCCESS_CONF: False}).parquet(folder)

    metrics = observation.get
    if any(count for name, count in metrics.items() if name != "offered"):
        raise ConstraintViolation(folder, metrics)
    leave_marker(spark, f"{folder}/_SUCCESS")
    list_published_loads(spark, table)
    return metrics


def list_published_loads(spark: SparkSession, table: str) -> list[str]:
    """Return the folders of all loads ever committed to the table, oldest first, including deleted ones.

    Committed loads missing from the log are first appended to it in order, so nothing is lost if a writer fails between
    committing and logging.
    """
    logged_entries = set(list_file_names(spark, f"{table}/published/[0-9]*"))
    for name in list_file_names(spark, f"{table}/load=*-*"):
        entry = name.removeprefix("load=")
        if entry not in logged_entries and list_file_names(
            spark, f"{table}/{name}/_SUCCESS"
        ):
            leave_marker(spark, f"{table}/published/{entry}", entry)
            logged_entries.add(entry)
    return [f"{table}/load={entry}" for entry in sorted(logged_entries)]


def find_run_load(spark: SparkSession, table: str, run: str | None) -> str | None:
    """Return the folder of the load committed by a named run, or ``None`` if there is none."""
    loads = list_published_loads(spark, table) if run else []
    return next(
        (load for load in loads if load.rpartition("/")[2].partition("-")[2] == run),
        None,
    )


@contextmanager
def resumed_run(
    spark: SparkSession, out_dir: str, flow: str, run: str | None = None
) -> Iterator[str]:
    """Yield the run name for a flow's writes: ``run`` if given, otherwise that of its unfinished or next run.

    Runs are numbered sequentially and marked complete when the ``with`` block exits successfully. An interrupted flow
    therefore resumes under the same name and skips the writes it already committed.
    """
    generated_name = (
        f"{flow}-{len(list_file_names(spark, f'{out_dir}/ended_runs/{flow}-*')) + 1}"
    )
    yield run or generated_name
    if not run:
        leave_marker(spark, f"{out_dir}/ended_runs/{generated_name}")
