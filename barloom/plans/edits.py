"""Apply keyed inserts, updates and deletes to the ``ohlcvt`` table, enforcing database-style integrity constraints.

The table is initialised from the stored history. Each job commits its changes atomically in a single load, so readers
see all of its edits or none. The edit log may contain duplicate rows, but each edit is applied at most once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    max_by,
    to_date,
    trunc,
    when,
)

from barloom.operators.series import join_skewed, with_id_blocks, with_previous_values
from barloom.sources.history import read_catalog, ensure_history_table
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    EDITS_SCHEMA,
    HISTORY_SCHEMA,
    HISTORY_KEY,
    NON_FINITE,
    VALUES,
)
from barloom.storage import (
    read_current_rows,
    ensure_checkpoint_dir,
    list_finished_loads,
    resolve_load_folder,
    load_number,
)
from barloom.tables import find_run_load, list_published_loads, write_load

EDITED_HISTORY_SCHEMA = f"{HISTORY_SCHEMA}, last_edit_id bigint"
EDIT_OUTCOMES_SCHEMA = (
    f"edit_id bigint, op string, {HISTORY_SCHEMA}, outcome string, stored_close double"
)


def insert_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the inserts that satisfy all constraints, and return every insert with its ``outcome``.

    If several valid inserts share a new key, the lowest ``edit_id`` wins. Rejected inserts go to ``refused_inserts``.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/insert-bars-{uuid4().hex}"
    edits = (
        spark.read.schema(EDITS_SCHEMA)
        .parquet(f"{data_dir}/bar_edits.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    table = ensure_history_table(spark, data_dir, f"{out_dir}/ohlcvt")
    existing_bars = read_current_rows(spark, table, HISTORY_SCHEMA, HISTORY_KEY)

    known_instruments = catalog.select(
        col("id").alias("instrument"), lit(True).alias("is_listed")
    )
    has_null = reduce(or_, (col(name).isNull() for name in (*HISTORY_KEY, *VALUES)))
    validation_error = when(has_null, "missing_value").when(
        col("is_listed").isNull(), "unknown_instrument"
    )
    inserts = (
        edits.filter(col("op") == "insert")
        .select("edit_id", *HISTORY_KEY, *VALUES)
        .dropDuplicates(["edit_id"])
        .join(known_instruments, "instrument", "left")
        .withColumn("fault", validation_error)
    )
    accepted_inserts = (
        inserts.filter(col("fault").isNull())
        .groupBy(*HISTORY_KEY)
        .agg(F.min("edit_id").alias("edit_id"))
        .join(existing_bars, HISTORY_KEY, "left_anti")
        .select("edit_id", lit("inserted").alias("success"))
    )
    outcomes = (
        inserts.join(accepted_inserts, "edit_id", "left")
        .select(
            "edit_id",
            *HISTORY_KEY,
            *VALUES,
            coalesce("fault", "success", lit("key_clash")).alias("outcome"),
        )
        .checkpoint()
    )

    is_inserted = col("outcome") == "inserted"
    new_bars = outcomes.filter(is_inserted).select(
        *HISTORY_KEY, *VALUES, col("edit_id").alias("last_edit_id")
    )
    write_load(new_bars, table, HISTORY_KEY)
    outcomes.filter(~is_inserted).write.parquet(
        resolve_load_folder(spark, f"{out_dir}/refused_inserts")
    )
    return outcomes


def update_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the latest valid update to each existing bar, and return the updated bars with their ``old_close``.

    Updates with null fields or no matching bar are written to ``refused_updates``.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/update-bars-{uuid4().hex}"
    edits = (
        spark.read.schema(EDITS_SCHEMA)
        .parquet(f"{data_dir}/bar_edits.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )

    table = ensure_history_table(spark, data_dir, f"{out_dir}/ohlcvt")
    existing_bars = read_current_rows(spark, table, HISTORY_SCHEMA, HISTORY_KEY)

    updates = edits.filter(col("op") == "update").select(
        "edit_id", *HISTORY_KEY, *VALUES
    )
    updated_bars = (
        updates.dropna()
        .groupBy(*HISTORY_KEY)
        .agg(
            *(max_by(name, "edit_id").alias(name) for name in VALUES),
            F.max("edit_id").alias("edit_id"),
        )
        .join(
            existing_bars.select(*HISTORY_KEY, col("close").alias("old_close")),
            HISTORY_KEY,
        )
        .checkpoint()
    )
    new_bars = updated_bars.drop("old_close").withColumnRenamed(
        "edit_id", "last_edit_id"
    )
    write_load(new_bars, table, HISTORY_KEY)

    rejection_reason = (
        when(col("instrument").isNull() | col("epoch").isNull(), "missing_key")
        .when(reduce(or_, (col(name).isNull() for name in VALUES)), "missing_value")
        .when(col("is_stored").isNull(), "absent_key")
    )
    rejected_updates = (
        updates.join(
            updated_bars.select(*HISTORY_KEY, lit(True).alias("is_stored")),
            HISTORY_KEY,
            "left",
        )
        .select(*updates.columns, rejection_reason.alias("reason"))
        .filter(col("reason").isNotNull())
        .dropDuplicates(["edit_id"])
    )
    rejected_updates.write.parquet(
        resolve_load_folder(spark, f"{out_dir}/refused_updates")
    )
    return updated_bars


def delete_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the bars that match a delete edit, and return each with the lowest matching ``edit_id``."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/delete-bars-{uuid4().hex}"
    edits = spark.read.schema(EDITS_SCHEMA).parquet(f"{data_dir}/bar_edits.parquet")

    table = ensure_history_table(spark, data_dir, f"{out_dir}/ohlcvt")

    deletes = (
        edits.filter(col("op") == "delete")
        .groupBy(*HISTORY_KEY)
        .agg(F.min("edit_id").alias("last_edit_id"))
    )
    matched_bars = read_current_rows(spark, table, HISTORY_SCHEMA, HISTORY_KEY).join(
        deletes, HISTORY_KEY
    )
    load_dir = write_load(
        matched_bars.withColumn("deleted", lit(True)), table, HISTORY_KEY
    )
    deleted_bars = spark.read.schema(EDITED_HISTORY_SCHEMA).parquet(load_dir)
    return deleted_bars.drop("month").withColumnRenamed("last_edit_id", "edit_id")


def replay_bar_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the whole edit log in order, and return the table with the ``last_edit_id`` that changed each row."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/replay-edits-{uuid4().hex}"
    edits = (
        spark.read.schema(EDITS_SCHEMA)
        .parquet(f"{data_dir}/bar_edits.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    table = ensure_history_table(spark, data_dir, f"{out_dir}/ohlcvt")
    apply_edits(edits, catalog, out_dir)
    return read_current_rows(spark, table, EDITED_HISTORY_SCHEMA, HISTORY_KEY)


def apply_edits(
    edits: DataFrame, catalog: DataFrame, out_dir: str
) -> tuple[str, DataFrame]:
    """Apply unprocessed edits, with the same result as running them sequentially in ``edit_id`` order.

    No iteration is needed: a key exists after a valid insert and is absent after a delete, whether or not that edit
    took effect. The latest preceding insert or delete therefore determines whether the key exists for each edit.

    ``edit_outcomes`` acts as a write-ahead log: each edit's ``outcome`` is written there before the table changes. If a
    call is interrupted between the two writes, the next call completes it. No edit is applied twice, even after either
    table is compacted and its expired loads are deleted. Reads are pruned to the outcome partitions for the days these
    edits were made and the table partitions for the months they affect.

    Returns the run ID of this batch of edits, which is stable across retries, and their outcomes.
    """
    spark = catalog.sparkSession
    table = f"{out_dir}/ohlcvt"
    outcomes_table = f"{out_dir}/edit_outcomes"
    ensure_checkpoint_dir(spark)
    edits = edits.withColumn("day", to_date("made_at"))
    month = trunc("epoch", "month").cast("string")
    first_id, last_id, edit_count, days, months = edits.agg(
        F.min("edit_id"),
        F.max("edit_id"),
        count("*"),
        collect_set("day"),
        collect_set(month),
    ).first()
    run_id = f"{edit_count}_edits_from_{first_id}_to_{last_id}"

    new_edits = edits.select("edit_id", "op", *HISTORY_KEY, *VALUES, "day").distinct()
    if previous_loads := list_published_loads(spark, outcomes_table):
        _commit_edit_outcomes(spark, previous_loads[-1], table)
        processed = spark.read.schema(EDIT_OUTCOMES_SCHEMA).parquet(
            *list_finished_loads(spark, outcomes_table, days)
        )
        new_edits = new_edits.join(
            processed.filter(col("edit_id").between(first_id, last_id)),
            "edit_id",
            "left_anti",
        )

    op = col("op")
    validation_error = (
        when(op.isNull() | ~op.isin("insert", "update", "delete"), "unknown_op")
        .when(col("instrument").isNull() | col("epoch").isNull(), "missing_key")
        .when(
            (op != "delete") & reduce(or_, (col(name).isNull() for name in VALUES)),
            "missing_value",
        )
        .when((op == "insert") & col("is_listed").isNull(), "unknown_instrument")
    )
    known_instruments = catalog.select(
        col("id").alias("instrument"), lit(True).alias("is_listed")
    )
    matched_bars = (
        read_current_rows(
            spark, table, HISTORY_SCHEMA, HISTORY_KEY, col("month").isin(months)
        )
        .join(edits.select(*HISTORY_KEY).distinct(), HISTORY_KEY, "left_semi")
        .select(
            *HISTORY_KEY,
            lit(True).alias("is_stored"),
            col("close").alias("stored_close"),
        )
    )
    validated_edits = (
        join_skewed(new_edits, matched_bars, HISTORY_KEY, "left", salt_by="edit_id")
        .join(known_instruments, "instrument", "left")
        .withColumn("outcome", validation_error)
        .checkpoint()
    )

    # Split edits into ID blocks to avoid skew, so a hot key's edits are not all sorted in a single task.
    valid_edits = with_id_blocks(
        validated_edits.filter(col("outcome").isNull()), "edit_id"
    )
    invalid_edits = validated_edits.filter(col("outcome").isNotNull())
    exists_after_edit = when(op != "update", op == "insert")
    key_exists = coalesce("left_present", "is_stored", lit(False))
    outcome = (
        when((op == "insert") & key_exists, "key_clash")
        .when((op != "insert") & ~key_exists, "absent_key")
        .otherwise("applied")
    )
    outcomes = (
        with_previous_values(
            valid_edits,
            HISTORY_KEY,
            "block",
            ["edit_id"],
            {"left_present": exists_after_edit},
        )
        .withColumn("outcome", outcome)
        .unionByName(invalid_edits, allowMissingColumns=True)
        .select(
            "edit_id", "op", *HISTORY_KEY, *VALUES, "outcome", "stored_close", "day"
        )
    )
    outcomes_dir = resolve_load_folder(spark, outcomes_table, run_id)
    outcomes = outcomes.withColumn("call_no", lit(load_number(outcomes_dir)))
    outcomes.hint("rebalance", "day").write.mode("ignore").partitionBy("day").parquet(
        outcomes_dir
    )
    _commit_edit_outcomes(spark, list_published_loads(spark, outcomes_table)[-1], table)
    return run_id, spark.read.schema(EDIT_OUTCOMES_SCHEMA).parquet(outcomes_dir).drop(
        "day"
    )


def _commit_edit_outcomes(spark: SparkSession, outcomes_dir: str, table: str) -> None:
    """Write the final state of each bar edited in one run, unless the table's log already records that run."""
    outcomes_table, _, run_id = outcomes_dir.rpartition("/load=")
    if find_run_load(spark, table, run_id):
        return
    # The latest load is either this run's output or a compacted snapshot that includes it.
    final_states = (
        spark.read.schema(f"{EDIT_OUTCOMES_SCHEMA}, call_no int")
        .parquet(list_finished_loads(spark, outcomes_table)[-1])
        .filter(
            (col("call_no") == load_number(outcomes_dir))
            & (col("outcome") == "applied")
        )
        .groupBy(*HISTORY_KEY)
        .agg(
            *(max_by(name, "edit_id").alias(name) for name in VALUES),
            F.max("edit_id").alias("last_edit_id"),
            max_by(col("op") == "delete", "edit_id").alias("deleted"),
        )
    )
    write_load(final_states, table, HISTORY_KEY, run_id)
