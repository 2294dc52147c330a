"""Tests for table change subscriptions across restarts, unfinished writes, compaction and retention."""

from __future__ import annotations

import math
import random
import shutil
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from barloom.plans.edits import replay_bar_edits
from barloom.plans.upserts import upsert_bars
from barloom.sources.csv_files import csv_bulk_load
from barloom.sources.history import read_history
from barloom.sources.schemas import FFD_SCHEMA, FFD_KEY, HISTORY_SCHEMA, HISTORY_KEY
from barloom.storage import compact, resolve_load_folder
from barloom.streaming.changes import (
    stream_table_subscription,
    subscribe,
    read_table_changes,
)
from barloom.tables import ConstraintViolation, write_load
from tests.support import (
    apply_retention,
    make_bar,
    minute,
    rows_moved,
    stopped_after_write,
    stopped_before_writing,
    write_market,
)


def differences(load_no: int, before: dict, after: dict) -> list[tuple]:
    """Return the expected change events of one load by diffing the values of each key before and after it."""
    changes = [(key, "delete", before[key]) for key in before.keys() - after.keys()]
    changes += [(key, "insert", after[key]) for key in after.keys() - before.keys()]
    changes += [
        (key, "update", after[key])
        for key in after.keys() & before.keys()
        if before[key] != after[key]
    ]
    return [
        (load_no, *key, change_type, *values) for key, change_type, values in changes
    ]


@pytest.fixture
def table(out_dir):
    return f"{out_dir}/ohlcvt"


@pytest.fixture
def write(spark, table):
    """Return a function that writes bars as the table's next load. A negative close marks its key as deleted."""

    def write_bars(*bars):
        rows = [(*row, row[5] is not None and row[5] < 0) for row in bars]
        return write_load(
            spark.createDataFrame(rows, f"{HISTORY_SCHEMA}, deleted boolean").coalesce(
                1
            ),
            table,
            HISTORY_KEY,
        )

    return write_bars


@pytest.fixture
def heard():
    """Change events received by the subscriber, keyed by batch name."""
    return {}


@pytest.fixture
def catch_up(spark, table, heard):
    """Return a function that resumes the subscription from its checkpoint and returns all events received so far."""

    def run(
        subscriber=lambda changes_df, batch_name: heard.update(
            {batch_name: changes_df.collect()}
        ),
        source_table=table,
        **options,
    ):
        subscribe(spark, source_table, "test", subscriber, **options).trigger(
            availableNow=True
        ).start().awaitTermination()
        return sorted(tuple(row) for batch in heard.values() for row in batch)

    return run


def test_changes_from_all_three_writers_match_full_table_diff(
    spark, odd_folder, out_dir
):
    def read_snapshot(bar_table=None):
        return {
            row[:2]: row[2:]
            for row in read_history(spark, odd_folder, bar_table).collect()
        }

    before, expected = read_snapshot(), []
    for load_no, job in enumerate(
        [csv_bulk_load, replay_bar_edits, upsert_bars], start=1
    ):
        job(spark, odd_folder, out_dir)
        expected += differences(
            load_no, before, before := read_snapshot(f"{out_dir}/ohlcvt")
        )
    assert {row[3] for row in expected} == {"insert", "update", "delete"}
    assert sorted(
        map(tuple, stream_table_subscription(spark, odd_folder).collect())
    ) == sorted(expected)


def test_lagging_subscriber_receives_all_changes_despite_compaction_and_retention(
    spark, table, write, catch_up, heard
):
    rng = random.Random(3)
    state = {}
    expected = []
    deleted_load_counts = []
    assert catch_up() == []
    for load_no in range(1, 8):
        bars = [
            make_bar(1, offset, rng.choice([-1.0, 1.0, 2.0, None]))
            for offset in rng.sample(range(0, 60_000, 10_000), 4)
        ]
        write(*bars)
        merged = state | {row[:2]: row[2:] for row in bars}
        expected += differences(
            load_no,
            state,
            state := {key: row for key, row in merged.items() if row[3] != -1},
        )
        if load_no in (2, 6):
            deleted_load_counts.append(len(apply_retention(spark, table, HISTORY_KEY)))
        if load_no in (3, 7):
            assert catch_up() == sorted(expected)
    assert deleted_load_counts == [0, 2] and list(heard) == [
        "loads-1-to-3",
        "loads-4-to-7",
    ]


def test_only_loads_finished_after_subscribing_emit_changes_regardless_of_writer(
    spark, table, write, catch_up
):
    write(make_bar(1, 0), make_bar(1, 9, None))
    assert catch_up() == []
    with pytest.raises(ConstraintViolation):
        write(make_bar(1, 1), make_bar(None, 2))
    with stopped_after_write(1):
        write(make_bar(1, 3), make_bar(1, 9, math.nan))
    spark.createDataFrame([make_bar(1, 0, 5.0)], HISTORY_SCHEMA).write.parquet(
        resolve_load_folder(spark, table)
    )
    assert [row[:5] for row in catch_up()] == [
        (1, 1, minute(3), "insert", 1),
        (2, 1, minute(0), "update", 5),
    ]


def test_failed_batch_is_redelivered_with_same_name_after_later_writes(
    write, catch_up, heard
):
    def record_then_fail(changes_df, batch_name):
        heard[batch_name] = changes_df.collect()
        raise RuntimeError("died")

    write(make_bar(1, 0))
    with pytest.raises(StreamingQueryException, match="died"):
        catch_up(record_then_fail, from_start=True)
    write(make_bar(1, 0, -1.0))
    assert [row[:5] for row in catch_up()] == [
        (1, 1, minute(0), "insert", 1),
        (2, 1, minute(0), "delete", 1),
    ]


def test_result_table_subscription_uses_its_primary_key(spark, out_dir, catch_up):
    for fdim in ("0.3", "0.5"):
        df = spark.createDataFrame(
            [(1, "1H", Decimal(fdim), minute(0), *[0.5] * 6)], FFD_SCHEMA
        )
        write_load(df, f"{out_dir}/ffd", FFD_KEY, bulk=True)
    actual = catch_up(source_table=f"{out_dir}/ffd", from_start=True)
    assert [(row[3], row[5]) for row in actual] == [
        (Decimal("0.3"), "insert"),
        (Decimal("0.5"), "insert"),
    ]


def test_read_table_changes_raises_if_required_load_was_deleted(spark, table, write):
    first_load = write(make_bar(1, 0))
    write(make_bar(1, 0, 2.0))
    compact(spark, table, HISTORY_KEY)
    shutil.rmtree(first_load)
    with pytest.raises(FileNotFoundError, match="load 1 "):
        read_table_changes(spark, table, 2, 2)


def test_earlier_loads_are_read_once_and_base_load_is_not_shuffled(
    spark, table, write, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    write_load(
        spark.createDataFrame(
            [make_bar(1, offset) for offset in range(1_000)], HISTORY_SCHEMA
        ),
        table,
        HISTORY_KEY,
        bulk=True,
    )
    write(*(make_bar(1, offset, 2.0) for offset in range(100)), make_bar(1, 100_000))
    write(
        make_bar(1, 0, 2.0),
        make_bar(1, 1),
        make_bar(1, 501, -1.0),
        *(make_bar(1, offset) for offset in range(800, 1_000)),
    )

    changes_df = read_table_changes(spark, table, 3, 3)
    assert (
        changes_df._jdf.queryExecution().executedPlan().toString().count("Sort [") == 2
    )
    with rows_moved(spark) as row_counts:
        actual = changes_df.collect()

    assert sorted(row[2:5] for row in actual) == [
        (minute(1), "update", 1),
        (minute(501), "delete", 1),
    ]
    assert row_counts == {"read": 1_000 + 100 + 203, "shuffled": 100 + 203}


def test_null_keys_never_match_and_duplicate_keys_match_each_earlier_row(
    spark, table, write
):
    def write_unvalidated(*bars):
        spark.createDataFrame(list(bars), HISTORY_SCHEMA).coalesce(1).write.parquet(
            resolve_load_folder(spark, table)
        )

    # Synthetic loads that violate the table's constraints, which only an external writer could produce.
    write_unvalidated(
        make_bar(None, 0),
        *[make_bar(1, 1), make_bar(1, 2)] * 2,
        make_bar(1, 4),
        make_bar(1, 5),
    )
    write_unvalidated(
        make_bar(None, 0, 2.0),
        make_bar(1, 2, 2.0),
        *[make_bar(1, 3, 2.0)] * 2,
        make_bar(1, 4, 2.0),
        make_bar(1, 5, math.inf),
    )
    write(make_bar(1, 4, -1.0))
    write()
    write_unvalidated(
        make_bar(None, 0, 2.0),
        *(make_bar(1, offset, 3.0) for offset in (1, 2, 3, 4, 6, 6)),
        make_bar(1, 5, None),
    )

    actual = read_table_changes(spark, table, 5, 5).select("epoch", "change").collect()
    expected = [(minute(offset), "insert") for offset in (0, 4, 6, 6)] + [
        (minute(offset), "update") for offset in (1, 1, 2, 3, 3)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert read_table_changes(spark, table, 4, 4).isEmpty()


@pytest.fixture
def one_new_line(tmp_path):
    """A market dataset with 1,000 stored bars and a CSV file containing the next bar."""
    csv_lines = [("new.csv", 1, f"1,{minute(1_000)},2,2,2,2,2,1")]
    stored_bars = [make_bar(1, offset) for offset in range(1_000)]
    return write_market(
        tmp_path / "market",
        instruments=[(1, "A", 1)],
        ohlcvt=stored_bars,
        load_lines=csv_lines,
    )


def test_bulk_load_changes_are_read_without_scanning_table(
    spark, one_new_line, out_dir, table, write
):
    csv_bulk_load(spark, one_new_line, out_dir)
    with rows_moved(spark) as row_counts:
        assert [
            row[:5] for row in read_table_changes(spark, table, 2, 2).collect()
        ] == [(2, 1, minute(1_000), "insert", 2)]
    assert row_counts["read"] == 1

    write(make_bar(1, 0, 3.0))
    assert sorted(
        (row.load_no, row.change)
        for row in read_table_changes(spark, table, 2, 3).collect()
    ) == [
        (2, "insert"),
        (3, "update"),
    ]


def test_restarted_bulk_load_is_diffed_against_intervening_writes(
    spark, one_new_line, out_dir, table, write
):
    with stopped_before_writing("ohlcvt", load=2):
        csv_bulk_load(spark, one_new_line, out_dir, run="files")
    write(make_bar(1, 1_000))
    csv_bulk_load(spark, one_new_line, out_dir, run="files")
    assert [row[:5] for row in read_table_changes(spark, table, 3, 3).collect()] == [
        (3, 1, minute(1_000), "update", 2)
    ]
