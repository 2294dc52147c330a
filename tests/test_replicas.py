"""Table replication tests: late starts, recovery after interruption, and source tables with expired loads."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from barloom.sources.history import read_history
from barloom.sources.schemas import (
    HISTORY_SCHEMA,
    HISTORY_KEY,
    PREMIUM_SCHEMA,
    PREMIUM_KEY,
)
from barloom.storage import read_current_rows
from barloom.streaming import changes
from barloom.streaming.replicas import maintain_replica, stream_table_replica
from barloom.tables import list_published_loads, write_load
from tests.support import apply_retention, assert_same_rows, make_bar, minute


def sync_replica(spark, table, replica):
    maintain_replica(spark, table, replica).trigger(
        availableNow=True
    ).start().awaitTermination()


def apply_random_writes(spark, table, expected, rng):
    """Randomly upsert or delete 20 of 30 bars spanning several months, and mirror the changes in ``expected``."""
    rows = [
        (*make_bar(1, 5_000 * index, rng.choice([None, 1.0, 2.0])), rng.random() < 0.3)
        for index in rng.sample(range(30), 20)
    ]
    for *row, deleted in rows:
        expected[row[1]] = None if deleted else tuple(row)
    return write_load(
        spark.createDataFrame(rows, f"{HISTORY_SCHEMA}, deleted boolean").coalesce(1),
        table,
        HISTORY_KEY,
    )


def assert_replica_matches(spark, replica, expected):
    actual = read_current_rows(spark, replica, HISTORY_SCHEMA, HISTORY_KEY).collect()
    assert sorted(actual) == sorted(filter(None, expected.values()))


def test_late_replica_stays_in_sync_through_compaction_and_retention(spark, out_dir):
    table = f"{out_dir}/ohlcvt"
    replica = f"{out_dir}/copy"
    expected = {}
    rng = random.Random(2)
    for write_count in (2, 3, 1):
        for _ in range(write_count):
            apply_random_writes(spark, table, expected, rng)
        apply_retention(spark, table, HISTORY_KEY)
        sync_replica(spark, table, replica)
        assert_replica_matches(spark, replica, expected)
    sync_replica(spark, table, replica)
    assert len(list_published_loads(spark, replica)) == 3


def test_replica_interrupted_after_each_write_does_not_duplicate_loads(
    spark, out_dir, monkeypatch
):
    table = f"{out_dir}/ohlcvt"
    replica = f"{out_dir}/copy"
    expected = {}
    rng = random.Random(3)
    original_leave_marker = changes.leave_marker
    failure_points = [changes.OPENING_ROWS, "notified/0000000002"]

    def flaky_leave_marker(session, location):
        if failure_points and location.endswith(failure_points[0]):
            raise InterruptedError(f"stopped before {failure_points.pop(0)}")
        original_leave_marker(session, location)

    monkeypatch.setattr(changes, "leave_marker", flaky_leave_marker)
    apply_random_writes(spark, table, expected, rng)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped before"):
            sync_replica(spark, table, replica)
        apply_random_writes(spark, table, expected, rng)
    sync_replica(spark, table, replica)
    assert_replica_matches(spark, replica, expected)
    assert len(list_published_loads(spark, replica)) == 3


def test_replicates_initially_empty_result_table_and_rejects_invalid_targets(
    spark, out_dir
):
    table = f"{out_dir}/premium_index"
    replica = f"{out_dir}/copy"
    rows = [(1, 2, "1H", minute(0), 0.5)]
    sync_replica(spark, table, replica)
    write_load(spark.createDataFrame(rows, PREMIUM_SCHEMA), table, PREMIUM_KEY)
    sync_replica(spark, table, replica)
    assert (
        read_current_rows(spark, replica, PREMIUM_SCHEMA, PREMIUM_KEY).collect() == rows
    )
    with pytest.raises(ValueError, match="its own replica"):
        maintain_replica(spark, table, f"{table}/")
    with pytest.raises(ValueError, match="already delivered"):
        maintain_replica(spark, table, f"{out_dir}/second_copy")


def test_initial_snapshot_fails_if_required_load_is_missing(spark, out_dir):
    table = f"{out_dir}/ohlcvt"
    loads = [
        apply_random_writes(spark, table, {}, random.Random(seed)) for seed in range(2)
    ]
    shutil.rmtree(loads[0])
    with pytest.raises(FileNotFoundError):
        changes.opening_rows(spark, table, 2)


def test_replica_matches_source_table_on_edge_case_data(spark, odd_folder, out_dir):
    replica_df = stream_table_replica(spark, odd_folder, out_dir)
    assert_same_rows(replica_df, read_history(spark, odd_folder, f"{out_dir}/ohlcvt"))
    assert not replica_df.exceptAll(read_history(spark, odd_folder)).isEmpty()
