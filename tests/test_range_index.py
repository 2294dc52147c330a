"""Test that the range index reflects every write to its table, at a cost proportional to the change."""

from __future__ import annotations

import shutil

import pytest

from barloom.operators.ranges import (
    PARTIAL_BARS_SCHEMA,
    PARTIAL_KEY,
    TOP_LEVEL,
    build_partial_bars,
)
from barloom.sources import range_index
from barloom.sources.range_index import indexed_range_totals, update_range_index
from barloom.sources.schemas import HISTORY_SCHEMA, HISTORY_KEY
from barloom.storage import compact, read_current_rows, list_finished_loads
from barloom.tables import write_load
from tests.support import (
    assert_same_rows,
    make_bar,
    read_latest_load,
    minute,
    corrupt_files,
)

MINUTES_PER_DAY = 1_440

# The first minute of April, which shares a block with the last minutes of March.
APRIL_START_MINUTE = 22 * MINUTES_PER_DAY


class IndexedBarTable:
    """A bar table and its range index, with an in-memory copy of the expected bars."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.table = f"{folder}/ohlcvt"
        self.index = f"{folder}/range_index"
        self.bars = {}

    def write(self, upserts=(), deletes=()):
        rows = [(*row, False) for row in upserts] + [(*row, True) for row in deletes]
        write_load(
            self.spark.createDataFrame(
                rows, f"{HISTORY_SCHEMA}, deleted boolean"
            ).coalesce(1),
            self.table,
            HISTORY_KEY,
        )
        self.bars |= {row[:2]: row for row in upserts}
        for row in deletes:
            self.bars.pop(row[:2], None)

    def update(self):
        update_range_index(self.spark, self.table, self.index)

    def assert_index_is_right(self):
        expected_df = build_partial_bars(
            self.spark.createDataFrame(list(self.bars.values()), HISTORY_SCHEMA)
        )
        assert_same_rows(
            read_current_rows(self.spark, self.index, PARTIAL_BARS_SCHEMA, PARTIAL_KEY),
            expected_df,
        )


@pytest.fixture
def store(spark, out_dir):
    """Return an indexed table with bars from March to June for one instrument and a single bar for another."""
    store = IndexedBarTable(spark, out_dir)
    offsets = {
        *range(0, 100 * MINUTES_PER_DAY, 700),
        *range(APRIL_START_MINUTE - 20, APRIL_START_MINUTE + 20),
    }
    store.write(
        [
            *(make_bar(1, offset, float(offset % 97)) for offset in offsets),
            make_bar(2, 5),
        ]
    )
    store.update()
    return store


def test_upserts_and_deletes_propagate_to_every_level_after_interruption(
    store, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store.write(
        [
            make_bar(1, APRIL_START_MINUTE, 500.0),
            make_bar(1, 700, None),
            make_bar(3, -400 * MINUTES_PER_DAY + 0.5),
        ],
        [make_bar(2, 5), make_bar(1, 0), make_bar(9, 0)],
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(range_index, "leave_marker", raise_interrupted)
        store.update()
    store.write([make_bar(1, APRIL_START_MINUTE, -1.0)], [make_bar(1, 1_400)])
    store.write()
    store.update()
    store.assert_index_is_right()

    loads = list_finished_loads(store.spark, store.index)
    store.update()
    assert list_finished_loads(store.spark, store.index) == loads


def test_single_update_writes_one_bin_per_level_and_prunes_unrelated_months(
    store, spark
):
    corrupt_files(store.table, "*/month=2024-05-01/*.parquet")
    store.write([make_bar(1, APRIL_START_MINUTE, 500.0)])
    requests = [(7, 1, minute(3), minute(90 * MINUTES_PER_DAY))]
    requests = spark.createDataFrame(
        requests, "id int, instrument bigint, start timestamp_ntz, end timestamp_ntz"
    )
    total = indexed_range_totals(requests, ["id"], store.table, store.index).first()

    values = [
        row[2]
        for row in store.bars.values()
        if row[0] == 1 and minute(3) <= row[1] < minute(90 * MINUTES_PER_DAY)
    ]
    assert (total.bar_count, total.high, total.volume) == (
        len(values),
        500,
        sum(values),
    )
    assert read_latest_load(spark, store.index).count() == TOP_LEVEL


def test_index_includes_changes_from_load_expired_before_indexing(store, spark):
    store.write([make_bar(1, 1, 9.0)], [make_bar(2, 5)])
    for load_path in compact(spark, store.table, HISTORY_KEY):
        shutil.rmtree(load_path)
    store.update()
    store.assert_index_is_right()
