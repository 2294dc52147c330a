"""Tests that the backfill reports full table row counts without extra scans just for counting."""

from __future__ import annotations

import math

import pytest

from barloom.parameters import Parameters
from barloom.plans.flows import universe_backfill
from barloom.sources.schemas import FFD_KEY, PREMIUM_SCHEMA, PREMIUM_KEY
from barloom.storage import compact
from barloom.tables import write_load
from tests.support import make_bar, read_latest_load, minute, rows_moved, write_market

CATALOG = [(1, "A", 1), (2, "A.P", 1)]


@pytest.fixture
def backfill(spark, tmp_path_factory, out_dir):
    """Provide a function that backfills first differences of bars into ``out_dir`` and returns the sorted report."""

    def run_backfill(bars, run_id=None, resolutions=("1Min",)):
        data_dir = write_market(
            tmp_path_factory.mktemp("market"), instruments=CATALOG, ohlcvt=bars
        )
        report_df = universe_backfill(
            spark,
            data_dir,
            out_dir,
            run_id,
            resolutions,
            Parameters(fdim=1.0, max_modes=1),
        )
        return sorted(map(tuple, report_df.collect()))

    return run_backfill


def test_new_load_is_validated_and_counted_in_one_scan(spark, backfill):
    bars = [make_bar(1, offset, float(offset % 7)) for offset in range(2_000)]
    with rows_moved(spark) as row_counts:
        assert backfill(bars) == [
            (1, "1Min", 2_000, 1_999, 1_999, 1_999 / (1_998 * 60), 0)
        ]
    # Expected scans: history once, resampled bars four times, differences twice and modes once.
    assert row_counts["read"] < 8.5 * len(bars)


def test_counts_include_existing_rows_and_exclude_deleted_rows(
    spark, out_dir, backfill
):
    backfill(
        [make_bar(instrument, offset) for instrument in (1, 2) for offset in range(6)]
    )
    later_bars = [
        make_bar(instrument, offset) for instrument in (1, 2) for offset in range(3, 10)
    ]
    spot = (1, "1Min", 7, 9, 9, 9 / 480, 0)
    future = (2, "1Min", 7, 9, 9, 9 / 480)
    assert backfill(later_bars, "nightly") == [spot, (*future, 10)]

    tombstones = [(1, 2, "1Min", minute(offset), None, True) for offset in (0, 9, 99)]
    write_load(
        spark.createDataFrame(tombstones, f"{PREMIUM_SCHEMA}, deleted boolean"),
        f"{out_dir}/premium_index",
        PREMIUM_KEY,
    )
    compact(spark, f"{out_dir}/premium_index", PREMIUM_KEY, spare=1)
    compact(spark, f"{out_dir}/ffd", FFD_KEY)
    assert backfill(later_bars, "nightly") == [spot, (*future, 8)]


def test_empty_input_returns_empty_report(backfill):
    assert backfill([]) == []


def test_edge_case_bars_are_counted_and_validated(spark, out_dir, backfill):
    # Synthetic edge cases: a duplicate, an unaligned epoch, null and NaN prices, a null epoch and an unlisted id.
    bars = [
        make_bar(1, -1),
        make_bar(1, -1),
        make_bar(1, 0),
        make_bar(1, 0.5),
        make_bar(1, 1, None),
        make_bar(1, 2, math.nan),
        make_bar(1, 5),
    ]
    bars += [(1, None, *[1.0] * 5, 1), make_bar(404, 0), make_bar(404, 1)]
    assert backfill(bars, resolutions=["1Min", "5Min", "1D"]) == [
        (1, "1D", 2, 1, 0, None, 0),
        (1, "1Min", 3, 2, 2, 2 / 300, 0),
        (1, "5Min", 3, 2, 2, 2 / 300, 0),
        (404, "1D", 1, 0, 0, None, 0),
        (404, "1Min", 2, 1, 0, None, 0),
        (404, "5Min", 1, 0, 0, None, 0),
    ]
    violations = {
        row.table_name: row[1:]
        for row in read_latest_load(spark, f"{out_dir}/constraint_violations").collect()
    }
    assert violations == {
        "ffd": (6, 0, 0, 1, 0),
        "emd": (4, 0, 0, 0, 0),
        "premium_index": (0, 0, 0, 0, 0),
    }
