"""Tests for the bar table shared by several jobs, in its current and legacy schemas. All rows are synthetic."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from barloom.plans import flows, upserts
from barloom.sources.history import instrument_history, newest_bars, read_range
from barloom.sources.schemas import BUCKET_SIZES_SCHEMA, INSTRUMENTS_SCHEMA
from barloom.storage import list_finished_loads
from tests.support import read_latest_load, minute, stopped_before_writing, write_market


def test_history_and_flow_reflect_loads_deletes_and_merges_after_restart(
    spark, tmp_path
):
    def make_edit(edit_id, op, offset, close=None):
        return (edit_id, op, 1, minute(offset), *[close] * 5, 1, minute(9_000))

    data_dir = write_market(
        tmp_path,
        instruments=[(1, "X", 1)],
        ohlcvt=[
            (1, minute(offset), *[1.0] * 5, 1) for offset in (0, 2_880, 2_885, 2_890)
        ],
        load_lines=[
            ("a.csv", n, f"1,2024-03-12 00:{offset}:00,2,2,2,2,2,1")
            for n, offset in [(1, 15), (2, 16)]
        ],
        bar_edits=[
            make_edit(1, "delete", 2_885),
            make_edit(2, "delete", 2_890),
            make_edit(3, "update", 2_896, 3.0),
        ],
        feed_bars=[(1, "X", minute(2_890), *[4.0] * 5, 1, minute(9_000))],
    )
    # Write the output to the data directory so that downstream jobs read the updated table.
    with stopped_before_writing("ohlcvt", load=4):
        flows.bar_store_flow(spark, data_dir, data_dir, "nightly")
    assert [
        row.close
        for row in instrument_history(spark, data_dir).orderBy("seq").collect()
    ] == [1, 1, 2, 3]

    bins = (
        flows.bar_store_flow(spark, data_dir, data_dir, "nightly")
        .orderBy("epoch")
        .collect()
    )
    assert [
        row.close for row in newest_bars(spark, data_dir).orderBy("epoch").collect()
    ] == [1, 1, 4, 2, 3]
    assert [row[1:8] for row in bins] == [
        (minute(0), 1, 0, 0, 0, 1, 1),
        (minute(2_880), 1, 0, 0, 0, 1, 1),
        (minute(2_890), 0, 0, 0, 1, 4, 4),
        (minute(2_895), 0, 1, 1, 0, 3, 5),
    ]
    baseline = bins[1].ffd_close
    assert bins[0].ffd_close is None and [
        round(row.ffd_close - baseline, 9) for row in bins[2:]
    ] == [3, 2 - 0.9]
    assert all(abs(row.mode_sum - row.ffd_close) < 1e-9 for row in bins[1:])
    assert [
        len(list_finished_loads(spark, f"{data_dir}/{table}"))
        for table in ("ohlcvt", "ffd", "emd")
    ] == [4, 1, 1]
    for table in ("ffd", "emd"):
        assert [
            row.epoch
            for row in read_range(
                spark, data_dir, table, 1, end=minute(2_895)
            ).collect()
        ] == [
            minute(2_880),
            minute(2_890),
        ]


def test_legacy_tables_are_readable_and_migration_is_idempotent(
    spark, tmp_path, out_dir
):
    ohlcv_ddl = "Open decimal(38,18), HIGH decimal(38,18), low decimal(38,18), close decimal(38,18), volume decimal(38,18)"
    values = [
        Decimal("0.1"),
        Decimal("0.3"),
        Decimal("0.1"),
        Decimal("0.2"),
        Decimal(5),
    ]
    legacy_bars_df = spark.createDataFrame(
        [
            (1, minute(0), *values, 7),
            (1, minute(1), None, *values[1:], 7),
            (9, minute(0), *values, 7),
        ],
        f"Instrument int, Epoch timestamp_ntz, {ohlcv_ddl}, Number bigint",
    )
    legacy_buckets_df = spark.createDataFrame(
        [
            (1, vpin, minute(2), None, *values[1:], 1.0, 4.0, Decimal("2.5"))
            for vpin in (1, 2)
        ],
        f"instrument int, vpin int, epoch timestamp_ntz, {ohlcv_ddl}, buyVolume double, sellvolume double, "
        "trades decimal(38,18)",
    )
    catalog_df = spark.createDataFrame([(1, "X", 1)], INSTRUMENTS_SCHEMA)
    sizes_df = spark.createDataFrame([(1, 5.0)], BUCKET_SIZES_SCHEMA)
    for _ in range(2):
        totals_df = upserts.migrate_legacy_tables(
            legacy_bars_df, legacy_buckets_df, catalog_df, sizes_df, out_dir
        )
        assert sorted(map(tuple, totals_df.collect())) == [
            ("ohlcvt", 1, 1, 1, minute(0), minute(0), 0.3, 0.1, 5, 7),
            ("ohlcvt", 9, 0, 1, None, None, None, None, 0, 0),
            ("vpin_ohlcv", 1, 1, 1, minute(2), minute(2), 0.3, 0.1, 5, 2.5),
        ]
    reasons = [
        row.reason
        for row in read_latest_load(spark, f"{out_dir}/unmigrated_ohlcvt")
        .orderBy("instrument")
        .collect()
    ]
    assert reasons == ["missing_value", "unknown_instrument"]
    assert [row[-3:] for row in read_range(spark, out_dir, "vpin_ohlcv").collect()] == [
        (1, 4, 2.5)
    ]

    data_dir = write_market(tmp_path)
    legacy_bars_df.write.parquet(f"{data_dir}/older")
    for table, expected_count in [(f"{data_dir}/older", 3), (f"{out_dir}/ohlcvt", 1)]:
        bars = instrument_history(spark, data_dir, bar_table=table).collect()
        assert [row[-3:] for row in bars] == [(0.2, 5, 7)] * expected_count
