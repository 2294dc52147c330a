"""Job tests on small synthetic datasets, with expected results computed by hand or with exact fractions."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import nan, sqrt

import pytest

from barloom.plans import buckets, differencing, flows, premiums, quality
from barloom.sources import csv_files, feed, history
from barloom.streaming.ticks import stream_volume_bars
from tests.support import read_latest_load, minute, write_market

PAIR_ROWS = [(1, "X", 1), (2, "X.P", 1), (3, "X.P", 2)]


def bars(instrument, closes, volume=1.0):
    return [
        (instrument, minute(offset), *[float(close)] * 4, volume, 1)
        for offset, close in closes.items()
    ]


def messages(symbol, closes, first_id=0):
    return [
        (first_id + i, symbol, *bar[1:], bar[1])
        for i, bar in enumerate(bars(0, closes))
    ]


def rows(df, *columns):
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    return [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in sorted_rows
    ]


def test_premium_index_uses_last_close_per_leg_and_skips_zero_spot(spark, tmp_path):
    bar_rows = (
        bars(1, {0: 100, 1: 200, 2: nan, 5: 0})
        + bars(2, {0: 101, 2: 190, 5: 7})
        + bars(3, {0: 5})
    )
    result_df = premiums.premium_index(
        spark, write_market(tmp_path, instruments=PAIR_ROWS, ohlcvt=bar_rows)
    )
    assert rows(result_df, *result_df.columns) == [
        (1, 2, "1Min", minute(0), 1),
        (1, 2, "5Min", minute(0), -5),
    ]


def test_pair_flow_uses_latest_bar_versions(spark, tmp_path):
    feed_rows = (
        messages("X", {0: 100, 4: 50, 5: 80})
        + messages("X.P", {3: 60, 6: 76}, 10)
        + messages("X.P", {3: 51}, 20)
    )
    result_df = flows.pair_flow(
        spark, write_market(tmp_path, instruments=PAIR_ROWS, feed_bars=feed_rows)
    )
    assert rows(result_df, "epoch", "premium_index", "spot_ffd_close") == [
        (minute(0), 2, None),
        (minute(5), -5, None),
    ]


def test_premium_statistics(spark, tmp_path):
    futures_closes = {0: 101, 1: 99, 2: 98, 4: 97, 5: 105}
    data_dir = write_market(
        tmp_path,
        instruments=PAIR_ROWS,
        ohlcvt=bars(1, dict.fromkeys(futures_closes, 100)) + bars(2, futures_closes),
    )
    summary_df = premiums.premium_daily_summary(spark, data_dir)
    assert rows(summary_df, *summary_df.columns[3:]) == [(5, 1, 5, -3, 5, 0, 3, 2)]

    zscore_rows = (
        premiums.premium_zscore(spark, data_dir, span=3, min_count=2)
        .orderBy("epoch")
        .collect()
    )
    assert [row.window_count for row in zscore_rows] == [0, 1, 2, 2, 2]
    assert [row.zscore for row in zscore_rows[2:]] == pytest.approx(
        [-2 / sqrt(2), -1.5 / sqrt(0.5), 7.5 / sqrt(0.5)]
    )


def test_gap_report_toxicity_and_incremental_read(spark, tmp_path):
    buy_sell_volumes = {0: (8.0, 2.0), 1: (5.0, 5.0), 4: (1.0, 9.0)}
    data_dir = write_market(
        tmp_path,
        instruments=PAIR_ROWS,
        ohlcvt=bars(1, {0: 1, 2: nan, 4: 1, 5: 1}),
        feed_bars=messages("X", {1: 1, 3: nan, 4: 1}),
        vpin_ohlcv=[
            (1, 7, minute(offset), *[1.0] * 5, *volumes, 1.0)
            for offset, volumes in buy_sell_volumes.items()
        ],
    )
    assert [tuple(row) for row in quality.gap_report(spark, data_dir).collect()] == [
        (1, minute(1), minute(3), 3, 1)
    ]
    toxicity_df = buckets.order_flow_toxicity(spark, data_dir, span=2)
    assert [row[1:] for row in rows(toxicity_df, "epoch", "imbalance", "toxicity")] == [
        (6, None),
        (0, 0.3),
        (-8, 0.4),
    ]
    assert rows(
        history.incremental_read(spark, data_dir), "vpin", "resume_epoch", "epoch"
    ) == [(7, minute(4), minute(5))]


def test_pair_discovery_includes_partial_matches(spark, tmp_path):
    instrument_rows = [*PAIR_ROWS, (4, "XY.P", 1), (5, "x.P", 1)]
    data_dir = write_market(
        tmp_path,
        instruments=instrument_rows,
        ohlcvt=bars(1, {0: 1, 1: nan, 2: 1}) + bars(4, {1: 1, 3: 1}),
    )
    result_df = premiums.pair_discovery(spark, data_dir)
    spot_matches = [
        (1, 2, True, True, 0),
        (1, 3, True, False, 0),
        (1, 4, False, True, 1),
    ]
    assert rows(result_df, *result_df.columns) == [
        *spot_matches,
        (2, 3, False, False, 0),
        (3, 2, False, False, 0),
    ]


def test_feed_lateness_counts_duplicates_revisions_and_delays(spark, tmp_path):
    deliveries = [(1, 0, 0.5), (2, 1, 2), (2, 1, 2), (3, 0, 61), (4, 1, 62.5)]
    feed_rows = [
        (msg_id, "X", minute(offset), *[1.0] * 5, 1, minute(arrival_offset))
        for msg_id, offset, arrival_offset in deliveries
    ]
    result_df = feed.feed_lateness(spark, write_market(tmp_path, feed_bars=feed_rows))
    assert tuple(result_df.first()) == ("X", 4, 1, 2, 1, 1, 3_630)


def test_alignment_uses_coarser_bins_only_after_they_close(spark, tmp_path):
    data_dir = write_market(
        tmp_path, ohlcvt=bars(1, {-14_400: 0, 50: 3, 55: 7, 230: 2, 235: 4})
    )
    actual = rows(
        differencing.multi_resolution_alignment(spark, data_dir),
        "epoch",
        "ffd_5min",
        "ffd_1h",
        "ffd_4h",
    )
    assert actual[:2] == [(minute(50), 3, None, None), (minute(55), 6.1, 7, None)]
    assert [row[2:] for row in actual[2:]] == [
        (7, None),
        (round(4 - 7 * (0.3 + 0.105 + 0.0595), 9), 4),
    ]


def test_later_refresh_overwrites_only_rows_with_full_lookback_window(spark, tmp_path):
    data_dir = write_market(
        tmp_path,
        instruments=PAIR_ROWS,
        feed_bars=messages("X", dict.fromkeys(range(2_000), 1)),
    )
    actual = rows(flows.scheduled_refresh_restart(spark, data_dir), "epoch", "run_no")
    assert actual == [
        (minute(offset), 1 if offset < 2_000 - 1_440 + 387 else 2)
        for offset in range(387, 2_000)
    ]


def test_lookback_covers_dense_and_sparse_symbols_and_pushes_down_filters(
    spark, configure, tmp_path, capsys
):
    configure("spark.sql.maxMetadataStringLength", "10000")
    dense_offsets = [*range(14_400), 14_000.5, 14_001.5, 14_001.25]
    feed_rows = messages("BUSY", dict.fromkeys(dense_offsets, 1)) + messages(
        "THIN", {-144_000: 1, 14_000: 1}, 20_000
    )
    result_df = feed.lookback_bars(
        spark,
        write_market(
            tmp_path, feed_bars=feed_rows + messages("BUSY", {14_399: 2}, 30_000)
        ),
    )
    expected = [
        ("BUSY", i + 1, minute(offset))
        for i, offset in enumerate(sorted(dense_offsets, reverse=True)[:10_080])
    ]
    expected += [("THIN", 1, minute(14_000)), ("THIN", 2, minute(-144_000))]
    assert rows(result_df, "symbol", "recency", "epoch") == expected

    result_df.explain()
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\], ReadSchema", capsys.readouterr().out
    )[1]
    assert (
        "GreaterThanOrEqual(epoch,2024-03-13" in pushed_filters
        and "EqualTo(symbol,THIN)" in pushed_filters
    )


def test_newest_bars_applies_limit_before_shuffle(spark, tmp_path, capsys):
    data_dir = write_market(
        tmp_path, ohlcvt=bars(1, dict.fromkeys(range(1_500), 1)) + bars(2, {7: 1})
    )
    for limit in (2, 1_200):
        expected = [
            *((1, i + 1, minute(1_499 - i)) for i in range(limit)),
            (2, 1, minute(7)),
        ]
        assert (
            rows(
                history.newest_bars(spark, data_dir, limit),
                "instrument",
                "recency",
                "epoch",
            )
            == expected
        )
    history.newest_bars(spark, data_dir).explain()
    assert re.search("WindowGroupLimit .*Partial", capsys.readouterr().out)


def test_trade_count_truncates_toward_zero_in_any_numeric_notation(spark, tmp_path):
    expected_counts = {
        "1.9999999999999999999e0": 1,
        "-0.0029999999999999999999999E+3": -2,
        ".99999999999999999999": 0,
        "92233720368547758079e-1": 2**63 - 1,
        "+010.50e1": 105,
        "12.e2": 1_200,
        "0e99999999999": 0,
    }
    lines = ["instrument,epoch,open,high,low,close,volume,number"]
    lines += [
        f"1,2024-01-01 00:00:00,1,1,1,1,1,{raw_count}" for raw_count in expected_counts
    ]
    data_dir = write_market(
        tmp_path, dump_lines=[("a.csv", i + 1, line) for i, line in enumerate(lines)]
    )
    assert [
        row[1] for row in rows(csv_files.csv_convert(spark, data_dir), "seq", "trades")
    ] == list(expected_counts.values())


def test_volume_bar_load_handles_many_and_extreme_bucket_sizes(
    spark, tmp_path, out_dir
):
    sizes = [
        0.1 + 0.2,
        5e-7,
        2.0000004,
        1e-300,
        1e33,
        1e300,
        *(cents / 100 for cents in range(100, 1_101)),
    ]
    volumes = {
        1: [2.0, 2.0, 0.000001, 2.0, 0.3, 0.3],
        2: [1.0, 1e22, 1.0, 1.0, 1.0],
        3: [1.0, 1e40],
    }
    bar_rows = [
        bars(instrument, {offset: 1}, volume)[0]
        for instrument in volumes
        for offset, volume in enumerate(volumes[instrument])
    ]
    data_dir = write_market(
        tmp_path, ohlcvt=bar_rows, vpin_sizes=list(enumerate(sizes))
    )

    expected = []
    for instrument in (1, 2):
        start_volumes = list(
            accumulate(
                (Fraction(str(volume)) for volume in volumes[instrument][:-1]),
                initial=0,
            )
        )
        for vpin, size in enumerate(sizes):
            bar_counts = list(
                Counter(
                    start // Fraction(str(size)) for start in start_volumes
                ).values()
            )
            expected += [
                (instrument, vpin, minute(end - 1), count)
                for end, count in zip(accumulate(bar_counts), bar_counts)
            ]
    actual = rows(
        buckets.volume_bar_load(spark, data_dir, out_dir),
        "instrument",
        "vpin",
        "epoch",
        "trades",
    )

    # 1e40 overflows any decimal type, and 1e22 overflows at the scale of 17 required by the first size.
    skipped_series = rows(
        read_latest_load(spark, f"{out_dir}/uncut_series"), "instrument", "vpin"
    )
    assert skipped_series == [(2, 0), *((3, vpin) for vpin in range(len(sizes)))]
    assert actual == [row for row in expected if row[:2] != (2, 0)]


@pytest.mark.parametrize(
    "job, quantities, size, numbers",
    [
        (buckets.tick_volume_bars, [2.0] * 3, 2.0000004, [0, 1]),
        (buckets.tick_volume_bars, [1e-6] * 2, 5e-7, [0, 1, 2, 3]),
        (stream_volume_bars, [2.0] * 4, 2.0000004, [0, 1, 2]),
    ],
)
def test_tick_buckets_preserve_threshold_precision_and_skip_overflowing_series(
    spark, tmp_path, out_dir, job, quantities, size, numbers
):
    ticks = [
        (i, 1, minute(i), 1.0, qty, None, None) for i, qty in enumerate(quantities)
    ]
    ticks += [
        (-1, 2, minute(0), 1.0, 1e22, None, None),
        (9, 2, minute(1), 1.0, 5.0, None, None),
    ]
    data_dir = write_market(tmp_path, ticks=ticks, vpin_sizes=[(1, size), (2, 1e33)])
    assert rows(job(spark, data_dir, out_dir), "instrument", "vpin", "bucket_no") == [
        (1, 1, bucket_no) for bucket_no in numbers
    ]
    skipped_df = read_latest_load(spark, f"{out_dir}/uncut_series")
    assert rows(skipped_df, "instrument", "vpin", "reason") == [
        (2, 1, "too_many_buckets")
    ]
