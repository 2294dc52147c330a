"""Test that lookbacks, range queries and oldest/newest reads scan only the data they need, regardless of its age."""

from __future__ import annotations

import math
import random

import pytest

from barloom.operators import ranges
from barloom.plans.flows import run_instruments
from barloom.sources import history
from barloom.sources.schemas import HISTORY_SCHEMA, HISTORY_KEY, REQUESTS_SCHEMA
from barloom.tables import write_load
from tests.support import (
    assert_same_rows,
    make_bar,
    minute,
    corrupt_files,
    write_market,
)

MINUTES_PER_DAY = 1_440


def test_range_aggregates_match_brute_force_with_logarithmic_segment_count(spark):
    rng = random.Random(5)
    offsets = sorted(
        {
            *range(20_000),
            *(rng.uniform(-900_000, 900_000) // 0.25 * 0.25 for _ in range(500)),
        }
    )
    bars = [
        make_bar(1, offset, rng.choice([None, float(rng.randrange(1_000))]))
        for offset in offsets
    ]
    bounds = [
        (offset, offset + length)
        for offset in (0, 0.5, 63, 4_095.5, offsets[9])
        for length in (0, 0.25, 1, 8, 513, 19_000)
    ]
    bounds += [sorted(rng.sample(offsets, 2)) for _ in range(60)] + [
        (-1e9, 1e9),
        (50, 10),
    ]
    requests = [
        (range_id, 1, minute(start), minute(end))
        for range_id, (start, end) in enumerate(bounds)
    ]
    requests = spark.createDataFrame(
        requests, "id int, instrument bigint, start timestamp_ntz, end timestamp_ntz"
    )
    minute_bars_df = spark.createDataFrame([*bars, make_bar(2, 5)], HISTORY_SCHEMA)
    args = (
        requests,
        ["id"],
        minute_bars_df,
        ranges.build_partial_bars(minute_bars_df).checkpoint(),
    )

    for row in ranges.aggregate_ranges(*args).collect():
        start, end = map(minute, bounds[row.id])
        bars_in_range = [bar for bar in bars if start <= bar[1] < end]
        epochs = [bar[1] for bar in bars_in_range] or [None]
        values = [bar[2] for bar in bars_in_range if bar[2] is not None]
        ohlc = (
            (values[0], max(values), min(values), values[-1]) if values else (None,) * 4
        )
        assert row[2:] == (
            len(bars_in_range),
            epochs[0],
            epochs[-1],
            *ohlc,
            sum(values),
            len(bars_in_range),
        )
    for range_id, segment_count in (
        ranges.decompose_ranges(*args).groupBy("id").count().collect()
    ):
        assert segment_count <= 16 * (
            1 + math.log(bounds[range_id][1] - bounds[range_id][0] + 1, 8)
        )


@pytest.mark.parametrize("few_instruments", [1, 32])
def test_oldest_and_newest_reads_prune_intermediate_month_partitions(
    spark, tmp_path, monkeypatch, few_instruments
):
    monkeypatch.setattr(history, "FEW_INSTRUMENTS", few_instruments)
    dense_bars = [
        make_bar(instrument, day * MINUTES_PER_DAY)
        for instrument in (1, 2)
        for day in range(0, 200, 5)
    ]
    sparse_bars = [make_bar(3, 0), make_bar(3, 195 * MINUTES_PER_DAY)]
    delisted_bars = [make_bar(4, day * MINUTES_PER_DAY) for day in range(25, 30)]
    folder = write_market(tmp_path, ohlcvt=dense_bars + sparse_bars + delisted_bars)
    table = history.ensure_history_table(spark, folder, f"{folder}/ohlcvt")
    # The deletes leave one bar in the first instrument's latest month, forcing its scan to continue into August.
    changes = [(*row, True) for row in dense_bars[35:39]] + [
        (*make_bar(5, 31 * MINUTES_PER_DAY), False)
    ]
    write_load(
        spark.createDataFrame(changes, f"{HISTORY_SCHEMA}, deleted boolean"),
        table,
        HISTORY_KEY,
    )

    reference_folder = write_market(
        tmp_path / "plain", ohlcvt=history.read_history(spark, folder).collect()
    )
    corrupt_files(table, "*/month=2024-0[567]-01/*.parquet")
    for read_bars, limit in [(history.newest_bars, 3), (history.oldest_bars, 15)]:
        assert_same_rows(
            read_bars(spark, folder, limit), read_bars(spark, reference_folder, limit)
        )
