"""Test that range aggregation scales its partition count with bars and ranges, keeping rows per task bounded."""

from __future__ import annotations

import pytest

from barloom.operators import ranges
from barloom.sources.schemas import HISTORY_SCHEMA
from tests.support import make_bar, minute


@pytest.mark.parametrize("broadcast_rows", ["0", "500000"])
def test_partition_count_scales_with_bars_and_ranges(spark, configure, broadcast_rows):
    configure("spark.barloom.tasks.rows", "50")
    configure("spark.barloom.joins.broadcastRows", broadcast_rows)
    minute_bars_df = spark.createDataFrame(
        [make_bar(1, offset) for offset in range(2_000)], HISTORY_SCHEMA
    )
    requests_df = spark.createDataFrame(
        [
            (range_id, 1, minute(range_id), minute(30 * range_id))
            for range_id in range(50)
        ],
        "id bigint, instrument bigint, start timestamp_ntz, end timestamp_ntz",
    )
    partial_bars_df = ranges.build_partial_bars(minute_bars_df).localCheckpoint()
    assert partial_bars_df.rdd.getNumPartitions() >= 2_000 // 50
    assert (
        ranges.decompose_ranges(
            requests_df, ["id"], minute_bars_df, partial_bars_df
        ).rdd.getNumPartitions()
        >= 2 * 2_000 // 50
    )

    totals_df = ranges.aggregate_ranges(
        requests_df, ["id"], minute_bars_df, partial_bars_df
    )
    assert dict(totals_df.select("id", "bar_count").collect()) == {
        range_id: 29 * range_id for range_id in range(50)
    }
