"""Test that the resampling stream shuffles each micro-batch's minute bars once, regardless of the resolution count."""

from __future__ import annotations

import re

from pyspark.sql import DataFrameWriter

from barloom.streaming.feed import stream_resample
from barloom.streaming.plain_sql import STREAM_RESAMPLE
from tests.support import assert_same_rows, message, sql_rows, write_market


def test_resampling_avoids_per_resolution_shuffles(spark, tmp_path, monkeypatch):
    feed = [
        message(msg_id, "A", msg_id * 97 % 3_000, float(msg_id))
        for msg_id in range(3_500)
    ]
    folder = write_market(tmp_path, feed_bars=feed)
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        if "/resampled_bars/load=" in path:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert_same_rows(stream_resample(spark, folder), sql_rows(folder, STREAM_RESAMPLE))
    assert len(plans) == 3
    for plan in plans:
        assert re.search(r"hashpartitioning\(symbol#\d+, day#", plan)
        assert not re.search(
            r"hashpartitioning\([^\n]*(epoch|resolution|window|bin_start)#", plan
        )
