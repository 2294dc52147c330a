"""Tests that the feed lateness job uses more partitions as the log grows, keeping the rows per task bounded."""

from __future__ import annotations

import re

from barloom.sources.feed import feed_lateness
from barloom.sources.plain_sql import FEED_LATENESS
from tests.support import assert_same_rows, message, sql_rows, write_market


def test_message_and_bar_partitions_scale_with_row_count(spark, tmp_path, configure):
    configure("spark.barloom.tasks.rows", "10")
    configure("spark.sql.adaptive.enabled", "false")
    messages = [
        message(msg_id, "AB"[msg_id % 2], msg_id * 37 % 101) for msg_id in range(900)
    ]
    data_dir = write_market(tmp_path, feed_bars=messages + messages[:100])

    lateness_df = feed_lateness(spark, data_dir)
    assert_same_rows(lateness_df, sql_rows(data_dir, FEED_LATENESS))
    plan = lateness_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(symbol#\d+, epoch#\d+, (\d+)\)", plan) == [
        "100"
    ]
    assert re.search(r"hashpartitioning\(symbol#\d+, block#\d+, 100\)", plan)
