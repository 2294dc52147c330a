"""Tests that a full table read returns the current rows without shuffling their values."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from barloom import storage
from barloom.sources.schemas import HISTORY_KEY
from barloom.tables import write_load
from tests.support import assert_same_rows, minute, sum_plan_metric

CLOSES_SCHEMA = "instrument bigint, epoch timestamp_ntz, close double"


def test_full_table_read_filters_superseded_rows_without_shuffle(
    spark, out_dir, configure, monkeypatch
):
    deleted_by_step = {1: False, 3: False, 5: True, 7: False}
    for step, deleted in deleted_by_step.items():
        load_df = spark.range(0, 10_000, step, 1).select(
            col("id").alias("instrument"),
            lit(str(minute(0))).cast("timestamp_ntz").alias("epoch"),
            lit(float(step)).alias("close"),
            lit(deleted).alias("deleted"),
        )
        write_load(load_df, out_dir, HISTORY_KEY, bulk=step == 1)
        write_load(load_df.limit(0), out_dir, HISTORY_KEY)
    latest_steps = {
        instrument: max(step for step in deleted_by_step if instrument % step == 0)
        for instrument in range(10_000)
    }
    expected = [
        {"instrument": instrument, "epoch": minute(0), "close": float(step)}
        for instrument, step in latest_steps.items()
        if not deleted_by_step[step]
    ]

    configure("spark.sql.adaptive.enabled", "false")
    current_df = storage.read_current_rows(
        spark, out_dir, CLOSES_SCHEMA, HISTORY_KEY, whole=True
    )
    assert_same_rows(current_df, expected)
    assert sum_plan_metric(current_df, "Exchange", "shuffleRecordsWritten") == 0

    monkeypatch.setattr(storage, "MARKED_ROWS", 100)
    assert_same_rows(
        storage.read_current_rows(
            spark, out_dir, CLOSES_SCHEMA, HISTORY_KEY, whole=True
        ),
        expected,
    )
