"""Tests that block-wise windows, overlapping chunks and salted joins match a plain whole-series window or join."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    last,
    length,
    lit,
    lpad,
    row_number,
    spark_partition_id,
    to_date,
)

from barloom.functions.clock import HOUR, bin_number
from barloom.operators.series import (
    BROADCAST_ROWS_CONF,
    LAG_CHUNK_SIZE,
    in_touched_bins,
    join_skewed,
    with_row_numbers,
    with_id_blocks,
    with_lags,
    with_previous_values,
)
from barloom.plans import bars, buckets, plain_sql
from tests.support import assert_same_rows, minute, sql_rows, write_market


@pytest.fixture(scope="module")
def rows(spark):
    """Two series with duplicate timestamps, all-null blocks, and ids spanning the 64-bit range."""
    rng = random.Random(5)
    ids = [
        *range(-20, 150),
        *(rng.randrange(-(2**63), 2**63) for _ in range(60)),
        *range(2**20, 2**22, 40_000),
    ]
    data = [
        (
            rng.choice("aab"),
            row_id,
            minute(rng.randrange(60) * 290),
            rng.choice([None, None, rng.randrange(99)]),
        )
        for row_id in ids
    ]
    return spark.createDataFrame(
        data, "key string, id bigint, epoch timestamp_ntz, value bigint"
    ).checkpoint()


def max_task_row_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "block, order",
    [("day", ["epoch", "id"]), ("hour", ["epoch", "id"]), ("block", ["id"])],
)
def test_previous_values_match_whole_series_window(rows, block, order):
    rows = with_id_blocks(rows, "id").withColumns(
        {"day": to_date("epoch"), "hour": bin_number(col("epoch"), HOUR)}
    )
    values = {"previous_value": col("value"), "previous_id": col("id")}
    preceding = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.withColumns(
        {name: last(value, True).over(preceding) for name, value in values.items()}
    )
    assert_same_rows(
        with_previous_values(rows, ["key"], block, order, values), expected
    )


@pytest.mark.parametrize(
    "step, leap", [(1, 0), (10**9, 0), (1, 2**50)], ids=["dense", "sparse", "bunched"]
)
def test_id_blocks_are_bounded_and_balanced_for_any_id_distribution(spark, step, leap):
    ids_df = spark.range(20_000).select(
        (col("id") * step + col("id") % 2 * leap).alias("id")
    )
    block_sizes = with_id_blocks(ids_df, "id").toPandas()["block"].value_counts()
    assert len(block_sizes) <= 64 and block_sizes.max() < 20_000 / 25


@pytest.mark.parametrize(
    "newest_first, limit", [(False, None), (False, 37), (True, 37)]
)
def test_row_numbers_match_whole_series_window_and_apply_limit_mid_day(
    rows, newest_first, limit
):
    series_df = rows.select("key", "epoch").distinct()
    series_window = Window.partitionBy("key")
    seq = row_number().over(
        series_window.orderBy(desc("epoch") if newest_first else "epoch")
    )
    expected = series_df.withColumns(
        {"series_rows": count("*").over(series_window), "seq": seq}
    )
    actual = with_row_numbers(series_df, ["key"], newest_first, limit)
    assert_same_rows(actual, expected.where(col("seq") <= limit) if limit else expected)


def test_skewed_series_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_ROWS_CONF, "0")
    epoch = lit("2020-01-01").cast("timestamp_ntz") + col("id") * timedelta(minutes=10)
    # Every row has the same key, but it is computed so that the optimizer cannot constant-fold it.
    skewed_df = spark.range(40_000).select(
        epoch.alias("epoch"), length(epoch.cast("string")).alias("key")
    )
    summary_df = spark.range(30).select(
        col("id").cast("int").alias("key"), col("id").alias("label")
    )
    lagged_df = with_previous_values(
        skewed_df.withColumn("day", to_date("epoch")),
        ["key"],
        "day",
        ["epoch"],
        {"was": skewed_df.epoch},
    )
    for result in (
        with_row_numbers(skewed_df, ["key"]),
        lagged_df,
        join_skewed(skewed_df, summary_df, ["key"]),
    ):
        assert max_task_row_fraction(result) < 0.25


def test_trades_with_same_timestamp_are_bucketed_in_order_across_blocks(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ticks = [
        (-i, 1, minute(0), 10.0 + i // 3_001 % 2, 1.25, None, None)
        for i in range(20_000)
    ]
    data_dir = write_market(tmp_path, ticks=ticks, vpin_sizes=[(1, 333.0)])
    assert_same_rows(
        buckets.tick_volume_bars(spark, data_dir),
        sql_rows(data_dir, plain_sql.TICK_VOLUME_BARS),
    )


def test_lags_cross_chunk_boundaries_but_not_gaps(spark):
    positions = [
        LAG_CHUNK_SIZE - 2,
        LAG_CHUNK_SIZE - 1,
        LAG_CHUNK_SIZE,
        LAG_CHUNK_SIZE + 1,
        LAG_CHUNK_SIZE + 3,
        LAG_CHUNK_SIZE + 4,
    ]
    series_df = spark.createDataFrame(
        [(position, index) for index, position in enumerate(positions)],
        "place bigint, y int",
    )
    actual = with_lags(series_df, [], "place", ["y"], 2).select("y", "y_1", "y_2")
    assert sorted(map(tuple, actual.collect())) == [(2, 1, 0), (3, 2, 1)]


def test_forward_fill_emits_one_row_per_minute_over_long_gap(spark, tmp_path):
    last_minute = 3 * bars.GAP_CHUNK_BINS + 1
    data_dir = write_market(
        tmp_path,
        ohlcvt=[
            (1, minute(offset), 1.0, 1.0, 1.0, 1.0, 1.0, 1)
            for offset in (0, last_minute)
        ],
    )
    filled_pdf = bars.forward_fill_bars(spark, data_dir).toPandas().sort_values("epoch")
    assert list(filled_pdf["close_age"]) == [*range(last_minute), 0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_skewed_broadcasts_up_to_row_limit_and_matches_plain_join(
    spark, rows, configure, capsys, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    summary_df = spark.range(40).select(
        floor(col("id") / 2).alias("value"), col("id").alias("label")
    )
    expected = rows.join(summary_df, "value", how).toArrow().to_pylist()
    for max_rows, is_broadcast in [("40", True), ("39", False)]:
        configure(BROADCAST_ROWS_CONF, max_rows)
        joined_df = join_skewed(rows, summary_df, ["value"], how)
        joined_df.explain()
        plan = capsys.readouterr().out
        assert ("SortMergeJoin" in plan, "_salt" in plan) == (
            not is_broadcast,
            not is_broadcast,
        )
        assert_same_rows(joined_df, expected)


def test_join_skewed_replicates_summary_rows_only_for_hot_keys(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_ROWS_CONF, "0")
    facts_df = spark.range(3_000).select(
        "id", greatest(col("id") - 1_000, lit(0)).alias("key")
    )
    summary_df = spark.range(2_000).select(col("id").alias("key"))
    right_dfs, original_join = [], type(facts_df).join
    monkeypatch.setattr(
        type(facts_df),
        "join",
        lambda *args: right_dfs.append(args[1]) or original_join(*args),
    )
    assert join_skewed(facts_df, summary_df, ["key"], salt_by="id").count() == 3_000
    assert dict(
        right_dfs[-1].groupBy("key").count().where(col("count") > 1).collect()
    ) == {0: 22}


def test_join_skewed_does_not_broadcast_few_wide_rows(spark, rows, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    wide_df = spark.range(40).select(
        col("id").alias("value"), lpad("id", 1 << 20, "x").alias("label")
    )
    join_skewed(rows, wide_df, ["value"]).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_in_touched_bins_returns_all_rows_of_affected_bins_only(spark):
    def make_df(*key_offsets):
        return spark.createDataFrame(
            [(key, minute(offset)) for key, offset in key_offsets],
            "key int, epoch timestamp_ntz",
        )

    stored_df = make_df(
        (1, -1), (1, 0), (1, 59.9), (1, 60), (1, 179), (1, 180), (2, 30)
    )
    actual = in_touched_bins(
        stored_df, make_df((1, 30), (1, 31), (1, 120)), ["key"], HOUR
    )
    assert_same_rows(actual, make_df((1, 0), (1, 59.9), (1, 179)))


def test_bucket_quotes_use_latest_quote_at_or_before_bucket_close(spark, tmp_path):
    bucket_closes = [(1, offset) for offset in (-1, 0, 5, 90_000)] + [(2, 5)]
    ticks = [(1, 0, 10.0, 20.0), (2, 6, 11.0, None), (3, 90_001, 12.0, 22.0)]
    data_dir = write_market(
        tmp_path,
        vpin_ohlcv=[
            (instrument, 1, minute(offset), *[None] * 8)
            for instrument, offset in bucket_closes
        ],
        ticks=[
            (tick_id, 1, minute(offset), price, 1.0, quote, quote)
            for tick_id, offset, price, quote in ticks
        ],
    )
    actual = (
        buckets.bucket_quotes(spark, data_dir).orderBy("instrument", "epoch").collect()
    )
    expected = [(None, None), (10, 20), (10, 20), (11, 20), (None, None)]
    assert [(row.last_price, row.bid) for row in actual] == expected
