"""Tests for streaming jobs with out-of-order input, duplicates across batches and mid-batch failures."""

from __future__ import annotations

import inspect
import json

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from barloom import storage
from barloom.operators import plain_sql as subqueries
from barloom.operators.series import arrival_batches, in_touched_bins
from barloom.parameters import Parameters
from barloom.plans.flows import run_instruments
from barloom.sources.schemas import (
    EMD_SCHEMA,
    FEED_SCHEMA,
    FFD_KEY,
    HISTORY_SCHEMA,
    HISTORY_KEY,
    INSTRUMENTS_SCHEMA,
    TICKS_SCHEMA,
)
from barloom.storage import read_current_rows
from barloom.streaming import feed as feed_streams
from barloom.streaming import plain_sql, subscriptions
from barloom.streaming import ticks as tick_streams
from barloom.streaming.state import create_stateful_session
from tests.support import (
    assert_same_rows,
    read_latest_load,
    message,
    expected_message_fields,
    minute,
    sql_rows,
    write_market,
)


def shuffled(log, order):
    """Split a log into two out-of-order batches, with about a third of its rows duplicated in both."""
    hash_bucket = pmod(xxhash64(order), lit(3))
    return [log.filter(hash_bucket <= 1), log.filter(hash_bucket >= 1)]


def half_and_then_all(log, order):
    """Return two batches in id order: the first half of the log, then the whole log, which redelivers that half."""
    return [arrival_batches(log, order, 2)[0], log]


@pytest.fixture
def with_failures(spark, odd_folder, out_dir, monkeypatch):
    """Return a function that runs a streaming job over two batches with injected failures.

    During the second batch, the query fails once after writing each table and is restarted.
    """
    original_parquet = DataFrameWriter.parquet
    original_start = DataStreamWriter.start
    started_writers = []
    failed_tables = set()

    def write_then_fail(writer, path):
        original_parquet(writer, path)
        table, is_load, _ = path.partition("/load=")
        if is_load and len(started_writers) > 1 and table not in failed_tables:
            failed_tables.add(table)
            raise RuntimeError("died after a write")

    def start_with_retries(writer, *sink_args):
        if sink_args:
            return original_start(writer, *sink_args)
        started_writers.append(writer)
        query = original_start(writer)
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            assert "died after a write" in str(exc)
            return start_with_retries(writer)
        return query

    def run(job, split_batches):
        with monkeypatch.context() as patch:
            patch.setattr(inspect.getmodule(job), "arrival_batches", split_batches)
            patch.setattr(DataFrameWriter, "parquet", write_then_fail)
            patch.setattr(DataStreamWriter, "start", start_with_retries)
            result = job(spark, odd_folder, out_dir)
        assert failed_tables and len(started_writers) == 2 + len(failed_tables)
        return result

    return run


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends feed messages for one symbol to a source directory and returns its stream.

    Each message is given as a ``(msg_id, minute offset, close)`` tuple.
    """

    def append_messages(*bars, source_dir="inbox"):
        rows = [
            (msg_id, "A", minute(offset), *[close] * 4, 1.0, 1, minute(offset))
            for msg_id, offset, close in bars
        ]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / source_dir))
        return spark.readStream.schema(FEED_SCHEMA).parquet(str(tmp_path / source_dir))

    return append_messages


@pytest.mark.parametrize(
    "job",
    [
        feed_streams.stream_bar_upsert,
        feed_streams.stream_resample,
        feed_streams.stream_late_repair,
        feed_streams.stream_ffd,
        feed_streams.stream_premium,
        tick_streams.stream_tick_bars,
        tick_streams.stream_watermarked_tick_bars,
    ],
)
def test_results_are_independent_of_arrival_order_and_failures(
    odd_folder, with_failures, job
):
    expected = sql_rows(odd_folder, getattr(plain_sql, job.__name__.upper()))
    assert_same_rows(with_failures(job, shuffled), expected)


@pytest.mark.parametrize(
    "job", [tick_streams.stream_volume_bars, subscriptions.stream_edit_subscription]
)
def test_ordered_streams_tolerate_duplicates_and_failures(
    odd_folder, with_failures, job
):
    expected = sql_rows(odd_folder, getattr(plain_sql, job.__name__.upper()))
    assert_same_rows(with_failures(job, half_and_then_all), expected)


def test_every_message_is_relayed_exactly_once(spark, odd_folder, with_failures):
    relayed_df = with_failures(subscriptions.stream_publish, shuffled)
    listed_sql = subqueries.listed(subqueries.FEED_SQL)
    sent_bars = sql_rows(
        odd_folder, f"SELECT DISTINCT * FROM {listed_sql} ORDER BY msg_id, instrument"
    )
    for row, bar in zip(
        relayed_df.orderBy("msg_id", "instrument").collect(), sent_bars, strict=True
    ):
        expected_fields = expected_message_fields(bar)
        assert row[:4] == (
            bar["msg_id"],
            bar["instrument"],
            bar["symbol"],
            dict(expected_fields)["Epoch"],
        )
        assert json.loads(row.payload, object_pairs_hook=list) == expected_fields
    assert_same_rows(subscriptions.stream_publish(spark, odd_folder), relayed_df)


def test_plain_channel_reader_receives_each_message_once_across_batches(
    spark, out_dir, tmp_path
):
    instruments_df = spark.createDataFrame(
        [(1, "A", 1)], INSTRUMENTS_SCHEMA
    ).checkpoint()
    received = []
    for batch_id in range(20):
        feed = [
            message(msg_id, "A", 700 * msg_id)
            for msg_id in (batch_id, batch_id // 2, 0)
        ]
        write_market(tmp_path / f"in/{batch_id}", feed_bars=feed)
        if batch_id == 5:
            # Simulate a publisher that crashed after writing its files but before committing the load.
            unfinished_df = spark.createDataFrame(
                [(5, "A", 1, *feed[0][2:-1])], subscriptions.OUTBOX
            )
            unfinished_df.write.parquet(
                storage.resolve_load_folder(spark, f"{out_dir}/relay_outbox")
                + "/day=2024-03-12"
            )
        if batch_id in (4, 11, 19):
            feed_stream = (
                spark.readStream.schema(FEED_SCHEMA)
                .option("maxFilesPerTrigger", 1)
                .parquet(f"{tmp_path}/in/*/feed_bars*")
            )
            subscriptions.relay_messages(feed_stream, instruments_df, out_dir).trigger(
                availableNow=True
            ).start().awaitTermination()
            channel_stream = spark.readStream.schema(
                subscriptions.CHANNEL_SCHEMA
            ).parquet(f"{out_dir}/relayed_messages")
            consumer = channel_stream.writeStream.foreachBatch(
                lambda batch_df, _: received.extend(batch_df.collect())
            )
            consumer.trigger(availableNow=True).start(
                checkpointLocation=f"{out_dir}/reader"
            ).awaitTermination()
            assert sorted(row.msg_id for row in received) == list(range(batch_id + 1))
    assert len(storage.list_finished_loads(spark, f"{out_dir}/relay_outbox")) < 10


def test_stateful_session_inherits_runtime_conf_and_skips_static_conf(spark, configure):
    SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    configure("spark.barloom.joins.broadcastRows", "7")
    configure("spark.sql.autoBroadcastJoinThreshold", "8")
    conf = create_stateful_session(spark).conf
    assert conf.get("spark.barloom.joins.broadcastRows") == "7"
    assert conf.get("spark.sql.autoBroadcastJoinThreshold") == "8"


def test_watermark_evicts_old_state_and_saves_late_ticks_for_repair(
    spark, out_dir, tmp_path
):
    source_dir = str(tmp_path / "inbox")
    for batch in ([(1, 0), (2, 150)], [(3, 148), (4, 0.5), (1, 0)]):
        ticks = [
            (tick_id, 1, minute(offset), 10.0, 1.0, None, None)
            for tick_id, offset in batch
        ]
        spark.createDataFrame(ticks, TICKS_SCHEMA).write.mode("append").parquet(
            source_dir
        )
        writer = tick_streams.maintain_watermarked_tick_bars(
            spark.readStream.schema(TICKS_SCHEMA).parquet(source_dir), out_dir, 120
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    bars_df = read_current_rows(
        spark, f"{out_dir}/watermarked_tick_bars", HISTORY_SCHEMA, HISTORY_KEY
    )
    assert {row.epoch: row.trades for row in bars_df.collect()} == {
        minute(offset): 1 for offset in (0, 148, 150)
    }
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [2, 2]
    assert {
        row.tick_id
        for row in read_current_rows(
            spark, f"{out_dir}/late_ticks", TICKS_SCHEMA, ["tick_id"]
        ).collect()
    } == {1, 4}

    repaired_df = tick_streams.repair_tick_bars(spark.read.parquet(source_dir), out_dir)
    assert {row.epoch: row.trades for row in repaired_df.collect()} == {
        minute(0): 2,
        minute(148): 1,
        minute(150): 1,
    }


def test_files_read_per_batch_stay_bounded_over_time(
    spark, out_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "LOADS_PER_SNAPSHOT", 2)
    file_counts = []
    offsets = [*range(9), 2_000, 4_000, 6_000, 2_001]
    for msg_id, offset in enumerate(offsets):
        write_market(
            tmp_path / f"in/{msg_id}",
            feed_bars=[(msg_id, "A", minute(offset), *[1.0] * 5, 1, minute(offset))],
        )

    def record_file_count(stored_df, *args):
        file_counts.append(len(stored_df.inputFiles()))
        return in_touched_bins(stored_df, *args)

    monkeypatch.setattr(feed_streams, "in_touched_bins", record_file_count)
    feed_stream = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/in/*/feed_bars.parquet")
    )
    feed_streams.maintain_resampled_bars(feed_stream, out_dir, ["1D"]).trigger(
        availableNow=True
    ).start().awaitTermination()

    assert len(file_counts) == len(offsets) and max(file_counts) <= 4
    assert len(storage.list_finished_loads(spark, f"{out_dir}/resampled_bars")) == 3
    daily_df = read_current_rows(
        spark,
        f"{out_dir}/resampled_bars",
        feed_streams.RESAMPLED_BARS,
        feed_streams.RESAMPLED_KEY,
    )
    assert [row.trades for row in daily_df.orderBy("epoch").collect()] == [9, 2, 1, 1]


def test_correction_rewrites_only_one_filter_window(spark, out_dir, arrive):
    for bars in (
        [(offset, offset, 10.0 + offset % 7) for offset in range(6_000)],
        [(9_000, 1_300, 99.0)],
    ):
        writer = feed_streams.maintain_differenced_closes(arrive(*bars), out_dir)
        writer.trigger(availableNow=True).start().awaitTermination()
    rewritten_df = read_latest_load(spark, f"{out_dir}/differenced_closes")
    assert sorted(row.epoch for row in rewritten_df.collect()) == [
        minute(1_300 + step) for step in range(388)
    ]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, out_dir, arrive):
    instruments_df = spark.createDataFrame([(1, "A", 1)], INSTRUMENTS_SCHEMA)
    for msg_id in (1, 2):
        writer = feed_streams.maintain_current_bars(
            arrive((msg_id, msg_id, 10.0), source_dir=f"in{msg_id}"),
            instruments_df,
            out_dir,
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=f"{out_dir}/attempt{msg_id}"
        ).awaitTermination()
    bars_df = read_current_rows(
        spark, f"{out_dir}/current_bars", feed_streams.CURRENT_BARS, HISTORY_KEY
    )
    assert sorted(row.msg_id for row in bars_df.collect()) == [1, 2]


def test_messages_with_unlisted_symbols_are_quarantined(spark, odd_folder, out_dir):
    feed_streams.stream_bar_upsert(spark, odd_folder, out_dir)
    unlisted_df = read_current_rows(
        spark, f"{out_dir}/unlisted_messages", FEED_SCHEMA, ["msg_id"]
    )
    assert {row.symbol for row in unlisted_df.collect()} == {"a_coin", "A_COIN "}


def test_old_close_is_carried_forward_corrected_and_retracted(spark, out_dir, arrive):
    table = f"{out_dir}/differenced_closes"
    weeks_later = 30_000
    steps = [
        ([(1, 0, 10.0), (2, 1, 11.0)], {1: 1.0}),
        ([(3, weeks_later, 15.0)], {1: 1.0, weeks_later: 4.0}),
        ([(4, 1, 12.0)], {1: 2.0, weeks_later: 3.0}),
        ([(5, 1, None)], {weeks_later: 5.0}),
        ([(6, 0, None), (7, 2 * weeks_later, 16.0)], {2 * weeks_later: 1.0}),
        ([(8, weeks_later, None)], {}),
    ]
    for bars, expected in steps:
        writer = feed_streams.maintain_differenced_closes(
            arrive(*bars), out_dir, fdim=1.0
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        rows = read_current_rows(
            spark, table, feed_streams.DIFFERENCED_CLOSES, feed_streams.SYMBOL_KEY
        ).collect()
        assert {row.epoch: row.ffd_close for row in rows} == {
            minute(offset): value for offset, value in expected.items()
        }


def test_streaming_emd_modes_match_batch_job(
    spark, odd_folder, with_failures, tmp_path
):
    run_instruments(spark, odd_folder, f"{tmp_path}/batch")
    expected = read_current_rows(spark, f"{tmp_path}/batch/emd", EMD_SCHEMA, FFD_KEY)
    assert_same_rows(feed_streams.stream_mode_refresh(spark, odd_folder), expected)
    assert_same_rows(
        with_failures(feed_streams.stream_mode_refresh, shuffled), expected
    )


def test_emd_modes_are_recomputed_only_within_lookback(spark, out_dir, arrive):
    def refresh_modes(*bars):
        writer = feed_streams.maintain_modes(
            arrive(*bars), instruments_df, out_dir, Parameters(lookback=30, fdim=0.0)
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return {
            row.epoch: row
            for row in read_current_rows(
                spark, f"{out_dir}/emd", EMD_SCHEMA, FFD_KEY
            ).collect()
        }

    instruments_df = spark.createDataFrame([(1, "A", 1)], INSTRUMENTS_SCHEMA)
    bars = [
        (offset, offset, float(close))
        for offset, close in enumerate(np.random.default_rng(1).random(40))
    ]
    before = refresh_modes(*bars[:30])
    after = refresh_modes(*bars[30:], (99, 20, None))
    assert set(after) == {minute(offset) for offset in range(40) if offset != 20}
    assert {epoch for epoch in after if after[epoch] == before.get(epoch)} == {
        minute(offset) for offset in range(10)
    }

    loads = storage.list_finished_loads(spark, f"{out_dir}/emd")
    assert (
        refresh_modes((100, 9, 5.0)) == after
        and storage.list_finished_loads(spark, f"{out_dir}/emd") == loads
    )
