"""Tests for the side effects of jobs that write to the bar and bucket tables."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal
from math import nan

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barloom.functions.clock import HOUR
from barloom.operators.series import resample
from barloom.plans import bars, buckets, edits, modes, plain_sql, quality, upserts
from barloom.sources.history import normalize_bar_schema, instrument_history
from barloom.sources.plain_sql import INSTRUMENT_HISTORY
from barloom.sources.schemas import BARS_SCHEMA, BARS_KEY, HISTORY_SCHEMA, HISTORY_KEY
from barloom.storage import read_current_rows, list_finished_loads
from tests.support import (
    assert_same_rows,
    read_latest_load,
    minute,
    collect_rows,
    sql_rows,
    stopped_before_writing,
    write_market,
)


@pytest.fixture
def reasons(spark, out_dir):
    """Return a function that reads the distinct reasons from a report's latest load."""
    return lambda report, column="reason": {
        row[column] for row in read_latest_load(spark, f"{out_dir}/{report}").collect()
    }


@pytest.fixture
def stored(spark, out_dir):
    """Return a function that reads the current rows of the target minute bar table."""
    return lambda: read_current_rows(
        spark, f"{out_dir}/ohlcvt", HISTORY_SCHEMA, HISTORY_KEY
    )


def test_upsert_bars_is_idempotent(spark, odd_folder, out_dir, reasons):
    first_run_df = upserts.upsert_bars(spark, odd_folder, out_dir)
    second_run_df = upserts.upsert_bars(spark, odd_folder, out_dir)
    assert_same_rows(
        second_run_df.drop("outcome"), first_run_df.drop("outcome"), tolerance=0
    )
    assert reasons("rejected_bars") == {"unlisted_symbol", "missing_value"}


@pytest.mark.parametrize(
    "job", [upserts.upsert_ffd, upserts.upsert_premium, modes.upsert_emd]
)
def test_derived_table_upserts_are_idempotent(spark, odd_folder, out_dir, job):
    assert_same_rows(
        job(spark, odd_folder, out_dir), job(spark, odd_folder, out_dir), tolerance=0
    )


def test_daily_collect_publishes_bars_and_preserves_other_rows(
    spark, odd_folder, out_dir, history, reasons
):
    collected_df = upserts.daily_bar_collect(spark, odd_folder, out_dir, days=2).drop(
        "replaced"
    )
    unchanged_df = history.withColumnRenamed("trades", "number").join(
        collected_df, HISTORY_KEY, "left_anti"
    )
    table_df = read_current_rows(
        spark, f"{out_dir}/legacy_bars", upserts.LEGACY_BARS, HISTORY_KEY
    )
    assert_same_rows(table_df, unchanged_df.union(collected_df))

    channel_df = spark.read.text(
        list_finished_loads(spark, f"{out_dir}/legacy_bar_channel")
    )
    messages = [json.loads(row.value) for row in channel_df.collect()]
    assert len(messages) == collected_df.count() and list(messages[0])[-1] == "Number"
    assert reasons("skipped_bars") == {"missing_value"}


def test_rollup_repair_matches_full_rebuild(spark, odd_folder, out_dir, stored):
    repaired_df = upserts.rollup_repair(spark, odd_folder, out_dir)
    rebuilt_rows = collect_rows(resample(stored(), ["instrument"], HOUR))
    assert_same_rows(
        read_current_rows(spark, f"{out_dir}/bars", BARS_SCHEMA, BARS_KEY).drop(
            "resolution"
        ),
        rebuilt_rows,
    )
    assert 0 < repaired_df.count() < len(rebuilt_rows)


def test_revised_bar_moves_between_clean_and_quarantine_tables(
    spark, out_dir, tmp_path
):
    def make_message(msg_id, offset, high):
        return (msg_id, "A", minute(offset), 1.0, high, 1.0, 1.0, 1.0, 1, minute(9))

    feed_rows = [
        make_message(1, 0, 2.0),
        make_message(2, 1, 0.5),
        make_message(3, 2, 2.0),
        make_message(4, 0, 0.5),
        make_message(5, 1, 2.0),
    ]
    for message_count, quarantined_ids, clean_ids in [
        (3, {2}, {1, 3}),
        (5, {4}, {3, 5}),
    ]:
        data_dir = write_market(
            tmp_path / str(message_count),
            instruments=[(1, "A", 1)],
            feed_bars=feed_rows[:message_count],
        )
        assert {
            row.msg_id
            for row in quality.bar_quarantine(spark, data_dir, out_dir).collect()
        } == quarantined_ids
        clean_df = read_latest_load(spark, f"{out_dir}/screened_bars").where(
            col("table") == "clean"
        )
        assert {row.msg_id for row in clean_df.collect()} == clean_ids


def test_insert_adds_only_accepted_rows(
    spark, odd_folder, out_dir, history, stored, reasons
):
    inserted_df = edits.insert_bars(spark, odd_folder, out_dir).where(
        col("outcome") == "inserted"
    )
    assert_same_rows(stored(), history.union(inserted_df.select(*history.columns)))
    assert reasons("refused_inserts", "outcome") == {
        "missing_value",
        "unknown_instrument",
        "key_clash",
    }


def test_update_replaces_rows_without_inserting(
    spark, odd_folder, out_dir, history, stored, reasons
):
    updated_df = edits.update_bars(spark, odd_folder, out_dir).select(*history.columns)
    assert_same_rows(
        stored(), history.join(updated_df, HISTORY_KEY, "left_anti").union(updated_df)
    )
    assert stored().count() == history.count()
    assert reasons("refused_updates") == {"missing_key", "missing_value", "absent_key"}


def test_union_of_deleted_and_remaining_rows_equals_original_table(
    spark, odd_folder, out_dir, history, stored
):
    deleted_df = edits.delete_bars(spark, odd_folder, out_dir).drop("edit_id")
    assert_same_rows(stored().union(deleted_df), history)


def test_interrupted_or_repeated_replay_applies_edits_exactly_once(
    spark, odd_folder, out_dir, catalog
):
    with stopped_before_writing("ohlcvt", load=2):
        edits.replay_bar_edits(spark, odd_folder, out_dir)
    edits.replay_bar_edits(spark, odd_folder, out_dir)
    outcomes_pdf = read_latest_load(spark, f"{out_dir}/edit_outcomes").toPandas()

    edit_log_df = spark.read.parquet(f"{odd_folder}/bar_edits.parquet")
    _, new_edits_df = edits.apply_edits(edit_log_df.distinct(), catalog, out_dir)
    assert new_edits_df.isEmpty()
    table_df = edits.replay_bar_edits(spark, odd_folder, out_dir)
    assert_same_rows(table_df, sql_rows(odd_folder, plain_sql.REPLAY_BAR_EDITS))

    assert len(outcomes_pdf) == edit_log_df.select("edit_id").distinct().count()
    rejection_reasons = {
        "unknown_op",
        "missing_key",
        "missing_value",
        "unknown_instrument",
        "key_clash",
        "absent_key",
    }
    assert set(outcomes_pdf["outcome"]) == {"applied", *rejection_reasons}


def test_interrupted_replay_recovers_after_edit_log_grows(
    spark, odd_folder, out_dir, tmp_path
):
    tables = {
        name: sql_rows(odd_folder, f"FROM {name} ORDER BY 1")
        for name in ("instruments", "ohlcvt", "bar_edits")
    }
    tables["bar_edits"] = tables["bar_edits"][:300]
    partial_log_dir = write_market(
        tmp_path / "earlier",
        **{name: [row.values() for row in tables[name]] for name in tables},
    )
    with stopped_before_writing("ohlcvt", load=2):
        edits.replay_bar_edits(spark, partial_log_dir, out_dir)
    table_df = edits.replay_bar_edits(spark, odd_folder, out_dir)
    assert_same_rows(table_df, sql_rows(odd_folder, plain_sql.REPLAY_BAR_EDITS))


def test_volume_bar_load_is_idempotent_for_selected_instruments_and_sizes(
    spark, odd_folder, out_dir
):
    load_kwargs = {"instruments": [2], "sizes": {9: 75.5}}
    first_run_rows = collect_rows(
        buckets.volume_bar_load(spark, odd_folder, out_dir, **load_kwargs)
    )
    assert {
        (row["instrument"], row["vpin"]) for row in first_run_rows if row["inserted"]
    } == {(2, 9)}
    assert_same_rows(
        buckets.volume_bar_load(spark, odd_folder, out_dir, **load_kwargs),
        first_run_rows,
        tolerance=0,
    )
    with pytest.raises(ValueError):
        buckets.volume_bar_load(spark, odd_folder, out_dir, sizes={9: 0.0})


def test_reads_filter_to_single_series(spark, odd_folder):
    expected_history = sql_rows(
        odd_folder, f"FROM ({INSTRUMENT_HISTORY}) WHERE instrument = 3"
    )
    assert_same_rows(
        instrument_history(spark, odd_folder, instruments=[3]), expected_history
    )
    expected_series = sql_rows(
        odd_folder,
        f"FROM ({plain_sql.BUCKET_SERIES}) WHERE instrument = 1 AND vpin = 1",
    )
    assert_same_rows(
        buckets.bucket_series(spark, odd_folder, instrument=1, vpin=1), expected_series
    )


def test_rejects_unknown_resolution(spark, odd_folder):
    with pytest.raises(ValueError, match="2H"):
        bars.bars_all_resolutions(spark, odd_folder, resolutions=["1H", "2H"])


def test_normalizes_legacy_bars_to_current_schema(spark):
    epoch = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    legacy_df = spark.createDataFrame(
        [
            (
                2,
                epoch.replace(tzinfo=timezone.utc),
                1,
                Decimal("301.13"),
                302.5,
                300,
                nan,
                Decimal("128.4108659"),
                "x",
            )
        ],
        "Number int, Epoch timestamp, Instrument int, Open decimal(9,2), High float, Low int, Close double, "
        "Volume decimal(12,7), note string",
    )
    normalized_df = normalize_bar_schema(legacy_df)
    assert normalized_df.schema == StructType.fromDDL(HISTORY_SCHEMA)
    assert tuple(normalized_df.first()) == (
        1,
        epoch,
        301.13,
        302.5,
        300,
        None,
        128.4108659,
        2,
    )
    with pytest.raises(ValueError, match="trades"):
        normalize_bar_schema(legacy_df.drop("Number"))
