"""End-to-end job tests: stored results, reports, idempotency and recovery after interruption."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from barloom.parameters import HISTORY_SOURCE, Parameters
from barloom.plans import flows, plain_sql
from barloom.plans.quality import check_result_tables
from barloom.sources.schemas import (
    BARS_SCHEMA,
    BARS_KEY,
    EMD_SCHEMA,
    FFD_SCHEMA,
    FFD_KEY,
    PAIR_FIELDS,
    PREMIUM_SCHEMA,
    PREMIUM_KEY,
)
from barloom.storage import read_current_rows, list_finished_loads, resolve_load_folder
from tests.support import (
    assert_same_rows,
    read_latest_load,
    minute,
    collect_rows,
    sql_rows,
    stopped_before_writing,
    write_market,
)

RESULT_TABLES = {
    "bars": (BARS_SCHEMA, BARS_KEY),
    "ffd": (FFD_SCHEMA, FFD_KEY),
    "emd": (EMD_SCHEMA, FFD_KEY),
    "premium_index": (PREMIUM_SCHEMA, PREMIUM_KEY),
}


def read_result_tables(spark, out_dir: str) -> dict[str, list[dict]]:
    """Return the current rows of all four result tables, keyed by table name."""
    return {
        name: collect_rows(
            read_current_rows(spark, f"{out_dir}/{name}", *RESULT_TABLES[name])
        )
        for name in RESULT_TABLES
    }


@pytest.mark.parametrize(
    "wrong",
    [
        {"resolution": "2H"},
        {"source": "csv"},
        {"lookback": 0},
        {"fdim": float("nan")},
        {"thresh": 0},
        {"max_modes": 0},
    ],
)
def test_invalid_parameters_are_rejected(wrong):
    with pytest.raises(ValueError):
        Parameters(**wrong)


def test_lookback_scales_with_resolution_and_is_optional_for_history():
    assert Parameters("5Min").lookback_minutes == 50_400
    assert Parameters("4H", HISTORY_SOURCE).lookback_minutes is None
    assert Parameters("4H", HISTORY_SOURCE, lookback=2).lookback_minutes == 480


@pytest.mark.parametrize(
    "job, statement, signal",
    [
        (flows.feed_instrument_flow, plain_sql.FEED_FLOW_BARS, "ffd_close"),
        (flows.history_instrument_flow, plain_sql.HISTORY_FLOW_DIFFERENCES, "close"),
    ],
    ids=["feed", "history"],
)
def test_instrument_job_stores_ffd_and_modes_that_sum_to_it(
    spark, odd_folder, job, statement, signal
):
    result_pdf = job(spark, odd_folder).toPandas()
    assert_same_rows(
        result_pdf.drop(columns=["mode_count", "mode_sum"]),
        sql_rows(odd_folder, statement),
    )

    is_decomposed = result_pdf[signal].notna() & (
        result_pdf.groupby("instrument")[signal].transform("count") >= 2
    )
    assert (
        result_pdf["mode_count"].between(1, 16).eq(is_decomposed).all()
        and result_pdf["mode_sum"].notna().eq(is_decomposed).all()
    )
    assert (result_pdf["mode_sum"] - result_pdf[signal]).abs().max() < 1e-10


def test_instrument_job_applies_parameters_reports_issues_and_is_idempotent(
    spark, odd_folder, out_dir
):
    parameters = Parameters("15Min", lookback=40, fdim=0.45, thresh=0.01, max_modes=2)
    flows.run_instruments(spark, odd_folder, out_dir, parameters, [1, 11, 13])
    first_run = read_result_tables(spark, out_dir)
    assert {row["instrument"] for row in first_run["bars"]} == {1, 11}
    series_keys = {
        (row["instrument"], row["resolution"], str(row["fdim"]))
        for row in first_run["emd"]
    }
    assert series_keys == {(1, "15Min", "0.4500")}
    assert all(
        row["imf_1"] is not None and row["imf_2"] is None for row in first_run["emd"]
    )

    assert [
        row.instrument
        for row in read_latest_load(spark, f"{out_dir}/short_series").collect()
    ] == [11]
    assert [
        row.instrument
        for row in read_latest_load(
            spark, f"{out_dir}/instruments_without_bars"
        ).collect()
    ] == [13]
    assert {
        row.symbol
        for row in read_latest_load(spark, f"{out_dir}/unlisted_symbols").collect()
    } == {"a_coin", "A_COIN "}

    flows.run_instruments(spark, odd_folder, out_dir, parameters, [1, 11, 13])
    for name, rows in read_result_tables(spark, out_dir).items():
        assert_same_rows(rows, first_run[name], tolerance=0)


def test_pair_job_computes_premiums_for_short_series_and_reports_skipped_pairs(
    spark, odd_folder, out_dir
):
    pairs_df = spark.createDataFrame(
        [(9, 10), (9, 10), (2, 1), (1, 12), (3, 4), (404, 2)], PAIR_FIELDS
    )
    flows.run_pairs(spark, odd_folder, out_dir, Parameters("1H"), pairs_df)
    assert {
        row[:2] for row in read_latest_load(spark, f"{out_dir}/premium_index").collect()
    } == {(9, 10)}
    assert {
        row.instrument for row in read_latest_load(spark, f"{out_dir}/ffd").collect()
    } == {1, 2, 3}
    assert {
        row[:2]: row.reason
        for row in read_latest_load(spark, f"{out_dir}/skipped_pairs").collect()
    } == {
        (2, 1): "wrong_prefix",
        (1, 12): "wrong_suffix",
        (3, 4): "no_futures_bars",
        (404, 2): "unlisted",
    }


def test_resumed_backfill_skips_completed_steps(spark, odd_folder, out_dir):
    with stopped_before_writing("emd"):
        flows.universe_backfill(spark, odd_folder, out_dir, "nightly", ["5Min", "1H"])
    assert not list_finished_loads(spark, f"{out_dir}/emd")

    expected = sql_rows(
        odd_folder,
        f"FROM ({plain_sql.UNIVERSE_BACKFILL}) WHERE resolution IN ('5Min', '1H')",
    )
    assert_same_rows(
        flows.universe_backfill(spark, odd_folder, out_dir, "nightly", ["5Min", "1H"]),
        expected,
    )
    assert [
        len(list_finished_loads(spark, f"{out_dir}/{name}")) for name in RESULT_TABLES
    ] == [0, 1, 1, 1]


def test_table_check_counts_each_constraint_violation_type(spark, odd_folder, out_dir):
    keys = [
        (1, 2, "1H", minute(0)),
        (1, 2, "1H", minute(0)),
        (1, 404, "2H", minute(0)),
        (1, 2, "1H", None),
    ]
    invalid_df = spark.createDataFrame([(*key, 0.5) for key in keys], PREMIUM_SCHEMA)
    invalid_df.write.parquet(resolve_load_folder(spark, f"{out_dir}/premium_index"))
    with pytest.raises(ValueError, match="premium_index"):
        check_result_tables(spark, odd_folder, out_dir)
    violations = {
        row.table_name: row[1:]
        for row in read_latest_load(spark, f"{out_dir}/constraint_violations").collect()
    }
    assert violations == {
        "ffd": (0, 0, 0, 0, 0),
        "emd": (0, 0, 0, 0, 0),
        "premium_index": (4, 1, 1, 1, 1),
    }


def test_restarted_refresh_ignores_data_received_after_interruption(
    spark, feed, catalog, out_dir
):
    parameters = Parameters(thresh=0.01)
    early_feed_df = feed.where(
        col("received_at") < lit(str(minute(1_000))).cast("timestamp_ntz")
    )
    with stopped_before_writing("ffd"):
        flows.refresh(early_feed_df, catalog, out_dir, 7, parameters)
    assert not list_finished_loads(spark, f"{out_dir}/ffd") and not list_finished_loads(
        spark, f"{out_dir}/finished_runs"
    )

    for _ in range(2):
        flows.refresh(feed, catalog, out_dir, 7, parameters)
    row_count, max_epoch = (
        read_current_rows(spark, f"{out_dir}/ffd", FFD_SCHEMA, FFD_KEY)
        .agg(count("*"), F.max("epoch"))
        .first()
    )
    assert minute(900) < max_epoch < minute(1_000)
    finished_runs_df = read_current_rows(
        spark, f"{out_dir}/finished_runs", flows.FINISHED_RUNS_SCHEMA, ["run_no"]
    )
    assert [row[:2] for row in finished_runs_df.collect()] == [(7, row_count)]
    assert [
        len(list_finished_loads(spark, f"{out_dir}/{name}")) for name in ("bars", "ffd")
    ] == [1, 1]


def test_backfill_with_changed_parameters_requires_new_run(spark, out_dir, tmp_path):
    folder = write_market(
        tmp_path,
        ohlcvt=[
            (1, minute(offset), *[1.0 + offset % 3] * 5, 1) for offset in range(10)
        ],
    )

    def backfill_and_count_ffd_rows(run_name, fdim):
        return (
            flows.universe_backfill(
                spark, folder, out_dir, run_name, ["1Min"], Parameters(fdim=fdim)
            )
            .first()
            .ffd_rows
        )

    assert [
        backfill_and_count_ffd_rows("nightly", 1.0),
        backfill_and_count_ffd_rows(None, 2.0),
    ] == [9, 8]
    with pytest.raises(ValueError, match="fdim=1.0"):
        backfill_and_count_ffd_rows("nightly", 0.0)


def test_table_check_detects_duplicate_key_in_any_load(spark, odd_folder, out_dir):
    for values in ([0.1], [0.2], [0.3, 0.4]):
        load_df = spark.createDataFrame(
            [(1, 2, "1H", minute(0), value) for value in values], PREMIUM_SCHEMA
        )
        load_df.write.parquet(resolve_load_folder(spark, f"{out_dir}/premium_index"))
    with pytest.raises(ValueError, match="repeated_keys=1"):
        check_result_tables(spark, odd_folder, out_dir)
