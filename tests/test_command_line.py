"""Tests that the CLI forwards its options to the jobs. Commands run in the shared test SparkSession."""

from __future__ import annotations

import pytest

from barloom.__main__ import main
from barloom.operators.series import arrival_batches
from barloom.sources.schemas import HISTORY_SCHEMA, HISTORY_KEY
from barloom.storage import read_current_rows, list_finished_loads
from barloom.streaming.feed import RESAMPLED_BARS
from barloom.streaming.plain_sql import STREAM_LATE_REPAIR, STREAM_RESAMPLE
from tests.support import (
    assert_same_rows,
    make_bar,
    read_latest_load,
    minute,
    sql_rows,
    write_market,
)


def test_pairs_command_forwards_pairs_and_parameters(spark, odd_folder, out_dir):
    options = "--pair 3 4 --source postgres --resolution 1D --fdim 0 --lookback 1"
    main(f"pairs --data {odd_folder} --out {out_dir} {options}".split())
    assert {
        row[:3] for row in read_latest_load(spark, f"{out_dir}/premium_index").collect()
    } == {(3, 4, "1D")}
    assert {row[:3] for row in read_latest_load(spark, f"{out_dir}/ffd").collect()} == {
        (3, "1D", 0),
        (4, "1D", 0),
    }


def test_job_command_prints_or_writes_result(spark, odd_folder, tmp_path, capsys):
    main(f"job sources.history.exchange_overview --data {odd_folder}".split())
    assert "ALPHA" in capsys.readouterr().out
    main(
        f"--result {tmp_path}/overview job sources.history.exchange_overview --data {odd_folder}".split()
    )
    assert spark.read.parquet(f"{tmp_path}/overview").count() == 4
    with pytest.raises(SystemExit):
        main(f"job sources.history.nothing --data {odd_folder}".split())


def test_compact_command_lists_superseded_loads(spark, odd_folder, out_dir, capsys):
    main(f"job plans.edits.delete_bars --data {odd_folder} --out {out_dir}".split())
    loads = list_finished_loads(spark, f"{out_dir}/ohlcvt")
    capsys.readouterr()
    main(f"compact {out_dir}/ohlcvt instrument epoch".split())
    assert (
        capsys.readouterr().out.split() == loads
        and len(list_finished_loads(spark, f"{out_dir}/ohlcvt")) == 1
    )


def test_stream_resumes_after_compaction(spark, feed, odd_folder, out_dir, tmp_path):
    for batch_df in arrival_batches(feed, "msg_id"):
        main(f"compact {out_dir}/resampled_bar_versions epoch symbol msg_id".split())
        main(f"compact {out_dir}/resampled_bars symbol resolution epoch".split())
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        main(
            f"stream resampled {tmp_path}/inbox --data {odd_folder} --out {out_dir}".split()
        )

    assert len(list_finished_loads(spark, f"{out_dir}/resampled_bar_versions")) == 2
    bars_df = read_current_rows(
        spark,
        f"{out_dir}/resampled_bars",
        RESAMPLED_BARS,
        ["symbol", "resolution", "epoch"],
    )
    assert_same_rows(bars_df, sql_rows(odd_folder, STREAM_RESAMPLE))


def test_repair_command_repairs_served_bars(spark, feed, odd_folder, out_dir, tmp_path):
    feed.write.parquet(f"{tmp_path}/inbox")
    main(f"stream served {tmp_path}/inbox --data {odd_folder} --out {out_dir}".split())
    main(f"--result {tmp_path}/repaired repair --out {out_dir}".split())
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/repaired"),
        sql_rows(odd_folder, STREAM_LATE_REPAIR),
    )


def test_stream_command_forwards_parameters(spark, out_dir, tmp_path):
    messages = [
        (i, "A", minute(i), *[close] * 5, 1, minute(i))
        for i, close in enumerate([10.0, 11.0, 15.0])
    ]
    data_dir = write_market(tmp_path, feed_bars=messages)
    main(
        f"stream differenced {data_dir}/feed_bars.* --data {data_dir} --out {out_dir} --fdim 1".split()
    )
    assert sorted(
        row.ffd_close
        for row in read_latest_load(spark, f"{out_dir}/differenced_closes").collect()
    ) == [1, 4]


@pytest.mark.parametrize(
    "command", ["refresh 1 --source postgres", "stream bars inbox --max-modes 2"]
)
def test_rejects_inapplicable_options(command):
    with pytest.raises(SystemExit):
        main(f"{command} --data data --out out".split())


def test_downstream_consumers_see_only_accepted_loads(
    spark, odd_folder, out_dir, tmp_path
):
    input_path = (
        write_market(tmp_path, ohlcvt=[make_bar(1, 0), make_bar(404, 0)])
        + "/ohlcvt.parquet"
    )
    table = f"{out_dir}/ohlcvt"
    follow_args = ["follow", table, "audit", "--out", out_dir]
    offer_args = ["offer", input_path, table, "--data", odd_folder]
    main(follow_args)
    with pytest.raises(SystemExit, match="refused"):
        main(offer_args)
    main([*offer_args, "--retry"])
    main(follow_args)
    assert [
        row[:4] for row in read_latest_load(spark, f"{out_dir}/audit").collect()
    ] == [(1, 1, minute(0), "insert")]

    main(["replicate", table, f"{out_dir}/copy"])
    assert read_current_rows(
        spark, f"{out_dir}/copy", HISTORY_SCHEMA, HISTORY_KEY
    ).collect() == [make_bar(1, 0)]
