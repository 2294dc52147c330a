"""Tests for the factor model and the backtest against dense-matrix and plain-loop reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from barloom.operators import plain_sql as subqueries
from barloom.operators.fracdiff import weights
from barloom.plans import differencing, plain_sql, premiums
from barloom.sources.schemas import PAIR_KEY, VALUES
from barloom.storage import read_current_rows
from tests.support import (
    assert_same_rows,
    read_latest_load,
    minute,
    sql_frame,
    write_market,
)


def test_explained_variance_matches_dense_svd(spark, tmp_path, out_dir):
    rng = np.random.default_rng(3)
    closes = (
        100
        + rng.normal(size=(40, 2)) @ rng.normal(size=(2, 90))
        + rng.normal(size=(40, 90))
    )
    closes[0], closes[1, :77], closes[rng.random(closes.shape) < 0.1] = (
        5.0,
        np.nan,
        np.nan,
    )
    bars = [
        (instrument, minute(60 * hour), *[close] * 5, 1)
        for (instrument, hour), close in np.ndenumerate(closes)
    ]
    data_dir = write_market(tmp_path, ohlcvt=bars)

    differenced_pdf = sql_frame(
        data_dir,
        f"FROM {subqueries.differenced(subqueries.HISTORY_SQL, 3600, ['close'], thresh=0.01)}",
    )
    wide_pdf = differenced_pdf[differenced_pdf["instrument"] > 1].pivot(
        index="epoch", columns="instrument", values="close"
    )
    _, singular_values, components = np.linalg.svd(
        ((wide_pdf - wide_pdf.mean()) / wide_pdf.std(ddof=0)).fillna(0)
    )
    explained_shares = (
        np.square(singular_values[:3]) @ np.square(components[:3]) / wide_pdf.count()
    )
    expected = pd.DataFrame(
        {"hour_count": wide_pdf.count(), "explained_share": explained_shares}
    ).reset_index()
    assert_same_rows(
        differencing.market_factors(spark, data_dir, out_dir), expected, tolerance=1e-3
    )
    assert read_latest_load(spark, f"{out_dir}/market_factors").count() == len(wide_pdf)


def test_variance_is_fully_explained_with_fewer_instruments_than_factors(
    spark, tmp_path
):
    data_dir = write_market(
        tmp_path,
        ohlcvt=[(1, minute(60 * hour), *[float(hour**2)] * 5, 1) for hour in range(14)],
    )
    assert tuple(differencing.market_factors(spark, data_dir).first()) == (
        1,
        3,
        pytest.approx(1),
    )


def test_backtest_matches_per_pair_reference_loop(spark, odd_folder):
    zscores_pdf = premiums.premium_zscore(spark, odd_folder, min_count=3).toPandas()
    closes_pdf = sql_frame(odd_folder, f"FROM {plain_sql.MINUTE_PREMIUMS}").drop(
        columns="premium_index"
    )
    expected = []
    for pair, pair_pdf in (
        zscores_pdf.merge(closes_pdf).sort_values("epoch").groupby(PAIR_KEY)
    ):
        side, entry = 0, None
        for row, signal in zip(pair_pdf.itertuples(), pair_pdf["zscore"].shift()):
            if not side and abs(signal) > 0.5:
                side, entry = -int(np.sign(signal)), row
                expected.append(
                    [*pair, row.epoch, side, row.premium_index, None, None, None]
                )
            elif side and side * signal >= 0:
                spread_return = (
                    row.futures_close / entry.futures_close
                    - row.spot_close / entry.spot_close
                )
                expected[-1][5:], side = [
                    row.epoch,
                    row.premium_index,
                    side * 100 * spread_return,
                ], 0

    actual = premiums.premium_backtest(spark, odd_folder, threshold=0.5, min_count=3)
    assert_same_rows(
        actual, [dict(zip(actual.columns, position)) for position in expected]
    )
    assert any(position[5] is None for position in expected)
    assert any(
        position[5] and position[5].date() > position[2].date() for position in expected
    )
