"""Tests for fractional differencing and the regressions and correlations built on it."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from barloom.functions.clock import MINUTE
from barloom.operators.fracdiff import apply_filters, difference_bars, weights
from barloom.plans import differencing, plain_sql
from tests.support import (
    assert_same_rows,
    read_latest_load,
    minute,
    sql_frame,
    sql_rows,
)


@pytest.mark.parametrize(
    "fdim, thresh, count",
    [
        (0.3, 1e-2, 12),
        (0.3, 1e-3, 66),
        (0.3, 1e-4, 388),
        (0.3, 1e-5, 2_275),
        (0.5, 1e-4, 200),
        (0, 1, 1),
        (1, 1, 2),
    ],
)
def test_weight_counts(fdim, thresh, count):
    assert len(weights(fdim, thresh)) == count


@pytest.mark.parametrize("fdim, thresh", [(-0.3, 0.01), (0.3, 0), (float("nan"), 0.01)])
def test_weights_rejects_non_terminating_parameters(fdim, thresh):
    with pytest.raises(ValueError):
        weights(fdim, thresh)


@pytest.mark.parametrize(
    "fdim, closes, expected",
    [
        (0.3, [10.0, 11.0, 12.0, 13.0], [7.65, 8.245]),
        (0.3, [10.0, None, 12.0, 13.0], [7.95, 8.35]),
        (0.3, [None, 10.0, 11.0], []),
        (0.0, [10.0, None, 12.0], [10.0, 12.0]),
        (1.0, [10.0, 14.0, None, 13.0], [4.0, -1.0]),
    ],
)
def test_difference_bars_matches_hand_computed_values(spark, fdim, closes, expected):
    rows = [(1, minute(offset), close) for offset, close in enumerate(closes)]
    bars_df = spark.createDataFrame(rows, "key int, epoch timestamp_ntz, close double")
    actual = (
        difference_bars(bars_df, ["key"], MINUTE, [fdim], 0.1)
        .toPandas()
        .sort_values("epoch")
    )
    assert list(actual["close"]) == pytest.approx(expected)


def test_chunked_filter_matches_full_series_convolution(spark):
    rng = np.random.default_rng(4)
    taps = weights(0.3, 0.01)
    offsets = np.cumsum(rng.choice([1, 1, 1, 1, 2, 11, 12, 13, 44, 500], 600))
    closes = np.where(
        (rng.random(600) < 0.2) | (np.arange(600) // 60 == 3), np.nan, rng.random(600)
    )
    series = pd.DataFrame({"close": closes, "volume": rng.random(600)}, index=offsets)
    reindexed = series.reindex(range(offsets[0], offsets[-1] + 1))
    filled = reindexed.assign(
        close=reindexed["close"].ffill(), volume=reindexed["volume"].fillna(0)
    )
    expected = (
        filled.rolling(len(taps))
        .apply(lambda window: window[::-1] @ taps, raw=True)
        .loc[offsets]
    )

    keys = {"key": 1, "epoch": [minute(int(offset)) for offset in offsets]}
    bars_df = spark.createDataFrame(
        series.assign(**keys),
        "close double, volume double, key int, epoch timestamp_ntz",
    )
    actual_df = apply_filters(
        bars_df, ["key"], MINUTE, {name: (name, taps) for name in series}, chunk_bins=1
    )
    assert_same_rows(
        actual_df.select(*bars_df.columns),
        expected.where(series.notna()).assign(**keys),
    )


def test_correlations_across_tiles_and_chunks_match_pandas(spark):
    rng = np.random.default_rng(6)
    wide = pd.DataFrame(rng.normal(size=(60, 9)).cumsum(axis=0) + 1e4)
    wide[3] = 0.1
    wide.loc[:29, 4] = 7.7
    wide.loc[30:, 5] = np.nan
    wide[6] = np.repeat([1.1, 2.2, 3.3, 4.4, 5.5, 6.6], 10)
    wide = wide.mask(rng.random(wide.shape) < 0.2)
    rows = [
        (1, int(instrument), int(hour), value)
        for (hour, instrument), value in wide.stack().items()
    ]
    series_df = spark.createDataFrame(
        rows, "exchange_id bigint, instrument bigint, hour bigint, value double"
    )

    expected = []
    for instrument_a in wide:
        for instrument_b in wide.columns[instrument_a + 1 :]:
            overlap = wide[[instrument_a, instrument_b]].dropna()
            correlation = (
                overlap.corr().iloc[0, 1] if overlap.nunique().min() > 1 else None
            )
            pair = {
                "instrument_a": instrument_a,
                "instrument_b": instrument_b,
                "exchange_id": 1,
            }
            expected.append(
                {**pair, "hour_count": len(overlap), "correlation": correlation}
            )
    assert_same_rows(
        differencing.correlation_matrices(
            series_df, tile_instruments=2, chunk_hours=10
        ),
        expected,
    )


def fit_least_squares(features: np.ndarray, target: np.ndarray) -> np.ndarray | None:
    """Return the intercept and coefficients of a NumPy least-squares fit, or None if it is rank-deficient."""
    centred = features - features.mean(axis=0)
    if (
        np.linalg.matrix_rank(centred, tol=1e-10 * np.abs(features).max())
        < features.shape[1]
    ):
        return None
    coefs = np.linalg.lstsq(centred, target - target.mean())[0]
    return np.array([target.mean() - features.mean(axis=0) @ coefs, *coefs])


def dickey_fuller(values: np.ndarray) -> float:
    """Return the augmented Dickey-Fuller statistic with one lag, or NaN if the fit is perfect or rank-deficient."""
    diffs = np.diff(values)
    features = np.column_stack([values[1:-1], diffs[:-1]])
    target = diffs[1:]
    coefs = fit_least_squares(features, target)
    if (
        coefs is None
        or (residual := target - coefs[0] - features @ coefs[1:]).std()
        <= 1e-6 * target.std()
    ):
        return np.nan
    centred = features - features.mean(axis=0)
    return coefs[1] / np.sqrt(
        residual
        @ residual
        / (len(target) - 3)
        * np.linalg.inv(centred.T @ centred)[0, 0]
    )


def test_min_stationary_order_matches_numpy_search(spark, any_folder):
    stationary_results = {}
    series = sql_frame(any_folder, f"FROM {plain_sql.CLOSES_BY_ORDER} ORDER BY epoch")
    for (instrument, fdim), rows in series.groupby(["instrument", "fdim"]):
        if (
            len(rows) >= 20
            and (statistic := dickey_fuller(rows["close"].to_numpy())) < -2.86
        ):
            stationary_results.setdefault(
                instrument,
                {"fdim": fdim, "adf_stat": statistic, "row_count": len(rows)},
            )
    null_result = dict.fromkeys(("fdim", "adf_stat", "row_count"))
    instruments = sql_rows(any_folder, "SELECT DISTINCT instrument FROM ohlcvt")
    expected = [
        {**row, **stationary_results.get(row["instrument"], null_result)}
        for row in instruments
    ]
    assert 0 < len(stationary_results) < len(expected)
    assert_same_rows(
        differencing.min_stationary_order(spark, any_folder), expected, tolerance=1e-7
    )


def test_close_forecasts_match_numpy_least_squares(spark, any_folder, out_dir):
    def rmse(residuals):
        return float(np.sqrt(np.mean(residuals**2)))

    scores, models = [], []
    model_columns = [
        "instrument",
        "intercept",
        "y_1_weight",
        "y_2_weight",
        "y_3_weight",
    ]
    series = sql_frame(
        any_folder, f"FROM {plain_sql.DIFFERENCED_CLOSES} ORDER BY epoch"
    )
    for instrument, rows in series.groupby("instrument"):
        closes = rows.set_index("epoch")["close"]
        examples = (
            pd.concat([closes.shift(lag, freq="min") for lag in range(4)], axis=1)
            .dropna()
            .to_numpy()
        )
        if len(examples) < 30:
            continue
        train, test = np.split(examples, [len(examples) * 4 // 5])
        coefs = fit_least_squares(train[:, 1:], train[:, 0])
        errors = {
            name: (
                None
                if coefs is None
                else rmse(split[:, 0] - coefs[0] - split[:, 1:] @ coefs[1:])
            )
            for name, split in {"train_rmse": train, "test_rmse": test}.items()
        }
        split_sizes = {
            "instrument": instrument,
            "train_rows": len(train),
            "test_rows": len(test),
        }
        scores.append(
            {**split_sizes, **errors, "naive_rmse": rmse(test[:, 0] - test[:, 1])}
        )
        models.append(
            dict(
                zip(
                    model_columns,
                    [instrument, *([None] * 4 if coefs is None else coefs)],
                )
            )
        )

    assert_same_rows(
        differencing.ffd_forecast_fit(spark, any_folder, out_dir),
        scores,
        tolerance=1e-7,
    )
    assert_same_rows(
        read_latest_load(spark, f"{out_dir}/close_forecast_models"),
        models,
        tolerance=1e-6,
    )
