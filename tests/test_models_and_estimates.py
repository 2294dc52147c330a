"""Test model optimality, absence of look-ahead bias, and the error bounds of approximate aggregates."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from barloom.plans import buckets, modes, plain_sql, premiums, reports
from barloom.sources.feed import feed_coverage_estimate
from barloom.sources.plain_sql import EXACT_FEED_COVERAGE
from barloom.sources.schemas import PAIR_KEY
from tests.support import (
    assert_same_rows,
    read_latest_load,
    minute,
    sql_frame,
    write_market,
)


def log_loss(labels: np.ndarray, probability: np.ndarray) -> float:
    """Return the mean log loss of predicted probabilities against binary labels."""
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def min_log_loss(features: np.ndarray, labels: np.ndarray) -> float:
    """Return the log loss of the optimal logistic regression, fitted with damped Newton steps."""
    design_matrix = np.column_stack(
        [
            np.ones(len(features)),
            (features - features.mean(axis=0)) / features.std(axis=0),
        ]
    )
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        probability = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T * (probability * (1 - probability)) @ design_matrix
        weights += 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (labels - probability)
        )
    return log_loss(labels, probability)


def test_direction_classifier_minimizes_training_log_loss(spark, any_folder, out_dir):
    key = [*PAIR_KEY, "epoch"]
    scored = (
        premiums.direction_classifier(spark, any_folder, out_dir)
        .toPandas()
        .sort_values(key)
    )
    examples = sql_frame(any_folder, plain_sql.DIRECTION_EXAMPLES).sort_values(key)
    assert_same_rows(
        scored.drop(columns="probability"), examples[[*key, "rises", "is_test"]]
    )

    train = scored[~scored["is_test"]]
    test = scored[scored["is_test"]]
    features = examples.loc[
        ~examples["is_test"], ["premium_index", "spot_return", "futures_return"]
    ].to_numpy()
    optimal_loss = min_log_loss(features, train["rises"].to_numpy())
    assert log_loss(train["rises"], train["probability"]) == pytest.approx(
        optimal_loss, abs=1e-5
    )
    metrics = read_latest_load(spark, f"{out_dir}/direction_scores").first()
    assert metrics.log_loss == pytest.approx(
        log_loss(test["rises"], test["probability"])
    )
    assert metrics.accuracy == pytest.approx(
        ((test["probability"] > 0.5) == test["rises"]).mean()
    )


def test_regime_clusters_converge_and_are_ordered_by_log_range(
    spark, any_folder, out_dir
):
    hourly_pdf = reports.regime_clusters(spark, any_folder, out_dir).toPandas()
    assert_same_rows(
        hourly_pdf.drop(columns="regime"),
        sql_frame(any_folder, plain_sql.HOURLY_RETURNS_AND_RANGES),
    )
    features = hourly_pdf[["log_return", "log_range"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(hourly_pdf["regime"]).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids["log_range"].is_monotonic_increasing
    )
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == hourly_pdf["regime"]).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(hourly_pdf)), hourly_pdf["regime"]].sum()
        <= 0.6 * scaled_features.size
    )

    model = (
        read_latest_load(spark, f"{out_dir}/regime_model")
        .toPandas()
        .sort_values("regime")
    )
    np.testing.assert_allclose(
        model["log_range_std"], features["log_range"].std(ddof=0)
    )
    np.testing.assert_allclose(
        model["log_range_centre"],
        features["log_range"].groupby(hourly_pdf["regime"]).mean(),
    )


@pytest.mark.parametrize(
    "highs, expected", [([], []), ([2.0, 2.0], [0, 0]), ([3.0, 2.0, 3.0], [1, 0, 1])]
)
def test_regime_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, highs, expected
):
    rows = [
        (1, minute(60 * hour), 1.0, high, 1.0, 1.0, 5.0, 1)
        for hour, high in enumerate(highs)
    ]
    hourly_df = reports.regime_clusters(spark, write_market(tmp_path, ohlcvt=rows))
    assert [row.regime for row in hourly_df.orderBy("epoch").collect()] == expected


def test_mode_forecasts_learn_periodic_signal_without_lookahead(
    spark, out_dir, tmp_path
):
    rng = np.random.default_rng(8)
    periodic_closes = (
        100 + np.sin(np.arange(1_200) * 2 * np.pi / 9) + rng.normal(0, 0.02, 1_200)
    )
    diverging_closes = np.concatenate([periodic_closes[:750], 50 + rng.random(450)])
    series = [
        periodic_closes.tolist(),
        diverging_closes.tolist(),
        [0.0, -1.0, None],
        [5.0] * 200,
    ]
    rows = [
        (instrument, minute(offset), close)
        for instrument, closes in enumerate(series)
        for offset, close in enumerate(closes)
    ]
    folder = write_market(
        tmp_path / "market",
        ohlcvt=[
            (instrument, epoch, *[close] * 4, 1.0, 1)
            for instrument, epoch, close in rows
        ],
    )
    scores = (
        modes.mode_forecast_walk_forward(spark, folder, out_dir)
        .toPandas()
        .sort_values("fold")
    )

    late_folds = scores[(scores["instrument"] == 0) & (scores["train_rows"] > 600)]
    assert (late_folds["test_rmse"] < 0.6 * late_folds["naive_rmse"]).all() and (
        late_folds["hit_rate"] > 0.75
    ).all()
    assert late_folds["train_rows"].diff().dropna().eq(60).all()
    assert scores.loc[
        scores["instrument"] == 3, "test_rmse"
    ].max() == 0 and 2 not in set(scores["instrument"])

    forecasts = read_latest_load(spark, f"{out_dir}/mode_forecasts").toPandas()
    pre_divergence = forecasts.pivot(
        index="epoch", columns="instrument", values="forecast"
    ).loc[: minute(750), [0, 1]]
    assert len(pre_divergence) > 600
    np.testing.assert_allclose(pre_divergence[0], pre_divergence[1], atol=1e-12)


def assert_quantiles(
    actual: pd.DataFrame, values: pd.DataFrame, keys: list[str], count_col: str
) -> None:
    """Assert that each ``pNN`` is a value from its group and is within the rank error tolerance of that percentile."""
    groups = {key: np.sort(rows["value"]) for key, rows in values.groupby(keys)}
    assert len(actual) == len(groups)
    for row in actual.to_dict("records"):
        sorted_values = groups[tuple(row[key] for key in keys)]
        assert row[count_col] == len(sorted_values)
        for name in actual.filter(regex=r"^p\d\d$"):
            ranks = np.flatnonzero(sorted_values == row[name]) + 1
            assert (
                np.abs(ranks - int(name[1:]) / 100 * len(sorted_values)).min()
                <= 0.001 * len(sorted_values) + 1
            )


def test_premium_quantiles(spark, any_folder):
    values = sql_frame(
        any_folder, f"SELECT *, premium_index AS value FROM {plain_sql.MINUTE_PREMIUMS}"
    )
    assert_quantiles(
        premiums.premium_quantiles(spark, any_folder).toPandas(),
        values,
        PAIR_KEY,
        "minute_count",
    )


def test_trade_size_quantiles(spark, any_folder):
    values = sql_frame(
        any_folder,
        "SELECT DISTINCT *, qty AS value FROM ticks WHERE isfinite(qty) AND qty > 0",
    )
    assert_quantiles(
        buckets.trade_size_quantiles(spark, any_folder).toPandas(),
        values,
        ["instrument"],
        "tick_count",
    )


def test_feed_coverage_estimate_is_close_to_exact_counts(spark, any_folder):
    estimated = (
        feed_coverage_estimate(spark, any_folder)
        .toPandas()
        .sort_values("received_date")
    )
    exact = sql_frame(any_folder, EXACT_FEED_COVERAGE).sort_values("received_date")
    assert_same_rows(estimated.iloc[:, :2], exact.iloc[:, :2])
    np.testing.assert_allclose(estimated.iloc[:, 2:], exact.iloc[:, 2:], rtol=0.02)
