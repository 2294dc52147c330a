"""Empirical mode decomposition tests: NumPy helpers, single-task and blockwise sifting, trailing windows and summaries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from barloom.functions.sifting import (
    final_amplitude_and_phase,
    sift,
    power_of_two_scale,
)
from barloom.operators.modes import TASK_ROWS_CONF, decompose_modes
from barloom.plans import modes, plain_sql
from barloom.plans.buckets import BUCKET_MODES_SCHEMA, bucket_mode_table
from barloom.sources.schemas import BUCKETS_KEY, MODE_COLUMNS
from barloom.storage import list_finished_loads
from tests import odd_market
from tests.plain_modes import find_extrema, reference_modes
from tests.support import (
    assert_same_rows,
    minute,
    sample_tables_dir,
    sql_frame,
    sql_rows,
    write_market,
)


def signals() -> dict[str, np.ndarray]:
    """Return named test signals covering typical market data and edge cases."""
    rng = np.random.default_rng(3)
    random_walk = np.cumsum(rng.normal(size=700))
    return {
        "noisy_walk": 3_000 + random_walk + rng.normal(size=700),
        "price_steps": np.round(random_walk / 3)[:401],
        "long_halt": np.concatenate(
            [random_walk[:90], np.full(400, random_walk[89]), random_walk[90:200]]
        ),
        "tiny": rng.normal(size=150) * 1e-200,
        "huge": rng.normal(size=150) * 1e200,
        "zigzag": np.tile([1.0, -1.0], 80),
        "ramp": np.arange(300.0),
        "zeros": np.zeros(130),
        "two_rows": np.array([1.0, 2.0]),
    }


def make_series_df(
    spark, signals_by_name: dict[str, np.ndarray], minutes_apart: int = 1
):
    """Build a DataFrame with ``name``, ``epoch`` and ``close`` columns from the given signals."""
    rows = [
        (name, minute(index * minutes_apart), float(value))
        for name, signal in signals_by_name.items()
        for index, value in enumerate(signal)
    ]
    return spark.createDataFrame(rows, "name string, epoch timestamp_ntz, close double")


def sign_changes(values: np.ndarray) -> np.ndarray:
    """Count the sign changes in each column."""
    return (values[1:] * values[:-1] < 0).sum(axis=0)


@pytest.mark.parametrize("name", signals())
def test_sifting_matches_reference_implementation(name):
    signal = signals()[name]
    signal = signal / power_of_two_scale(np.abs(signal).max())
    actual = [mode[0] for _, mode in sift(signal[None], 16)]
    np.testing.assert_allclose(actual, reference_modes(signal), atol=1e-11)


def test_batched_sifting_matches_single_signal_sifting():
    batch = np.random.default_rng(1).normal(size=(40, 64)).cumsum(axis=1) / 64
    batch[7] = 0.5
    for mode_index, (row_indices, batch_modes) in enumerate(sift(batch, 9)):
        for row_index, mode in zip(row_indices, batch_modes):
            assert np.array_equal(
                mode, list(sift(batch[[row_index]], 9))[mode_index][1][0]
            )


def test_decomposition_recovers_frequency_amplitude_and_phase_of_two_tones(spark):
    days = np.arange(1_200)
    fast_tone = 2 * np.sin(2 * np.pi * days / 20)
    slow_tone = 5 * np.sin(2 * np.pi * days / 150)
    series_df = make_series_df(
        spark, {"tones": fast_tone + slow_tone + 100}, minutes_apart=1_440
    )
    interior_pdf = (
        decompose_modes(series_df, ["name"]).orderBy("epoch").toPandas().iloc[300:900]
    )
    np.testing.assert_allclose(interior_pdf["imf_0"], fast_tone[300:900], atol=0.1)
    for mode_index, (period, amplitude) in enumerate([(20, 2), (150, 5)]):
        np.testing.assert_allclose(
            interior_pdf[f"if_{mode_index}"], 1 / (period * 86_400), rtol=0.05
        )
        np.testing.assert_allclose(
            interior_pdf[f"ia_{mode_index}"], amplitude, rtol=0.05
        )
        reconstructed = interior_pdf[f"ia_{mode_index}"] * np.sin(
            interior_pdf[f"ip_{mode_index}"]
        )
        np.testing.assert_allclose(
            reconstructed, interior_pdf[f"imf_{mode_index}"], atol=0.2
        )


def test_final_phase_of_tone_is_accurate_for_any_window_end():
    final_phases = np.linspace(0.2, 6.1, 40)
    tones = 0.5 * np.sin(final_phases[:, None] + np.arange(-127, 1) * 2 * np.pi / 50)
    amplitude, phase = final_amplitude_and_phase(
        np.vstack([tones, np.linspace(0, 0.5, 128)])
    )
    np.testing.assert_allclose(amplitude, [*[0.5] * 40, np.nan], rtol=0.01)
    np.testing.assert_allclose(phase, [*final_phases, np.nan], atol=2 * np.pi / 50)


def test_blockwise_sifting_matches_single_task_sifting(spark, configure):
    series_df = make_series_df(spark, {**signals(), "one_row": np.array([1.0])})
    mode_limit = when(col("name") == "price_steps", 2).otherwise(99)
    single_task = (
        decompose_modes(series_df, ["name"], max_modes=mode_limit)
        .orderBy("name", "epoch")
        .toPandas()
    )
    configure(TASK_ROWS_CONF, "120")
    blockwise = (
        decompose_modes(series_df, ["name"], max_modes=mode_limit)
        .orderBy("name", "epoch")
        .toPandas()
    )

    assert set(single_task["name"]) == set(signals())
    assert (
        single_task[single_task["name"] == "price_steps"]
        .filter(like="imf_")
        .notna()
        .sum(axis=1)
        .eq(2)
        .all()
    )
    pd.testing.assert_frame_equal(blockwise.isna(), single_task.isna())
    for name in MODE_COLUMNS:
        error = (blockwise[name] - single_task[name]).abs()
        if name.startswith("ip"):
            error = np.minimum(error, 2 * np.pi - error)
        tolerance = 1e-7 * single_task[name].abs().groupby(
            single_task["name"]
        ).transform("max")
        assert not (error > tolerance).any(), name


@pytest.fixture(scope="module")
def folder():
    return sample_tables_dir("sf0.01")


@pytest.fixture(scope="module")
def listed_modes(spark, folder):
    return (
        modes.emd_modes(spark, folder)
        .toPandas()
        .sort_values(["instrument", "epoch"], ignore_index=True)
    )


@pytest.fixture(scope="module")
def wide_modes(spark, folder):
    return (
        modes.emd_wide_table(spark, folder)
        .toPandas()
        .sort_values(["instrument", "epoch"], ignore_index=True)
    )


def test_modes_cover_and_reconstruct_ffd_closes(folder, listed_modes):
    expected_sql = f"""SELECT instrument, epoch, close AS ffd_close FROM ({plain_sql.FFD_BARS})
                   QUALIFY count(*) OVER (PARTITION BY instrument) >= 2"""
    assert_same_rows(listed_modes.drop(columns="modes"), sql_rows(folder, expected_sql))
    for _, rows in listed_modes.groupby("instrument"):
        mode_matrix = np.stack(rows["modes"])
        tolerance = 1e-9 * rows["ffd_close"].abs().max()
        np.testing.assert_allclose(
            mode_matrix.sum(axis=1), rows["ffd_close"], rtol=0, atol=tolerance
        )
        assert min(map(len, find_extrema(mode_matrix[:, -1], tolerance))) < 2
        assert (
            len(rows) < 200
            or sign_changes(mode_matrix).max() == sign_changes(mode_matrix)[0]
        )


def test_wide_table_matches_null_padded_mode_arrays(listed_modes, wide_modes):
    values, frequencies, amplitudes, phases = (
        wide_modes.filter(like=f"{prefix}_").to_numpy()
        for prefix in ("imf", "if", "ia", "ip")
    )
    padded = [
        np.pad(row, (0, 16 - len(row)), constant_values=np.nan)
        for row in listed_modes["modes"]
    ]
    np.testing.assert_array_equal(values, padded)
    assert (
        np.nanmin(amplitudes) >= 0
        and 0 <= np.nanmin(phases)
        and np.nanmax(phases) <= 2 * np.pi
    )
    assert np.isnan(amplitudes[np.isnan(values)]).all()
    assert (np.isnan(amplitudes) == np.isnan(phases)).all() and (
        np.isnan(phases) == np.isnan(frequencies)
    ).all()


def test_energy_profile_is_consistent_with_modes(spark, folder, listed_modes):
    expected = []
    for instrument, rows in listed_modes.groupby("instrument"):
        mode_matrix = np.stack(rows["modes"])
        variances = (mode_matrix - mode_matrix[0]).var(axis=0)
        expected.append(
            {
                "instrument": instrument,
                "row_count": len(rows),
                "variances": list(variances),
                "shares": [
                    variance / variances.sum() if variances.sum() else None
                    for variance in variances
                ],
                "periods": [
                    2 * len(rows) / crossings if crossings else None
                    for crossings in sign_changes(mode_matrix)
                ],
            }
        )
    assert_same_rows(modes.mode_energy_profile(spark, folder), expected)


def test_hilbert_spectrum_is_consistent_with_wide_table(spark, folder, wide_modes):
    frequencies, amplitudes = (
        wide_modes.filter(like=f"{prefix}_").to_numpy() for prefix in ("if", "ia")
    )
    periods = 1 / np.where(frequencies > 0, frequencies, np.nan)
    bands = {
        "fast": periods < 900,
        "medium": (periods >= 900) & (periods < 14_400),
        "slow": periods >= 14_400,
    }
    energies = {
        f"energy_{name}": np.where(band, amplitudes**2, 0).sum(axis=1)
        for name, band in bands.items()
    }
    rows = wide_modes[["instrument"]].assign(
        bar_date=wide_modes["epoch"].dt.date, row_count=1, **energies
    )
    expected = rows.groupby(["instrument", "bar_date"], as_index=False).sum()
    assert_same_rows(modes.hilbert_spectrum(spark, folder), expected)


def test_upsert_with_fewer_modes_leaves_no_stale_columns(spark, folder, wide_modes):
    table = (
        modes.upsert_emd(spark, folder)
        .toPandas()
        .sort_values(["instrument", "epoch"], ignore_index=True)
    )
    pd.testing.assert_frame_equal(table.iloc[:, :4], wide_modes.iloc[:, :4])
    is_recent = table.groupby("instrument").cumcount(ascending=False) < 100
    assert table["load_no"].eq(1 + is_recent).all()
    assert (
        table["filled_columns"]
        .eq(wide_modes[MODE_COLUMNS].notna().sum(axis=1))[~is_recent]
        .all()
    )
    assert table["mode_count"][is_recent].between(1, 4).all()
    assert (
        table["filled_columns"]
        .between(table["mode_count"], 4 * table["mode_count"])
        .all()
    )
    assert table.groupby(["instrument", "load_no"])["mode_count"].nunique().eq(1).all()


@pytest.fixture(scope="module")
def bucket_modes(spark, odd_folder):
    return bucket_mode_table(spark, odd_folder).toPandas().sort_values(BUCKETS_KEY)


def test_bucket_modes_match_last_mode_values_of_trailing_window(
    odd_folder, bucket_modes
):
    buckets_pdf = sql_frame(
        odd_folder,
        "FROM vpin_ohlcv WHERE isfinite(close) AND vpin IN (1, 2) ORDER BY epoch",
    )
    assert bucket_modes[["ask", "bid", "last"]].isna().all(axis=None) and set(
        bucket_modes["vpin"]
    ) == {1, 2}
    assert np.isfinite(bucket_modes[["volume", "trades"]]).all(axis=None)
    for (instrument, vpin), series in buckets_pdf.groupby(["instrument", "vpin"]):
        window_size, closes = 32 if vpin == 1 else 128, series["close"].to_numpy()
        rows = bucket_modes[
            (bucket_modes["instrument"] == instrument) & (bucket_modes["vpin"] == vpin)
        ]
        assert list(rows["epoch"]) == list(series["epoch"][window_size - 1 :])
        actual = rows.filter(like="imf_imf_").to_numpy()
        np.testing.assert_allclose(np.nansum(actual, axis=1), rows["close"], rtol=1e-12)
        for start in range(0, len(rows), 16):
            expected = [
                mode[-1]
                for mode in reference_modes(closes[start : start + window_size], 9)
            ]
            np.testing.assert_allclose(
                actual[start][~np.isnan(actual[start])], expected, atol=1e-9
            )


def test_bucket_modes_recover_amplitude_and_phase_of_pure_tone(spark, tmp_path):
    phases = np.arange(48) * np.pi / 4
    bucket_rows = [
        (1, 1, minute(offset), *[100 + 3 * np.sin(phase)] * 4, *[1.0] * 4)
        for offset, phase in enumerate(phases)
    ]
    folder = write_market(tmp_path, vpin_sizes=[(1, 1000.0)], vpin_ohlcv=bucket_rows)
    result_pdf = bucket_mode_table(spark, folder).toPandas().sort_values("epoch")
    np.testing.assert_allclose(result_pdf["imf_ia_0"], 3, atol=1e-6)
    np.testing.assert_allclose(
        np.exp(1j * result_pdf["imf_ip_0"]), np.exp(1j * phases[31:]), atol=1e-3
    )
    assert result_pdf.filter(regex="imf_i[ap]_[2-8]").isna().all(axis=None)


def test_incremental_bucket_modes_match_full_run(
    spark, odd_folder, out_dir, tmp_path, bucket_modes
):
    tables = odd_market.tables()
    tables["vpin_ohlcv"] = [
        bucket for bucket in tables["vpin_ohlcv"] if bucket[2] < minute(5_000)
    ]
    initial_count = bucket_mode_table(
        spark, write_market(tmp_path / "earlier", **tables), out_dir
    ).count()
    assert 0 < initial_count < len(bucket_modes)

    assert_same_rows(
        bucket_mode_table(spark, odd_folder, out_dir), bucket_modes, tolerance=1e-12
    )
    loads = list_finished_loads(spark, f"{out_dir}/bucket_modes")
    written_df = spark.read.schema(BUCKET_MODES_SCHEMA).parquet(
        *loads, recursiveFileLookup=True
    )
    assert written_df.count() == len(bucket_modes)
