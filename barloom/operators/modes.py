"""Empirical mode decomposition (EMD) of time series, with instantaneous frequency, amplitude and phase.

The envelopes and the sifting stop criterion depend on the whole series, so it cannot be split into independent chunks.
``decompose_modes`` therefore counts the rows per series first. A series within the row limit (``DEFAULT_TASK_ROWS``
unless configured) is sifted in a single task; a longer one goes to ``block_modes``, which computes the same modes with
one task per block. ``add_trailing_modes`` needs only a short lookback per row, so it runs on overlapping chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, least, lit, sequence
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.functions.sifting import (
    instantaneous_frequency,
    final_amplitude_and_phase,
    hilbert_transform,
    instantaneous_phase,
    sift,
    split_amplitude_and_carrier,
    power_of_two_scale,
    append_measure_columns,
)
from barloom.operators.block_modes import BLOCK_ROWS, decompose_in_blocks
from barloom.operators.series import join_skewed, with_row_numbers
from barloom.parameters import MAX_MODES
from barloom.sources.schemas import IMF_COLUMNS, MODE_COLUMNS

# Two years of one-minute bars. With all 64 columns populated, a task of this size uses about 0.5 GB.
DEFAULT_TASK_ROWS = 1_051_200
TASK_ROWS_CONF = "spark.barloom.modes.taskRows"

# One decomposition per row is expensive, so chunks are small: they balance evenly across tasks and fit in CPU cache.
WINDOWS_PER_CHUNK = 512
TRAILING_MEASURES = ["imf", "ia", "ip"]


def decompose_modes(
    series: DataFrame,
    keys: Sequence[str],
    max_modes: Column | int = MAX_MODES,
    spectra: bool = True,
    longest: int | None = None,
) -> DataFrame:
    """Add the modes of ``close`` as ``imf_0 .. imf_15``, and with ``spectra`` also ``if_*``, ``ia_*`` and ``ip_*``.

    Each series is treated as evenly spaced in ``epoch`` order, with a sample rate of its row count divided by its
    duration in seconds. Missing modes are null and single-row series are dropped. Unless ``longest`` bounds the rows
    per series to within the task limit, they are counted first, so pass input that is already written or checkpointed.
    """
    max_task_rows = int(
        series.sparkSession.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS))
    )
    series = series.withColumn("max_modes", least(lit(max_modes), lit(MAX_MODES)))
    oversized_keys = series.groupBy(*keys).count().filter(col("count") > max_task_rows)
    if (longest is not None and longest <= max_task_rows) or oversized_keys.isEmpty():
        return _decompose_in_tasks(series, keys, spectra)

    flagged = join_skewed(series, oversized_keys, keys, "left")
    short_series = flagged.filter(col("count").isNull())
    long_series = flagged.filter(col("count").isNotNull())
    long_series_modes = decompose_in_blocks(
        long_series.drop("count"), keys, spectra, min(BLOCK_ROWS, max_task_rows)
    )
    return _decompose_in_tasks(short_series.drop("count"), keys, spectra).unionByName(
        long_series_modes
    )


def _decompose_in_tasks(
    series: DataFrame, keys: Sequence[str], spectra: bool
) -> DataFrame:
    passthrough_cols = series.drop("max_modes").columns
    output_cols = MODE_COLUMNS if spectra else IMF_COLUMNS

    def decompose_series(table: pa.Table) -> pa.Table:
        if len(table) < 2:
            return append_measure_columns(
                table.select(passthrough_cols).slice(0, 0), output_cols, {}
            )
        table = table.sort_by("epoch")
        signal = table["close"].to_numpy()
        epochs = table["epoch"].to_numpy()
        sample_rate = len(signal) / ((epochs[-1] - epochs[0]) / np.timedelta64(1, "s"))
        scale = power_of_two_scale(np.abs(signal).max())
        measures = {}
        for mode_index, (_, mode) in enumerate(
            sift(signal[None] / scale, table["max_modes"][0].as_py())
        ):
            measures[f"imf_{mode_index}"] = mode[0] * scale
            if not spectra:
                continue
            amplitude, carrier = split_amplitude_and_carrier(mode)
            if not np.isnan(amplitude[0, 0]):
                measures[f"ia_{mode_index}"] = amplitude[0] * scale
                measures[f"ip_{mode_index}"] = instantaneous_phase(
                    carrier[0], hilbert_transform(carrier[0])
                )
                measures[f"if_{mode_index}"] = (
                    instantaneous_frequency(measures[f"ip_{mode_index}"]) * sample_rate
                )
        return append_measure_columns(
            table.select(passthrough_cols), output_cols, measures
        )

    # Sifting costs far more than its input size suggests. An explicit partition count prevents AQE from coalescing.
    num_partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = StructType(
        [
            *series.select(*passthrough_cols).schema,
            *(StructField(name, DoubleType()) for name in output_cols),
        ]
    )
    return (
        series.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(decompose_series, schema)
    )


def add_trailing_modes(
    series: DataFrame,
    keys: Sequence[str],
    value_col: str,
    window_size: Column | int,
    max_modes: int,
) -> DataFrame:
    """Add ``imf_*``, ``ia_*`` and ``ip_*`` by decomposing the trailing ``window_size`` values that end at each row.

    No row depends on a later one, which avoids look-ahead bias. ``window_size`` must be constant within a series.
    Rows without a full window are used only as history for later rows and are dropped from the output.
    """
    passthrough_cols = series.columns
    output_cols = [
        f"{measure}_{mode_index}"
        for measure in TRAILING_MEASURES
        for mode_index in range(max_modes)
    ]

    def decompose_windows(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("seq")
        window_ends = np.flatnonzero(chunk["ends_window"].to_numpy())
        measures = {name: np.full(len(window_ends), np.nan) for name in output_cols}
        if len(window_ends):
            length = chunk["width"][0].as_py()
            windows = sliding_window_view(chunk[value_col].to_numpy(), length)[
                window_ends - (length - 1)
            ]
            scales = power_of_two_scale(np.abs(windows).max(axis=1))
            for mode_index, (row_indices, modes) in enumerate(
                sift(windows / scales[:, None], max_modes)
            ):
                amplitude, phase = final_amplitude_and_phase(modes)
                measures[f"imf_{mode_index}"][row_indices] = (
                    modes[:, -1] * scales[row_indices]
                )
                measures[f"ia_{mode_index}"][row_indices] = (
                    amplitude * scales[row_indices]
                )
                measures[f"ip_{mode_index}"][row_indices] = phase
        return append_measure_columns(
            chunk.select(passthrough_cols).take(window_ends), output_cols, measures
        )

    primary_chunk = floor(col("seq") / WINDOWS_PER_CHUNK)
    last_chunk = floor((col("seq") + col("width") - 1) / WINDOWS_PER_CHUNK)
    num_partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = StructType(
        [
            *series.select(*passthrough_cols).schema,
            *(StructField(name, DoubleType()) for name in output_cols),
        ]
    )
    return (
        with_row_numbers(series, keys)
        .select(*passthrough_cols, "seq", lit(window_size).alias("width"))
        .withColumn("chunk", explode(sequence(primary_chunk, last_chunk)))
        .withColumn(
            "ends_window",
            (col("chunk") == primary_chunk) & (col("seq") >= col("width")),
        )
        .repartition(num_partitions, *keys, "chunk")
        .groupBy(*keys, "chunk")
        .applyInArrow(decompose_windows, schema)
    )
