"""Fixed-width fractional differencing (Lopez de Prado, Advances in Financial Machine Learning, ch. 5).

A differenced value is a weighted sum over the preceding calendar bins, including empty ones, where prices are
forward-filled and volume and trades are zero-filled. Spark splits each series into overlapping chunks and seeds
every chunk with the last known values before its start. Chunks can therefore be convolved independently, and empty
bins are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    last,
    lit,
    max_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.functions.clock import bin_number
from barloom.parameters import (
    DEFAULT_FDIM,
    DEFAULT_THRESH,
    FDIM_RANGE,
    THRESH_RANGE,
    require_within,
)
from barloom.sources.schemas import FDIM_TYPE, PRICE_COLUMNS, VALUES

CHUNK_BINS = 32_768

# Maps each output column to its input column and filter weights, ordered newest first.
Filters = Mapping[str, tuple[str, np.ndarray]]


def weights(fdim: float = DEFAULT_FDIM, thresh: float = DEFAULT_THRESH) -> np.ndarray:
    """Return the binomial weights of order ``fdim``, truncated before the first with magnitude below ``thresh``."""
    require_within("fdim", fdim, FDIM_RANGE)
    require_within("thresh", thresh, THRESH_RANGE)
    taps, weight = [], 1.0
    while abs(weight) >= thresh:
        taps.append(weight)
        weight = weight * (len(taps) - 1 - fdim) / len(taps)
    return np.array(taps)


def apply_filters(
    bars: DataFrame,
    keys: Sequence[str],
    bin_seconds: Column | int,
    filters: Filters,
    keep: Sequence[str] = (),
    chunk_bins: int = CHUNK_BINS,
) -> DataFrame:
    """Apply FIR filters to resampled bars, returning the keys, ``epoch``, ``keep`` columns and one column per filter.

    All filters share one shuffle. A value is null if the bin's own input is missing or the series has too little
    history to supply every term.
    """
    lookback = max(len(taps) for _, taps in filters.values()) - 1
    chunks = _assign_overlapping_chunks(
        bars, keys, bin_seconds, lit(lookback), chunk_bins
    )
    return _convolve_chunks(chunks, keys, keep, list(filters), lambda _: filters)


def difference_bars(
    bars: DataFrame,
    keys: Sequence[str],
    bin_seconds: Column | int,
    orders: Sequence[float] = (DEFAULT_FDIM,),
    thresh: float = DEFAULT_THRESH,
) -> DataFrame:
    """Difference the value columns of resampled bars: one row per bin and order (``fdim``), dropping rows with nulls."""
    value_cols = [name for name in VALUES if name in bars.columns]
    filters, order_structs = {}, []
    for index, fdim in enumerate(orders):
        taps = weights(fdim, thresh)
        filters.update({f"{name}_{index}": (name, taps) for name in value_cols})
        values = [col(f"{name}_{index}").alias(name) for name in value_cols]
        order_structs.append(
            struct(lit(fdim).cast(FDIM_TYPE).alias("fdim"), "epoch", *values)
        )
    filtered = apply_filters(bars, keys, bin_seconds, filters)
    return filtered.select(*keys, inline(array(*order_structs))).dropna(
        subset=value_cols
    )


def difference_bars_per_series(
    bars: DataFrame, keys: Sequence[str], bin_seconds: Column | int, keep: Sequence[str]
) -> DataFrame:
    """Like ``difference_bars``, but with per-series ``fdim``, ``thresh`` and ``weight_count`` columns."""

    def get_filters(chunk: pa.Table) -> Filters:
        taps = weights(chunk["fdim"][0].as_py(), chunk["thresh"][0].as_py())
        return {name: (name, taps) for name in VALUES}

    chunks = _assign_overlapping_chunks(
        bars, keys, bin_seconds, col("weight_count") - 1, CHUNK_BINS
    )
    differenced = _convolve_chunks(chunks, keys, [*keep, "fdim"], VALUES, get_filters)
    return differenced.dropna(subset=VALUES).withColumn(
        "fdim", col("fdim").cast(FDIM_TYPE)
    )


def _assign_overlapping_chunks(
    bars: DataFrame,
    keys: Sequence[str],
    bin_seconds: Column | int,
    lookback: Column,
    chunk_bins: int,
) -> DataFrame:
    """Assign each bar to its bin's ``chunk``, and replicate it to the next chunk if it is within that chunk's lookback.

    Every chunk also gets a seed row at bin -1 with the last non-null values from before its first row.
    """
    # Chunk size scales with the lookback, which keeps the replicated rows below a quarter of the input.
    chunk_size = greatest(lit(chunk_bins), lookback * 4)
    primary_chunk = floor(col("bin") / chunk_size)
    last_chunk = floor((col("bin") + lookback) / chunk_size)
    chunked = (
        bars.withColumn("bin", bin_number(col("epoch"), bin_seconds))
        .withColumn("chunk", explode(sequence(primary_chunk, last_chunk)))
        .withColumn("is_own", col("chunk") == primary_chunk)
    )

    value_cols = [name for name in VALUES if name in bars.columns]
    is_last_copy = col("chunk") == last_chunk
    last_values = chunked.groupBy(*keys, "chunk").agg(
        *(
            max_by(name, when(is_last_copy & col(name).isNotNull(), col("bin"))).alias(
                name
            )
            for name in value_cols
        )
    )
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = {
        name: last(name, ignorenulls=True).over(preceding_chunks) for name in value_cols
    }
    seed_rows = last_values.withColumns(
        {**forward_filled, "bin": lit(-1), "is_own": lit(False)}
    )
    return chunked.unionByName(seed_rows, allowMissingColumns=True)


def _convolve_chunks(
    chunks: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str],
    output_cols: Sequence[str],
    get_filters: Callable[[pa.Table], Filters],
) -> DataFrame:
    passthrough_cols = [*keys, "epoch", *keep]

    def convolve(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("bin")
        primary = chunk.filter(chunk["is_own"])
        sums = (
            _weighted_sums(chunk, len(primary), get_filters(primary))
            if len(primary)
            else dict.fromkeys(output_cols, np.empty(0))
        )
        result = primary.select(passthrough_cols)
        for name in output_cols:
            result = result.append_column(
                name, pa.array(sums[name], mask=~np.isfinite(sums[name]))
            )
        return result

    schema = StructType(
        [
            *chunks.select(*passthrough_cols).schema,
            *(StructField(name, DoubleType()) for name in output_cols),
        ]
    )
    return chunks.groupBy(*keys, "chunk").applyInArrow(convolve, schema)


def _weighted_sums(
    chunk: pa.Table, output_count: int, filters: Filters
) -> dict[str, np.ndarray]:
    """Compute filter outputs for the last ``output_count`` rows of a sorted chunk that starts with its seed row."""
    max_width = max(len(taps) for _, taps in filters.values())
    # No filter spans a gap as wide as itself, so longer gaps can be capped at that width without changing any sum.
    steps = np.minimum(np.diff(chunk["bin"].to_numpy()), max_width)
    steps[0] = max_width
    positions = np.concatenate([[0], np.cumsum(steps)])
    output_positions = positions[-output_count:]
    filtered = {}
    for name, (source_col, taps) in filters.items():
        values = chunk[source_col].to_numpy().astype(np.float64)
        is_valid = ~np.isnan(values)
        forward_filled = values[
            np.maximum.accumulate(np.arange(len(values)) * is_valid)
        ]
        # Zero-fill volume and trades in gaps. Any column is NaN before its first value, as are sums over those bins.
        dense = np.repeat(
            forward_filled if source_col in PRICE_COLUMNS else forward_filled * 0,
            np.append(steps, 1),
        )
        dense[positions[is_valid]] = values[is_valid]
        sums = np.convolve(
            dense[output_positions[0] - len(taps) + 1 :], taps, mode="valid"
        )
        filtered[name] = np.where(
            is_valid[-output_count:],
            sums[output_positions - output_positions[0]],
            np.nan,
        )
    return filtered
