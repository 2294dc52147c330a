"""Empirical mode decomposition (EMD) of the stored history: modes, spectra, the ``emd`` table and forecasts.

EMD splits an instrument's differenced one-minute close into oscillating modes, highest frequency first, and a residual
trend, which together sum to the input signal. The sifting algorithm is implemented in ``operators.modes``.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    cos,
    count,
    count_if,
    get,
    lit,
    log,
    pandas_udf,
    posexplode,
    signum,
    sort_array,
    sqrt,
    struct,
    to_date,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType

from barloom.functions.clock import HOUR, MINUTE, bin_number
from barloom.operators.fracdiff import difference_bars
from barloom.operators.modes import decompose_modes, add_trailing_modes
from barloom.operators.series import (
    with_row_numbers,
    resample,
    with_lags,
    with_previous_values,
)
from barloom.parameters import MAX_MODES
from barloom.sources.history import read_history
from barloom.sources.schemas import (
    EMD_SCHEMA,
    FFD_KEY,
    IMF_COLUMNS,
    MODE_COLUMNS,
    PRICE_COLUMNS,
)
from barloom.storage import (
    read_current_rows,
    ensure_checkpoint_dir,
    resolve_load_folder,
)
from barloom.tables import write_load

# Frequency bands as period ranges in seconds: lower bound inclusive, upper bound exclusive.
FREQUENCY_BANDS = {
    "energy_fast": (0, 900),
    "energy_medium": (900, 14_400),
    "energy_slow": (14_400, math.inf),
}

# Forecasts use three modes, each with three features: value, amplitude and the cosine of the phase ("heading").
FORECAST_MODES = 3
FEATURE_COLUMNS = [
    f"{name}_{slot}"
    for slot in range(FORECAST_MODES)
    for name in ("value", "amplitude", "heading")
]
# L2 penalty on the standardised weights, equivalent to this many training examples with zero return.
RIDGE_PENALTY = 200.0


def _differenced_closes(history: DataFrame) -> DataFrame:
    """Return the EMD input signal: the key columns and close of the fractionally differenced one-minute bars.

    A row requires all four prices. Volume and trades do not affect the result, so they are not differenced.
    """
    minute_bars = resample(
        history.select("instrument", "epoch", *PRICE_COLUMNS), ["instrument"], MINUTE
    )
    differenced = difference_bars(minute_bars, ["instrument"], MINUTE)
    return differenced.withColumn("resolution", lit("1Min")).select(*FFD_KEY, "close")


def emd_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each differenced close with its ``modes`` array, for instruments with at least two such closes."""
    ensure_checkpoint_dir(spark)
    history = read_history(spark, data_dir)

    closes = (
        _differenced_closes(history).select("instrument", "epoch", "close").checkpoint()
    )
    return decompose_modes(closes, ["instrument"], spectra=False).select(
        "instrument",
        "epoch",
        col("close").alias("ffd_close"),
        array_compact(array(*IMF_COLUMNS)).alias("modes"),
    )


def emd_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modes in the 68-column ``emd`` table schema: keys, values, frequencies, amplitudes and phases."""
    ensure_checkpoint_dir(spark)
    history = read_history(spark, data_dir)

    closes = _differenced_closes(history).checkpoint()
    return decompose_modes(closes, ["instrument"]).drop("close")


def mode_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mode's variance, share of total variance and mean period in rows, per instrument."""
    modes = (
        emd_modes(spark, data_dir)
        .drop("ffd_close")
        .withColumn("day", to_date("epoch"))
        .checkpoint()
    )

    lagged = with_previous_values(
        modes, ["instrument"], "day", ["epoch"], {"previous": col("modes")}
    )
    per_mode = (
        lagged.select(
            "instrument", "previous", posexplode("modes").alias("slot", "value")
        )
        .groupBy("instrument", "slot")
        .agg(
            count("*").alias("row_count"),
            var_pop("value").alias("variance"),
            count_if(signum("value") * get("previous", col("slot")) < 0).alias(
                "sign_changes"
            ),
        )
        .withColumn("period", try_divide(2 * col("row_count"), "sign_changes"))
    )
    per_instrument = per_mode.groupBy("instrument", "row_count").agg(
        sort_array(collect_list(struct("slot", "variance", "period"))).alias("modes"),
        F.sum("variance").alias("all_variance"),
    )
    return per_instrument.select(
        "instrument",
        "row_count",
        col("modes.variance").alias("variances"),
        transform(
            "modes.variance", lambda variance: try_divide(variance, "all_variance")
        ).alias("shares"),
        col("modes.period").alias("periods"),
    )


def hilbert_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the squared amplitudes of all modes by instantaneous frequency band, per instrument and day."""
    band_energies = dict.fromkeys(FREQUENCY_BANDS, lit(0.0))
    for slot in range(MAX_MODES):
        frequency = col(f"if_{slot}")
        amplitude = col(f"ia_{slot}")
        period = when(frequency > 0, 1 / frequency)
        for band, (min_period, max_period) in FREQUENCY_BANDS.items():
            in_band = (period >= min_period) & (period < max_period)
            band_energies[band] += zeroifnull(when(in_band, amplitude * amplitude))
    return (
        emd_wide_table(spark, data_dir)
        .groupBy("instrument", to_date("epoch").alias("bar_date"))
        .agg(
            count("*").alias("row_count"),
            *(F.sum(energy).alias(band) for band, energy in band_energies.items()),
        )
    )


def upsert_emd(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recent_rows: int = 100,
    recent_modes: int = 4,
) -> DataFrame:
    """Load the ``emd`` table from all history, then recompute and upsert each instrument's latest rows with fewer modes.

    The second load replaces whole rows, including nulls, so those rows keep no stale modes from the first. Returns
    each row's key, the load that wrote it, and its counts of modes and non-null mode columns.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/upsert-emd-{uuid4().hex}"
    history = read_history(spark, data_dir)

    closes = _differenced_closes(history).checkpoint()
    recent_closes = with_row_numbers(
        closes, ["instrument"], newest_first=True, limit=recent_rows
    ).select(*closes.columns)
    loads = [
        decompose_modes(closes, ["instrument"]),
        decompose_modes(
            recent_closes, ["instrument"], recent_modes, longest=recent_rows
        ),
    ]

    table = f"{out_dir}/emd"
    for load_no, modes in enumerate(loads, start=1):
        write_load(
            modes.drop("close").withColumn("load_no", lit(load_no)),
            table,
            FFD_KEY,
            bulk=load_no == 1,
        )

    return read_current_rows(
        spark, table, f"{EMD_SCHEMA}, load_no int", FFD_KEY
    ).select(
        *FFD_KEY,
        "load_no",
        F.size(array_compact(array(*IMF_COLUMNS))).alias("mode_count"),
        F.size(array_compact(array(*MODE_COLUMNS))).alias("filled_columns"),
    )


def mode_forecast_walk_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: int = 32,
    fold_seconds: int = HOUR,
    min_train_rows: int = 30,
) -> DataFrame:
    """Run a walk-forward forecast of each minute's log return from the modes of the preceding ``window`` closes.

    Decomposing the full series would introduce look-ahead bias, so only trailing windows are used. Each fold's model is
    a ridge regression trained on all earlier folds of its instrument. Sums of cross products are additive across folds,
    so all models come from one aggregation and one cumulative sum. Writes ``mode_forecast_models`` and
    ``mode_forecasts``, and returns each fold's metrics alongside a naive zero-return baseline.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/mode-forecast-{uuid4().hex}"
    history = read_history(spark, data_dir)

    positive_closes = history.select("instrument", "epoch", "close").where(
        col("close") > 0
    )
    log_closes = resample(positive_closes, ["instrument"], MINUTE).select(
        "instrument", "epoch", log("close").alias("level")
    )
    feature_exprs = {}
    for slot in range(FORECAST_MODES):
        # Exclude each window's last mode: it is the residual trend, whose level does not predict returns.
        is_oscillatory = (
            col(f"ia_{slot}").isNotNull() & col(f"imf_{slot + 1}").isNotNull()
        )
        feature_exprs[f"value_{slot}"] = when(
            is_oscillatory, col(f"imf_{slot}")
        ).otherwise(0)
        feature_exprs[f"amplitude_{slot}"] = when(
            is_oscillatory, col(f"ia_{slot}")
        ).otherwise(0)
        feature_exprs[f"heading_{slot}"] = when(
            is_oscillatory, cos(f"ip_{slot}")
        ).otherwise(0)
    features = (
        add_trailing_modes(
            log_closes, ["instrument"], "level", window, FORECAST_MODES + 1
        )
        .withColumns(feature_exprs)
        .select(
            "instrument",
            "epoch",
            bin_number(col("epoch"), MINUTE).alias("minute"),
            "level",
            *FEATURE_COLUMNS,
        )
    )
    examples = (
        with_lags(features, ["instrument"], "minute", ["level", *FEATURE_COLUMNS], 1)
        .select(
            "instrument",
            "epoch",
            F.window("epoch", f"{fold_seconds} seconds").start.alias("fold"),
            (col("level") - col("level_1")).alias("actual"),
            *(col(f"{name}_1").alias(name) for name in FEATURE_COLUMNS),
        )
        .checkpoint()
    )

    terms = [lit(1.0), *map(col, FEATURE_COLUMNS)]
    products = [
        left * right
        for left, right in combinations_with_replacement([*terms, col("actual")], 2)
    ]
    sum_columns = [f"sum_{index}" for index in range(len(products))]
    training_window = (
        Window.partitionBy("instrument")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    models = (
        examples.groupBy("instrument", "fold")
        .agg(
            *(
                F.sum(product).alias(name)
                for product, name in zip(products, sum_columns)
            )
        )
        .select(
            "instrument",
            "fold",
            array(*(F.sum(name).over(training_window) for name in sum_columns)).alias(
                "sums"
            ),
        )
        .withColumn("train_rows", col("sums")[0].cast("bigint"))
        .where(col("train_rows") >= min_train_rows)
        .select(
            "instrument",
            "fold",
            "train_rows",
            _solve_ridge_weights("sums").alias("weights"),
        )
    )
    models_dir = resolve_load_folder(spark, f"{out_dir}/mode_forecast_models")
    models.write.parquet(models_dir)

    prediction = sum(col("weights")[index] * term for index, term in enumerate(terms))
    forecasts = examples.join(
        spark.read.schema(models.schema).parquet(models_dir), ["instrument", "fold"]
    ).select(
        "instrument",
        "epoch",
        "fold",
        "train_rows",
        prediction.alias("forecast"),
        "actual",
    )
    forecasts_dir = resolve_load_folder(spark, f"{out_dir}/mode_forecasts")
    forecasts.write.parquet(forecasts_dir)

    actual = col("actual")
    forecast = col("forecast")
    return (
        spark.read.schema(forecasts.schema)
        .parquet(forecasts_dir)
        .groupBy("instrument", "fold", "train_rows")
        .agg(
            count("*").alias("test_rows"),
            sqrt(avg((actual - forecast) ** 2)).alias("test_rmse"),
            sqrt(avg(actual**2)).alias("naive_rmse"),
            avg(when(actual != 0, (actual * forecast > 0).cast("double"))).alias(
                "hit_rate"
            ),
        )
    )


@pandas_udf(ArrayType(DoubleType()))
def _solve_ridge_weights(sums: pd.Series) -> pd.Series:
    """Solve for each model's intercept and weights from the upper triangle of its [1, features, target] Gram matrix."""
    totals = np.stack(sums)
    size = len(FEATURE_COLUMNS) + 2
    counts, (rows, columns) = totals[:, :1], np.triu_indices(size)
    moments = np.empty((len(totals), size, size))
    moments[:, rows, columns] = moments[:, columns, rows] = totals / counts
    means = moments[:, 0, 1:]
    covariance = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]

    variances = covariance.diagonal(axis1=1, axis2=2)[:, :-1]
    has_variance = variances > 1e-12 * moments.diagonal(axis1=1, axis2=2)[:, 1:-1]
    penalty = np.where(has_variance, variances, 1.0) * RIDGE_PENALTY / counts
    regularised_cov = covariance[:, :-1, :-1] + penalty[:, :, None] * np.eye(
        len(FEATURE_COLUMNS)
    )
    weights = np.linalg.solve(regularised_cov, covariance[:, :-1, -1:])[:, :, 0]
    intercepts = means[:, -1] - (weights * means[:, :-1]).sum(axis=1)
    return pd.Series(list(np.column_stack([intercepts, weights])))
