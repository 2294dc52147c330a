"""Fractional differencing of bar series, with analyses for order selection, forecasting and correlation.

Fractional differencing makes a price series stationary while preserving most of its memory. The convolution is in
``operators.fracdiff``. Analyses over many orders or long bins use a coarse weight threshold to keep filters short.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    covar_pop,
    covar_samp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from barloom.functions.clock import (
    HOUR,
    MINUTE,
    bin_number,
    bin_start,
    resolution_seconds_map,
)
from barloom.operators.fracdiff import apply_filters, difference_bars, weights
from barloom.operators.series import (
    join_skewed,
    with_row_numbers,
    resample,
    resample_to_resolutions,
    with_lags,
    with_previous_values,
)
from barloom.parameters import DEFAULT_FDIM, DEFAULT_THRESH, resolution_seconds
from barloom.sources.feed import current_bars
from barloom.sources.history import read_catalog, read_history
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    FDIM_TYPE,
    FEED_SCHEMA,
    FFD_KEY,
    NON_FINITE,
    VALUES,
)
from barloom.storage import ensure_checkpoint_dir, resolve_load_folder

COARSE_THRESH = 0.01
FINE_THRESH = 1e-5

# The 5% critical value of the Dickey-Fuller test with a constant, for large samples.
ADF_CRITICAL_VALUE = -2.86
# A variable is treated as collinear with others when its unexplained fraction of variance is below this value.
COLLINEARITY_TOLERANCE = 1e-12

TRAIN_PERCENT = 80
FORECAST_FEATURES = ["y_1", "y_2", "y_3"]
FORECAST_MODELS_SCHEMA = "instrument bigint, intercept double, y_1_weight double, y_2_weight double, y_3_weight double"

TILE_SUMS_SCHEMA = (
    "instrument_a bigint, instrument_b bigint, exchange_id bigint, n bigint, products double, "
    "sum_a double, squares_a double, level_a double, sum_b double, squares_b double, level_b double"
)

# Block Lanczos settings: extra vectors per block beyond the requested factors, and the convergence tolerance.
SPARE_DIRECTIONS, FACTOR_TOLERANCE = 13, 2e-5


def ffd_bars(
    spark: SparkSession,
    data_dir: str,
    resolution: str = "1Min",
    fdim: float = DEFAULT_FDIM,
    thresh: float = DEFAULT_THRESH,
) -> DataFrame:
    """Fractionally difference all six value columns of the stored bars. Gaps and filter warm-up bins yield no rows."""
    history = read_history(spark, data_dir)
    seconds = resolution_seconds(resolution)

    bars = resample(history, ["instrument"], seconds)
    differenced = difference_bars(bars, ["instrument"], seconds, [fdim], thresh)
    return differenced.withColumn("resolution", lit(resolution)).select(
        *FFD_KEY, *VALUES
    )


def ffd_long_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference the one-minute close with 2,275 weights and with the default 388, to show the truncation error."""
    history = read_history(spark, data_dir)

    closes = resample(
        history.select("instrument", "epoch", "close").dropna(), ["instrument"], MINUTE
    )
    filters = {
        "ffd_long": ("close", weights(thresh=FINE_THRESH)),
        "ffd_default": ("close", weights()),
    }
    return apply_filters(
        closes, ["instrument"], MINUTE, filters, keep=["close"]
    ).dropna(subset="ffd_long")


def ffd_order_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the differenced five-minute close for each instrument and order from 0 to 1.

    ``memory`` is the correlation with the original close. All orders share a single shuffle.
    """
    history = read_history(spark, data_dir)
    orders = [step / 10 for step in range(11)]

    closes = resample(
        history.select("instrument", "epoch", "close").dropna(),
        ["instrument"],
        5 * MINUTE,
    )
    filters = {
        f"y_{index}": ("close", weights(fdim, COARSE_THRESH))
        for index, fdim in enumerate(orders)
    }
    differenced = (
        apply_filters(closes, ["instrument"], 5 * MINUTE, filters, keep=["close"])
        .select(
            "instrument", "close", posexplode(array(*filters)).alias("order_no", "y")
        )
        .where(col("y").isNotNull())
    )

    # Detect constant series with min and max, which unlike the variance have no floating-point error.
    both_vary = (F.min("y") < F.max("y")) & (F.min("close") < F.max("close"))
    correlation = try_divide(
        covar_samp("y", "close"), stddev_samp("y") * stddev_samp("close")
    )
    return (
        differenced.groupBy("instrument", "order_no")
        .agg(
            F.count("*").alias("row_count"),
            avg("y").alias("mean_value"),
            stddev_samp("y").alias("std_value"),
            when(both_vary, correlation).alias("memory"),
        )
        .where(col("row_count") >= 3)
        .withColumn("fdim", lit(orders)[col("order_no")].cast(FDIM_TYPE))
        .select("instrument", "fdim", "row_count", "mean_value", "std_value", "memory")
    )


def min_stationary_order(
    spark: SparkSession, data_dir: str, min_rows: int = 20
) -> DataFrame:
    """Find each instrument's smallest order, in steps of 0.05, that makes the five-minute close stationary, if any.

    Uses the augmented Dickey-Fuller test with one lag. A higher order can fail where a lower one passes,
    so all orders are tested in a single pass.
    """
    ensure_checkpoint_dir(spark)
    history = read_history(spark, data_dir)
    orders = [step / 20 for step in range(21)]

    closes = resample(
        history.select("instrument", "epoch", "close").dropna(),
        ["instrument"],
        5 * MINUTE,
    )
    numbered = with_row_numbers(closes, ["instrument"]).drop("series_rows").checkpoint()
    filters = {
        f"y_{index}": ("close", weights(fdim, COARSE_THRESH))
        for index, fdim in enumerate(orders)
    }
    differenced = apply_filters(
        numbered, ["instrument"], 5 * MINUTE, filters, keep=["close", "seq"]
    ).select("instrument", "close", "seq", array(*filters).alias("ys"))

    # Each order is non-null on every row after its warm-up, so these lags have no gaps.
    y = col("ys")[col("order_no")]
    y_1 = col("ys_1")[col("order_no")]
    examples = (
        with_lags(differenced, ["instrument"], "seq", ["ys"], 2)
        .select(
            "instrument",
            "close",
            "ys",
            "ys_1",
            posexplode("ys_2").alias("order_no", "y_2"),
        )
        .where(col("y_2").isNotNull())
        .withColumns({"step": y - y_1, "level": y_1, "last_step": y_1 - col("y_2")})
    )
    stationary_orders = (
        _fit_least_squares(
            examples,
            ["instrument", "order_no"],
            "step",
            ["level", "last_step"],
            magnitude="close",
        )
        .withColumn("row_count", col("examples") + 2)
        .where((col("row_count") >= min_rows) & (col("level_t") < ADF_CRITICAL_VALUE))
    )
    min_orders = stationary_orders.groupBy("instrument").agg(
        lit(orders)[F.min("order_no")].cast(FDIM_TYPE).alias("fdim"),
        min_by("level_t", "order_no").alias("adf_stat"),
        min_by("row_count", "order_no").alias("row_count"),
    )
    return (
        history.select("instrument").distinct().join(min_orders, "instrument", "left")
    )


def ffd_forecast_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_examples: int = 30,
) -> DataFrame:
    """Fit an AR(3) model to each instrument's differenced one-minute close and evaluate it on later data.

    Trains on the earliest 80% of each instrument's examples and writes the coefficients to ``close_forecast_models``.
    Returns the train and test RMSE, and the test RMSE of a naive baseline that repeats the previous value.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/close-forecast-{uuid4().hex}"
    history = read_history(spark, data_dir)

    closes = resample(
        history.select("instrument", "epoch", "close").dropna(), ["instrument"], MINUTE
    )
    series = (
        apply_filters(closes, ["instrument"], MINUTE, {"y": ("close", weights())})
        .dropna()
        .withColumn("minute", bin_number(col("epoch"), MINUTE))
    )
    lagged = (
        with_lags(series, ["instrument"], "minute", ["y"], len(FORECAST_FEATURES))
        .drop("minute")
        .checkpoint()
    )
    examples = (
        with_row_numbers(lagged, ["instrument"])
        .where(col("series_rows") >= min_examples)
        .withColumn("is_test", col("seq") * 100 > col("series_rows") * TRAIN_PERCENT)
        .select("instrument", "seq", "is_test", "y", *FORECAST_FEATURES)
        .checkpoint()
    )

    is_test = col("is_test")
    fits = _fit_least_squares(
        examples.where(~is_test), ["instrument"], "y", FORECAST_FEATURES, magnitude="y"
    )
    models_dir = resolve_load_folder(spark, f"{out_dir}/close_forecast_models")
    fits.select(
        "instrument", "intercept", *(f"{name}_weight" for name in FORECAST_FEATURES)
    ).write.parquet(models_dir)
    models = spark.read.schema(FORECAST_MODELS_SCHEMA).parquet(models_dir)

    forecast = col("intercept") + sum(
        col(name) * col(f"{name}_weight") for name in FORECAST_FEATURES
    )
    squared_error = (col("y") - forecast) ** 2
    naive_squared_error = (col("y") - col("y_1")) ** 2
    return (
        join_skewed(examples, models, ["instrument"], salt_by="seq")
        .groupBy("instrument")
        .agg(
            count_if(~is_test).alias("train_rows"),
            count_if(is_test).alias("test_rows"),
            sqrt(avg(when(~is_test, squared_error))).alias("train_rmse"),
            sqrt(avg(when(is_test, squared_error))).alias("test_rmse"),
            sqrt(avg(when(is_test, naive_squared_error))).alias("naive_rmse"),
        )
    )


def _fit_least_squares(
    rows: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    magnitude: str,
) -> DataFrame:
    """Regress ``target`` on a few ``features`` and an intercept per group, using moments aggregated map-side.

    Returns ``examples``, ``intercept`` and, per feature, ``<feature>_weight`` and ``<feature>_t``. The estimates are
    null if the fit is not unique, and the t-statistics are also null for a perfect fit. A variance is treated as zero
    if it is within floating-point error at the scale of the ``magnitude`` column. The covariance matrix is solved
    with the sweep operator (Goodnight, 1979).
    """
    variables = [*features, target]
    variable_pairs = list(combinations_with_replacement(variables, 2))

    def cov_name(row: str, column: str) -> str:
        return f"cov_{min(row, column)}_{max(row, column)}"

    noise_floor = (F.max(F.abs(magnitude)) * 1e-13) ** 2
    moments = rows.groupBy(*keys).agg(
        F.count("*").alias("examples"),
        lit(True).alias("is_unique"),
        *(avg(name).alias(f"mean_{name}") for name in variables),
        *(
            greatest(COLLINEARITY_TOLERANCE * covar_pop(name, name), noise_floor).alias(
                f"noise_{name}"
            )
            for name in variables
        ),
        *(
            covar_pop(row, column).alias(cov_name(row, column))
            for row, column in variable_pairs
        ),
    )
    for pivot in features:
        variance = col(cov_name(pivot, pivot))
        swept = {"is_unique": col("is_unique") & (variance > col(f"noise_{pivot}"))}
        for row, column in variable_pairs:
            if row == column == pivot:
                swept[cov_name(row, column)] = try_divide(lit(-1), variance)
            elif pivot in (row, column):
                swept[cov_name(row, column)] = try_divide(
                    cov_name(row, column), variance
                )
            else:
                explained = col(cov_name(row, pivot)) * try_divide(
                    cov_name(pivot, column), variance
                )
                swept[cov_name(row, column)] = col(cov_name(row, column)) - explained
        moments = moments.withColumns(swept)

    is_unique = col("is_unique")
    residual_variance = col(cov_name(target, target))
    degrees_of_freedom = col("examples") - len(variables)
    is_testable = (
        is_unique
        & (residual_variance > col(f"noise_{target}"))
        & (degrees_of_freedom > 0)
    )
    intercept = col(f"mean_{target}")
    result_columns = []
    for name in features:
        weight = col(cov_name(name, target))
        standard_error = sqrt(
            -col(cov_name(name, name)) * residual_variance / degrees_of_freedom
        )
        intercept = intercept - weight * col(f"mean_{name}")
        result_columns.append(when(is_unique, weight).alias(f"{name}_weight"))
        result_columns.append(
            when(is_testable, try_divide(weight, standard_error)).alias(f"{name}_t")
        )
    return moments.select(
        *keys,
        "examples",
        when(is_unique, intercept).alias("intercept"),
        *result_columns,
    )


def multi_resolution_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each five-minute differenced close to the latest hourly and four-hourly values known at its bin end.

    All three resolutions are sorted into one series by bin end time, which prevents look-ahead into open bins.
    """
    ensure_checkpoint_dir(spark)
    history = read_history(spark, data_dir)

    resolution = col("resolution")
    seconds = resolution_seconds_map()[resolution]
    raw_closes = history.select("instrument", "epoch", "close").dropna()
    closes = resample_to_resolutions(raw_closes, ["instrument"], ["5Min", "1H", "4H"])
    differenced = (
        apply_filters(
            closes,
            ["instrument", "resolution"],
            seconds,
            {"ffd": ("close", weights(thresh=COARSE_THRESH))},
        )
        .dropna()
        .withColumn("ends_at", col("epoch") + seconds.cast("interval second"))
        .withColumn("day", to_date("ends_at"))
        .checkpoint()
    )

    # When bins end at the same time, the coarser one has the earlier start and so sorts first.
    coarse = {
        "ffd_1h": when(resolution == "1H", col("ffd")),
        "ffd_4h": when(resolution == "4H", col("ffd")),
    }
    aligned = with_previous_values(
        differenced, ["instrument"], "day", ["ends_at", "epoch"], coarse
    )
    return aligned.where(resolution == "5Min").select(
        "instrument", "epoch", col("ffd").alias("ffd_5min"), *coarse
    )


def ffd_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange's correlation matrix of hourly differenced closes, using each pair's overlapping hours."""
    ensure_checkpoint_dir(spark)
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    raw_closes = (
        current_bars(feed, ["symbol"]).select("symbol", "epoch", "close").dropna()
    )
    filters = {"value": ("close", weights(thresh=COARSE_THRESH))}
    series = (
        apply_filters(resample(raw_closes, ["symbol"], HOUR), ["symbol"], HOUR, filters)
        .dropna()
        .join(
            catalog.withColumnsRenamed({"id": "instrument", "name": "symbol"}), "symbol"
        )
        .select(
            "exchange_id",
            "instrument",
            bin_number(col("epoch"), HOUR).alias("hour"),
            "value",
        )
        .checkpoint()
    )
    return correlation_matrices(series).where(col("hour_count") >= 3)


def correlation_matrices(
    series: DataFrame, tile_instruments: int = 256, chunk_hours: int = 2_048
) -> DataFrame:
    """Compute pairwise correlations of hourly ``value`` within each exchange; null if either series is constant.

    A self-join would produce one row per instrument pair and hour. Instead, instruments are hash-partitioned into
    tiles and time is split into chunks. Each task multiplies two tiles over one chunk and returns only partial
    sums. Each series is centred once up front, so the partial sums can be added without loss of precision.
    """
    series_stats = (
        series.groupBy("exchange_id", "instrument")
        .agg(percentile_approx("value", 0.5, 100).alias("centre"))
        .withColumn(
            "tiles",
            ceil(
                F.count("*").over(Window.partitionBy("exchange_id")) / tile_instruments
            ),
        )
    )
    partial_sums = (
        join_skewed(series, series_stats, ["exchange_id", "instrument"], salt_by="hour")
        .withColumn("centred", col("value") - col("centre"))
        .withColumn("tile", pmod(xxhash64("instrument"), col("tiles")))
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns(
            {
                "low_tile": least("tile", "partner"),
                "high_tile": greatest("tile", "partner"),
            }
        )
        .withColumn("chunk", floor(col("hour") / chunk_hours))
        .drop("centre", "tiles", "partner")
        .groupBy("exchange_id", "low_tile", "high_tile", "chunk")
        .applyInPandas(_compute_tile_sums, TILE_SUMS_SCHEMA)
    )

    count, norms = F.sum("n"), []
    for side in "ab":
        level = col(f"level_{side}")
        varies = (F.count(level) < F.count("*")) | (F.min(level) < F.max(level))
        norms.append(
            when(
                varies,
                sqrt(
                    F.abs(F.sum(f"squares_{side}") - F.sum(f"sum_{side}") ** 2 / count)
                ),
            )
        )
    co_moment = F.sum("products") - F.sum("sum_a") * F.sum("sum_b") / count
    return partial_sums.groupBy("instrument_a", "instrument_b", "exchange_id").agg(
        count.alias("hour_count"),
        try_divide(co_moment, norms[0] * norms[1]).alias("correlation"),
    )


def _compute_tile_sums(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Compute partial sums for each instrument pair across two tiles, over the pair's overlapping hours."""
    exchange_id, low_tile, high_tile, _ = key
    pivoted = rows.pivot(
        index="hour", columns=["tile", "instrument"], values=["value", "centred"]
    )
    raw = pivoted["value"]
    centred = pivoted["centred"].fillna(0)
    if low_tile not in raw or high_tile not in raw:
        return pd.DataFrame()
    counts = raw[low_tile].notna().to_numpy(float).T @ raw[high_tile].notna().to_numpy(
        float
    )

    def compute_tile_stats(
        tile: int, other_tile: int, n: np.ndarray
    ) -> dict[str, np.ndarray]:
        other_mask = raw[other_tile].notna().to_numpy(float)
        values = centred[tile].to_numpy()
        # Ranks are small integers, so this check for a constant series is exact. ``level`` holds the constant value.
        ranks = raw[tile].rank(method="min").fillna(0).to_numpy()
        rank_sum = ranks.T @ other_mask
        is_constant = n * (np.square(ranks).T @ other_mask) == np.square(rank_sum)
        mean_rank = (rank_sum // np.maximum(n, 1)).astype(int)
        return {
            "instrument": np.broadcast_to(
                raw[tile].columns.to_numpy()[:, None], n.shape
            ),
            "sum": values.T @ other_mask,
            "squares": np.square(values).T @ other_mask,
            "level": np.where(
                is_constant,
                np.take_along_axis(np.sort(raw[tile].to_numpy().T), mean_rank - 1, 1),
                np.nan,
            ),
        }

    low_stats = compute_tile_stats(low_tile, high_tile, counts)
    high_stats = compute_tile_stats(high_tile, low_tile, counts.T)
    products = centred[low_tile].to_numpy().T @ centred[high_tile].to_numpy()
    is_ordered = low_stats["instrument"] < high_stats["instrument"].T
    pair_mask = (counts > 0) & (is_ordered | (low_tile != high_tile))
    sums = {
        "exchange_id": exchange_id,
        "n": counts[pair_mask].astype(np.int64),
        "products": products[pair_mask],
    }
    for name in low_stats:
        sums[f"{name}_a"] = np.where(is_ordered, low_stats[name], high_stats[name].T)[
            pair_mask
        ]
        sums[f"{name}_b"] = np.where(is_ordered, high_stats[name].T, low_stats[name])[
            pair_mask
        ]
    return pd.DataFrame(sums)


def market_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, factors: int = 3
) -> DataFrame:
    """Run PCA on the hourly differenced closes and return each instrument's explained variance ratio.

    Each non-constant series with at least three values is standardised, with missing hours treated as zero. The
    factors are the leading singular vectors of the resulting hours-by-instruments matrix. Their hourly values are
    written to ``market_factors``, and each instrument's mean, standard deviation and loadings to ``factor_loadings``.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/market-factors-{uuid4().hex}"
    history = read_history(spark, data_dir)

    closes = resample(
        history.select("instrument", "epoch", "close").dropna(), ["instrument"], HOUR
    )
    filters = {"value": ("close", weights(thresh=COARSE_THRESH))}
    # Each row collects one instrument's hourly values: at most 8,784 per year, regardless of its bar count.
    series = (
        apply_filters(closes, ["instrument"], HOUR, filters)
        .dropna()
        .groupBy("instrument")
        .agg(
            F.count("*").alias("hour_count"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("deviation"),
            F.max(F.abs("value")).alias("magnitude"),
            collect_list(
                struct(bin_number(col("epoch"), HOUR).alias("hour"), "value")
            ).alias("cells"),
        )
        .where((col("hour_count") >= 3) & (col("deviation") > 1e-9 * col("magnitude")))
        .checkpoint()
    )
    observations = series.select(
        "instrument", "hour_count", "mean", "deviation", inline("cells")
    )
    hours = np.sort(observations.select("hour").distinct().toArrow()["hour"].to_numpy())

    factor_names = [f"factor_{index + 1}" for index in range(factors)]
    components = np.zeros((len(hours), factors))
    if len(hours):
        components[:, : len(hours)] = _top_principal_components(series, hours, factors)
    factors_dir = resolve_load_folder(spark, f"{out_dir}/market_factors")
    hourly_factors = spark.createDataFrame(
        pa.table({"hour": hours, **dict(zip(factor_names, components.T))})
    )
    hourly_factors.withColumn("epoch", bin_start(col("hour"), HOUR)).write.parquet(
        factors_dir
    )

    standardised = (col("value") - col("mean")) / col("deviation")
    loadings = (
        observations.join(spark.read.parquet(factors_dir), "hour")
        .groupBy("instrument", "hour_count", "mean", "deviation")
        .agg(
            *(
                F.sum(standardised * col(name)).alias(f"{name}_loading")
                for name in factor_names
            )
        )
    )
    loadings_dir = resolve_load_folder(spark, f"{out_dir}/factor_loadings")
    loadings.write.parquet(loadings_dir)

    explained = least(
        sum(col(f"{name}_loading") ** 2 for name in factor_names) / col("hour_count"),
        lit(1.0),
    )
    return spark.read.parquet(loadings_dir).select(
        "instrument", "hour_count", explained.alias("explained_share")
    )


def _top_principal_components(
    series: DataFrame, hours: np.ndarray, k: int
) -> np.ndarray:
    """Return the top ``k`` principal components of the standardised series as unit vectors over ``hours``.

    Uses block Lanczos. Each iteration is one pass in which every task multiplies a block of vectors by the series in
    its partition. Only these blocks are broadcast or collected, and their size depends on the time range rather than
    the number of instruments: about a megabyte per year of history.
    """

    def multiply_by_gram_matrix(block: np.ndarray) -> np.ndarray:
        broadcast_block = series.sparkSession.sparkContext.broadcast((hours, block))
        columns = [f"direction_{index}" for index in range(block.shape[1])]

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            all_hours, vectors = broadcast_block.value
            total = np.zeros_like(vectors)
            for batch in batches:
                for entries, mean, stddev in zip(
                    batch["cells"], *batch.select(["mean", "deviation"]).columns
                ):
                    indices = np.searchsorted(all_hours, entries.values.field("hour"))
                    values = (
                        entries.values.field("value").to_numpy() - mean.as_py()
                    ) / stddev.as_py()
                    total[indices] += np.outer(values, values @ vectors[indices])
            yield pa.record_batch({"hour": all_hours, **dict(zip(columns, total.T))})

        partial_products = series.mapInArrow(
            multiply_partition,
            ", ".join(["hour bigint", *(f"{name} double" for name in columns)]),
        )
        product = (
            partial_products.groupBy("hour")
            .sum(*columns)
            .toArrow()
            .sort_by("hour")
            .drop_columns("hour")
        )
        broadcast_block.unpersist()
        return np.column_stack(product.columns)

    block_size = k + SPARE_DIRECTIONS
    basis = products = np.zeros((len(hours), 0))
    residuals = np.random.default_rng(0).normal(size=(len(hours), block_size))
    while True:
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis, products = np.hstack([basis, block]), np.hstack(
            [products, multiply_by_gram_matrix(block)]
        )
        eigenvalues, eigenvectors = (
            x[..., ::-1][..., : 3 * block_size]
            for x in np.linalg.eigh(basis.T @ products)
        )
        basis, products = basis @ eigenvectors, products @ eigenvectors
        residuals = (products - basis * eigenvalues)[:, :block_size]
        if (
            np.linalg.norm(residuals[:, :k])
            <= FACTOR_TOLERANCE * eigenvalues[:k][-1] + 1e-10 * eigenvalues[0]
        ):
            return basis[:, :k]
