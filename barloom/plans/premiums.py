"""Premiums of perpetual futures over their spot markets: pair discovery, premium calculation, statistics and models.

All statistics and models use the one-minute premiums of pairs with an exact name match and positive closes.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import timedelta
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    max_by,
    min_by,
    percentile_approx,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    sqrt,
    struct,
    to_date,
    try_divide,
    var_pop,
    when,
)

from barloom.functions.clock import MINUTE, bin_number
from barloom.operators.pairs import FUTURES_SUFFIX, find_exact_pairs, premiums
from barloom.operators.series import (
    join_skewed,
    with_row_numbers,
    with_lags,
    with_previous_values,
)
from barloom.parameters import RESOLUTIONS
from barloom.sources.history import read_catalog, read_history
from barloom.sources.schemas import PAIR_KEY, PREMIUM_KEY
from barloom.storage import ensure_checkpoint_dir, resolve_load_folder

TRAIN_PERCENT = 80
MIN_PROBABILITY = 1e-15
QUOTE_COLUMNS = ["epoch", "premium_index", "spot_close", "futures_close"]


def pair_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate spot/futures pairs with name and exchange match flags and a ``shared_epochs`` count.

    The pairing rule only requires the futures name to start with the spot name, so it also matches unrelated markets,
    which this report includes. To run the prefix match as an equi-join, each futures name is truncated to every
    distinct name length in the catalog.
    """
    ensure_checkpoint_dir(spark)
    catalog = read_catalog(spark, data_dir)
    history = read_history(spark, data_dir)

    prefixes = (
        catalog.filter(col("name").endswith(FUTURES_SUFFIX))
        .withColumn("lengths", catalog.agg(collect_set(length("name"))).scalar())
        .select(
            col("id").alias("futures_instrument"),
            "name",
            "exchange_id",
            explode("lengths").alias("cut"),
        )
        .filter(col("cut") <= length("name"))
        .withColumn("spot_name", left("name", "cut"))
    )
    spots = catalog.withColumnsRenamed(
        {"id": "spot_instrument", "name": "spot_name", "exchange_id": "spot_exchange"}
    )
    pairs = (
        prefixes.join(spots, "spot_name")
        .filter(col("spot_instrument") != col("futures_instrument"))
        .select(
            *PAIR_KEY,
            (length("name") == col("cut") + len(FUTURES_SUFFIX)).alias("exact_name"),
            (col("exchange_id") == col("spot_exchange")).alias("same_exchange"),
        )
        .checkpoint()
    )

    legs = pairs.select(*PAIR_KEY, explode(array(*PAIR_KEY)).alias("instrument"))
    shared_epoch_counts = (
        join_skewed(history, legs, ["instrument"])
        .groupBy(*PAIR_KEY, "epoch")
        .count()
        .filter(col("count") == 2)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("shared_epochs"))
    )
    return pairs.join(shared_epoch_counts, PAIR_KEY, "left").fillna(0, "shared_epochs")


def premium_index(
    spark: SparkSession,
    data_dir: str,
    resolutions: Collection[str] = tuple(RESOLUTIONS),
) -> DataFrame:
    """Compute each future's percentage premium over spot from the stored history at the given resolutions."""
    history = read_history(spark, data_dir)
    catalog = read_catalog(spark, data_dir)

    return premiums(history, find_exact_pairs(catalog), resolutions).select(
        *PREMIUM_KEY, "premium_index"
    )


def _minute_premiums(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one-minute premiums and closes where both closes are positive, with the bin number in ``minute``."""
    return (
        premiums(history, find_exact_pairs(catalog), ["1Min"])
        .filter((col("spot_close") > 0) & (col("futures_close") > 0))
        .withColumn("minute", bin_number(col("epoch"), MINUTE))
        .drop("resolution")
    )


def premium_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the premium per pair and day: its range, its mean and how long the future traded at a discount."""
    history = read_history(spark, data_dir)
    catalog = read_catalog(spark, data_dir)

    pair_day_key = [*PAIR_KEY, "bar_date"]
    running_window = (
        Window.partitionBy(*pair_day_key)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_discount = col("premium_index") < 0
    # Gaps and islands: the minute number minus the running discount count is constant across consecutive discounts.
    discount_run_id = when(
        is_discount, col("minute") - count_if(is_discount).over(running_window)
    )
    return (
        _minute_premiums(history, catalog)
        .withColumn("bar_date", to_date("epoch"))
        .withColumn("run", discount_run_id)
        .withColumn(
            "run_length", F.count("run").over(Window.partitionBy(*pair_day_key, "run"))
        )
        .groupBy(*pair_day_key)
        .agg(
            F.count("*").alias("minute_count"),
            min_by("premium_index", "minute").alias("first_premium"),
            max_by("premium_index", "minute").alias("last_premium"),
            F.min("premium_index").alias("min_premium"),
            F.max("premium_index").alias("max_premium"),
            avg("premium_index").alias("mean_premium"),
            F.count("run").alias("discount_minutes"),
            F.max("run_length").alias("longest_discount"),
        )
    )


def premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 1st, 50th and 99th percentiles of each pair's premium using a mergeable quantile sketch."""
    history = read_history(spark, data_dir)
    catalog = read_catalog(spark, data_dir)

    quantiles = percentile_approx("premium_index", [0.01, 0.5, 0.99], 10_000)
    values = col("found")
    return (
        _minute_premiums(history, catalog)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("minute_count"), quantiles.alias("found"))
        .select(
            *PAIR_KEY,
            "minute_count",
            values[0].alias("p01"),
            values[1].alias("p50"),
            values[2].alias("p99"),
        )
    )


def premium_zscore(
    spark: SparkSession, data_dir: str, span: int = 1_440, min_count: int = 30
) -> DataFrame:
    """Compute the rolling z-score of each minute's premium against the pair's preceding ``span`` minutes."""
    history = read_history(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return _rolling_zscores(_minute_premiums(history, catalog), span, min_count).drop(
        "spot_close", "futures_close"
    )


def _rolling_zscores(
    minute_premiums: DataFrame, span: int, min_count: int
) -> DataFrame:
    """Return each minute's premium and closes with its rolling ``window_count`` and ``zscore``.

    Spark recomputes a sliding frame for every row. To avoid that, rows are split into blocks of ``span`` minutes, so
    each window is a suffix of the previous block plus a prefix of the current one. Both are expanding frames with
    constant cost per row, and their moments merge without subtracting sums (Chan, Golub and LeVeque, 1979).
    """
    premium = col("premium_index")
    current_block = floor(col("minute") / span)
    is_current = col("block") == current_block
    block_rows = (
        minute_premiums.withColumn("offset", col("minute") % span)
        .withColumn("block", explode(array(current_block, current_block + 1)))
        .withColumns(
            {"own": when(is_current, premium), "previous": when(~is_current, premium)}
        )
    )

    block_window = Window.partitionBy(*PAIR_KEY, "block")
    prefix_window = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    agg_funcs = {
        "n": F.count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    stats = block_rows.withColumns(
        {
            "new": struct(
                *(
                    agg_func("own").over(prefix_window).alias(name)
                    for name, agg_func in agg_funcs.items()
                )
            ),
            "old": struct(
                *(
                    agg_func("previous").over(suffix_window).alias(name)
                    for name, agg_func in agg_funcs.items()
                )
            ),
        }
    )

    prefix, suffix = col("new"), col("old")
    count = prefix.n + suffix.n
    mean = (
        sum(coalesce(part.n * part.mean, lit(0)) for part in (prefix, suffix)) / count
    )
    sum_sq = sum(
        coalesce(part.n * (part.variance + (part.mean - mean) ** 2), lit(0))
        for part in (prefix, suffix)
    )
    has_variance = least(prefix.low, suffix.low) < greatest(prefix.high, suffix.high)
    zscore = when(
        (count >= min_count) & has_variance,
        try_divide(premium - mean, sqrt(sum_sq / (count - 1))),
    )
    return stats.filter(is_current).select(
        *PAIR_KEY, *QUOTE_COLUMNS, count.alias("window_count"), zscore.alias("zscore")
    )


def premium_backtest(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 2.0,
    span: int = 1_440,
    min_count: int = 30,
) -> DataFrame:
    """Backtest a mean-reversion strategy on each pair's premium and list every position with its return.

    The signal is the z-score of the pair's previous row. A signal above ``threshold`` opens ``side`` -1 (short the
    future, long the spot), and one below ``-threshold`` opens ``side`` 1 (the reverse). The position closes when the
    signal reaches or crosses zero. Transaction costs are ignored, and open positions have null exit columns.

    The position depends on the pair's entire history but has only three states: -1, 0 and 1. Each day is therefore
    simulated from all three, the daily transitions are chained to find each day's actual opening state, and the day
    is then replayed from that state.
    """
    ensure_checkpoint_dir(spark)
    history = read_history(spark, data_dir)
    catalog = read_catalog(spark, data_dir)

    def get_next_side(side: Column, minute: Column) -> Column:
        entry_side = (
            when(minute.signal > threshold, -1)
            .when(minute.signal < -threshold, 1)
            .otherwise(0)
        )
        return (
            when(side == 0, entry_side)
            .when(side * minute.signal >= 0, 0)
            .otherwise(side)
        )

    zscores = _rolling_zscores(_minute_premiums(history, catalog), span, min_count)
    zscores = zscores.withColumn("day", to_date("epoch")).checkpoint()
    daily_transitions = (
        with_previous_values(
            zscores, PAIR_KEY, "day", ["epoch"], {"previous": struct("zscore")}
        )
        .groupBy(*PAIR_KEY, "day")
        .agg(
            sort_array(
                collect_list(
                    struct(*QUOTE_COLUMNS, col("previous.zscore").alias("signal"))
                )
            ).alias("minutes")
        )
        .withColumn(
            "endings",
            array(
                *(aggregate("minutes", lit(side), get_next_side) for side in (-1, 0, 1))
            ),
        )
        .checkpoint()
    )

    def append_closing_side(sides: Column, day: Column) -> Column:
        return array_append(sides, day.endings[element_at(sides, -1) + 1])

    opening_sides = (
        daily_transitions.groupBy(*PAIR_KEY)
        .agg(sort_array(collect_list(struct("day", "endings"))).alias("days"))
        .withColumns(
            {
                "day": col("days.day"),
                "opening": aggregate("days", lit([0]), append_closing_side),
            }
        )
        .select(*PAIR_KEY, inline(arrays_zip("day", "opening")))
    )

    def append_side_change(changes: Column, minute: Column) -> Column:
        side = element_at(changes, -1).side
        change = struct(
            get_next_side(side, minute).alias("side"), minute.alias("quote")
        )
        return when(change.side == side, changes).otherwise(
            array_append(changes, change)
        )

    initial_state = array(
        struct(col("opening").alias("side"), col("minutes")[0].alias("quote"))
    )
    trades = (
        daily_transitions.join(opening_sides, [*PAIR_KEY, "day"])
        .select(
            *PAIR_KEY,
            "day",
            inline(
                F.slice(
                    aggregate("minutes", initial_state, append_side_change),
                    2,
                    size("minutes"),
                )
            ),
        )
        .withColumn("epoch", col("quote.epoch"))
        .checkpoint()
    )

    is_entry = col("side") != 0
    entry = col("entry")
    exit_ = col("exit")
    spread_return = (
        exit_.futures_close / entry.futures_close - exit_.spot_close / entry.spot_close
    )
    return (
        with_previous_values(
            trades, PAIR_KEY, "day", ["epoch"], {"previous_trade": col("epoch")}
        )
        .groupBy(
            *PAIR_KEY,
            when(is_entry, col("epoch"))
            .otherwise(col("previous_trade"))
            .alias("entry_epoch"),
        )
        .agg(
            F.sum("side").cast("int").alias("side"),
            F.max(when(is_entry, col("quote"))).alias("entry"),
            F.max(when(~is_entry, col("quote"))).alias("exit"),
        )
        .select(
            *PAIR_KEY,
            "entry_epoch",
            "side",
            entry.premium_index.alias("entry_premium"),
            exit_.epoch.alias("exit_epoch"),
            exit_.premium_index.alias("exit_premium"),
            (col("side") * 100 * spread_return).alias("return_pct"),
        )
    )


def premium_reversion_fit(
    spark: SparkSession, data_dir: str, min_examples: int = 20
) -> DataFrame:
    """Fit an AR(1) model to each pair's one-minute premium and derive the mean-reversion half-life."""
    history = read_history(spark, data_dir)
    catalog = read_catalog(spark, data_dir)

    target_col = "premium_index"
    lag_col = "premium_index_1"
    # Comparing min and max detects a constant premium without the floating-point error of computing the variance.
    has_variance = F.min(lag_col) < F.max(lag_col)
    is_mean_reverting = (col("slope") > 0) & (col("slope") < 1)
    return (
        with_lags(
            _minute_premiums(history, catalog), PAIR_KEY, "minute", [target_col], 1
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("example_count"),
            when(has_variance, regr_slope(target_col, lag_col)).alias("slope"),
            when(has_variance, regr_intercept(target_col, lag_col)).alias("intercept"),
        )
        .filter(col("example_count") >= min_examples)
        .withColumn(
            "half_life_minutes", when(is_mean_reverting, math.log(0.5) / log("slope"))
        )
    )


def direction_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train one logistic regression across all pairs to predict whether the future closes higher in the next minute.

    The features are the premium and the latest return of each leg. The model is trained on the earliest 80% of each
    pair's examples, saved under ``direction_model``, then reloaded to score all examples. Log loss and accuracy on
    the remaining 20% are written to ``direction_scores``. If the training set is empty, no model is saved and every
    probability is 0.5.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/direction-{uuid4().hex}"
    history = read_history(spark, data_dir)
    catalog = read_catalog(spark, data_dir)

    # Each example is built from the next minute's row: lag 1 is the example's own minute and lag 2 the one before.
    close_cols = ["spot_close", "futures_close"]
    returns = [
        (col(f"{close}_1") - col(f"{close}_2")) / col(f"{close}_2") * 100
        for close in close_cols
    ]
    examples = (
        with_lags(
            _minute_premiums(history, catalog),
            PAIR_KEY,
            "minute",
            ["premium_index", *close_cols],
            2,
        )
        .select(
            *PAIR_KEY,
            (col("epoch") - timedelta(minutes=1)).alias("epoch"),
            (col("futures_close") > col("futures_close_1")).alias("rises"),
            array("premium_index_1", *returns).alias("inputs"),
        )
        .checkpoint()
    )
    labelled = (
        with_row_numbers(examples, PAIR_KEY)
        .withColumn("is_test", col("seq") * 100 > col("series_rows") * TRAIN_PERCENT)
        .checkpoint()
        .withColumns(
            {"inputs": array_to_vector("inputs"), "label": col("rises").cast("double")}
        )
    )

    training_set = labelled.filter(~col("is_test"))
    model_path = (
        None
        if training_set.isEmpty()
        else resolve_load_folder(spark, f"{out_dir}/direction_model")
    )
    if model_path:
        estimator = LogisticRegression(
            featuresCol="inputs", family="binomial", maxIter=200, tol=1e-7
        )
        estimator.fit(training_set).save(model_path)
        predictions = LogisticRegressionModel.load(model_path).transform(labelled)
        scored = predictions.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = labelled.withColumn("probability", lit(0.5))

    probability = col("probability")
    true_class_probability = when(col("rises"), probability).otherwise(1 - probability)
    test_metrics = scored.filter(col("is_test")).agg(
        F.count("*").alias("test_rows"),
        avg(-log(greatest(true_class_probability, lit(MIN_PROBABILITY)))).alias(
            "log_loss"
        ),
        avg(((probability > 0.5) == col("rises")).cast("double")).alias("accuracy"),
        lit(model_path).cast("string").alias("model_path"),
    )
    test_metrics.write.parquet(
        resolve_load_folder(spark, f"{out_dir}/direction_scores")
    )
    return scored.select(*PAIR_KEY, "epoch", "rises", "is_test", "probability")
