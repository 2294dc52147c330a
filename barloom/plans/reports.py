"""Market-wide reports: daily instrument summaries, cross-exchange spreads and hourly regime clustering."""

from __future__ import annotations

from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    instr,
    lag,
    lit,
    log,
    min_by,
    rank,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    substr,
    to_date,
    when,
)

from barloom.functions.clock import DAY, HOUR, MINUTE
from barloom.operators.series import resample
from barloom.sources.feed import current_bars
from barloom.sources.history import read_catalog, read_history
from barloom.sources.schemas import (
    BAR_DOUBLE_COLUMNS,
    EXCHANGES_SCHEMA,
    FEED_SCHEMA,
    NON_FINITE,
    PRICE_COLUMNS,
    VALUES,
)
from barloom.storage import ensure_checkpoint_dir, resolve_load_folder

REGIME_FEATURES = ["log_return", "log_range"]
# k-means can converge to a poor local optimum. Try up to MAX_KMEANS_RUNS seeds, restarting while the within-cluster
# share of the total variance exceeds MAX_WITHIN_CLUSTER_SHARE.
MAX_KMEANS_RUNS = 8
MAX_WITHIN_CLUSTER_SHARE = 0.55


def daily_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listed instrument's daily bar, return, realised volatility and trade count rank on its exchange.

    Only bars with all four prices positive are included, since returns are not meaningful otherwise.
    """
    history = read_history(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    exchanges = spark.read.schema(EXCHANGES_SCHEMA).parquet(
        f"{data_dir}/exchanges.parquet"
    )

    intraday_window = Window.partitionBy("instrument", "bar_date").orderBy("epoch")
    minute_bars = (
        history.filter(reduce(and_, (col(name) > 0 for name in PRICE_COLUMNS)))
        .withColumn("bar_date", to_date("epoch"))
        .withColumn(
            "move",
            coalesce(log(col("close") / lag("close").over(intraday_window)), lit(0.0)),
        )
    )
    volatility = sqrt(F.sum(col("move") * col("move"))).alias("volatility")
    daily_bars = resample(minute_bars, ["instrument", "bar_date"], DAY, volatility)

    instrument_window = Window.partitionBy("instrument").orderBy("bar_date")
    activity_window = Window.partitionBy("exchange_id", "bar_date").orderBy(
        desc("trades")
    )
    return (
        daily_bars.withColumn(
            "day_return", col("close") / lag("close").over(instrument_window) - 1
        )
        .join(
            catalog.select(col("id").alias("instrument"), "exchange_id"), "instrument"
        )
        .withColumn("activity_rank", rank().over(activity_window))
        .join(
            exchanges.withColumnsRenamed(
                {"id": "exchange_id", "name": "exchange_name"}
            ),
            "exchange_id",
            "left",
        )
        .select(
            "instrument",
            "bar_date",
            "exchange_name",
            *VALUES,
            "day_return",
            "volatility",
            "activity_rank",
        )
    )


def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage spread between each market's lowest and highest close per five-minute interval.

    Only intervals with prices from at least two exchanges are included. Instruments are named ``EXCHANGE_MARKET``,
    so the market is the part after the first underscore.
    """
    feed = (
        spark.read.schema(FEED_SCHEMA)
        .parquet(f"{data_dir}/feed_bars.parquet")
        .replace(NON_FINITE, None, BAR_DOUBLE_COLUMNS)
    )
    catalog = read_catalog(spark, data_dir)

    listings = catalog.filter(col("name").contains("_")).select(
        col("id").alias("instrument"),
        col("name").alias("symbol"),
        "exchange_id",
        substr("name", instr("name", "_") + 1).alias("market"),
    )
    positive_closes = (
        current_bars(feed, ["symbol"])
        .filter(col("close") > 0)
        .select("symbol", "epoch", "close")
    )
    return (
        resample(positive_closes, ["symbol"], 5 * MINUTE)
        .join(listings, "symbol")
        .groupBy("market", "epoch")
        .agg(
            F.size(collect_set("exchange_id")).cast("bigint").alias("exchange_count"),
            min_by("instrument", struct("close", "instrument")).alias("low_instrument"),
            min_by("instrument", struct(-col("close"), "instrument")).alias(
                "high_instrument"
            ),
            ((F.max("close") - F.min("close")) / F.min("close") * 100).alias(
                "spread_pct"
            ),
        )
        .filter(col("exchange_count") >= 2)
    )


def regime_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_regimes: int = 4
) -> DataFrame:
    """Assign each traded instrument-hour a ``regime`` by k-means clustering on standardised log return and log range.

    Regimes are numbered in ascending order of mean log range. The scaling parameters and cluster centres are written
    to ``regime_model``.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{checkpoint_dir}/regimes-{uuid4().hex}"
    history = read_history(spark, data_dir)

    traded_bars = history.filter(
        reduce(and_, (col(name) > 0 for name in BAR_DOUBLE_COLUMNS))
    )
    hourly_features = (
        resample(traded_bars, ["instrument"], HOUR)
        .withColumn("log_return", log(col("close") / col("open")))
        .withColumn("log_range", log(col("high") / col("low")))
        .select("instrument", "epoch", *REGIME_FEATURES)
        .checkpoint()
    )

    stat_exprs = []
    for name in REGIME_FEATURES:
        stat_exprs.append(coalesce(avg(name), lit(0.0)).alias(f"{name}_mean"))
        stat_exprs.append(
            when(F.min(name) < F.max(name), stddev_pop(name))
            .otherwise(0.0)
            .alias(f"{name}_std")
        )
    scaling_params = hourly_features.agg(*stat_exprs).first().asDict()
    scaled_features = [
        (col(name) - scaling_params[f"{name}_mean"]) / scaling_params[f"{name}_std"]
        for name in REGIME_FEATURES
        if scaling_params[f"{name}_std"] > 0
    ]

    clustered = hourly_features.withColumn("prediction", lit(0))
    if scaled_features:
        feature_vectors = hourly_features.withColumn(
            "point", array_to_vector(array(*scaled_features))
        )
        candidates = []
        for seed in range(MAX_KMEANS_RUNS):
            model = KMeans(
                featuresCol="point", k=num_regimes, seed=seed, maxIter=300, tol=1e-5
            ).fit(feature_vectors)
            cluster_sizes = model.summary.clusterSizes
            empty_clusters = num_regimes - sum(size > 0 for size in cluster_sizes)
            within_cluster_share = model.summary.trainingCost / (
                sum(cluster_sizes) * len(scaled_features)
            )
            candidates.append((empty_clusters, within_cluster_share, seed, model))
            if within_cluster_share < 1e-12 or (
                not empty_clusters and within_cluster_share <= MAX_WITHIN_CLUSTER_SHARE
            ):
                break
        *_, best_model = min(candidates)
        clustered = best_model.transform(feature_vectors)

    centres = (
        clustered.groupBy("prediction")
        .agg(
            count("*").alias("hours"),
            *(avg(name).alias(f"{name}_centre") for name in REGIME_FEATURES),
        )
        .withColumn(
            "regime",
            row_number().over(Window.orderBy("log_range_centre", "log_return_centre"))
            - 1,
        )
        .withColumns({name: lit(value) for name, value in scaling_params.items()})
    )
    model_dir = resolve_load_folder(spark, f"{out_dir}/regime_model")
    centres.write.parquet(model_dir)

    # The model has one row per regime, so it is small enough to broadcast.
    regime_lookup = spark.read.schema("prediction int, regime int").parquet(model_dir)
    return clustered.join(broadcast(regime_lookup), "prediction").select(
        *hourly_features.columns, "regime"
    )
