"""Match spot instruments to their perpetual futures and compute the premium for each pair."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    left,
    length,
    max_by,
    try_divide,
    when,
)

from barloom.operators.series import resample_to_resolutions
from barloom.sources.schemas import PAIR_KEY, VALUES

# Name suffix that identifies a perpetual future.
FUTURES_SUFFIX = ".P"


def pair_validation_status(spot_name: Column, futures_name: Column) -> Column:
    """Return ``valid`` if the futures name has the spot name as prefix and the futures suffix, else an error code."""
    return (
        when(~futures_name.startswith(spot_name), "wrong_prefix")
        .when(~futures_name.endswith(FUTURES_SUFFIX), "wrong_suffix")
        .otherwise("valid")
    )


def find_exact_pairs(instruments: DataFrame) -> DataFrame:
    """Return the ids of all instrument pairs named ``X`` and ``X.P`` on the same exchange.

    Pairs are matched with an aggregation. With a self-join, Spark would estimate the result at the catalog size
    squared and shuffle all bars when joining them to it.
    """
    name = col("name")
    base_name = when(
        name.endswith(FUTURES_SUFFIX), left(name, length(name) - len(FUTURES_SUFFIX))
    )
    is_spot = name == col("spot_name")
    return (
        instruments.withColumn("spot_name", explode(array(name, base_name)))
        .filter(col("spot_name").isNotNull())
        .groupBy("exchange_id", "spot_name")
        .agg(
            F.max(when(is_spot, col("id"))).alias("spot_instrument"),
            F.max(when(~is_spot, col("id"))).alias("futures_instrument"),
        )
        .select(*PAIR_KEY)
        .dropna()
    )


def premiums(
    bars: DataFrame, pairs: DataFrame, resolutions: Collection[str] | None = None
) -> DataFrame:
    """Compute the percentage premium of the futures close over the spot close, per pair, resolution and bin.

    One-minute ``bars`` are resampled to each of the ``resolutions``. If ``resolutions`` is omitted, the bars must
    already be resampled and have a ``resolution`` column. Each leg's latest close in the bin is used and returned as
    ``spot_close`` or ``futures_close``. Bins with a missing close or a spot close of zero are dropped. Both legs are
    combined in one aggregation, which avoids joining two bar tables.
    """
    legs = pairs.select(
        *PAIR_KEY, explode(array_distinct(array(*PAIR_KEY))).alias("instrument")
    )
    close_to_leg = {
        "spot_close": "spot_instrument",
        "futures_close": "futures_instrument",
    }
    leg_closes = (
        bars.filter(col("close").isNotNull())
        .join(legs, "instrument")
        .withColumns(
            {
                name: when(col("instrument") == col(leg), col("close"))
                for name, leg in close_to_leg.items()
            }
        )
        .drop(*VALUES)
    )
    latest_closes = [
        max_by(name, when(col(name).isNotNull(), col("epoch"))).alias(name)
        for name in close_to_leg
    ]
    if resolutions is None:
        binned = leg_closes.groupBy(*PAIR_KEY, "resolution", "epoch").agg(
            *latest_closes
        )
    else:
        binned = resample_to_resolutions(
            leg_closes, PAIR_KEY, resolutions, *latest_closes
        )

    premium = try_divide(col("futures_close") - col("spot_close"), "spot_close") * 100
    return binned.withColumn("premium_index", premium).filter(
        col("premium_index").isNotNull()
    )
